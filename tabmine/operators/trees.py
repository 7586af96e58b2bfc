"""Fitted regression trees as tables of rules that any engine can apply.

One row per node. The root is node 1 and the children of node k are 2k and 2k + 1, so a row's way
down needs no pointers: rows with ``feature`` <= ``threshold`` go to 2k, all others to 2k + 1.
Both columns are null at a leaf. ``n_train`` and ``prediction`` are the number of training
rows that reached the node and their mean label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = "node_id int, feature string, threshold double, n_train bigint, prediction double"


def tree_rules(spark: SparkSession, model_path: str, features: list[str]) -> DataFrame:
    """The rules of a stored regression tree on continuous ``features`` (in the order of its vector)."""
    nodes = {n["id"]: n for n in spark.read.parquet(f"{model_path}/data").collect()}  # the size of the model
    rows, todo = [], [(1, 0)]
    while todo:
        number, at = todo.pop()
        node = nodes[at]
        leaf = node["leftChild"] < 0
        split = (None, None) if leaf else (features[node["split"]["featureIndex"]], node["split"]["leftCategoriesOrThreshold"][0])
        rows.append((number, *split, node["rawCount"], node["prediction"]))
        if not leaf:
            todo += [(2 * number, node["leftChild"]), (2 * number + 1, node["rightChild"])]
    return spark.createDataFrame(sorted(rows), RULES)


def ruled(rules: DataFrame, result: str = "prediction") -> Column:
    """Column ``result`` of the leaf that a row reaches, as one expression over the features."""
    nodes = {r["node_id"]: r for r in rules.collect()}

    def below(number: int) -> Column:
        node = nodes[number]
        if node["feature"] is None:
            return F.lit(node[result])
        return F.when(F.col(node["feature"]) <= node["threshold"], below(2 * number)).otherwise(below(2 * number + 1))

    return below(1)
