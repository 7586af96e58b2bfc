"""Connected components of an edge table, in rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), the smallest node reachable.

    ``edges`` has the columns ``a`` and ``b`` (bigint); direction, repeats and loops do
    not matter. Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then every node hangs its smaller neighbours (and
    itself) there too. The number of edges never grows and the number of rounds is
    logarithmic. Each round is written to the shared folder.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "components")
    before = None
    while True:
        both = current.union(current.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        low = low.select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        large = stored(large, "components")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", "m")).filter("a <> b").distinct())
        current = stored(small, "components")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b"), F.col("b")).distinct())


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, first_id) with component_id, the smallest first_id reachable over ``links``.

    ``class`` is the smallest node reachable: it tells classes apart whose ids are null or repeated.
    """
    classes = components(links).withColumnRenamed("node", "_node")
    nodes = nodes.join(classes, nodes["node"] == classes["_node"], "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("class"))
    smallest = nodes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return nodes.join(smallest, "class").select("node", "component_id", "class")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the smallest of its class."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    ia, ib = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        la, lb = label[ia], label[ib]
        if (la == lb).all():
            break
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]
