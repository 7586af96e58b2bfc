"""Naive Bayes on sparse vectors, however many features there are.

A vector is rows (id, feature, x); features that it lacks have no row. The model is a table as well,
one row per class and one for every feature that a class has seen, so its size follows the data and
not classes times features. The score of class c for a vector is

    start(c) + sum of x * absent(c) over the vector's known features + sum of x * weight(c, feature)

``absent`` is what a feature adds that the class has never seen, and ``weight`` what the others add
beyond that, so a vector only meets the model rows of its own features. Features that no training vector
has are ignored. The formulas are those of the dense models: multinomial
theta = (sum + l) / (class sum + d l) and Bernoulli theta = (vectors with it + l) / (vectors + 2 l), with
smoothing l, d known features and prior (vectors + l) / (all + K l).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmine.operators.bayes import MAX_BROADCAST_MODEL_ROWS


def only_ones(x: Column) -> Column:
    """``x`` if it is 1; otherwise the job that reads it fails."""
    refuse = F.raise_error(F.lit("a Bernoulli model takes only 0 and 1")).cast("double")
    return F.when(F.coalesce(x == 1, F.lit(False)), F.lit(1.0)).otherwise(refuse)


def fit(labels: DataFrame, entries: DataFrame, model_type: str = "multinomial", smoothing: float = 1.0) -> DataFrame:
    """The model (label, feature, start, weight) of training vectors ``labels`` (id, label).

    ``entries`` (id, feature, x) has one row per vector and feature, with x above 0 (for a Bernoulli model 1,
    anything else is refused); those of other vectors are left out. Rows without a feature hold
    a class's ``start`` and, as ``weight``, what an absent feature adds.
    """
    if model_type not in ("multinomial", "bernoulli"):
        raise ValueError(f"unknown model type {model_type!r}")
    bernoulli, lam = model_type == "bernoulli", F.lit(float(smoothing))
    x = only_ones(F.col("x")) if bernoulli else F.col("x").cast("double")
    seen = entries.join(labels, "id").groupBy("label", "feature").agg(F.sum(x).alias("total"))
    # One row per class from here, apart from ``seen``.
    everything = Window.partitionBy()
    classes = labels.groupBy("label").agg(F.count("*").alias("n")).join(
        seen.groupBy("label").agg(F.sum("total").alias("sum"), F.count("*").alias("features")), "label", "left")
    known = seen.agg(F.countDistinct("feature").alias("d"))
    classes = classes.join(F.broadcast(known), F.lit(True), "left").select(  # a single row
        "label", "n", F.coalesce("sum", F.lit(0.0)).alias("sum"), F.coalesce("features", F.lit(0)).alias("features"), "d",
        (F.log(F.col("n") + lam) - F.log(F.sum("n").over(everything) + F.count("*").over(everything) * lam)).alias("prior"))
    size = F.col("n") + 2 * lam if bernoulli else F.col("sum") + F.col("d") * lam

    def added(total: Column) -> Column:
        """What a feature adds to the score, in odds against its absence for Bernoulli."""
        return F.log(total + lam) - F.log(size - total - lam if bernoulli else size)

    seen = seen.join(F.broadcast(classes), "label")  # one row per class
    weights = seen.select("label", "feature", F.lit(None).cast("double").alias("start"),
                          (added(F.col("total")) - added(F.lit(0.0))).alias("weight"))
    start = F.col("prior")
    if bernoulli:  # all known features are absent, until a vector's own are added
        never = F.log(size - lam) - F.log(size)
        gone = seen.groupBy("label").agg(F.sum(F.log(size - F.col("total") - lam) - F.log(size)).alias("gone"))
        classes = classes.join(gone, "label", "left")
        start = start + F.coalesce("gone", F.lit(0.0)) + (F.col("d") - F.col("features")) * never
    return weights.unionByName(classes.select(
        "label", F.lit(None).cast(entries.schema["feature"].dataType).alias("feature"), start.alias("start"),
        added(F.lit(0.0)).alias("weight")))


def classify(ids: DataFrame, entries: DataFrame, model: DataFrame) -> DataFrame:
    """``ids`` with prediction (best label, scores equal to 9 decimals to the smallest) and score.

    Both are null if the model has no class. Only the classes are collected, one row each.
    """
    classes = sorted(tuple(r) for r in model.filter("feature IS NULL").select("label", "start", "weight").collect())
    if not classes:
        return ids.withColumns({"prediction": F.lit(None).cast(model.schema["label"].dataType), "score": F.lit(None).cast("double")})
    features = model.filter("feature IS NOT NULL").groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "weight"))).alias("weights"))
    features = F.broadcast(features) if model.count() <= MAX_BROADCAST_MODEL_ROWS else features
    x = F.col("x").cast("double")
    sums = entries.join(features, "feature").groupBy("id").agg(F.sum(x).alias("known"), *[
        F.sum(x * F.coalesce(F.try_element_at("weights", F.lit(label)), F.lit(0.0))).alias(f"s{k}")
        for k, (label, _, _) in enumerate(classes)])
    zero = F.lit(0.0)
    scores = [F.lit(start) + F.lit(absent) * F.coalesce("known", zero) + F.coalesce(f"s{k}", zero)
              for k, (_, start, absent) in enumerate(classes)]
    # The smallest of (-score, place): places follow the labels' order.
    best = F.array_min(F.array(*[F.struct((-F.round(s, 9)).alias("cost"), F.lit(k).alias("place"), s.alias("score"))
                                 for k, s in enumerate(scores)]))
    found = ids.select("id").distinct().join(sums, "id", "left").select("id", best.alias("best"))
    names = F.array(*[F.lit(label) for label, _, _ in classes])
    return ids.join(found, "id").withColumns({"prediction": names[F.col("best.place")], "score": F.col("best.score")}).drop("best")
