"""The clean rating matrix: one rating per (user, item).

The ratings log has null ratings, re-delivered identical rows and users who
rated one item several times. Cleaning drops the nulls, counts identical
rows once and averages what is left per (user, item).

Both steps are ordinary aggregates, so repeated copies of one row (however
many there are) and repeated ratings of one (user, item) are combined
map-side before anything is shuffled; no step partitions by user alone, so
a user who owns a large share of the log does not end up in one task. Steps
that work per user (pair generation, scoring) partition for themselves and
split such users there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """user_id, item_id, rating (mean), n_ratings, last_rated_at."""
    r = ratings.filter(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating", "rated_at")
    return (r.dropDuplicates(["user_id", "item_id", "rating", "rated_at"])
            .groupBy("user_id", "item_id")
            .agg(F.avg("rating").alias("rating"),
                 F.count(F.lit(1)).alias("n_ratings"),
                 F.max("rated_at").alias("last_rated_at")))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id) for every pair with at least one non-null rating."""
    return (ratings.filter(F.col("rating").isNotNull())
            .select("user_id", "item_id").dropDuplicates(["user_id", "item_id"]))


def latest_held_out(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the clean matrix: each user's latest item (ties: the largest id) of at least two, and the rest."""
    latest = clean.groupBy("user_id").agg(
        F.max(F.struct("last_rated_at", "item_id"))["item_id"].alias("latest"), F.count("*").alias("n")).filter("n > 1")
    marked = clean.join(latest.drop("n"), "user_id", "left")
    held = F.coalesce(F.col("item_id") == F.col("latest"), F.lit(False))
    return marked.filter(held).drop("latest"), marked.filter(~held).drop("latest")


def item_raters(clean: DataFrame) -> DataFrame:
    """item_id, raters (distinct users), norm2 (sum of squared ratings)."""
    return clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.sum(F.col("rating") * F.col("rating")).alias("norm2"))
