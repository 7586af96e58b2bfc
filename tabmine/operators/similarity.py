"""Item-item similarity measures.

Every measure is built from one aggregate over co-rated item pairs: for each
pair a < b that shares a rater, the number of common raters and the sums of
x, y, xy, x^2, y^2 and (x - y)^2 over them (x and y being that rater's ratings
of a and b). Each pair is generated once (a < b) and mirrored afterwards when
a measure is wanted in both directions. Per-item totals (rater count, sum of
squares over all raters) are joined after the pair aggregate, when the pair
table is already as small as it gets.

All sums are in double precision; a measure whose denominator is zero is
NULL (``try_divide``), never an error or NaN.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmine.operators.pairs import gathered_pairs
from tabmine.operators.ratings import item_raters

log = logging.getLogger(__name__)

# Per-item tables up to this many rows are broadcast to the pair table.
MAX_BROADCAST_ITEMS = 2_000_000


def maybe_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def corated_pair_stats(clean: DataFrame) -> DataFrame:
    """item_a < item_b with n, sum_x, sum_y, sum_xy, sum_xx, sum_yy, sum_dd,
    raters_a, raters_b."""
    pairs = gathered_pairs(clean, "user_id", "item_id", ["rating"])
    x, y = F.col("rating_a"), F.col("rating_b")
    sums = pairs.groupBy("item_id_a", "item_id_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"),
        F.sum(x * y).alias("sum_xy"), F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"), F.sum((x - y) * (x - y)).alias("sum_dd"))
    stats = _smaller_first(sums, "item_id_a", "item_id_b", [("sum_x", "sum_y"), ("sum_xx", "sum_yy")])
    items = maybe_broadcast(item_raters(clean), MAX_BROADCAST_ITEMS)
    a = items.select(F.col("item_id").alias("item_id_a"), F.col("raters").alias("raters_a"),
                     F.col("norm2").alias("norm2_a"))
    b = items.select(F.col("item_id").alias("item_id_b"), F.col("raters").alias("raters_b"),
                     F.col("norm2").alias("norm2_b"))
    return (stats.join(a, "item_id_a").join(b, "item_id_b")
            .withColumnRenamed("item_id_a", "item_a").withColumnRenamed("item_id_b", "item_b"))


def _smaller_first(pairs: DataFrame, a: str, b: str, sides: list[tuple[str, str]] = ()) -> DataFrame:
    """``pairs`` with the smaller id in ``a``; each two columns of ``sides`` change places with the ids."""
    right = F.col(a) < F.col(b)
    return pairs.withColumns({
        name: F.when(right, F.col(name)).otherwise(F.col(other))
        for one, two in [(a, b), *sides] for name, other in ((one, two), (two, one))})


def cooccurrence_pair_counts(rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item_a < item_b, n, raters_a, raters_b) and per-item (item_id, raters)
    from (user_id, item_id) presence rows; only counts are aggregated."""
    pairs = gathered_pairs(rated, "user_id", "item_id", [])
    counts = _smaller_first(pairs.groupBy("item_id_a", "item_id_b").agg(F.count(F.lit(1)).alias("n")),
                            "item_id_a", "item_id_b").withColumnsRenamed({"item_id_a": "item_a", "item_id_b": "item_b"})
    raters = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    small = maybe_broadcast(raters, MAX_BROADCAST_ITEMS)
    a = small.select(F.col("item_id").alias("item_a"), F.col("raters").alias("raters_a"))
    b = small.select(F.col("item_id").alias("item_b"), F.col("raters").alias("raters_b"))
    return counts.join(a, "item_a").join(b, "item_b"), raters


def cooccurrence_similarity(rated: DataFrame) -> DataFrame:
    """Ordered (item_i, item_j, similarity = n(i,j) / sqrt(n(i) n(j)))."""
    stats, _ = cooccurrence_pair_counts(rated)
    sym = stats.select("item_a", "item_b", cooccurrence(stats).alias("similarity"))
    return both_directions(sym)


def _div(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.try_divide(num, den))


def pearson(s: DataFrame) -> Column:
    n = F.col("n").cast("double")
    num = n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")
    vx = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    vy = n * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")
    den = F.sqrt(F.greatest(vx, F.lit(0.0))) * F.sqrt(F.greatest(vy, F.lit(0.0)))
    r = _div(num, den)
    # Rounding can push the quotient just past the bounds of a correlation.
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def cosine_corated(s: DataFrame) -> Column:
    return _div(F.col("sum_xy"), F.sqrt("sum_xx") * F.sqrt("sum_yy"))


def jaccard(s: DataFrame) -> Column:
    n = F.col("n").cast("double")
    return _div(n, F.col("raters_a") + F.col("raters_b") - F.col("n"))


def cosine_full(s: DataFrame) -> Column:
    return _div(F.col("sum_xy"), F.sqrt("norm2_a") * F.sqrt("norm2_b"))


def euclidean(s: DataFrame) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(F.greatest(F.col("sum_dd"), F.lit(0.0))))


def cooccurrence(s: DataFrame) -> Column:
    return F.col("n") / F.sqrt(F.col("raters_a").cast("double") * F.col("raters_b"))


MEASURES = {
    "pearson": pearson, "cosine_corated": cosine_corated, "jaccard": jaccard,
    "cosine": cosine_full, "euclidean": euclidean, "cooccurrence": cooccurrence,
}


def both_directions(pairs: DataFrame, value: str = "similarity") -> DataFrame:
    """Mirror a table of a < b pairs into ordered (item_i, item_j) rows."""
    return pairs.select(
        F.explode(F.array(
            F.struct(F.col("item_a").alias("item_i"), F.col("item_b").alias("item_j"),
                     F.col(value).alias(value)),
            F.struct(F.col("item_b").alias("item_i"), F.col("item_a").alias("item_j"),
                     F.col(value).alias(value)))).alias("p")).select("p.*")


def item_similarity(stats: DataFrame, measure: str, keep_null: bool = False) -> DataFrame:
    """Ordered (item_i, item_j, similarity) for one measure.

    Pairs without a similarity (an item whose ratings are all 0) are left out,
    as scoring has no use for them, unless ``keep_null`` is set.

    Unknown measure names fall back to co-occurrence similarity.
    """
    fn = MEASURES.get(measure)
    if fn is None:
        log.warning("unknown similarity measure %r; using co-occurrence", measure)
        fn = cooccurrence
    sym = stats.select("item_a", "item_b", fn(stats).alias("similarity"))
    return both_directions(sym if keep_null else sym.filter(F.col("similarity").isNotNull()))


def cooccurrence_counts(stats: DataFrame, raters: DataFrame) -> DataFrame:
    """Users per ordered item pair, the diagonal being each item's raters."""
    off = both_directions(stats.select("item_a", "item_b", "n"), "n")
    diag = raters.select(F.col("item_id").alias("item_i"), F.col("item_id").alias("item_j"),
                         F.col("raters").alias("n"))
    return off.unionByName(diag)
