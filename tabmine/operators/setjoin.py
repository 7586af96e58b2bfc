"""Pairs of sets with a Jaccard similarity above a threshold, without comparing all pairs.

A set is one ``member`` with its distinct ``elements``: a user with the items they rated, or an
item with its raters. Joining members over every shared element makes a pair for each two people
who both rated a hit. Three exact bounds leave out pairs that can't reach the threshold:

* Prefix: elements are ordered from the rarest to the most common. Two sets that are similar enough
  share one of their rare elements, so the common ones at the end of each set are not joined at all.
* Place: what follows a shared element in both sets must still be able to make up the overlap.
* Sketch: each set is also kept as 256 bits. A bit that one set has and the other lacks stands for an
  element that they don't share.

Only pairs that pass are joined with their full sets and counted. Popular elements that are left in
prefixes are split over several tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmine.operators.pairs import DEFAULT_PAIRS_PER_TASK, pairs_within
from tabmine.sources.tables import stored

#: Words of 64 bits in a sketch.
SKETCH_WORDS = 4


def _sketch(element: str) -> list[Column]:
    """The 256 bits of a set, as one aggregate for each word."""
    place = F.pmod(F.xxhash64(element, F.lit(3)), F.lit(64 * SKETCH_WORDS))
    bit = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    return [place, *[F.bit_or(F.when(F.floor(F.col("_place") / 64) == w, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"w{w}")
                     for w in range(SKETCH_WORDS)]]


def _missing(one: str, other: str) -> Column:
    """At least so many elements of ``one`` are not in ``other``."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"w{w}_{one}").bitwiseAND(F.bitwise_not(F.col(f"w{w}_{other}"))))
                                   for w in range(SKETCH_WORDS)])


def candidate_pairs(sets: DataFrame, member: str, element: str, threshold: Fraction, least: int,
                    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Distinct pairs (``member``_a < ``member``_b) that the bounds leave over."""
    p, q = threshold.numerator, threshold.denominator
    place, *words = _sketch(element)
    common = sets.groupBy(element).agg(F.count("*").alias("_common"))
    facts = sets.withColumn("_place", place).groupBy(member).agg(F.count("*").alias("n"), *words).filter(F.col("n") >= least)
    order = Window.partitionBy(member).orderBy("_common", element)
    placed = sets.join(common, element).withColumn("at", F.row_number().over(order)).join(facts, member)
    # A similar set holds at least threshold * n of these n elements, so one of those before the last ones.
    prefix = stored(placed.filter(F.col("at") <= F.col("n") - F.ceil(F.col("n") * p / q) + 1).select(
        member, element, "at", "n", *[f"w{w}" for w in range(SKETCH_WORDS)]), "set-prefixes")
    joined = pairs_within(prefix, element, member, ["at", "n", *[f"w{w}" for w in range(SKETCH_WORDS)]], "<", pairs_per_task)

    def enough(overlap: Column) -> Column:
        """overlap / (n_a + n_b - overlap) >= p / q, in whole numbers."""
        return overlap * (p + q) >= (F.col("n_a") + F.col("n_b")) * p

    left = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) + 1
    shared = F.least(F.col("n_a") - _missing("a", "b"), F.col("n_b") - _missing("b", "a"))
    return joined.filter(enough(left) & enough(shared)).select(f"{member}_a", f"{member}_b").distinct()


def similar_sets(sets: DataFrame, member: str, element: str, threshold: str | Fraction, least: int = 1,
                 pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """``member``_a, ``member``_b, n_common, similarity of all pairs with at least ``threshold``.

    ``sets`` has distinct rows (``member``, ``element``) without nulls; members with fewer than ``least``
    elements are left out. ``threshold`` is a decimal number as text (or a fraction) above 0, so that
    pairs exactly on it belong to the result.
    """
    threshold = Fraction(threshold)
    if not 0 < threshold <= 1:
        raise ValueError("a threshold lies above 0 and not above 1")
    p, q = threshold.numerator, threshold.denominator
    sets = stored(sets.select(member, element), "sets")
    pairs = stored(candidate_pairs(sets, member, element, threshold, least, pairs_per_task), "set-candidates")
    whole = sets.groupBy(member).agg(F.collect_list(element).alias("all"))
    for side in ("a", "b"):
        pairs = pairs.join(whole.select(F.col(member).alias(f"{member}_{side}"), F.col("all").alias(f"all_{side}")), f"{member}_{side}")
    counted = pairs.select(f"{member}_a", f"{member}_b", F.size(F.array_intersect("all_a", "all_b")).cast("bigint").alias("n_common"),
                           (F.size("all_a") + F.size("all_b")).alias("both"))
    return counted.filter(F.col("n_common") * (p + q) >= F.col("both") * p).select(
        f"{member}_a", f"{member}_b", "n_common", (F.col("n_common") / (F.col("both") - F.col("n_common"))).alias("similarity"))
