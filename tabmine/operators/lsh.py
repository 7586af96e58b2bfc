"""Approximate Jaccard similarity between sets by MinHash and banding.

Each set (for example, the raters of an item) gets a signature of
``num_hashes`` minimum hash values, computed in one aggregate with one
``min(xxhash64(member, seed))`` per hash, so rows are read once and combined
map-side. Candidate pairs are sets that agree on every row of at least one
band of ``rows_per_band`` signature positions; only sets sharing a band
bucket are ever paired, never all pairs. The estimate of J is the share of
signature positions on which the two sets agree.

Defaults: 256 hashes, the first 120 used as 40 bands of 3. A pair with
J >= 0.5 becomes a candidate with probability 1 - (1 - 0.5^3)^40 > 0.995; the
estimate's standard deviation is at most 0.5 / sqrt(256) = 0.031, so it lies
within 0.1 of J with probability above 0.998. Pairs are reported when the
estimate is at least ``report_at`` (0.35), which keeps pairs with J >= 0.5
and drops pairs with J < 0.2 with the same probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.operators.pairs import pairs_within

MAX_BROADCAST_SIGNATURES = 200_000


def minhash_signatures(df: DataFrame, set_col: str, member_col: str,
                       num_hashes: int = 256) -> DataFrame:
    """``set_col``, sig (array of ``num_hashes`` longs)."""
    mins = [F.min(F.xxhash64(F.col(member_col), F.lit(h))).alias(f"h{h}")
            for h in range(num_hashes)]
    agg = df.groupBy(set_col).agg(*mins)
    return agg.select(set_col, F.array(*[F.col(f"h{h}") for h in range(num_hashes)])
                      .alias("sig"))


def minhash_jaccard_pairs(df: DataFrame, set_col: str, member_col: str,
                          num_hashes: int = 256, bands: int = 40, rows_per_band: int = 3,
                          report_at: float = 0.35) -> DataFrame:
    """item_a < item_b with an estimate of their Jaccard similarity."""
    sigs = minhash_signatures(df.select(set_col, member_col).distinct(), set_col, member_col,
                              num_hashes).persist()
    keyed = sigs.select(set_col, F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"),
                        "sig")
    keyed = keyed.select(
        set_col, "band",
        F.xxhash64(F.col("band"), F.slice("sig", F.col("band") * rows_per_band + 1,
                                          rows_per_band)).alias("bucket"))
    keyed = keyed.select(F.struct("band", "bucket").alias("bkey"), set_col)
    cands = (pairs_within(keyed, "bkey", set_col, [], "<")
             .select(F.col(f"{set_col}_a").alias("item_a"), F.col(f"{set_col}_b").alias("item_b"))
             .distinct())
    side = F.broadcast(sigs) if sigs.count() <= MAX_BROADCAST_SIGNATURES else sigs
    a = side.select(F.col(set_col).alias("item_a"), F.col("sig").alias("sig_a"))
    b = side.select(F.col(set_col).alias("item_b"), F.col("sig").alias("sig_b"))
    agree = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda t: t))
    est = (cands.join(a, "item_a").join(b, "item_b")
           .select("item_a", "item_b", (agree / F.lit(float(num_hashes))).alias("estimate")))
    return est.filter(F.col("estimate") >= report_at)
