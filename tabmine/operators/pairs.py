"""Pairs of rows that share a key, with hot keys split across tasks.

Co-rated item pairs (items that share a rater) and friend-of-friend paths
(people that share a friend) are both "all pairs within a group". One key
can own a large share of all rows (a very active rater, a celebrity's
friend list), and a plain self-join would put all of that key's pairs into
one task. Here such hot keys are found first, with one count per key.

A key with k rows yields about k^2 pairs, so a key is hot once k^2 exceeds
``pairs_per_task``; the hot-key table therefore has at most
total_rows / sqrt(pairs_per_task) rows, and it is broadcast only after its
size is checked. A hot key gets ceil(k^2 / pairs_per_task) buckets: its
left-hand rows are split over them by a hash of the member and its
right-hand rows are copied to every bucket, so each task produces at most
about ``pairs_per_task`` of the key's pairs. Ordinary keys use a single
bucket, which is an ordinary equi-join.

``hot_keys`` is the linear counterpart (buckets of ``bucket_rows`` rows), for
work that grows with a key's rows rather than with its pairs.

Sums over all keys that two members share need every row of a pair in one
place. ``partner_lists`` and ``gathered_pairs`` bring them there packed: a
member travels with an array of its partners, and rows are made of it only
where they are summed, so that no pair crosses the network as a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 20_000
DEFAULT_PAIRS_PER_TASK = 20_000_000
MAX_BROADCAST_KEYS = 1_000_000
# Pairs that one task sums up: few enough for its table of sums to stay in memory.
PAIRS_SUMMED_PER_TASK = 2_000_000


def hot_keys(df: DataFrame, key: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Keys with more than ``bucket_rows`` rows, with the number of buckets each needs."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > bucket_rows)
            .select(key, F.ceil(F.col("_rows") / bucket_rows).cast("int").alias("_buckets")))


def hot_pair_keys(df: DataFrame, key: str,
                  pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Keys whose k rows make more than ``pairs_per_task`` pairs (k^2), with
    ceil(k^2 / pairs_per_task) buckets each."""
    rows = F.col("_rows").cast("double")
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(rows * rows > pairs_per_task)
            .select(key, F.ceil(rows * rows / pairs_per_task).cast("int").alias("_buckets")))


def _with_buckets(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    n_hot = hot.count()
    side = F.broadcast(hot) if n_hot <= MAX_BROADCAST_KEYS else hot
    return df.join(side, key, "left").withColumn(
        "_buckets", F.coalesce(F.col("_buckets"), F.lit(1)))


def pairs_within(df: DataFrame, key: str, member: str, values: list[str],
                 relation: str = "<", pairs_per_task: int = DEFAULT_PAIRS_PER_TASK
                 ) -> DataFrame:
    """All pairs of rows of ``df`` that share ``key``.

    Returns ``key``, ``<member>_a``, ``<member>_b`` and ``<v>_a``/``<v>_b`` for
    each column in ``values``, for every pair whose members satisfy
    ``member_a <relation> member_b`` (``<`` for unordered pairs, ``!=`` for
    ordered ones).
    """
    base = df.select(key, member, *values)
    flagged = _with_buckets(base, hot_pair_keys(base, key, pairs_per_task), key)
    left = flagged.select(
        F.col(key), F.pmod(F.xxhash64(member), F.col("_buckets")).cast("int").alias("_b"),
        F.col(member).alias(f"{member}_a"), *[F.col(v).alias(f"{v}_a") for v in values])
    right = flagged.select(
        F.col(key), F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_b"),
        F.col(member).alias(f"{member}_b"), *[F.col(v).alias(f"{v}_b") for v in values])
    cond = {"<": F.col(f"{member}_a") < F.col(f"{member}_b"),
            "!=": F.col(f"{member}_a") != F.col(f"{member}_b")}[relation]
    return left.join(right, [key, "_b"]).filter(cond).drop("_b")


def summing_tasks(df: DataFrame, key: str, pairs_per_task: int = PAIRS_SUMMED_PER_TASK) -> int:
    """Number of tasks over which the unordered pairs within ``key`` are summed."""
    rows = F.col("count").cast("double")
    pairs = df.groupBy(key).count().agg(F.sum(rows * (rows - 1) / 2)).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, int(pairs // pairs_per_task) + 1)


def partner_lists(df: DataFrame, key: str, member: str, values: list[str], tasks: int, relation: str = "<",
                  pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """``key``, ``<member>_a``, ``<v>_a`` and the arrays ``<member>_b``, ``<v>_b`` of its partners within ``key``.

    With ``!=`` these are all members of the key, itself included. With ``<`` each two
    members meet once, at the one that has fewer rows in ``df`` (equal ones: the smaller), so that
    a very common member does not gather the pairs it has with all others.
    A key's list is copied to several tasks when it makes more than ``pairs_per_task`` pairs.
    """
    columns = [member, *values]
    base = df.select(key, *columns).dropna(subset=[key, member])
    if relation == "<":
        common = base.groupBy(member).agg(F.count("*").alias("_common"))
        common = F.broadcast(common) if common.count() <= MAX_BROADCAST_KEYS else common
        base, columns = base.join(common, member), ["_common", *columns]
    size = F.size("_list")
    parts = F.least(F.ceil(size.cast("double") * size / pairs_per_task).cast("int"), size - 1)
    lists = (base.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_list")).filter(size > 1)
             .select(key, size.alias("_size"), parts.alias("_parts"), *[F.col("_list")[c].alias(c) for c in (member, *values)])
             .withColumn("_part", F.explode(F.sequence(F.lit(1), "_parts"))).repartition(tasks, key, "_part"))
    last = F.col("_size") - 1 if relation == "<" else F.col("_size")
    at = lists.withColumn("_at", F.explode(F.sequence("_part", last, "_parts")))
    return at.select(
        key, *[F.element_at(c, F.col("_at")).alias(f"{c}_a") for c in (member, *values)],
        *[(F.slice(c, F.col("_at") + 1, F.col("_size")) if relation == "<" else F.col(c)).alias(f"{c}_b")
          for c in (member, *values)])


def gathered_pairs(df: DataFrame, key: str, member: str, values: list[str],
                   pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Each two different members that share ``key``, once: ``<member>_a``, ``<member>_b`` and ``<v>_a``, ``<v>_b``.

    Either may be the smaller one, but it is the same for all keys that two members share.
    Rows are partitioned by ``<member>_a``: sums per pair need no further exchange.
    """
    tasks = summing_tasks(df, key)
    packed = partner_lists(df, key, member, values, tasks, "<", pairs_per_task).drop(key).repartition(tasks, f"{member}_a")
    a, b = [f"{c}_a" for c in (member, *values)], f"{member}_b"
    return packed.select(*a, F.posexplode(b).alias("_at", "_b"), *[F.col(f"{v}_b").alias(f"_{v}") for v in values]).select(
        *a, F.col("_b").alias(b), *[F.get(f"_{v}", F.col("_at")).alias(f"{v}_b") for v in values]).filter(
        F.col(a[0]) != F.col(b))
