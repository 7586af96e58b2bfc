"""Influence in a directed graph: being listed by influential people counts for more.

Each person passes 85% of their influence on, in equal parts to everybody they list. People who
list nobody pass it on to all people alike. So influence r solves

    r(y) = 0.15 / N + 0.85 * (sum over p listing y of r(p) / len(p) + D / N)

with N people and D the influence of those who list nobody. The last term is the same for
everybody, so r is a multiple of the x that solves x(y) = 1 + 0.85 * (sum over p listing y of
x(p) / len(p)). Rounds of that sum find x; no round has to collect D.

The lists never move: they are dealt over the cluster once, and in each round people send one
number to their own list and receive one sum. Lists longer than ``PIECE`` are cut into pieces in
different tasks, and what a much-listed person receives is summed before it is sent. Every
``ROUNDS`` rounds the state is written to the shared folder, which also keeps the plan short.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.operators.graph import edges
from tabmine.sources.tables import stored

PASSED_ON = 0.85
#: Longest part of a person's list in one row.
PIECE = 10_000
#: Rounds between two looks at the change.
ROUNDS = 5
#: Largest relative error of anybody's influence at which the rounds end.
PRECISION = 2e-4


def _everybody(friend_lists: DataFrame, links: DataFrame) -> DataFrame:
    """person, listed (how many people they list), listed_by (how many list them)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    counted = (friend_lists.filter("person IS NOT NULL").select("person", zero.alias("listed"), zero.alias("listed_by"))
               .union(links.select("person", one, zero)).union(links.select("friend", zero, one)))
    return counted.groupBy("person").agg(F.sum("listed").alias("listed"), F.sum("listed_by").alias("listed_by"))


def influence(friend_lists: DataFrame, piece: int = PIECE, precision: float = PRECISION) -> DataFrame:
    """person, influence (1 on average), listed_by: for list owners and everybody listed.

    Rows with a null person are left out. An empty table gives an empty result.
    """
    spark = friend_lists.sparkSession
    # As many parts as sums are dealt over, so that both meet without another exchange.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = stored(edges(friend_lists).filter("person IS NOT NULL"), "influence-links")
    pieces = F.ceil(F.col("listed") / piece).cast("int").alias("pieces")
    people = stored(_everybody(friend_lists, links), "influence-people").select("person", "listed", "listed_by", pieces)

    long_lists = people.filter("pieces > 1").select("person", "pieces")
    dealt = links.join(long_lists, "person", "left").withColumn(
        "piece", F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("friend"), "pieces")).cast("int"))
    dealt = stored(dealt.groupBy("person", "piece").agg(F.collect_list("friend").alias("friends")), "influence-lists")
    keep = partial(DataFrame.persist, storageLevel=StorageLevel.MEMORY_AND_DISK)
    lists, base = keep(dealt.repartition(parts, "person", "piece")), keep(people.repartition(parts, "person"))

    # Where everybody lists somebody, this is the average of x.
    state = base.withColumn("x", F.lit(1 / (1 - PASSED_ON)))
    last_change = None
    while True:
        after = state
        for _ in range(ROUNDS):
            sent = after.filter("listed > 0").select(
                "person", (F.col("x") / F.col("listed")).alias("part"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
            received = (lists.join(sent, ["person", "piece"]).select(F.explode("friends").alias("person"), "part")
                        .groupBy("person").agg(F.sum("part").alias("received")))
            after = base.join(received, "person", "left").withColumn(
                "x", 1 + PASSED_ON * F.coalesce("received", F.lit(0.0))).drop("received")
        after = stored(after, "influence-state")
        before = state.select("person", F.col("x").alias("before"))
        n, total, change = after.join(before, "person").agg(
            F.count("*"), F.sum("x"), F.max(F.abs(F.col("x") - F.col("before")) / F.col("x"))).first()
        state = after
        if not n:
            break
        # Changes shrink at least like the part passed on, so those still to come add up to little more than the last.
        shrink = max(PASSED_ON ** ROUNDS, min(0.99, change / last_change if last_change else 0))
        if change * shrink / (1 - shrink) <= precision:
            break
        last_change = change
    lists.unpersist()
    base.unpersist()
    return state.select("person", (F.col("x") * F.lit(n / total if n else 1.0)).alias("influence"), "listed_by")
