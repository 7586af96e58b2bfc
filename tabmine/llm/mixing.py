"""Mixes sources to target weights by budgeting tokens down a domain-language-source tree.

Each node shares its token budget among its children by weight. A child can use at most
what its documents supply in ``max_epochs`` passes; what it leaves over goes to its
siblings first. A node's own capacity is that of its children, so only what a whole branch
cannot use reaches the branch's siblings.

A leaf's budget is spent on whole passes (epochs) over its documents and a prefix of one
more. Every epoch has its own seeded order, a hash of the document, so no leaf is ever
sorted: token counts per range of hashes find the range in which the prefix ends, and only
that range is ordered. Documents that tie in the order go in or stay out together.

Built from DataFrame operations only. Null domains, languages and sources are one value,
``unknown``; null and blank texts have no tokens and are taken with every epoch their leaf
completes. An empty table gives an empty result. Other columns pass through unchanged, whatever
their names; only columns named ``_domain`` and ``_epoch`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.tables import stored, text_key
from tabmine.sources.tables import read_table

LEVELS = ("_domain", "_lang", "_source")
#: Sources that are raw web crawls; all others are curated collections.
CRAWLS = ("src0",)
#: Target weight by path in the tree; a path that is not named weighs 1.
WEIGHTS = {"web": 0.4, "curated": 0.6, "web/en": 2.0, "curated/en": 2.0}
MAX_EPOCHS = 4
SEED = 17
#: Ranges of hashes, 2 to this power, in which a leaf's tokens are counted.
RANGE_BITS = 12


def domain_of(source: Column) -> Column:
    return F.when(source.isNull(), "unknown").when(source.isin(*CRAWLS), "web").otherwise("curated")


def shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Adds ``budget`` to sibling nodes (capacity, weight, total): total by weight up to capacity.

    A weight of 0 gives nothing. Siblings are filled in the order in which their capacity runs out, so one pass finds
    who is full; the others share the rest by weight.
    """
    nodes = nodes.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("capacity") / F.nullif("weight", F.lit(0.0)), *[c for c in LEVELS if c in nodes.columns])
    full_before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col("total") - full_before) * F.col("weight") >= F.col("capacity") * weight_from
    nodes = nodes.withColumn("_full", full)
    left = F.col("total") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.coalesce(F.col("weight") * left / F.nullif(open_weight, F.lit(0.0)), F.lit(0.0))
    return nodes.withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(
        F.least("capacity", F.greatest(share, F.lit(0.0))))).drop("_full")


def leaf_budgets(leaves: DataFrame, total: Column, weights: dict[str, float], max_epochs: int) -> DataFrame:
    """Token budget of every leaf (the three levels, tokens)."""
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None

    def weight(depth: int) -> Column:
        return F.coalesce(known[F.concat_ws("/", *LEVELS[:depth])], F.lit(1.0)) if weights else F.lit(1.0)

    # What lies below a weight of 0 is never taken, so it adds nothing to the capacity above it.
    usable = F.least(*[weight(depth) for depth in range(1, len(LEVELS) + 1)]) > 0
    leaves = stored(leaves.withColumn("capacity", F.when(usable, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0)),
                    "mixing-leaves")
    above = leaves.agg(total.cast("double").alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        path, parents = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(depth))
        above = above.select(*parents, F.col("budget").alias("total"))
        nodes = nodes.join(above, parents) if parents else nodes.crossJoin(above)  # one row: the tree's root
        above = stored(shared_out(nodes, parents), "mixing-level")
    return leaves.join(above.select(*LEVELS, "budget"), list(LEVELS))


def epoch_order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch: 63 hash bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "_id", "_hash"), 1)


def mixing_plan(docs: DataFrame, share: float, weights: dict[str, float], max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``epochs`` taken whole, and ``last``, the largest hash taken of the next one."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(with_leaf(docs).select(*LEVELS, "_id", "_hash", tokens.alias("tokens")), "mixing-tokens")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, F.sum("tokens") * F.lit(share), weights, max_epochs)
    # A budget within a rounding error of a whole epoch is that epoch.
    passes = F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)) + 1e-9)
    plan = stored(budgets.withColumn("epochs", F.coalesce(passes, F.lit(1)).cast("int")).select(
        *LEVELS, "tokens", "budget", "epochs",
        F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)).alias("rest")), "mixing-budgets")
    placed = rows.join(plan.select(*LEVELS, "epochs", "rest"), list(LEVELS)).withColumn(
        "place", epoch_order(F.col("epochs") + 1, seed)).withColumn(
            "range", F.shiftright("place", 63 - RANGE_BITS))
    counted = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("n"))
    upto = Window.partitionBy(*LEVELS).orderBy("range")
    ends = stored(counted.withColumn("upto", F.sum("n").over(upto)).filter("upto > rest")
                  .groupBy(*LEVELS).agg(F.min("range").alias("range"), F.min("upto").alias("upto"),
                                        F.min_by("n", "range").alias("n"))
                  .withColumn("before", F.col("upto") - F.col("n")).drop("upto", "n"), "mixing-ranges")
    inside = placed.join(ends, [*LEVELS, "range"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS, "range").orderBy("place")))
    last = inside.filter("upto <= rest").groupBy(*LEVELS).agg(F.max("place").alias("inside"))
    first = F.shiftleft(F.col("range").cast("long"), 63 - RANGE_BITS) - 1
    cut = ends.select(*LEVELS, first.alias("before_range")).join(last, list(LEVELS), "left")
    # A leaf without an end is taken up to the last hash; that only happens without tokens.
    return stored(plan.join(cut, list(LEVELS), "left").select(
        *LEVELS, "tokens", "budget", "epochs", F.when(F.col("rest") > 0, F.coalesce("inside", "before_range")).otherwise(
            F.lit(-1)).alias("last")), "mixing-plan")


def with_leaf(docs: DataFrame) -> DataFrame:
    """Each row whole in the column ``row``, its text, its place in the tree, and what orders it."""
    return docs.select(
        F.struct("*").alias("row"), "text", domain_of(F.col("source")).alias("_domain"),
        F.coalesce("lang", F.lit("unknown")).alias("_lang"), F.coalesce("source", F.lit("unknown")).alias("_source"),
        F.col("doc_id").alias("_id"), text_key().alias("_hash"))


def mixed(docs: DataFrame, share: float = 1.0, weights: dict[str, float] | None = None,
          max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``_domain`` and ``_epoch``: one row for each time that a document is taken.

    ``share`` is the total budget as a part of all tokens that ``docs`` holds.
    """
    plan = mixing_plan(docs, share, WEIGHTS if weights is None else weights, max_epochs, seed)
    taken = F.col("epochs") + (epoch_order(F.col("epochs") + 1, seed) <= F.col("last")).cast("int")
    rows = with_leaf(docs).join(plan.select(*LEVELS, "epochs", "last"), list(LEVELS)).withColumn("_taken", taken)
    return rows.filter("_taken > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_taken"))).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("_domain", "_epoch")], "_domain", "_epoch")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture as a list: which document is read in which epoch."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mixed(docs).select("doc_id", F.col("_domain").alias("domain"), "lang", "source", F.col("_epoch").alias("epoch"))
