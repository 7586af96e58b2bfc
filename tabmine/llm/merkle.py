"""A Merkle tree over a table's rows: one digest names the whole dataset, and any row can be proved.

Every row is a leaf, the SHA-256 of its fields. The leaves of one language form a binary tree
in the order of their ids, and the languages' roots form the tree above. All inputs of a hash are
hexadecimal text; a node without a sibling is hashed alone.

Trees are stored as blocks: aligned subtrees of up to ``BLOCK_LEVELS`` levels above their
leaves. The block roots are the leaves of the next blocks, so a billion rows take three layers.
Inside a block the nodes lie in van Emde Boas order: the tree is cut at half its height, the upper
part comes first, then each lower subtree, all laid out by the same rule. Building a block and
reading a proof both find their nodes by arithmetic alone, and a path up the tree stays within
few stretches of memory whatever the size of a cache line.

No tree is ever in one task. A row's place in its tree comes from a range partitioning and the row
counts of the ranges before it; blocks are built and read in separate tasks; only digests move,
never texts.

Null ids come first, rows with one id lie in the order of their digests, and a null language has its
own tree, before all others. A null field is hashed as ``-``, so it differs from an empty one. An
empty table has no root and gives an empty result. Only the named fields count: other columns do not.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.tables import stored
from tabmine.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels between a block's leaves and its root: 4,096 leaves and 0.5 MB.
BLOCK_LEVELS = 12


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of each field's length in bytes, a colon and the field; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(*nodes: bytes) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def address(levels: int, depth: int, index: np.ndarray | int) -> np.ndarray | int:
    """Where a node lies in a tree of ``levels`` levels in van Emde Boas order.

    The node is the one at ``index`` among those ``depth`` levels below the root.
    """
    if levels == 1:
        return index * 0
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    subtree, below = index >> (depth - upper), index & ((1 << (depth - upper)) - 1)
    size = (1 << (levels - upper)) - 1
    return (1 << upper) - 1 + subtree * size + address(levels - upper, depth - upper, below)


def build_block(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes of a block in their places; places without a node stay empty."""
    nodes = np.zeros((2 << height) - 1, "S64")
    nodes[address(height + 1, height, np.arange(len(leaves)))] = leaves
    count = len(leaves)
    for depth in range(height - 1, -1, -1):
        below = nodes[address(height + 1, depth + 1, np.arange(count))].tolist()
        count = (count + 1) // 2
        nodes[address(height + 1, depth, np.arange(count))] = [digest(*below[2 * i:2 * i + 2]) for i in range(count)]
    return nodes


def siblings(nodes: np.ndarray, height: int, index: np.ndarray) -> list[str]:
    """What the paths of a block's leaves meet, from the leaf up to the block's root.

    Each step is ``L`` or ``R`` and the sibling's digest, or ``-`` where there is no sibling.
    """
    steps = [[""] * len(index)]
    for depth in range(height, 0, -1):
        others = nodes[address(height + 1, depth, index ^ 1)].tolist()
        steps.append([side + other.decode() if other else "-"
                      for side, other in zip(np.where(index & 1, "L", "R").tolist(), others)])
        index = index >> 1
    return ["".join(path) for path in zip(*steps)]


def folded(leaf: str, path: str) -> tuple[str, str]:
    """The root that ``leaf`` leads to along ``path``, and the digest of the siblings on it."""
    node, proof, at = leaf.encode(), sha256(), 0
    raw = path.encode()
    while at < len(raw):
        side, other = raw[at:at + 1], raw[at + 1:at + 65]
        if side == b"-":
            node, at = digest(node), at + 1
            continue
        node, at = digest(other, node) if side == b"L" else digest(node, other), at + 65
        proof.update(other)
    return node.decode(), proof.hexdigest()


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, each row's position in its ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are sorted in ranges that may cut a tree anywhere, then offset by the counts of the ranges before.
    """
    def count_up(batches):
        tree, place = None, 0
        for batch in batches:
            trees = batch.column("tree").to_numpy(zero_copy_only=False)
            new = np.flatnonzero(np.concatenate([[True], trees[1:] != trees[:-1]])) if len(trees) else np.zeros(0, int)
            places = np.arange(len(trees))
            for start, end in zip(new, [*new[1:], len(trees)]):
                first = place if trees[start] == tree else 0
                places[start:end] += first - start
                tree, place = trees[start], first + end - start
            yield batch.append_column("place", pa.array(places, pa.int64()))

    schema = rows.withColumn("part", F.lit(0)).withColumn("place", F.lit(0).cast("long")).schema
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("part", F.spark_partition_id()).mapInArrow(count_up, schema), "merkle-order")
    tree = Window.partitionBy("tree")
    counts = ranges.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("rows").over(tree).alias("size"))
    return ranges.join(starts, ["tree", "part"]).withColumn("place", F.col("place") + F.col("start")).drop("part", "start")


def layers(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Builds the trees over ``nodes`` (tree, place, size, digest): their layers of blocks, and their roots.

    A layer has the columns tree, block, height and nodes; the roots have tree and digest.
    """
    def build(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        height = min(block_levels, (size - 1).bit_length())
        places = group["place"].to_numpy()
        leaves = np.array(group["digest"].to_pylist(), "S64")[np.argsort(places)]
        nodes = build_block(leaves, height)
        return pa.table({
            "tree": pa.array([group["tree"][0].as_py()], pa.string()), "block": pa.array([places[0] >> block_levels], pa.int64()),
            "size": pa.array([(size - 1 >> block_levels) + 1], pa.int64()), "height": pa.array([height], pa.int32()),
            "digest": pa.array([nodes[0].decode()], pa.string()), "nodes": pa.array([nodes.tobytes()], pa.binary())})

    found, roots = [], None
    while True:
        blocks = nodes.select("tree", "place", "size", "digest", F.shiftright("place", block_levels).alias("block"))
        blocks = stored(blocks.groupBy("tree", "block").applyInArrow(
            build, "tree string, block long, size long, height int, digest string, nodes binary"), "merkle-blocks")
        found.append(blocks)
        done = blocks.filter("size = 1").select("tree", "digest")
        roots = done if roots is None else roots.union(done)
        nodes = blocks.filter("size > 1").withColumnRenamed("block", "place")
        if nodes.isEmpty():
            return found, roots


def leaf_paths(blocks: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, above): the siblings from every leaf of ``blocks`` to the end of its path."""
    def step_down(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes = np.frombuffer(row["nodes"], "S64")
            height = row["height"]
            leaves = np.flatnonzero(nodes[address(height + 1, height, np.arange(1 << height))])
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([row["tree"]] * len(leaves), pa.string()),
                "place": pa.array((row["block"] << block_levels) + leaves, pa.int64()),
                "above": pa.array([path + row["above"] for path in siblings(nodes, height, leaves)], pa.string())})

    return stored(blocks.mapInArrow(step_down, "tree string, place long, above string"), "merkle-paths")


def lowest_blocks(found: list[DataFrame], roots: DataFrame, block_levels: int) -> DataFrame:
    """The lowest layer's blocks with ``above``, the siblings from a block's root to the end of the path.

    ``roots`` (tree, above) holds what follows a tree's root.
    """
    placed = None
    for blocks in reversed(found):
        tops = blocks.filter("size = 1").join(roots, "tree")
        if placed is not None:
            above = leaf_paths(placed, block_levels).withColumnRenamed("place", "block")
            tops = tops.unionByName(blocks.filter("size > 1").join(above, ["tree", "block"]))
        placed = tops.select("tree", "block", "height", "nodes", "above")
    return placed


def proved(rows: DataFrame, blocks: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` (tree, place, digest, claimed, further columns) with ``subroot``, ``folded_root`` and ``proof``.

    ``blocks`` are the lowest ones, each with its tree's ``subroot``. ``folded_root`` follows from ``claimed``
    (null: ``digest``) and the siblings stored in the blocks; ``proof`` is the digest of these siblings.
    """
    columns = rows.columns

    def fold(group: pa.Table, block: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        inside = group["place"].to_numpy() - (block["block"] << block_levels)
        paths = siblings(np.frombuffer(block["nodes"], "S64"), block["height"], inside)
        ends = [folded(claimed or leaf, path + block["above"]) for claimed, leaf, path in
                zip(group["claimed"].to_pylist(), group["digest"].to_pylist(), paths)]
        subroot = pa.array([block["subroot"]] * len(ends), pa.string())
        return (group.select(columns).append_column("subroot", subroot).append_column("folded_root", pa.array([e[0] for e in ends], pa.string()))
                .append_column("proof", pa.array([e[1] for e in ends], pa.string())))

    schema = rows.withColumns({"subroot": F.lit(""), "folded_root": F.lit(""), "proof": F.lit("")}).schema
    rows = rows.withColumn("block", F.shiftright("place", block_levels))
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(fold, schema)


def manifest(docs: DataFrame, claimed: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's ``leaf``, its language's ``subroot``, the ``root``, and whether it is ``verified``.

    ``claimed`` is a document's digest as somebody presents it; null means the leaf itself. It is folded
    with the siblings stored in the tree to ``folded_root``, which must be the root. ``proof`` is the
    digest of these siblings.
    """
    # A tree's name orders it: null first, then the languages by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = stored(docs.select(
        tree.alias("tree"), "doc_id", leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
        (F.lit(None) if claimed is None else claimed).cast("string").alias("claimed"),
        F.monotonically_increasing_id().alias("row")), "merkle-leaves")
    leaves = stored(numbered(leaves, ["doc_id", "digest", "row"]).drop("row"), "merkle-places")
    found, subroots = layers(leaves, block_levels)

    languages = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]),
                       "merkle-languages")
    top_found, roots = layers(languages, block_levels)
    root = roots.first()
    above = leaf_paths(lowest_blocks(top_found, roots.select("tree", F.lit("").alias("above")), block_levels), block_levels)
    above = languages.join(above, ["tree", "place"]).select(F.col("name").alias("tree"), "above")

    blocks = lowest_blocks(found, above, block_levels).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return proved(leaves, blocks, block_levels).withColumn("root", F.lit(root and root["digest"]).cast("string")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proves every document, one in seven of them after its ``n_chars`` was changed."""
    docs = read_table(spark, folder, "documents")
    changed = leaf_digest([F.col(f) + 1 if f == "n_chars" else F.col(f) for f in FIELDS])
    return manifest(docs, F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed)).select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
