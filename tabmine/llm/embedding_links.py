"""Near-duplicate embeddings: all pairs with a cosine of at least a threshold, exactly.

For unit vectors a cosine of at least t is a squared distance of at most 2 - 2t. A fixed
random rotation spreads that distance evenly, and the rotated vector is cut into subspaces
of a few dimensions. If two vectors are close, at least one subspace holds no more than its
share of the squared distance. So each subspace is joined by range under its own budget,
and the union of these candidates is checked exactly, in double precision.

Equal vectors are compared once and counted with their number. The distinct ones are dealt
into blocks, each pair of blocks is one bounded task, and a task returns sums of links and
links that keep its classes connected, never the pairs themselves.

Vectors that are null, empty or zero, or hold null or non-finite components, link with
nothing; vectors of different lengths don't link. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.components import smallest_reachable, spanning_links
from tabmine.llm.tables import in_tiles, stored
from tabmine.sources.tables import read_table

MIN_COSINE = 0.95
SUBSPACES = 4
#: Vectors that meet in one task.
TILE = 8192
STRIP = 1024


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.RandomState(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def close_pairs(x: np.ndarray, y: np.ndarray, min_cosine: float, subspaces: int = SUBSPACES):
    """Yields (i, j) arrays of the pairs of unit vectors x[i], y[j] with at least that cosine."""
    size = x.shape[1]
    turn, budget = rotation(size), 2 - 2 * min_cosine
    parts = [p for p in np.array_split(np.arange(size), min(subspaces, size)) if len(p)]
    rx, ry = (x @ turn).astype(np.float32), (y @ turn).astype(np.float32)
    for at in range(0, len(x), STRIP):
        near = np.zeros((len(x[at:at + STRIP]), len(y)), bool)
        for part in parts:
            a, b = rx[at:at + STRIP, part], ry[:, part]
            # |a - b|^2 <= share, as dot products; the slack covers single precision.
            least = ((b * b).sum(axis=1) - budget * len(part) / size - 1e-5) / 2
            near |= a @ b.T - (a * a).sum(axis=1)[:, None] / 2 >= least
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        i, j = np.nonzero((x[at + rows] @ y[columns].T >= min_cosine) & near[np.ix_(rows, columns)])
        yield at + rows[i], columns[j]


def _compared(kind: str, min_cosine: float):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v, kind) for v in tile.vector]).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        node, copies, block = tile.node.to_numpy(), tile.copies.to_numpy(), tile.block.to_numpy()
        same = tile.tile_a.iloc[0] == tile.tile_b.iloc[0]
        left = np.flatnonzero(block == tile.tile_a.iloc[0])
        right = left if same else np.flatnonzero(block == tile.tile_b.iloc[0])
        links, found = np.zeros(len(tile), np.int64), [np.zeros((2, 0), np.int64)]
        for i, j in close_pairs(vectors[left], vectors[right], min_cosine):
            i, j = left[i], right[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if not same:
                np.add.at(links, j, copies[i])
            found.append(np.stack(spanning_links(node[i], node[j])))
        a, b = spanning_links(*np.concatenate(found, axis=1))
        any_link = links > 0
        return pd.concat([pd.DataFrame({"a": node[any_link], "b": None, "links": links[any_link]}),
                          pd.DataFrame({"a": a, "b": b, "links": 0})]).astype(
                              {"a": "int64", "b": "Int64", "links": "int64"})
    return run


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept."""
    kind = "<f4" if "array<float>" in dict(vectors.dtypes)["embedding"] else "<f8"

    def packed(batches):
        for frame in batches:
            out = []
            for v in frame.embedding:
                v = np.array([], kind) if v is None else np.array([np.nan if x is None else x for x in v], kind)
                out.append((v + 0).tobytes() if len(v) and np.isfinite(v).all() and v.any() else None)
            yield pd.DataFrame({"vec_id": frame.vec_id.astype("Int64"), "vector": out})

    rows = stored(vectors.select("vec_id", "embedding").mapInPandas(packed, "vec_id long, vector binary"), "vectors")
    distinct = stored(rows.filter("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn(
            "node", F.monotonically_increasing_id()), "distinct-vectors")
    tiles = in_tiles(distinct.withColumn("size", F.length("vector")), "size", "node", tile)
    found = stored(tiles.groupBy("size", "tile_a", "tile_b").applyInPandas(
        _compared(kind, min_cosine), "a long, b long, links long"), "vector-links")
    classes = smallest_reachable(distinct.select("node", "first_id"), found.filter("b IS NOT NULL").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = stored(distinct.join(classes, "node").join(links, "node", "left").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "vector-classes")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its class."""
    return near_vectors(read_table(spark, folder, "embeddings"))
