"""Intermediate tables in the shared folder, and groups cut into bounded tiles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmine.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the files go when the block ends: store what is made from them inside."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_tiles(df: DataFrame, key: str, member: str, tile: int) -> DataFrame:
    """Cut the groups of ``key`` so that all pairs of a group meet in tiles of bounded size.

    A group of up to ``tile`` rows is one tile. A larger one is dealt by the hash of
    ``member`` into blocks, and each row goes to every pair of blocks that holds its
    own, so each pair of rows meets at least once and no task gets a whole large group.
    Adds the row's own ``block`` and ``tile_a`` <= ``tile_b``; a tile is all rows with equal
    (key, tile_a, tile_b).
    """
    large = (df.groupBy(key).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > tile)
             .select(F.col(key).alias("_key"), F.ceil(F.col("_rows") * 2 / tile).cast("int").alias("_blocks")))
    large = stored(large, "large-groups")
    if large.isEmpty():
        return df.withColumns({"block": F.lit(0), "tile_a": F.lit(0), "tile_b": F.lit(0)})
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_blocks")).cast("int")
    return (df.join(large, df[key] == large["_key"], "left")
            .withColumn("block", F.when(F.col("_blocks").isNull(), 0).otherwise(own))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)))
            .withColumns({"tile_a": F.least("block", "_other"), "tile_b": F.greatest("block", "_other")})
            .drop("_key", "_blocks", "_other"))


def text_key() -> Column:
    """Hash that tells rows with one ``doc_id`` and different texts apart."""
    return F.xxhash64("text")


def picked_rows(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``picked`` (doc_id, text_hash), with all their columns.

    Of rows that agree in id and text, one stays.
    """
    picked = picked.select(F.col("doc_id").alias("picked_id"), F.col("text_hash").alias("picked_hash"))
    # Whole rows travel in one column, so none of their names can clash with these.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_hash"))
    found = rows.join(picked, F.col("doc_id").eqNullSafe(F.col("picked_id")) & (F.col("text_hash") == F.col("picked_hash")))
    return found.dropDuplicates(["picked_id", "picked_hash"]).select("row.*")
