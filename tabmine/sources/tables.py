"""Readers for the Parquet tables the jobs start from.

Each reader selects only the columns its jobs use, so the scan's
``ReadSchema`` stays narrow and filters on those columns reach Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmine.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` in a fresh folder of ``job`` and read it back.

    What follows starts from the files: lost executors cost a read, not a recomputation.
    """
    out = run_dir(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases").select(
        "txn_id", "customer_id", "txn_date", "amount", "loaded_at")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings").select(
        "user_id", "item_id", "rating", "rated_at")


def friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lists").select("person", "friends")


def weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs")


def car_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_listings")


def sparse_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sparse_points").select(
        "point_id", "task", "label", "indices", "vals")


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_vectors").select(
        "vec_id", "label", "counts")


def raw_lines(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Landing-file lines, optionally only those whose path starts with ``prefix``.

    The prefix test is a ``startswith`` filter, which Parquet receives as a
    pushed ``StringStartsWith`` predicate.
    """
    df = read_table(spark, folder, "raw_lines").select("path", "line_no", "line")
    if prefix is not None:
        from pyspark.sql import functions as F
        df = df.filter(F.col("path").startswith(prefix))
    return df
