"""Jobs over landing folders as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.session import run_dir
from tabmine.sources import lines, tables

#: The reader of each feed, by the folder that its files land in.
FEEDS = {"txn": lines.transaction_lines, "ratings": lines.rating_lines, "friends": lines.adjacency_lines,
         "libsvm": lines.libsvm_lines, "vectors": lines.labeled_vector_lines, "weather": lines.categorical_lines,
         "cars": lines.car_lines}


def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: accepted and rejected lines of every delivered file, to catch broken deliveries.

    The rejected lines of all feeds are written with their path and number. Header lines of car files
    count as lines, but are neither accepted nor rejected.
    """
    out = run_dir(spark, "landing_file_report")
    raw = tables.raw_lines(spark, folder)
    parsed = [reader(raw.filter(F.col("path").startswith(f"landing/{feed}/"))).select("path", "line_no", "line", "valid")
              for feed, reader in FEEDS.items()]
    parsed = tables.stored(reduce(DataFrame.unionByName, parsed), "landing_lines")
    parsed.filter("NOT valid").drop("valid").write.parquet(f"{out}/rejected")
    judged = parsed.groupBy("path").agg(F.count_if("valid").alias("n_accepted"), F.count_if(~F.col("valid")).alias("n_rejected"),
                                        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_rejected"))
    feed = F.regexp_extract("path", f"^landing/({'|'.join(FEEDS)})/", 1)
    files = raw.select("path", feed.alias("feed")).filter("feed <> ''").groupBy("path", "feed").agg(F.count("*").alias("n_lines"))
    none = F.lit(0).cast("bigint")
    files.join(judged, "path", "left").select(
        "path", "feed", "n_lines", F.coalesce("n_accepted", none).alias("n_accepted"), F.coalesce("n_rejected", none).alias("n_rejected"),
        "first_rejected").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
