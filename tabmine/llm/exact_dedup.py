"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one
row per digest, anti-joined with the index by sort-merge and appended, so a nightly
load costs what it brings plus one ordered pass over the index, whose side of the join
needs no shuffle.

Texts are equal when they are identical after all ASCII white space is removed; a null
text counts as empty. Of equal texts new to the index, the row with the most code points
stays, then the smallest ``doc_id`` (a null id comes last), then any one of fully equal
rows. Text that the index already holds is dropped in favour of the indexed document.
An empty table adds nothing. Other columns of the input are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.tables import picked_rows, stored, text_key
from tabmine.session import run_dir
from tabmine.sources.tables import read_table

INDEX_SCHEMA = "digest STRING, keep_id BIGINT"
BUCKETS = 64


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


class DigestIndex:
    """The digests of all documents kept so far, stored at ``path`` and reopened from there."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts of ``docs``; one decision per input row.

        Returns doc_id, keep_id, group_size (rows of this call with that text), kept,
        text_sha256 and text_hash (tells rows with one doc_id apart).
        """
        rows = stored(docs.select(
            F.col("doc_id"), text_key().alias("text_hash"), text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n")).withColumn(
                "row", F.monotonically_increasing_id()), "digests")
        best = F.max(F.struct("n", (-F.col("doc_id")).alias("neg_id"), (-F.col("row")).alias("neg_row")))
        groups = stored(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("size")).select(
            "digest", "size", (-F.col("best.neg_id")).alias("own_id"), (-F.col("best.neg_row")).alias("own_row")),
            "digest-groups")
        held = self.rows().select("digest", "keep_id")
        fresh = groups.join(held, "digest", "left_anti")
        decided = stored(
            fresh.select("digest", "size", F.col("own_id").alias("keep_id"), F.col("own_row").alias("keep_row"))
            .unionByName(groups.join(held, "digest").select(
                "digest", "size", "keep_id", F.lit(None).cast("bigint").alias("keep_row"))), "digest-decisions")
        (decided.filter("keep_row IS NOT NULL").select("digest", "keep_id")
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        return rows.join(decided, "digest").select(
            "doc_id", "keep_id", F.col("size").alias("group_size"),
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.col("digest").alias("text_sha256"), "text_hash")


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return picked_rows(docs, index.add(docs).filter("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    return index.add(read_table(spark, folder, "documents"))
