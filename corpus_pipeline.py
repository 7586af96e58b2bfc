"""Prepares the documents table for training: filter, de-duplicate, mix, encode.

Each stage gets what its predecessor kept, written as Parquet, and returns whole rows; the
last returns subword ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmine.llm.exact_dedup import DigestIndex, without_copies
from tabmine.llm.mixing import mixed
from tabmine.llm.pieces import encoded
from tabmine.llm.simhash import without_near_duplicates
from tabmine.llm.tables import stored
from tabmine.llm.toxicity import without_toxic
from tabmine.session import run_dir
from tabmine.sources.tables import read_table

#: Part of the clean corpus's tokens that the mixture takes. Each document is used once at
#: most: repeating documents is left to the loader that reads the result.
MIXED_SHARE = 0.9


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_copies(docs, DigestIndex(spark, run_dir(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs, share=MIXED_SHARE, max_epochs=1).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encoded(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("subword encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
