"""Tables that batches are merged into."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tabmine.streaming.merged import KEPT_VERSIONS, MergedTable, replaced_by_key

BY_KEY = replaced_by_key("k")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def contents(table):
    return sorted(tuple(r) for r in table.current().collect())


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "t"), "k long, v string", ["k"], buckets=8)


def test_new_rows_replace_old_ones(spark, table):
    assert contents(table) == []
    table.merge(frame(spark, [(i, "a") for i in range(100)]), 0, BY_KEY)
    table.merge(frame(spark, [(3, "b"), (200, "b")]), 1, BY_KEY)
    table.merge(frame(spark, []), 2, BY_KEY)
    assert contents(table) == sorted([(i, "b" if i == 3 else "a") for i in range(100)] + [(200, "b")])


def test_a_small_batch_rewrites_only_its_bucket(spark, table):
    table.merge(frame(spark, [(i, "a") for i in range(100)]), 0, BY_KEY)
    table.merge(frame(spark, [(3, "b")]), 1, BY_KEY)
    first, second = table.folders(0), table.folders(1)
    assert sum(a != b for a, b in zip(first, second)) == 1
    written, = [n for n in os.listdir(f"{table.root}/data") if n.startswith("000000000001-")]
    assert len([n for n in os.listdir(f"{table.root}/data/{written}") if n.startswith("bucket=")]) == 1


def test_a_repeated_batch_counts_once(spark, table):
    def add(stored, new):
        return stored.unionByName(new)

    table.merge(frame(spark, [(1, "a")]), 0, add)

    def fails(stored, new):
        return add(stored, new).withColumn("v", F.raise_error(F.lit("lost")).cast("string"))

    with pytest.raises(Exception, match="lost"):
        table.merge(frame(spark, [(1, "b"), (2, "b")]), 1, fails)
    assert contents(table) == [(1, "a")]  # readers never see a part of a batch
    for _ in range(2):
        reopened = MergedTable(spark, table.root, table.schema, ["k"], buckets=3)  # keeps its eight buckets
        reopened.merge(frame(spark, [(1, "b"), (2, "b")]), 1, add)
    assert contents(table) == [(1, "a"), (1, "b"), (2, "b")]


def test_other_readers_see_the_newest_version(spark, table):
    for batch in range(5):
        table.merge(frame(spark, [(i, f"v{batch}") for i in range(batch, 50)]), batch, BY_KEY)
        newest = max(os.listdir(f"{table.root}/versions"), key=lambda n: int(n) if n.isdigit() else -1)
        with open(f"{table.root}/versions/{newest}") as lines:
            files = [f"{line.strip()}/*.parquet" for line in lines if line.strip()]
        found = duckdb.connect().execute("SELECT k, v FROM read_parquet(?, hive_partitioning = false)", [files]).fetchall()
        assert sorted(found) == contents(table) and len(found) == 50
    # Versions that a reader may have opened are still whole.
    for version in table.versions()[-KEPT_VERSIONS:]:
        assert table._read(table.folders(version)).count() == 50
