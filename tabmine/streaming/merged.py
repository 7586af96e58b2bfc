"""A table that micro-batches are merged into, and that any Parquet reader can open at any time.

Rows lie in buckets by the hash of their key. A batch reads and rewrites only the buckets of its
own keys, each as a new folder; nothing is changed in place. Then it publishes a version: a small
text file with one line for each bucket, the folder that holds its rows now. The file appears under its
final name by a rename, so readers see the table before the batch or after it and never in between:

    <root>/versions/000000000007        the folders of version 7
    <root>/data/000000000007-3f2a…/bucket=12/part-….parquet

To read the table, take the newest file in ``versions`` and open the folders it names as Parquet.

A batch that is repeated after a failure starts from the version before it and writes a new folder;
if it was published already, nothing happens. So every batch counts once. A replaced folder
is removed two versions later if the running process wrote it; what earlier processes left is for
the owner of the folder to remove.

The number of buckets is fixed by the first batch. A batch of k keys touches k buckets at most, so a
table that gets small batches wants many of them, as long as each holds some megabytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
#: Versions before the newest whose folders stay, for readers that opened them.
KEPT_VERSIONS = 2


def replaced_by_key(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows take the place of stored rows with their key."""
    return lambda stored, new: stored.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


class MergedTable:
    """The table below ``root`` with columns ``schema``, bucketed by ``keys`` (which are never null)."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root, schema, keys, buckets
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._replaced: list[tuple[int, str]] = []
        self._written: set[str] = set()

    def versions(self) -> list[int]:
        """Published versions, each the number of a batch, oldest first."""
        folder = self._path(f"{self.root}/versions")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(n) for n in names if n.isdigit())

    def folders(self, version: int) -> list[str]:
        """Where each bucket's rows lie in ``version``; empty for a bucket without rows."""
        return [row["value"] for row in self.spark.read.text(f"{self.root}/versions/{version:012d}").collect()]

    def _read(self, folders: list[str]) -> DataFrame:
        found = [f for f in folders if f]
        return self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The table as the newest version has it."""
        published = self.versions()
        return self._read(self.folders(published[-1]) if published else [])

    def merge(self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``rows`` into the table as version ``batch_id``.

        ``combine`` gets the stored rows of all buckets with a key of ``rows``, and ``rows``; it returns
        what these buckets hold from now on.
        """
        published = self.versions()
        if batch_id in published:
            return
        before = [v for v in published if v < batch_id]
        folders = self.folders(before[-1]) if before else [""] * self.buckets
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(folders))).cast("int")
        rows = rows.persist()
        touched = [r["b"] for r in rows.select(bucket.alias("b")).distinct().collect()]  # at most one per bucket
        if touched:
            out = f"{self.root}/data/{batch_id:012d}-{uuid.uuid4().hex}"
            merged = combine(self._read([folders[b] for b in touched]), rows).withColumn("bucket", bucket)
            merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(out)
            for b in touched:
                self._replaced.append((batch_id, folders[b]))
                folders[b] = f"{out}/bucket={b}" if self._fs.exists(self._path(f"{out}/bucket={b}")) else ""
                self._written.add(folders[b])
        rows.unpersist()
        self._publish(batch_id, folders)
        self._tidy(batch_id)

    def _publish(self, version: int, folders: list[str]) -> None:
        draft = self._path(f"{self.root}/drafts/{version:012d}-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write("\n".join(folders).encode() + b"\n")
        stream.close()
        self._fs.mkdirs(self._path(f"{self.root}/versions"))
        if not self._fs.rename(draft, self._path(f"{self.root}/versions/{version:012d}")):
            raise OSError(f"version {version} of {self.root} could not be published")

    def _tidy(self, version: int) -> None:
        """Remove folders that this process wrote and that newer versions no longer name."""
        old = [(v, f) for v, f in self._replaced if v <= version - KEPT_VERSIONS]
        self._replaced = [r for r in self._replaced if r not in old]
        for _, folder in old:
            if folder and folder in self._written:
                self._fs.delete(self._path(folder), True)
