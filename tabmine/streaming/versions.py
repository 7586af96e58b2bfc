"""Stored versions of a model that running streams pick up.

A version is a Parquet table (of weights, rules or probabilities) under its own name; names
sort in the order of their age. It is written aside and appears by a rename, so a stream that looks
for the newest version with each batch finds whole ones only. A published version never changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class ModelVersions:
    """The versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Published versions, oldest first."""
        folder = self._path(f"{self.root}/published")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(folder)) if self._fs.exists(folder) else []

    def publish(self, name: str, model: DataFrame) -> None:
        """Store ``model`` as version ``name``; nothing happens if that exists."""
        if name in self.names():
            return
        draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
        model.write.parquet(draft)
        self._fs.mkdirs(self._path(f"{self.root}/published"))
        if not self._fs.rename(self._path(draft), self._path(f"{self.root}/published/{name}")):
            raise OSError(f"model version {name} could not be published in {self.root}")

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/published/{name}")

    def newest(self) -> tuple[str, DataFrame] | None:
        """Name and table of the newest version."""
        names = self.names()
        return (names[-1], self.load(names[-1])) if names else None
