"""Spark session settings and the shared job folder.

Every job in this library is a lazy DataFrame plan; the settings here are the
ones those plans rely on: adaptive execution (runtime coalescing of small
shuffle partitions and splitting of skewed join partitions), a UTC session
time zone so that dates never shift, and no web UI.

Jobs that write files (reports, models, id dictionaries, streaming progress)
write below one shared folder, the one the cluster names in
``spark.checkpoint.dir``. The library never invents such a folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tabmine",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The same folder is registered as the RDD checkpoint folder, so that
    ``DataFrame.checkpoint()`` cuts lineage into shared storage. Without that
    setting, a folder below the warehouse folder is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        # No checkpoint folder named: fall back to the session's warehouse
        # folder, the shared location managed tables already live in.
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tabmine-shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
