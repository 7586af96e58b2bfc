"""Readers and writers for files outside the Parquet tables: LIBSVM files,
numeric CSV text and plain text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.columns import DECIMAL_EXP_RE, strip_line


# Spellings of the doubles that have no digits.
NON_FINITE = ["NaN", "Infinity", "-Infinity"]


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label, features`` (sparse vectors, zero-based) from LIBSVM text files.

    Passing ``num_features`` spares Spark a pass over the data to find it.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def numeric_csv_lines(lines: DataFrame, label_first: bool = True) -> DataFrame:
    """Comma-separated numbers of any width: ``label, features`` (label first)
    or ``features`` only; ``valid`` is false when a field is not a number."""
    fields = F.split(strip_line("line"), ",", -1)
    numeric = F.forall(fields, lambda t: t.rlike(DECIMAL_EXP_RE) | t.isin(NON_FINITE))
    values = F.transform(fields, lambda t: t.try_cast("double"))
    valid = F.coalesce(numeric & (F.size(fields) >= (2 if label_first else 1)), F.lit(False))
    if label_first:
        return lines.select("*", valid.alias("valid"),
                            F.when(valid, F.get(values, F.lit(0))).alias("label"),
                            F.when(valid, F.slice(values, 2, F.size(values) - 1))
                            .alias("features"))
    return lines.select("*", valid.alias("valid"), F.when(valid, values).alias("features"))


def read_numeric_csv(spark: SparkSession, path: str, quarantine: str,
                     label_first: bool = True) -> DataFrame:
    """``label, features, width`` of every record in the text files at ``path``.

    The width is taken from each line; without ``label_first`` the label is
    null. Lines with an empty or non-numeric field are written to ``quarantine``.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parsed = numeric_csv_lines(lines, label_first)
    parsed.filter(~F.col("valid")).select("line").write.text(quarantine)
    label = F.col("label") if label_first else F.lit(None).cast("double").alias("label")
    return parsed.filter("valid").select(label, "features", F.size("features").alias("width"))


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from string column ``column``."""
    df.select(F.col(column).alias("value")).write.text(path)
