"""Evaluation metrics as single global aggregates (partial sums per task,
one small final merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_summary(df: DataFrame, prediction: str = "prediction",
                           label: str = "label") -> DataFrame:
    """One row: n, n_correct, accuracy (also the no-argument "precision")."""
    hit = F.col(prediction).cast("double") == F.col(label).cast("double")
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                  F.count_if(hit).cast("bigint").alias("n_correct")).select(
        "n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n"))
        .alias("accuracy"))


def regression_error(df: DataFrame, prediction: str = "prediction",
                     label: str = "label") -> DataFrame:
    """One row: n_rows, mse, rmse."""
    err = F.col(prediction) - F.col(label)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                  F.avg(err * err).alias("mse")).select(
        "n_rows", "mse", F.sqrt("mse").alias("rmse"))


def prediction_preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, for showing predictions
    beside labels; a top-n, so only n rows per task reach the final merge."""
    return df.orderBy(*order_by).limit(n)
