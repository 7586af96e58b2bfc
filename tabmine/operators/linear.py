"""Linear models trained by full-batch gradient descent.

Least squares (no intercept, no penalty):
    w <- w - eta_t * mean((w.x - y) x),                eta_t = step / sqrt(t)
Linear SVM (hinge loss, L2 penalty, labels 0/1 mapped to s = 2y - 1):
    w <- w (1 - eta_t reg) - eta_t * mean(g),  g = -s x if s (w.x) < 1 else 0
From the second step on, the loop stops after an update whose change has a
Euclidean norm below ``tol * max(|w_new|, 1)``.

Least squares has fixed sufficient statistics: mean((w.x - y) x) equals
(G w - b) / n with G = X'X and b = X'y. For narrow feature vectors the data
is therefore read once, in one aggregate producing G, b and n, and the
iterations run on those d x d numbers. Wide vectors, mini-batches and the
SVM, whose gradient depends on which points are inside the margin, take one pass
per step: each task adds up the gradient of its points in arrays and returns
it as one row. Wide gradients are summed over the tasks before they reach the
driver, so that it gets one vector of the model's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmine.functions.columns import dot_sparse, unit_hash, weights_literal

GRAM_MAX_FEATURES = 64
# Gradients of up to this many features are added up on the driver, one per task.
NARROW = 10_000


def gram_statistics(df: DataFrame, features: str, label: str, d: int
                    ) -> tuple[np.ndarray, np.ndarray, int]:
    """(X'X, X'y, n) of dense array column ``features`` in one aggregate."""
    x = [F.col(features).getItem(i) for i in range(d)]
    y = F.col(label)
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(i, d)]
    sums += [F.sum(x[i] * y).alias(f"b_{i}") for i in range(d)]
    row = df.agg(*sums).first()
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(d)])
    return g, b, int(row["n"])


def _converged(old: np.ndarray, new: np.ndarray, tol: float) -> bool:
    return float(np.linalg.norm(new - old)) < tol * max(float(np.linalg.norm(new)), 1.0)


def least_squares_from_gram(g: np.ndarray, b: np.ndarray, n: int, iterations: int,
                            step: float, tol: float = 0.001) -> tuple[np.ndarray, int]:
    """Gradient descent on the sufficient statistics; returns (w, updates made)."""
    w = np.zeros(len(b))
    made = 0
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        new = w - eta * (g @ w - b) / n
        made = t
        done = t > 1 and _converged(w, new, tol)
        w = new
        if done:
            break
    return w, made


def least_squares_gd(df: DataFrame, features: str, label: str, d: int, iterations: int,
                     step: float, tol: float = 0.001, fraction: float = 1.0,
                     key: str | None = None) -> tuple[np.ndarray, int]:
    """Fit least squares on dense array column ``features`` of width ``d``.

    ``fraction`` and ``key`` choose mini-batches as in ``svm_gd``.
    """
    if d <= GRAM_MAX_FEATURES and fraction >= 1.0:
        g, b, n = gram_statistics(df, features, label, d)
        return least_squares_from_gram(g, b, n, iterations, step, tol)
    sparse = df.select(F.sequence(F.lit(0), F.lit(d - 1)).alias("indices"),
                       F.col(features).alias("vals"), F.col(label).alias("label"),
                       *([F.col(key)] if key else []))
    return _sparse_gd(sparse, d, iterations, step, 0.0, tol, "least_squares", None, fraction, key)


def gradient(points: DataFrame, w: np.ndarray, loss: str) -> np.ndarray:
    """The loss gradient at ``w``, summed over ``points`` (indices, vals, y)."""
    d = len(w)

    def add_up(batches):
        total = np.zeros(d)
        for batch in batches:
            indices, vals, y = (batch.column(i) for i in range(3))
            point = np.repeat(np.arange(len(y)), np.diff(indices.offsets.to_numpy()))
            index, x, y = indices.flatten().to_numpy(), vals.flatten().to_numpy(), y.to_numpy()
            dot = np.bincount(point, x * w[index], len(y))
            # With the hinge loss, y is a sign and points inside the margin count.
            coef = np.where(y * dot < 1.0, -y, 0.0) if loss == "hinge" else dot - y
            total += np.bincount(index, x * coef[point], d)
        yield pa.RecordBatch.from_pydict({"g": pa.array([total], pa.list_(pa.float64()))})

    parts = points.select("indices", "vals", "y").mapInArrow(add_up, "g array<double>")
    if d <= NARROW:
        return np.sum([r["g"] for r in parts.collect()], axis=0) if d else np.zeros(0)
    total = np.zeros(d)
    for r in parts.select(F.posexplode("g")).filter("col <> 0").groupBy("pos").agg(F.sum("col").alias("g")).collect():
        total[r["pos"]] = r["g"]
    return total


def _sparse_gd(points: DataFrame, d: int, iterations: int, step: float, reg: float,
               tol: float, loss: str, initial: np.ndarray | None = None,
               fraction: float = 1.0, key: str | None = None) -> tuple[np.ndarray, int]:
    sign = (F.col("label") * 2.0 - 1.0) if loss == "hinge" else F.col("label")
    whole = fraction >= 1.0
    points = points.select("indices", "vals", sign.cast("double").alias("y"),
                           *([] if whole else [F.col(key).alias("key")])).persist()
    steps = range(1, iterations + 1)
    if whole:
        sizes = [points.count()] * iterations
    else:
        # The sizes of all batches in one pass.
        sizes = list(points.agg(*[F.count_if(unit_hash("key", t) < fraction).alias(f"n{t}")
                                  for t in steps]).first())
    w = np.zeros(d) if initial is None else np.array(initial, dtype=float)
    made = 0
    for t, n in zip(steps, sizes):
        if n == 0:
            continue
        batch = points if whole else points.where(unit_hash("key", t) < fraction)
        eta = step / math.sqrt(t)
        new = w * (1.0 - eta * reg) - eta * gradient(batch, w, loss) / n
        made = t
        done = t > 1 and _converged(w, new, tol)
        w = new
        if done:
            break
    points.unpersist()
    return w, made


def svm_gd(points: DataFrame, d: int, iterations: int = 100, step: float = 1.0,
           reg: float = 0.01, tol: float = 0.001, initial: np.ndarray | None = None,
           fraction: float = 1.0, key: str | None = None) -> tuple[np.ndarray, int]:
    """Hinge-loss SVM on sparse points (zero-based ``indices``, ``vals``, 0/1 ``label``).

    Training starts from ``initial`` weights, or from zero. With a ``fraction``
    below 1 every step uses its own mini-batch: the points whose ``key`` hashes
    below the fraction with the step's number as seed. Empty batches are skipped.
    """
    return _sparse_gd(points, d, iterations, step, reg, tol, "hinge", initial, fraction, key)


def weights_table(spark, weights: np.ndarray, names: list[str] | None = None) -> DataFrame:
    """The model as a table: feature_idx, (feature,) weight."""
    if names is None:
        rows = [(i, float(v)) for i, v in enumerate(weights)]
        return spark.createDataFrame(rows, "feature_idx int, weight double")
    rows = [(i, names[i], float(v)) for i, v in enumerate(weights)]
    return spark.createDataFrame(rows, "feature_idx int, feature string, weight double")


def read_weights(table: DataFrame) -> np.ndarray:
    rows = table.select("feature_idx", "weight").collect()
    w = np.zeros(len(rows))
    for r in rows:
        w[r["feature_idx"]] = r["weight"]
    return w


def dense_margin(features: Column, weights: np.ndarray) -> Column:
    w = weights_literal(list(weights))
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0),
                       lambda acc, v: acc + v)


def sparse_margin(indices: Column, vals: Column, weights: np.ndarray) -> Column:
    return dot_sparse(indices, vals, [float(x) for x in weights])


def svm_predict(margin: Column, threshold: float | None = 0.0) -> Column:
    """1.0 when the margin is strictly above the threshold, else 0.0; the raw
    margin when no threshold is set."""
    if threshold is None:
        return margin
    return F.when(margin > threshold, 1.0).otherwise(0.0)
