"""Gradient descent against closed checks and a plain re-implementation."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from tabmine.operators import linear
from tabmine.operators.metrics import classification_summary, regression_error


def _dense(spark, rows):
    return spark.createDataFrame([([float(x) for x in f], float(y)) for f, y in rows],
                                 "features array<double>, label double")


def _sparse(spark, rows):
    out = []
    for f, y in rows:
        idx = [i for i, v in enumerate(f) if v != 0]
        out.append((idx, [float(f[i]) for i in idx], float(y)))
    return spark.createDataFrame(out, "indices array<int>, vals array<double>, label double")


REG = [([1, 0], 2), ([0, 1], 3), ([1, 1], 5), ([2, 1], 7)]
SVM = [([2, 1], 1), ([1, 2], 1), ([-1, -1], 0), ([-2, 1], 0)]


@pytest.mark.parametrize("limit,expected", [(1, [2.625, 1.875]), (2, [2.591854, 2.007583]),
                                            (100, [2.097757, 2.841825])])
def test_least_squares_known_weights(spark, limit, expected):
    w, _ = linear.least_squares_gd(_dense(spark, REG), "features", "label", 2, limit, 0.5)
    assert w == pytest.approx(expected, abs=1e-6)


def test_least_squares_paths_agree(spark):
    gram_w, gram_it = linear.least_squares_gd(_dense(spark, REG), "features", "label", 2,
                                              100, 0.5)
    step_w, step_it = linear._sparse_gd(_sparse(spark, REG), 2, 100, 0.5, 0.0, 0.001,
                                        "least_squares")
    assert gram_it == step_it == 61
    assert gram_w == pytest.approx(step_w, abs=1e-9)


@pytest.mark.parametrize("limit,expected", [(1, [1.5, 0.75]), (2, [1.489393, 0.744697]),
                                            (100, [1.257794, 0.628897])])
def test_svm_known_weights(spark, limit, expected):
    w, _ = linear.svm_gd(_sparse(spark, SVM), 2, iterations=limit, step=1.0, reg=0.01)
    assert w == pytest.approx(expected, abs=1e-6)


def test_svm_matches_plain_loop(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 5)) * (rng.random((60, 5)) < 0.5)
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 1.0]) > 0).astype(float)
    w = np.zeros(5)
    for t in range(1, 31):
        eta = 1.0 / math.sqrt(t)
        s = 2 * y - 1
        g = np.where((s * (x @ w) < 1)[:, None], -s[:, None] * x, 0.0).mean(axis=0)
        new = w * (1 - 0.01 * eta) - eta * g
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    got, _ = linear.svm_gd(_sparse(spark, list(zip(x.tolist(), y.tolist()))), 5, iterations=30)
    assert got == pytest.approx(w, abs=1e-9)


def test_margin_zero_predicts_zero(spark):
    df = spark.createDataFrame([([0, 1], [0.0, 0.0])], "indices array<int>, vals array<double>")
    m = linear.sparse_margin(df.indices, df.vals, np.array([1.5, 0.75]))
    row = df.select(m.alias("m"), linear.svm_predict(m).alias("p")).first()
    assert row.m == 0.0 and row.p == 0.0


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (5.0, 3.0)],
                               "prediction double, label double")
    err = regression_error(df).first()
    assert err.mse == pytest.approx(4 / 3) and err.rmse == pytest.approx(1.154701, abs=1e-6)
    assert classification_summary(df).first().accuracy == pytest.approx(2 / 3)


def test_svm_auc_matches_rank_statistic(spark, sf001):
    from tabmine.plans import linear_jobs
    row = linear_jobs.svm_roc_auc(spark, sf001).first()
    w = linear_jobs._svm_split_weights(spark, sf001)
    from pyspark.sql import functions as F
    from tabmine.functions.columns import unit_hash
    pts = linear_jobs._binary_points(spark, sf001).filter(unit_hash("point_id", 11) >= 0.6)
    rows = pts.select("label", linear.sparse_margin(F.col("indices"), F.col("vals"), w)
                      .alias("m")).collect()
    pos = [r.m for r in rows if r.label == 1.0]
    neg = [r.m for r in rows if r.label == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert row.n_test == len(rows) and row.n_positive == len(pos)
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)


def test_predictions_are_weights_dot_features(spark, sf001):
    from tabmine.plans import linear_jobs
    fitted = linear_jobs.linreg_gd_weights(spark, sf001).collect()
    weights = {r.feature_idx: r.weight for r in fitted}
    rows = {(r.path, r.line_no): r for r in linear_jobs._vector_rows(spark, sf001).collect()}
    preds = linear_jobs.linreg_predict(spark, sf001).collect()
    assert len(preds) == len(rows) > 0
    for p in preds:
        x = rows[(p.path, p.line_no)].features
        assert p.prediction == pytest.approx(sum(weights[j] * v for j, v in enumerate(x)),
                                             rel=1e-9, abs=1e-9)


def test_car_prices_use_the_saved_weights(spark, sf001):
    from tabmine.operators import features as fx
    from tabmine.plans import linear_jobs
    w = {r.feature: r.weight for r in linear_jobs.car_price_model_build(spark, sf001).collect()}
    cars = fx.clean_cars(spark.read.parquet(f"{sf001}/car_listings.parquet"))
    todo = {r.listing_id: r for r in cars.filter("price IS NULL").collect()}
    priced = linear_jobs.car_price_score(spark, sf001).collect()
    assert len(priced) == len(todo) > 0
    for p in priced:
        car = todo[p.listing_id]
        expected = sum(w[name] * float(car[name]) for name in fx.CAR_FEATURES)
        assert p.prediction == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_svm_train_evaluate_matches_plain_computation(spark, sf001):
    import hashlib

    import pandas as pd
    from tabmine.plans import linear_jobs
    got = linear_jobs.svm_train_evaluate(spark, sf001).first()
    df = pd.read_parquet(f"{sf001}/sparse_points.parquet")
    df = df[(df["task"] == "binary") & df["label"].isin([0.0, 1.0])]
    df = df[df["indices"].map(lambda ix: all(1 <= i <= 200 for i in ix)
                              and list(ix) == sorted(set(ix)))]
    x = np.zeros((len(df), 200))
    for row, (ix, vs) in enumerate(zip(df["indices"], df["vals"])):
        x[row, np.array(ix, dtype=int) - 1] = vs
    y = df["label"].to_numpy()
    u = df["point_id"].map(lambda i: int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)
                           / 2 ** 32).to_numpy()
    train, test = u < 0.6, u >= 0.6
    w = np.zeros(200)
    s = 2 * y[train] - 1
    for t in range(1, 101):
        eta = 1 / math.sqrt(t)
        active = s * (x[train] @ w) < 1
        g = (-(s[active])[:, None] * x[train][active]).sum(0) / train.sum()
        new = w * (1 - 0.01 * eta) - eta * g
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    pred = (x[test] @ w > 0).astype(float)
    assert (got.n_train, got.n_test) == (int(train.sum()), int(test.sum()))
    assert got.n_correct == int((pred == y[test]).sum())


def test_car_model_matches_plain_gradient_descent(spark, sf001):
    from tabmine.operators import features as fx
    from tabmine.plans import linear_jobs
    built = linear_jobs.car_price_model_build(spark, sf001).collect()
    got = {r.feature_idx: r.weight for r in built}
    rows = fx.clean_cars(spark.read.parquet(f"{sf001}/car_listings.parquet"),
                         need_price=True).select("features", "price").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.price for r in rows])
    w = np.zeros(x.shape[1])
    for t in range(1, 41):
        new = w - 9e-10 / math.sqrt(t) * ((x @ w - y) @ x) / len(y)
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    assert [got[i] for i in range(len(w))] == pytest.approx(list(w), rel=1e-9, abs=1e-15)
    err = linear_jobs.car_price_evaluate(spark, sf001).first()
    assert err.n_rows == len(y)
    assert err.mse == pytest.approx(float(np.mean((x @ w - y) ** 2)), rel=1e-9)


def test_minibatches_from_given_weights(spark):
    import hashlib
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 3))
    y = (x @ np.array([1.0, -1.0, 0.5]) > 0).astype(float)
    start = np.array([0.2, 0.0, -0.1])
    w, s = start.copy(), 2 * y - 1
    for t in range(1, 21):
        v = np.array([int(hashlib.md5(f"{t}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in range(40)])
        b = v < 0.1
        if not b.any():
            continue
        g = np.where((s[b] * (x[b] @ w) < 1)[:, None], -s[b][:, None] * x[b], 0.0).mean(axis=0)
        new = w * (1 - 0.01 / math.sqrt(t)) - g / math.sqrt(t)
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    points = spark.createDataFrame([(i, [0, 1, 2], r.tolist(), float(k)) for i, (r, k) in enumerate(zip(x, y))],
                                   "id int, indices array<int>, vals array<double>, label double")
    got, _ = linear.svm_gd(points, 3, iterations=20, initial=start, fraction=0.1, key="id")
    assert got == pytest.approx(w, abs=1e-9)


def test_numeric_files_keep_every_double(spark, tmp_path):
    from tabmine.sources.files import read_numeric_csv
    (tmp_path / "in.txt").write_text("1.0,NaN,-Infinity\n5,1.7976931348623157E308,4.9E-324,0.1\n1,,2\n1,x\n\n")
    rows = read_numeric_csv(spark, str(tmp_path / "in.txt"), str(tmp_path / "bad")).collect()
    got = sorted((r.width, r.label, repr(r.features)) for r in rows)
    assert got == [(2, 1.0, "[nan, -inf]"), (3, 5.0, "[1.7976931348623157e+308, 5e-324, 0.1]")]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "bad")).collect()) == ["", "1,,2", "1,x"]
    bare = read_numeric_csv(spark, str(tmp_path / "in.txt"), str(tmp_path / "bad2"), label_first=False)
    assert sorted(r.width for r in bare.filter("label IS NULL").collect()) == [3, 4]


def test_wide_gradients_are_summed_before_they_reach_the_driver(spark, monkeypatch):
    points = _sparse(spark, SVM).withColumn("y", F.col("label") * 2.0 - 1.0).repartition(3)
    w = np.array([0.3, -0.1])
    narrow = linear.gradient(points, w, "hinge")
    monkeypatch.setattr(linear, "NARROW", 1)
    assert linear.gradient(points, w, "hinge") == pytest.approx(narrow)


def test_minibatch_prices_match_a_plain_loop(spark, odd):
    from tabmine.operators import features as fx
    from tabmine.plans import linear_jobs
    cars = fx.clean_cars(spark.read.parquet(f"{odd}/car_listings.parquet")).select("listing_id", "price", "features").toPandas()

    def h(k):
        return np.array([int(hashlib.md5(f"{k}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in cars.listing_id])

    train, x = cars.price.notna().to_numpy() & (h(11) < 0.7), np.stack(cars.features)
    mean, deviation = x[train].mean(axis=0), x[train].std(axis=0)
    z = np.column_stack([np.where(deviation > 0, (x - mean) / np.where(deviation > 0, deviation, 1), 0), np.ones(len(x))])
    w = np.zeros(11)
    for t in range(1, 101):
        batch = train & (h(t) < 0.1)
        if not batch.any():
            continue
        new = w - ((z[batch] @ w - cars.price.to_numpy()[batch]) @ z[batch]) / batch.sum() / math.sqrt(t)
        done = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    got = {r.listing_id: r.prediction for r in linear_jobs.car_price_minibatch_score(spark, odd).collect()}
    assert got == {i: pytest.approx(p, rel=1e-6) for i, p, t in zip(cars.listing_id, z @ w, train) if not t}
