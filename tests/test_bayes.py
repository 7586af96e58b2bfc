"""Naive Bayes on a few weather records and on tiny count vectors."""

from __future__ import annotations

import math

import pytest

from tabmine.operators import bayes

# Records made up for this test.
WEATHER = """Fog,Cool,High,Weak,No
Fog,Mild,High,Strong,No
Snow,Cold,High,Strong,No
Sunny,Mild,Normal,Weak,Yes
Sunny,Hot,Normal,Weak,Yes
Fog,Mild,Normal,Weak,Yes
Rain,Cool,High,Weak,Yes
Sunny,Cool,Normal,Strong,Yes"""

ATTRS = bayes.WEATHER_ATTRIBUTES
SCHEMA = "obs_id bigint, outlook string, temperature string, humidity string, wind string"


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, *line.split(",")) for i, line in enumerate(WEATHER.splitlines())]
    df = spark.createDataFrame(rows, SCHEMA + ", play string")
    return bayes.probability_table(bayes.categorical_counts(df, "obs_id", "play", ATTRS))


def test_probability_table(table):
    p = {(r.kind, r.attribute, r.value, r.label): r.probability for r in table.collect()}
    assert p[("prior", None, None, "Yes")] == pytest.approx(5 / 8)
    assert p[("conditional", "outlook", "Fog", "No")] == pytest.approx(2 / 3)
    assert p[("conditional", "humidity", "Normal", "Yes")] == pytest.approx(4 / 5)
    assert ("conditional", "outlook", "Snow", "Yes") not in p
    assert p[("conditional", "wind", "Strong", "No")] == pytest.approx(2 / 3)


def test_classify(spark, table):
    todo = spark.createDataFrame([(1, "Fog", "Mild", "High", "Strong"),
                                  (2, "Sunny", "Cool", "Normal", "Weak"),
                                  (3, "Sunny", "Mild", "Normal", "Week"),
                                  (4, None, None, None, None)], SCHEMA)
    got = {r.obs_id: (r.label, r.score) for r in
           bayes.categorical_classify(todo, table, "obs_id", ATTRS).collect()}
    assert got[1][0] == "No" and got[1][1] == pytest.approx(1 / 18)
    assert got[2][0] == "Yes" and got[2][1] == pytest.approx(0.096)
    assert got[3] == ("No", 0.0)          # unseen value: all scores 0, smallest label
    assert got[4][0] == "Yes" and got[4][1] == pytest.approx(5 / 8)


def _vectors(spark, rows):
    data = [(i, lab, [float(x) for x in v]) for i, (lab, v) in enumerate(rows)]
    return spark.createDataFrame(data, "vec_id bigint, label int, counts array<double>")


def test_multinomial_and_bernoulli(spark):
    multi = _vectors(spark, [(3, [2, 1, 0]), (3, [1, 0, 0]), (7, [0, 1, 3])])
    model = bayes.fit_vector_model(bayes.class_feature_sums(multi, 3), 3, "multinomial")
    m = {(r.label, r.feature_idx): (math.exp(r.log_prior), math.exp(r.log_theta))
         for r in model.collect()}
    assert m[(3, 0)] == pytest.approx((0.6, 4 / 7))
    assert m[(7, 2)] == pytest.approx((0.4, 4 / 7))
    bern = _vectors(spark, [(3, [1, 1, 0]), (3, [1, 0, 0]), (7, [0, 1, 1])])
    bmodel = bayes.fit_vector_model(bayes.class_feature_sums(bern, 3), 3, "bernoulli")
    b = {(r.label, r.feature_idx): math.exp(r.log_theta) for r in bmodel.collect()}
    assert [b[(3, j)] for j in range(3)] == pytest.approx([3 / 4, 1 / 2, 1 / 4])
    assert [b[(7, j)] for j in range(3)] == pytest.approx([1 / 3, 2 / 3, 2 / 3])
    arrays = bayes.model_arrays(bmodel)
    probe = _vectors(spark, [(3, [1, 1, 0])])
    scores = probe.select(bayes.vector_scores(probe.counts, arrays, "bernoulli").alias("s")) \
        .first().s
    got = {s.label: math.exp(s.score) for s in scores}
    assert got[3] == pytest.approx(0.16875, abs=1e-6)
    assert got[7] == pytest.approx(0.029630, abs=1e-6)


def test_validation_reasons(spark):
    rows = [(1, None, [1.0] * 24), (2, 3, [1.0] * 23), (3, 3, [float("nan")] + [1.0] * 23),
            (4, 3, [-1.0] + [1.0] * 23), (5, 3, [0.5] * 24), (6, 3, [float("inf")] * 24)]
    df = spark.createDataFrame(rows, "vec_id bigint, label int, counts array<double>")
    got = {r.vec_id: r.reason for r in df.select("vec_id", bayes.vector_problems(
        df, 24).alias("reason")).collect()}
    assert got == {1: "null_label", 2: "wrong_width", 3: "not_finite", 4: "negative",
                   5: None, 6: "not_finite"}


def test_labels_keep_their_values(spark):
    df = _vectors(spark, [(19, [5, 0, 0]), (11, [0, 5, 0]), (19, [4, 1, 0])])
    model = bayes.model_arrays(bayes.fit_vector_model(bayes.class_feature_sums(df, 3), 3))
    preds = {r.vec_id: r.prediction for r in bayes.vector_predict(df, model).collect()}
    assert preds == {0: 19, 1: 11, 2: 19}


@pytest.mark.parametrize("kind", ["multinomial", "bernoulli"])
def test_train_evaluate_matches_plain_computation(spark, sf001, kind):
    import hashlib

    import numpy as np
    import pandas as pd
    from tabmine.plans import bayes_jobs

    job = (bayes_jobs.count_bayes_train_evaluate if kind == "multinomial"
           else bayes_jobs.bernoulli_bayes_train_evaluate)
    got = job(spark, sf001).first()

    df = pd.read_parquet(f"{sf001}/count_vectors.parquet").drop_duplicates("vec_id")
    ok = df["label"].notna() & df["counts"].map(
        lambda c: len(c) == 24 and all(np.isfinite(c)) and all(x >= 0 for x in c))
    df = df[ok]
    u = df["vec_id"].map(lambda i: int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)
                         / 2 ** 32)
    x = np.stack(df["counts"].to_numpy())
    if kind == "bernoulli":
        x = (x > 0).astype(float)
    y = df["label"].to_numpy()
    train, test = (u < 0.6).to_numpy(), (u >= 0.6).to_numpy()
    labels = sorted(set(y[train]))
    scores = []
    for c in labels:
        xc = x[train][y[train] == c]
        prior = np.log(len(xc) + 1) - np.log(train.sum() + len(labels))
        if kind == "multinomial":
            theta = np.log(xc.sum(0) + 1) - np.log(xc.sum() + 24)
            scores.append(prior + x[test] @ theta)
        else:
            theta = np.log(xc.sum(0) + 1) - np.log(len(xc) + 2)
            scores.append(prior + x[test] @ theta + (1 - x[test]) @ np.log1p(-np.exp(theta)))
    pred = np.array(labels)[np.argmax(np.stack(scores), axis=0)]
    assert (got.n_train, got.n_test) == (int(train.sum()), int(test.sum()))
    assert got.n_correct == int((pred == y[test]).sum())
