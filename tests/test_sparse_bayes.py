"""Sparse naive Bayes against the dense models and plain formulas."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from tabmine.operators import bayes, sparse_bayes
from tabmine.plans import bayes_jobs


def sparse(vectors):
    """Dense count vectors as (id, feature, x) rows."""
    return vectors.select(F.col("vec_id").alias("id"), F.posexplode("counts").alias("feature", "x")).filter("x > 0")


@pytest.mark.parametrize("model_type", ["multinomial", "bernoulli"])
def test_equals_the_dense_model(spark, odd, model_type):
    vectors = bayes.valid_vectors(spark.read.parquet(f"{odd}/count_vectors.parquet"), "vec_id", 24)
    if model_type == "bernoulli":
        vectors = bayes.presence_bits(vectors)
    dense = bayes.model_arrays(bayes.fit_vector_model(bayes.class_feature_sums(vectors, 24), 24, model_type))
    expected = {r.vec_id: (r.prediction, r.score) for r in bayes.vector_predict(vectors, dense, model_type=model_type).collect()}
    labels = vectors.select(F.col("vec_id").alias("id"), "label")
    model = sparse_bayes.fit(labels, sparse(vectors), model_type)
    got = {r.id: (r.prediction, r.score) for r in sparse_bayes.classify(labels, sparse(vectors), model).collect()}
    assert got == {i: (p, pytest.approx(s)) for i, (p, s) in expected.items()}


def test_a_million_features(spark):
    """Class a buys even features, class b odd ones; every feature occurs a few times only."""
    entries = spark.range(3_000_000).select((F.col("id") % 1000).alias("id"), F.expr(
        "2 * pmod(xxhash64(id), 500000) + id % 2").alias("feature"), F.lit(1).alias("x")).distinct()
    labels = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("label"))
    model = sparse_bayes.fit(labels.filter("id < 900"), entries)
    assert model.filter("feature IS NOT NULL").select("feature").distinct().count() > 900_000
    assert sparse_bayes.classify(labels.filter("id >= 900"), entries, model).filter("prediction = label").count() == 100


def test_hand_worked_and_odd_vectors(spark):
    labels = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "id long, label string")
    entries = spark.createDataFrame([(1, 10, 3), (2, 10, 1), (2, 11, 1), (4, 10, 2), (4, 99, 50)], "id long, feature long, x long")
    model = sparse_bayes.fit(labels, entries)
    ids = spark.createDataFrame([(4,), (5,), (5,)], "id long")
    got = Counter((r.id, r.prediction, round(r.score, 9)) for r in sparse_bayes.classify(ids, entries, model).collect())
    # b: 2/5 * (4/5)^2; a: 3/5 * (2/4)^2. The unknown feature 99 counts for nobody, an empty vector has the priors.
    assert got == {(4, "b", round(math.log(2 / 5 * 16 / 25), 9)): 1, (5, "a", round(math.log(3 / 5), 9)): 2}
    none = sparse_bayes.classify(ids, entries, sparse_bayes.fit(labels.limit(0), entries))
    assert [r.prediction for r in none.collect()] == [None] * 3


def test_bernoulli_models_refuse_counts(spark, odd):
    raw = bayes.valid_vectors(spark.read.parquet(f"{odd}/count_vectors.parquet"), "vec_id", 24)
    labels = raw.select(F.col("vec_id").alias("id"), "label")
    for fitted in (bayes_jobs.bernoulli_model(raw), sparse_bayes.fit(labels, sparse(raw), "bernoulli")):
        with pytest.raises(Exception, match="takes only 0 and 1"):
            fitted.collect()
    assert bayes_jobs.bernoulli_model(bayes.presence_bits(raw)).count() > 0


def test_customer_segments(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_same(bayes_jobs.customer_segment_bayes(spark, folder), duck(folder, bayes_jobs.CUSTOMER_SEGMENT_BAYES_SQL))
