"""Library learners: trees, forests, ALS with a dense id dictionary."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from tabmine.plans import ml_jobs
from tabmine.session import run_dir


def test_tree_single_split(spark):
    df = spark.createDataFrame([([1.0], 0.0), ([2.0], 0.0), ([3.0], 1.0), ([4.0], 1.0)],
                               "f array<double>, label double")
    df = df.select(array_to_vector("f").alias("features"), "label")
    model = DecisionTreeClassifier(maxDepth=5, maxBins=32).fit(df)
    assert model.numNodes == 3
    assert "2.5" in model.toDebugString


def test_majority_vote_ties_to_smaller_label(spark):
    rows = [([float(i % 3)], float(i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "f array<double>, label double").select(
        array_to_vector("f").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=4, maxDepth=3, seed=1).fit(df)
    voted = ml_jobs.majority_vote(forest, df, 3)
    assert voted.filter(F.col("prediction") != F.col("label")).count() == 0


def test_als_beats_item_means_on_low_rank_data(spark):
    rng = np.random.default_rng(0)
    # Rank 3 plus a constant offset: rank 4 in all.
    users, items = rng.normal(size=(60, 3)), rng.normal(size=(40, 3))
    rows = [(int(u), int(i), float(users[u] @ items[i] + 3))
            for u in range(60) for i in range(40) if rng.random() < 0.5]
    df = spark.createDataFrame(rows, "u int, i int, r float")
    model = ALS(userCol="u", itemCol="i", ratingCol="r", rank=4, maxIter=15, regParam=0.01,
                seed=1).fit(df)
    pred = model.transform(df)
    mse = pred.select(F.avg((F.col("prediction") - F.col("r")) ** 2)).first()[0]
    means = df.groupBy("i").agg(F.avg("r").alias("m"))
    base = df.join(means, "i").select(F.avg((F.col("m") - F.col("r")) ** 2)).first()[0]
    assert mse < base / 10


def test_als_job_passes_its_checks(spark, sf0001):
    pairs = ml_jobs.als_predict_pairs(spark, sf0001).persist()
    assert pairs.filter(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    mse = pairs.select(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    means = pairs.groupBy("item_id").agg(F.avg("rating").alias("m"))
    base = pairs.join(means, "item_id").select(
        F.avg((F.col("m") - F.col("rating")) ** 2)).first()[0]
    assert mse < base


@pytest.mark.parametrize("job,floor", [(ml_jobs.logreg_train_evaluate, 0.9),
                                       (ml_jobs.forest_train_evaluate, 0.85)])
def test_digit_classifiers(spark, sf001, job, floor):
    assert job(spark, sf001).first().accuracy >= floor


def test_car_regressors_beat_mean(spark, sf001):
    for job in (ml_jobs.car_price_tree_regressor, ml_jobs.car_price_forest_regressor):
        row = job(spark, sf001).first()
        assert row.rmse < 0.7 * row.baseline_rmse


def test_tree_job_split_and_accuracy(spark, sf001):
    row = ml_jobs.tree_train_evaluate(spark, sf001).first()
    total = row.n_train + row.n_test
    assert abs(row.n_train - 0.7 * total) <= 0.02 * 0.7 * total
    assert row.accuracy > 0.5


def test_weather_tree_beats_the_most_frequent_class(spark, sf001):
    row = ml_jobs.weather_tree_train_evaluate(spark, sf001).first()
    assert row.n_test >= 300 and row.accuracy >= row.baseline_accuracy + 0.15


def test_categories_are_unordered_and_unseen_ones_are_scored(spark):
    # No cut of the alphabet, or of the frequencies, separates a and c from b and d.
    rows = [("a", 1.0)] * 4 + [("b", 0.0)] * 3 + [("c", 1.0)] * 2 + [("d", 0.0), (None, 1.0)]
    train = spark.createDataFrame(rows, "kind string, label double")
    tree = DecisionTreeClassifier(maxDepth=1, maxBins=2)
    model = ml_jobs.fit_with_categories(train.select("label", ml_jobs.category("kind")), tree, ["kind"])
    new = spark.createDataFrame([*rows, ("new", None)], "kind string, label double")
    scored = model.transform(new.select("label", ml_jobs.category("kind"))).collect()
    assert len(scored) == len(rows) + 1
    assert all(r.prediction == r.label for r in scored if r.label is not None)


def test_forest_prices_every_advert_outside_training(spark, sf001):
    priced = ml_jobs.car_price_forest_score(spark, sf001).toPandas()
    cars = ml_jobs.fx.clean_cars(spark.read.parquet(f"{sf001}/car_listings.parquet")).toPandas()
    assert priced.listing_id.is_unique and priced.price.isna().sum() == cars.price.isna().sum()
    train = cars[cars.price.notna() & ~cars.listing_id.isin(priced.listing_id)].price
    assert priced.prediction.between(train.min(), train.max()).all()
    known = priced[priced.price.notna()]
    rmse = ((known.prediction - known.price) ** 2).mean() ** 0.5
    assert rmse < 0.7 * ((train.mean() - known.price) ** 2).mean() ** 0.5


def test_coefficient_table_predicts_like_the_model(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    _, test, model = ml_jobs._logreg_model(spark, sf001, run_dir(spark, "logreg-test"))
    table = ml_jobs.coefficient_table(spark, model)
    scored = model.transform(test).withColumn("x", vector_to_array("features"))
    mine = ml_jobs.predict_with_coefficients(scored.drop("prediction"), table)
    a = {r.point_id: r.prediction for r in scored.select("point_id", "prediction").collect()}
    b = {r.point_id: r.prediction for r in mine.select("point_id", "prediction").collect()}
    assert a == b


def test_new_users_are_rated_better_than_by_item_means(spark, sf001):
    got = ml_jobs.als_fold_in_users(spark, sf001).toPandas()
    assert len(got) and got.user_id.is_unique and np.isfinite(got.prediction).all() and (got.n_known >= 1).all()
    assert ((got.prediction - got.rating) ** 2).mean() < got.rating.var()


def test_classifiers_are_judged_on_the_same_points(spark, sf0001):
    got = ml_jobs.binary_classifier_comparison(spark, sf0001).toPandas().set_index("model")
    counts = got[["true_pos", "false_pos", "true_neg", "false_neg"]]
    n = counts.sum(axis=1)
    assert list(got.index) == ["svm", "logistic", "tree", "forest"] and n.nunique() == 1
    assert (counts.true_pos + counts.false_neg).nunique() == 1
    assert got.accuracy.tolist() == pytest.approx(((counts.true_pos + counts.true_neg) / n).tolist())
    assert got.chosen.sum() == 1 and got.accuracy[got.chosen].iloc[0] == got.accuracy.max()
