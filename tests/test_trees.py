"""Trees as tables, and streams that score with the newest of them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabmine.operators.features import clean_cars
from tabmine.operators.trees import RULES, ruled
from tabmine.plans import ml_jobs
from tabmine.streaming.scoring import fit_price_tree, price_adverts, score_stream
from tabmine.streaming.versions import ModelVersions


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_rules_describe_their_training_rows(spark, request, table):
    folder = request.getfixturevalue(table)
    rules = ml_jobs.car_price_tree_rules(spark, folder)
    rows = {r.node_id: r for r in rules.collect()}
    assert all((2 * k in rows) == (2 * k + 1 in rows) == (r.feature is not None) == (r.threshold is not None) for k, r in rows.items())
    assert 1 in rows and max(rows) <= 63
    cars = clean_cars(spark.read.parquet(f"{folder}/car_listings.parquet"), need_price=True)
    # Each advert counts for its leaf and every node above.
    leaf = cars.select("price", ruled(rules, "node_id").alias("leaf"))
    above = F.expr("transform(sequence(0, cast(floor(log2(leaf)) as int)), k -> shiftright(leaf, k))")
    reached = leaf.select("price", F.explode(above).alias("node_id")).groupBy("node_id").agg(F.count("*").alias("n"), F.avg("price").alias("mean"))
    assert {r.node_id: (r.n, pytest.approx(r["mean"])) for r in reached.collect()} == {k: (r.n_train, r.prediction) for k, r in rows.items()}


def stump(spark, threshold, low, high):
    return spark.createDataFrame([(1, "x", threshold, 2, 0.0), (2, None, None, 1, low), (3, None, None, 1, high)], RULES)


def test_a_running_stream_takes_over_new_versions(spark, tmp_path):
    models = ModelVersions(spark, f"{tmp_path}/models")

    def arrive(name, rows):
        spark.createDataFrame(rows, "id long, x double").coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        return score_stream(spark, f"{tmp_path}/in/*", "id long, x double", f"{tmp_path}/out", models)

    arrive("a", [(1, 0.5)])
    models.publish("2024-01", stump(spark, 1.0, 10.0, 20.0))
    arrive("b", [(2, 0.5), (3, 1.5)])
    models.publish("2024-02", stump(spark, 0.0, -1.0, -2.0))
    models.publish("2024-02", stump(spark, 0.0, 7.0, 7.0))  # a published version stays as it is
    got = arrive("c", [(4, 0.5)])
    assert sorted((r.id, r.version, r.prediction) for r in got.collect()) == [
        (1, None, None), (2, "2024-01", 10.0), (3, "2024-01", 20.0), (4, "2024-02", -2.0)]


def test_quarterly_models_equal_trees_of_earlier_adverts(spark, odd, tmp_path):
    cars = spark.read.parquet(f"{odd}/car_listings.parquet")
    cut = cars.selectExpr("percentile_approx(cast(listed_at as timestamp), 0.5) AS t").first()["t"]
    first = F.col("listed_at").cast("timestamp") <= F.lit(cut)
    for name, part in (("a", cars.filter(first)), ("b", cars.filter(~first))):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        got = price_adverts(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    assert os.path.isdir(f"{tmp_path}/out/models/published")
    clean = clean_cars(cars.distinct(), more=("listed_at",)).withColumn("version", F.trunc(F.col("listed_at").cast("date"), "quarter")).cache()
    expected = {}
    quarters = [r.version for r in clean.select("version").distinct().orderBy("version").collect()]
    for quarter in quarters[1::5]:
        before = clean.filter((F.col("version") < F.lit(quarter)) & F.col("price").isNotNull())
        rows = clean.filter(F.col("version") == F.lit(quarter)).withColumn("p", ruled(fit_price_tree(spark, before)))
        expected |= {r.listing_id: (quarter, before.count(), r.price, pytest.approx(r.p)) for r in rows.collect()}
    rows = got.collect()
    found = {r.listing_id: (r.version, r.n_train, r.price, r.prediction) for r in rows}
    assert len(found) == len(rows) == clean.filter(F.col("version") > F.lit(quarters[0])).count()
    assert {k: v for k, v in found.items() if v[0] in quarters[1::5]} == expected
