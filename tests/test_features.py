"""Encoding, splits, samples and bin thresholds."""

from __future__ import annotations

import pytest

from table_checks import assert_same, duck
from tabmine.functions.columns import sig4, unit_hash
from tabmine.operators import features as fx
from tabmine.sources.files import numeric_csv_lines, read_libsvm


def _long(spark, feature, values):
    return spark.createDataFrame([(feature, float(v)) for v in values],
                                 "feature string, value double")


def test_bin_thresholds(spark):
    vals = _long(spark, "x", [1, 2, 3, 4])
    assert sorted(r.threshold for r in fx.bin_thresholds(vals, 2).collect()) == [2.5]
    assert sorted(r.threshold for r in fx.bin_thresholds(vals, 4).collect()) == [1.5, 2.5, 3.5]
    # Repeated values: no cut above the largest value, no repeated thresholds.
    many = _long(spark, "x", [1] * 10 + [2] + [9] * 5)
    assert sorted(r.threshold for r in fx.bin_thresholds(many, 32).collect()) == [1.5, 5.5]


def test_approx_thresholds_bracket_quantiles(spark, sf001):
    cars = spark.read.parquet(f"{sf001}/car_listings.parquet").dropDuplicates(["listing_id"])
    long = cars.unpivot("listing_id", ["km"], "feature", "value")
    got = sorted((r.k, r.threshold) for r in fx.approx_bin_thresholds(long).collect())
    values = sorted(r.value for r in long.collect() if r.value is not None)
    n = len(values)
    prev = None
    for k, t in got:
        below = sum(v < t for v in values) / n
        at_or_below = sum(v <= t for v in values) / n
        assert below - 0.01 <= k / 32 <= at_or_below + 0.01
        assert prev is None or t >= prev
        prev = t


def test_unit_hash_matches_duckdb(spark, sf001):
    ids = spark.read.parquet(f"{sf001}/sparse_points.parquet").select("point_id")
    got = {r.point_id: r.u for r in ids.select("point_id", unit_hash("point_id", 11)
                                               .alias("u")).collect()}
    exp = duck(sf001, "SELECT point_id, ('0x' || substr(md5('11:' || point_id::VARCHAR), 1, 8))"
                      "::UBIGINT / 4294967296.0 AS u FROM sparse_points")
    for pid, u in zip(exp.point_id, exp.u):
        assert got[pid] == pytest.approx(u, abs=1e-12)
        assert 0 <= got[pid] < 1


def test_split_is_partitioning_independent(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/sparse_points.parquet")
    a = {r.point_id for r in pts.filter(unit_hash("point_id", 11) < 0.6).collect()}
    b = {r.point_id for r in pts.repartition(7).filter(unit_hash("point_id", 11) < 0.6).collect()}
    assert a == b and 0.45 < len(a) / pts.count() < 0.75


def test_bounded_sample_keeps_small_inputs(spark):
    df = spark.range(500).withColumnRenamed("id", "point_id")
    assert fx.bounded_sample(df, "point_id", 7).count() == 500


def test_fuel_encoding(spark):
    rows = [(1, "CNG"), (2, "Diesel"), (3, "Petrol"), (4, "Electric"), (5, "petrol"),
            (6, None), (1, "CNG")]
    cars = spark.createDataFrame(
        [(i, 1.0, 1.0, 1.0, f, 1.0, 0.0, 0.0, 1.0, 3.0, 1.0) for i, f in rows],
        "listing_id bigint, price double, age double, km double, fuel_type string, hp double, "
        "met_color double, automatic double, cc double, doors double, weight double")
    got = {r.listing_id: (r.fuel_cng, r.fuel_diesel, r.known_fuel)
           for r in fx.encode_fuel(cars).collect()}
    assert got == {1: (1, 0, True), 2: (0, 1, True), 3: (0, 0, True), 4: (None, None, False),
                   5: (None, None, False), 6: (None, None, False)}


def test_four_significant_digits(spark):
    df = spark.createDataFrame([(0.2,), (1 / 9,), (1.23449e-05,), (0.99996,)], "p double")
    assert [r.s for r in df.select(sig4(df.p).alias("s")).collect()] == [
        "0.2000", "0.1111", "1.234e-05", "1.000"]


def test_dummy_encode(spark):
    df = spark.createDataFrame([("CNG",), ("Diesel",), ("Petrol",)], "fuel string")
    got = [tuple(r) for r in fx.dummy_encode(df, "fuel", ["CNG", "Diesel"], "Petrol").collect()]
    assert got == [(1, 0), (0, 1), (0, 0)]
    bad = spark.createDataFrame([("Electric",)], "fuel string")
    assert fx.dummy_encode(bad, "fuel", ["CNG", "Diesel"], "Petrol", strict=False) \
        .first() == (None, None)
    with pytest.raises(Exception):
        fx.dummy_encode(bad, "fuel", ["CNG", "Diesel"], "Petrol").collect()


def test_libsvm_file_round_trip(spark, tmp_path):
    path = tmp_path / "points.txt"
    path.write_text("1 1:0.5 3:2\n0 2:1.5\n")
    rows = read_libsvm(spark, str(path), 3).orderBy("label").collect()
    assert rows[0].label == 0.0 and rows[0].features.toArray().tolist() == [0.0, 1.5, 0.0]
    assert rows[1].features.toArray().tolist() == [0.5, 0.0, 2.0]


def test_numeric_csv(spark):
    lines = spark.createDataFrame([("9000,40,1.5e3",), ("1,x",), ("7",)], "line string")
    got = [(r.valid, r.label, r.features) for r in numeric_csv_lines(lines).collect()]
    assert got[0] == (True, 9000.0, [40.0, 1500.0])
    assert got[1][0] is False and got[2][0] is False


@pytest.mark.parametrize("per_task", [None, 37])
def test_bin_thresholds_spread_over_ranges(spark, sf001, per_task):
    from tabmine.plans import ml_jobs
    cars = spark.read.parquet(f"{sf001}/car_listings.parquet").dropDuplicates(["listing_id"])
    long = cars.unpivot("listing_id", ["age", "km", "hp", "cc", "weight"], "feature", "value")
    got = fx.bin_thresholds(long, values_per_task=per_task)
    assert_same(got, duck(sf001, ml_jobs.FEATURE_BIN_THRESHOLDS_SQL))
