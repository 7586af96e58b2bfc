"""Item similarity and item-based recommendation on a 4 x 4 rating grid."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from table_checks import duck
from tabmine.operators import similarity
from tabmine.operators.lsh import minhash_jaccard_pairs
from tabmine.operators.pairs import gathered_pairs, pairs_within
from tabmine.operators.ratings import clean_ratings, rated_pairs
from tabmine.plans import rating_jobs

A, B, C, D = 10, 20, 30, 40
GRID = [(1, A, 5.0), (1, B, 3.0), (1, C, 4.0), (2, A, 4.0), (2, B, 1.0),
        (3, A, 1.0), (3, B, 2.0), (3, D, 5.0), (4, C, 2.0), (4, D, 4.0)]


@pytest.fixture(scope="module")
def clean(spark):
    import datetime as dt
    rows = [(u, i, r, dt.datetime(2024, 1, 1)) for u, i, r in GRID]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, "
                                     "rated_at timestamp_ntz")
    return clean_ratings(df)


def _pairs(stats, fn):
    return {(r.item_a, r.item_b): r.v for r in stats.select("item_a", "item_b",
                                                            fn(stats).alias("v")).collect()}


def test_pair_measures(spark, clean):
    stats = similarity.corated_pair_stats(clean)
    pearson = _pairs(stats, similarity.pearson)
    assert pearson[(A, B)] == pytest.approx(0.240192, abs=1e-6)
    assert pearson[(A, C)] is None
    assert _pairs(stats, similarity.cosine_corated)[(A, B)] == pytest.approx(0.866025, abs=1e-6)
    jac = _pairs(stats, similarity.jaccard)
    assert jac[(A, B)] == 1.0 and jac[(C, D)] == pytest.approx(1 / 3)
    cos = _pairs(stats, similarity.cosine_full)
    assert cos[(A, C)] == pytest.approx(0.690066, abs=1e-6)
    assert cos[(A, D)] == pytest.approx(0.120491, abs=1e-6)
    euc = _pairs(stats, similarity.euclidean)
    assert euc[(A, B)] == pytest.approx(0.210897, abs=1e-6)
    assert euc[(B, D)] == pytest.approx(0.25)


def test_hot_keys_split_gives_same_pairs(spark, clean):
    plain = {tuple(r) for r in pairs_within(clean, "user_id", "item_id", ["rating"]).collect()}
    split = {tuple(r) for r in pairs_within(clean, "user_id", "item_id", ["rating"],
                                            pairs_per_task=2).collect()}
    assert plain == split and len(plain) == 3 + 1 + 3 + 1


def test_gathered_pairs_are_the_same_pairs(spark, clean):
    plain = {(r.item_id_a, r.item_id_b, r.rating_a, r.rating_b)
             for r in pairs_within(clean, "user_id", "item_id", ["rating"]).collect()}
    for pairs_per_task in (2, 1000):
        rows = gathered_pairs(clean, "user_id", "item_id", ["rating"], pairs_per_task).collect()
        ordered = {(r.item_id_a, r.item_id_b, r.rating_a, r.rating_b) if r.item_id_a < r.item_id_b
                   else (r.item_id_b, r.item_id_a, r.rating_b, r.rating_a) for r in rows}
        assert ordered == plain and len(rows) == 3 + 1 + 3 + 1


def test_pairs_are_summed_without_an_exchange_of_pairs(spark, clean):
    for pairs in (similarity.corated_pair_stats(clean), similarity.cooccurrence_pair_counts(clean)[0]):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(item_id_a#\d+L, \d+\)", plan)
        assert not re.search(r"hashpartitioning\(item_id_a#\d+L, item_id_b", plan)


def test_approx_rater_counts_within_bounds(spark, sf001):
    got = {r.item_id: r.raters for r in
           rating_jobs.approx_item_rater_counts(spark, sf001).collect()}
    exact = duck(sf001, "SELECT item_id, count(DISTINCT user_id) AS n FROM ratings "
                        "WHERE rating IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for item, n in zip(exact.item_id, exact.n):
        assert abs(got[item] - n) <= max(0.05 * n, 3)


def test_minhash_jaccard_bounds(spark, sf001):
    rated = rated_pairs(spark.read.parquet(f"{sf001}/ratings.parquet"))
    est = {(r.item_a, r.item_b): r.estimate
           for r in minhash_jaccard_pairs(rated, "item_id", "user_id").collect()}
    exact = duck(sf001, """
        WITH c AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL),
        r AS (SELECT item_id, count(*) AS n FROM c GROUP BY 1),
        p AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS k FROM c a JOIN c b
              ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2)
        SELECT p.a, p.b, k / (ra.n + rb.n - k) AS j, ra.n AS na, rb.n AS nb
        FROM p JOIN r ra ON p.a = ra.item_id JOIN r rb ON p.b = rb.item_id""")
    jac = {(a, b): (j, na, nb) for a, b, j, na, nb in
           exact[["a", "b", "j", "na", "nb"]].itertuples(index=False)}
    for (a, b), (j, na, nb) in jac.items():
        if j >= 0.5 and na >= 5 and nb >= 5:
            assert (a, b) in est
    for key, e in est.items():
        j = jac.get(key, (0.0, 0, 0))[0]
        assert j >= 0.2 and abs(e - j) <= 0.1 + 1e-9


def test_clean_matrix_laws(spark, odd):
    clean = rating_jobs.rating_matrix_clean(spark, odd)
    raw = spark.read.parquet(f"{odd}/ratings.parquet")
    bounds = raw.agg({"rating": "min"}).first()[0], raw.agg({"rating": "max"}).first()[0]
    lo, hi = clean.agg({"rating": "min"}).first()[0], clean.agg({"rating": "max"}).first()[0]
    assert bounds[0] <= lo and hi <= bounds[1]
    assert clean.count() == clean.select("user_id", "item_id").distinct().count()
    assert not math.isnan(lo)


def test_pearson_stays_in_its_bounds(spark, sf001):
    values = rating_jobs.item_pearson_similarity(spark, sf001)
    column = next(c for c in values.columns if c not in ("item_a", "item_b", "n"))
    assert values.filter(f"abs({column}) > 1").count() == 0


def test_cosine_keeps_pairs_without_a_similarity(spark):
    stats = spark.createDataFrame([(1, 2, 0.0, 0.0, 4.0)], "item_a long, item_b long, sum_xy double, norm2_a double, norm2_b double")
    assert similarity.item_similarity(stats, "cosine").count() == 0
    kept = similarity.item_similarity(stats, "cosine", keep_null=True).collect()
    assert {(r.item_i, r.item_j, r.similarity) for r in kept} == {(1, 2, None), (2, 1, None)}


def test_pair_report_has_a_compressed_line_per_pair(spark, sf0001):
    table = rating_jobs.item_pair_similarity_report(spark, sf0001)
    text = table.inputFiles()[0].rsplit("/table/", 1)[0] + "/text"
    lines = spark.read.text(text)
    assert lines.count() == table.count() > 0
    assert all(name.endswith(".gz") for name in lines.inputFiles())
