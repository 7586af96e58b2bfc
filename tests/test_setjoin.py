"""Similar sets against counting all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from table_checks import assert_same, duck
from tabmine.operators.setjoin import candidate_pairs, similar_sets
from tabmine.plans import rating_jobs


@pytest.mark.parametrize("threshold", ["0.2", "0.5", "1", "0.01"])
def test_equals_all_pairs(spark, threshold):
    rng = random.Random(5)
    sets = {i: {min(int(rng.expovariate(0.05)), 90) for _ in range(rng.randint(1, 40))} for i in range(80)}
    sets |= {100: sets[3], 101: sets[3] | {500}, 102: {500, 501, 502, 503, 504}, 103: {500}}
    frame = spark.createDataFrame([(i, e) for i, s in sets.items() for e in s], "m long, e long")
    expected = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b and min(len(sets[a]), len(sets[b])) >= 2
                and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(threshold)}
    for per_task in (50, 10_000_000):
        got = similar_sets(frame, "m", "e", threshold, least=2, pairs_per_task=per_task).collect()
        assert {(r.m_a, r.m_b, r.n_common) for r in got} == expected and len(got) == len(expected)
    assert similar_sets(frame.limit(0), "m", "e", threshold).count() == 0


def test_lookalikes(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(rating_jobs.user_lookalikes(spark, folder), duck(folder, rating_jobs.USER_LOOKALIKES_SQL))


def test_few_pairs_are_compared(spark, sf001):
    rated = spark.read.parquet(f"{sf001}/ratings.parquet").filter("rating IS NOT NULL").select("user_id", "item_id").distinct()
    compared = candidate_pairs(rated, "user_id", "item_id", Fraction("0.2"), 5).count()
    sharing = duck(sf001, """WITH r AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL)
        SELECT count(DISTINCT (a.user_id, b.user_id)) AS n FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id < b.user_id""")
    assert compared < sharing["n"][0] / 10


def test_similar_items_equal_the_full_pair_table(spark, odd):
    """The same join with items as sets of raters."""
    rated = spark.read.parquet(f"{odd}/ratings.parquet").filter("rating IS NOT NULL").select("user_id", "item_id").distinct()
    got = similar_sets(rated, "item_id", "user_id", "0.5").select("item_id_a", "item_id_b", "n_common", "similarity")
    full = rating_jobs.item_jaccard_similarity(spark, odd).filter("similarity >= 0.5")
    assert_same(got.toDF("item_a", "item_b", "n", "similarity"), full.toPandas())
