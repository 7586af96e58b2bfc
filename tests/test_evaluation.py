"""Choosing and judging models on rows that training has not seen."""

from __future__ import annotations


import numpy as np
import pytest

from table_checks import duck
from tabmine.operators import markov
from tabmine.plans import ml_jobs, rating_jobs

# The counts and the baseline, which no model influences.
HELD_OUT_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL),
c AS (SELECT user_id, item_id, avg(rating) AS rating,
  ('0x' || substr(md5('11:' || user_id || ':' || item_id), 1, 8))::BIGINT / 4294967296 < 0.6 AS train FROM d GROUP BY ALL),
m AS (SELECT item_id, avg(rating) AS mean FROM c WHERE train GROUP BY item_id)
SELECT (SELECT count(*) FROM c WHERE train) AS n_train, count(*) AS n_scored, sqrt(avg((rating - mean) ** 2)) AS baseline
FROM c JOIN m USING (item_id) WHERE NOT train AND user_id IN (SELECT user_id FROM c WHERE train)
"""


def test_chosen_regularisation(spark, sf001):
    rows = ml_jobs.als_model_selection(spark, sf001).collect()
    n_train, n_scored, baseline = duck(sf001, HELD_OUT_SQL).iloc[0]
    assert [r.regularisation for r in rows] == [0.01, 0.1, 1.0]
    assert all((r.n_train, r.n_scored, r.baseline_rmse) == (n_train, n_scored, pytest.approx(baseline)) for r in rows)
    best, = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows) < baseline


def test_popular_ranks(spark):
    train = spark.createDataFrame([(u, i) for i in range(40) for u in range(i // 10 + 1)], "user_id long, item_id long")
    held = spark.createDataFrame([(9, 30), (9, 5), (3, 29), (0, 5)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r["rank"] for r in rating_jobs.popular_ranks(train, held).collect()}
    # Items 30 to 39 have four raters and come first; user 3 knows them, user 9 nothing, user 0 everything.
    assert got == {(9, 30): 1, (9, 5): 36, (3, 29): 10, (0, 5): 36 - 35}


def test_backtest_by_hand(spark):
    past = spark.createDataFrame([("SL", "SE", 6), ("SL", "SG", 2), ("LG", "SG", 9)], "from_state string, to_state string, n long")
    later = spark.createDataFrame([("SL", "SE", 1), ("SL", "SG", 3)], "from_state string, to_state string, n long")
    got = {r.from_state: tuple(r)[1:5] for r in markov.backtest(spark, past, later).collect()}
    assert len(got) == 9 and got["SL"] == ("SE", 4, 1, 3) and got["ME"] == ("SL", 0, 0, 0) and got["LG"] == ("SG", 0, 0, 0)


def _factors(spark):
    """Made-up factors of 5,000 items, of which every vector comes twice, and of 40 users with ten rated items each."""
    rng = np.random.default_rng(3)
    half = rng.normal(size=(2_500, 10))
    matrix, users = np.vstack([half, half]), rng.normal(size=(40, 10))
    rated = [rng.choice(5_000, 10, replace=False) for _ in users]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "item_id long, vector array<double>")
    return matrix, users, rated, items


def test_implicit_factors_beat_a_random_order(spark, sf001):
    row = ml_jobs.als_implicit_evaluate(spark, sf001).first()
    assert row.n_users > 500 and row.mean_percentile < 0.45 and 0 < row.popular_percentile < 1
