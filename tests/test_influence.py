"""Influence against the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from tabmine.operators.influence import influence


def solved(rows) -> dict[int, tuple[float, int]]:
    """(influence, listed_by) by solving the linear equations."""
    links = {(p, f) for p, friends in rows for f in friends or [] if f is not None and f != p}
    people = sorted({p for p, _ in rows} | {f for _, f in links})
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    passed = np.zeros((n, n))
    for p, f in links:
        passed[at[f], at[p]] = 1
    listed_by, lists = passed.sum(axis=1), passed.sum(axis=0)
    passed = np.where(lists > 0, passed / np.maximum(lists, 1), 1 / n)
    r = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {p: (r[at[p]] * n, int(listed_by[at[p]])) for p in people}


def check(got, rows):
    expected = solved(rows)
    assert {r.person: r.listed_by for r in got} == {p: n for p, (_, n) in expected.items()}
    for r in got:
        assert r.influence == pytest.approx(expected[r.person][0], rel=1e-3)


def lists(spark, rows):
    return spark.createDataFrame(rows, "person bigint, friends array<bigint>")


def test_hand_worked(spark):
    # x1 = x3 = 1 + 0.425 x2 and x2 = 1 + 0.85 x1, so x1 = 1.425 / 0.63875; influence is 3 x / sum.
    rows = [(1, [2]), (2, [1, 3]), (3, None)]
    got = {r.person: (r.influence, r.listed_by) for r in influence(lists(spark, rows)).collect()}
    assert got == {1: (pytest.approx(0.90957, rel=1e-3), 1), 2: (pytest.approx(1.18085, rel=1e-3), 1),
                   3: (pytest.approx(0.90957, rel=1e-3), 1)}


@pytest.mark.parametrize("piece", [3, 10_000])
def test_chain_celebrity_and_odd_lists(spark, piece):
    rng = np.random.default_rng(2)
    rows = [(i, [i + 1]) for i in range(40)]  # a long way to go, and its end lists nobody
    rows += [(100 + i, [99, int(rng.integers(100, 160))]) for i in range(60)] + [(99, list(range(100, 130)))]
    rows += [(5, [6, 6, None, 5]), (5, None), (200, []), (201, None), (202, [202])]
    check(influence(lists(spark, rows), piece).collect(), rows)


def test_no_lists(spark):
    assert influence(lists(spark, [])).count() == 0
