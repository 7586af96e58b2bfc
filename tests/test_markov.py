"""Purchase Markov chain on small hand-checked inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tabmine.operators import markov

T0 = dt.datetime(2024, 6, 1, 12, 0)


def _purchases(spark, rows):
    data = [(t, c, dt.date.fromisoformat(d) if d else None, a, T0 + dt.timedelta(seconds=s))
            for t, c, d, a, s in rows]
    return spark.createDataFrame(
        data, "txn_id string, customer_id string, txn_date date, amount double, "
              "loaded_at timestamp_ntz")


SMALL = [("1", "1", "2024-01-01", 100.0, 0), ("2", "1", "2024-01-30", 200.0, 0),
         ("3", "1", "2024-02-29", 200.0, 0), ("4", "1", "2024-04-29", 100.0, 0),
         ("5", "2", "2024-01-01", 90.0, 0), ("6", "2", "2024-01-02", 100.0, 0),
         ("7", "3", "2024-01-01", 50.0, 0)]


def test_states_counts_and_matrix(spark):
    links = markov.purchase_links(markov.current_purchases(_purchases(spark, SMALL)))
    seq = {(r.customer_id, r.step): r.state for r in markov.state_sequences(links).collect()}
    assert seq == {("1", 1): "SL", ("1", 2): "ME", ("1", 3): "LG", ("2", 1): "SE"}
    counts = {(r.from_state, r.to_state): r.n for r in markov.transition_counts(links).collect()}
    assert counts == {("SL", "ME"): 1, ("ME", "LG"): 1}
    matrix = markov.transition_matrix(spark, markov.transition_counts(links))
    cells = {(r.from_state, r.to_state): r.probability for r in matrix.collect()}
    assert len(cells) == 81
    assert cells[("SL", "ME")] == pytest.approx(0.2)
    assert cells[("SL", "SL")] == pytest.approx(0.1)
    assert cells[("LL", "SE")] == pytest.approx(1 / 9)
    for s in markov.STATES:
        assert sum(cells[(s, t)] for t in markov.STATES) == pytest.approx(1.0)
    wide = {r.from_state: r for r in markov.matrix_wide(matrix).collect()}
    assert wide["SL"]["ME"] == "0.2000" and wide["SL"]["SL"] == "0.1000"
    assert wide["LG"]["LG"] == "0.1111" and wide["SL"].row_no == 1 and wide["LG"].row_no == 9


def test_latest_delivery_wins_and_ties(spark):
    rows = [("t1", "a", "2024-01-01", 10.0, 0), ("t1", "a", "2024-01-01", 12.0, 5),
            ("t2", "b", "2024-01-01", 5.0, 5), ("t2", "c", "2024-01-01", 5.0, 5),
            ("t3", None, "2024-01-01", None, 5), ("t3", "d", None, 1.0, 5)]
    cur = {r.txn_id: r for r in markov.current_purchases(_purchases(spark, rows)).collect()}
    assert cur["t1"].amount == 12.0
    assert cur["t2"].customer_id == "c"        # equal time and amount: greatest customer
    assert cur["t3"].customer_id == "d"        # nulls rank lowest


def test_zero_later_amount_and_same_day_order(spark):
    rows = [("b", "x", "2024-01-01", 10.0, 0), ("a", "x", "2024-01-01", -5.0, 0),
            ("c", "x", "2024-03-15", 0.0, 0), ("d", "x", "2024-03-16", 0.0, 0)]
    links = markov.purchase_links(markov.current_purchases(_purchases(spark, rows)))
    seq = [(r.step, r.from_txn, r.to_txn, r.state) for r in
           markov.state_sequences(links).orderBy("step").collect()]
    # a(-5) -> b(10) same day: ratio -0.5 -> L; b(10) -> c(0): later 0, earlier >= 0 -> G;
    # c(0) -> d(0): later 0, earlier 0 -> G.
    assert seq == [(1, "a", "b", "SL"), (2, "b", "c", "LG"), (3, "c", "d", "SG")]


def test_long_history_matches_single_ordered_pass(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        day = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(300))
        rows.append((f"T{i:04d}", "hot", day.isoformat(), float(rng.randrange(1, 50)), 0))
    for i in range(60):
        day = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(300))
        rows.append((f"U{i:04d}", f"c{i % 7}", day.isoformat(), float(rng.randrange(1, 50)), 0))
    links = markov.purchase_links(markov.current_purchases(_purchases(spark, rows)))
    got = {(r.customer_id, r.step): (r.from_txn, r.to_txn) for r in
           markov.state_sequences(links).collect()}
    expected = {}
    by_customer = {}
    for t, c, d, a, _ in rows:
        by_customer.setdefault(c, []).append((d, t))
    for c, items in by_customer.items():
        items.sort()
        for k in range(len(items) - 1):
            expected[(c, k + 1)] = (items[k][1], items[k + 1][1])
    assert got == expected


def test_count_lines_round_trip_and_spelling(spark):
    counts = spark.createDataFrame([("SL", "ME", 3), ("LG", "LG", 10)],
                                   "from_state string, to_state string, n bigint")
    lines = [r.value for r in markov.counts_as_lines(counts).collect()]
    assert sorted(lines) == ["LG,LG\t10", "SL,ME\t3"]
    raw = spark.createDataFrame(
        [(x,) for x in lines + ["SL,MM\t2", "SE,SM\t1", "SL,ME 4", "SL,ME\t1\t7", "XX,SL\t1",
                                "SL,ME\t-1", "SL,ME\t"]], "line string")
    back = {(r.from_state, r.to_state): r.n for r in markov.parse_count_lines(raw).collect()}
    assert back == {("SL", "ME"): 5, ("LG", "LG"): 10, ("SE", "SE"): 1}


def test_current_table_merge_is_idempotent(spark, odd):
    from tabmine.plans import markov_jobs
    first = markov_jobs.purchases_current(spark, odd)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    again = markov_jobs.purchases_current(spark, odd, existing=path)
    assert first.count() == again.count() == first.select("txn_id").distinct().count()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def _four_digits(p: float) -> str:
    """Four significant digits, rounding half up on the shortest decimal form."""
    from decimal import ROUND_HALF_UP, Decimal
    d = Decimal(repr(p))
    if d == 0:
        return "0.000"
    exp = d.adjusted()
    q = d.scaleb(-exp).quantize(Decimal("1.000"), rounding=ROUND_HALF_UP)
    if q >= 10:
        q, exp = q / 10, exp + 1
        q = q.quantize(Decimal("1.000"), rounding=ROUND_HALF_UP)
    if exp < -4:
        return f"{q}e-{-exp:02d}"
    return f"{(q.scaleb(exp)):.{max(3 - exp, 0)}f}"


def test_wide_matrix_text_at_sf001(spark, sf001):
    from tabmine.plans import markov_jobs
    cells = {(r.from_state, r.to_state): r.probability
             for r in markov_jobs.markov_matrix(spark, sf001).collect()}
    wide = markov_jobs.markov_matrix_wide(spark, sf001).orderBy("row_no").collect()
    assert [r.from_state for r in wide] == markov.STATES
    for r in wide:
        for s in markov.STATES:
            assert r[s] == _four_digits(cells[(r.from_state, s)]), (r.from_state, s)
