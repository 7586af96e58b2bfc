"""Random purchase logs: the chain operators agree with a plain Python
computation of the same definition."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabmine.operators import markov

T0 = dt.datetime(2024, 1, 1)
DAY0 = dt.date(2023, 1, 1)

row = st.tuples(
    st.integers(0, 25),                               # txn id number (repeats = re-deliveries)
    st.sampled_from(["a", "b", "c", None]),            # customer
    st.one_of(st.none(), st.integers(0, 120)),          # day offset (few days: same-day ties)
    st.one_of(st.none(), st.sampled_from([0.0, -5.0, 10.0, 10.5, 11.0, 9.0, 100.0])),
    st.integers(0, 3),                                 # delivery time
)


def _letter_gap(g):
    return "S" if g < 30 else ("M" if g < 60 else "L")


def _letter_amount(earlier, later):
    if later == 0:
        return "G" if earlier >= 0 else "L"
    r = earlier / later
    return "L" if r < 0.9 else ("E" if r < 1.1 else "G")


def _expected(rows):
    current = {}
    for t, c, d, a, s in rows:
        key = (s, -1e18 if a is None else a, "" if c is None else c, -1 if d is None else d)
        if t not in current or key > current[t][0]:
            current[t] = (key, (c, d, a))
    chains = {}
    for t, (_, (c, d, a)) in current.items():
        if c is not None and d is not None and a is not None:
            chains.setdefault(c, []).append((d, f"T{t:03d}", a))
    seq, counts = {}, {}
    for c, items in chains.items():
        items.sort()
        states = []
        for k in range(len(items) - 1):
            (d1, t1, a1), (d2, t2, a2) = items[k], items[k + 1]
            state = _letter_gap(d2 - d1) + _letter_amount(a1, a2)
            seq[(c, k + 1)] = (t1, t2, d2 - d1, state)
            states.append(state)
        for x, y in zip(states, states[1:]):
            counts[(x, y)] = counts.get((x, y), 0) + 1
    return seq, counts


@settings(max_examples=12, deadline=None, derandomize=True, database=None,
          suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=40))
def test_chain_matches_plain_definition(spark, rows):
    data = [(f"T{t:03d}", c, None if d is None else DAY0 + dt.timedelta(days=d), a,
             T0 + dt.timedelta(hours=s)) for t, c, d, a, s in rows]
    df = spark.createDataFrame(data, "txn_id string, customer_id string, txn_date date, "
                                     "amount double, loaded_at timestamp_ntz")
    links = markov.purchase_links(markov.current_purchases(df))
    got_seq = {(r.customer_id, r.step): (r.from_txn, r.to_txn, r.gap_days, r.state)
               for r in markov.state_sequences(links).collect()}
    got_counts = {(r.from_state, r.to_state): r.n
                  for r in markov.transition_counts(links).collect()}
    seq, counts = _expected(rows)
    assert got_seq == seq
    assert got_counts == counts
