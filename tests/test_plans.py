"""Physical plans: no Python in the hot path, no Cartesian products,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest
from tabmine.operators import markov
from tabmine.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, odd):
    counts = markov.transition_counts(markov.purchase_links(
        markov.current_purchases(tables.purchases(spark, odd))))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_id:string,customer_id:string,txn_date:date,amount:double" \
           ",loaded_at:timestamp_ntz>" in plan


def test_prefix_filter_is_pushed(spark, odd):
    plan = _plan(tables.raw_lines(spark, odd, "landing/txn/"))
    assert "StringStartsWith(path,landing/txn/)" in plan


def _assert_summed_in_place(lines):
    top = next(i for i, s in enumerate(lines) if "HashAggregate(keys=[user_id" in s)
    gen = next(i for i, s in enumerate(lines) if "Generate explode" in s)
    # Between the per-(user, item) sum and the exploded contributions there
    # is no shuffle: the large intermediate never crosses the network.
    assert top < gen and not any("Exchange" in s for s in lines[top:gen])
    assert "BroadcastHashJoin" in "\n".join(lines[top:gen + 3])
