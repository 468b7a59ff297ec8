"""Plan shape: no Python evaluation, pruned scans, pushed filters, no one-task window over readings."""

from __future__ import annotations

import inspect

import pytest

from telemetra.operators import ingest
from telemetra.session import read_table
from telemetra.plans import analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(analytics.sound_kpis(spark, sf0001))
    assert "ReadSchema: struct<LAeq:string>" in plan


def test_time_filter_reaches_the_scan(spark, sf0001):
    df = analytics.filter_time_range(spark, sf0001, start="2024-11-05", end="2024-11-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_moving_average_windows_per_block(spark, sf0001):
    plan = _plan(analytics.moving_average(spark, sf0001))
    assert "_block" in plan
    # The only unpartitioned window is over per-partition counts (one row per partition).
    assert plan.count("SinglePartition") <= 1


def test_json_is_parsed_once_per_level(spark, sf0001):
    assert _plan(ingest.rejected_records(ingest.prepare_records(read_table(spark, sf0001, "envelopes")))).count("from_json") == 4
