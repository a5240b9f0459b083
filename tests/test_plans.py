"""Plan checks over every batch query: no cartesian products or nested-loop joins, and
filters and column pruning reach the Parquet scans of the large tables."""

from __future__ import annotations

import inspect

import pytest

from fillwise.plans import desk, instruments, market, operations, trading

BATCH_PLANS = [
    (name, func)
    for module in (market, trading, operations, instruments, desk)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,func", BATCH_PLANS, ids=[n for n, _ in BATCH_PLANS])
def test_no_all_pairs_joins(spark, sf_small, name, func):
    plan = _physical_plan(func(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_day_filter_reaches_the_scan(spark, sf_small):
    plan = _physical_plan(trading.key_events(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "executions" in line]
    assert any("GreaterThanOrEqual(time," in line and "LessThan(time," in line for line in scans)


def test_projection_is_pruned(spark, sf_small):
    plan = _physical_plan(operations.job_hourly_pattern(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "error_message" not in scan and "result_summary" not in scan
