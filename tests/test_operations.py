"""Job statistics, integrity checks and bus-derived views against DuckDB and hand cases."""

from __future__ import annotations

import datetime as dt

import pytest

from fillwise.operators import integrity, jobs
from fillwise.plans import operations

SQL_CHECKED = [
    operations.job_stats,
    operations.job_daily_stats,
    operations.job_overall_stats,
    operations.job_hourly_pattern,
    operations.job_trend,
    operations.recent_job_errors,
    operations.monitoring_overview,
    operations.job_threshold_violations,
    operations.job_performance_report,
    operations.find_duplicates,
    operations.remove_duplicates,
    operations.orphan_executions,
    operations.invalid_symbols,
    operations.invalid_conids,
    operations.open_orders_status,
    operations.order_validation_quarantine,
    operations.cascade_delete_orders,
    operations.connection_downtime,
    operations.connection_quality,
    operations.recent_alerts,
]


def test_exact_percentiles(spark):
    # made-up job runs for the test
    t = dt.datetime(2024, 6, 25)
    runs = spark.createDataFrame(
        [(i, "data_sync", t, None, float(d), "success", None, None) for i, d in enumerate([1, 2, 3, 4])],
        "run_id bigint, job_name string, start_time timestamp, end_time timestamp, duration_seconds double, "
        "status string, result_summary string, error_message string",
    )
    r = jobs.job_stats(runs, "2024-06-30 00:00:00").first()
    assert r.p50 == pytest.approx(2.5) and r.p95 == pytest.approx(3.85)


def test_orphans_are_found_without_a_join_of_order_ids(spark, capsys):
    """No task gathers the order ids of fills and of orders side by side."""
    # made-up order ids for the test
    fills = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "order_id bigint")
    orders = spark.createDataFrame([(3,), (3,), (4,), (None,)], "order_id bigint")
    found = integrity.orphan_executions(fills, orders)
    found.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2)]


MSG_SCHEMA = "msg_id bigint, channel string, payload string, received_at timestamp"
