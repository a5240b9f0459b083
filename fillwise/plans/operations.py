"""Operations jobs over a folder of tables: batch-job statistics, integrity checks,
order status and validation, connection health and alerts from the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillwise.operators import bus, documents, integrity, jobs, reports
from fillwise.plans import writers
from fillwise.session import fresh_dir
from fillwise.sources.tables import Tables

JOBS_AS_OF = "2024-06-30 00:00:00"
JOBS_REPORT_DAY = "2024-03-15"
ARCHIVE_BEFORE = "2024-02-01 00:00:00"


def job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-job statistics over the last seven days."""
    return jobs.job_stats(Tables(spark, data_dir).job_runs, JOBS_AS_OF, days=7)


def job_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and day: runs, average duration, successes."""
    return jobs.job_daily_stats(Tables(spark, data_dir).job_runs)


def job_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over the last seven days."""
    return jobs.job_overall_stats(Tables(spark, data_dir).job_runs, JOBS_AS_OF, days=7)


def job_hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and average duration per job and hour of day."""
    return jobs.job_hourly_pattern(Tables(spark, data_dir).job_runs)


def job_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration trend per job over the last thirty days."""
    return jobs.job_trend(Tables(spark, data_dir).job_runs, JOBS_AS_OF, days=30)


def recent_job_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five newest failures per job."""
    return jobs.recent_job_errors(Tables(spark, data_dir).job_runs, n=5)


def monitoring_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run per job."""
    return jobs.monitoring_overview(Tables(spark, data_dir).job_runs)


def job_threshold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs over their job's duration threshold."""
    return jobs.job_threshold_violations(spark, Tables(spark, data_dir).job_runs)


def job_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded per-job report of one day."""
    return jobs.job_performance_report(spark, Tables(spark, data_dir).job_runs, JOBS_REPORT_DAY)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys of fills, order updates and bars."""
    t = Tables(spark, data_dir)
    return integrity.find_duplicates(t.executions, t.order_updates, t.bar_history)


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills with one row per exec_id."""
    return integrity.remove_duplicates(Tables(spark, data_dir).executions)


def orphan_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on fills without order history; their number and five of them are appended to the
    integrity log."""
    t, store = Tables(spark, data_dir), fresh_dir(spark, "orphans")
    integrity.orphan_executions(t.executions, t.order_updates).write.parquet(f"{store}/orphans")
    found = spark.read.parquet(f"{store}/orphans")
    writers.append_findings(spark, reports.reference_findings(found, "orphan_order_ids", "order_id"), f"{store}/integrity_log")
    return found


def invalid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order symbols missing from the contract master."""
    t = Tables(spark, data_dir)
    return integrity.invalid_symbols(t.order_updates, t.contracts)


def invalid_conids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract ids on bars, ticks and positions missing from the contract master."""
    t = Tables(spark, data_dir)
    return integrity.invalid_conids(t.bar_history, t.price_ticks, t.position_snapshots, t.contracts)


def open_orders_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order."""
    return integrity.open_orders_status(Tables(spark, data_dir).order_updates)


def order_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with validity and the first failing rule."""
    return integrity.order_validation_quarantine(Tables(spark, data_dir).order_updates)


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills unlinked from orders archived before February 2024."""
    t = Tables(spark, data_dir)
    return integrity.cascade_delete_orders(t.order_updates, t.executions, ARCHIVE_BEFORE)


def connection_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker connection outages."""
    return bus.connection_downtime(Tables(spark, data_dir).bus_messages)


def connection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily connection quality grade."""
    return bus.connection_quality(Tables(spark, data_dir).bus_messages)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty newest alerts."""
    return bus.recent_alerts(Tables(spark, data_dir).bus_messages, n=50, only_critical=False)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every bus message's payload, at any depth."""
    return documents.message_fields(Tables(spark, data_dir).bus_messages)
