"""Batch-job execution statistics over the run history.

Runs logged twice under a new run_id are counted as stored.  Percentiles are exact
(``percentile``, linear interpolation), not approximate.  Per-job windows run over one
row per job and day, never over raw runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwise.session import utc_time

#: Duration thresholds in seconds per job; jobs not listed have none.
JOB_THRESHOLDS = {
    "init_contract_data": 300,
    "add_future_months": 180,
    "collect_time_data": 600,
    "data_integrity_check": 1800,
    "partition_management": 600,
    "daily_statistics": 900,
    "compression_policy": 3600,
    "data_sync": 1800,
}


def thresholds(spark: SparkSession) -> DataFrame:
    """The threshold table (a fixed handful of rows, broadcast wherever it is joined)."""
    rows = [(k, float(v)) for k, v in JOB_THRESHOLDS.items()]
    return spark.createDataFrame(rows, "job_name string, threshold double")


def _window(runs: DataFrame, as_of, days: int) -> DataFrame:
    t = utc_time(as_of)
    return runs.where((F.col("start_time") >= F.lit(t - dt.timedelta(days=days))) & (F.col("start_time") < F.lit(t)))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def job_stats(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per job over [as_of - days, as_of): runs, outcomes, duration mean/min/max, exact
    median and 95th percentile, success rate."""
    r = _window(runs, as_of, days)
    d = F.col("duration_seconds")
    a = r.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        _count_if(F.col("status") == "success").alias("success"),
        _count_if(F.col("status") == "failed").alias("failed"),
        F.avg(d).alias("avg_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
        F.percentile(d, F.lit(0.5)).alias("p50"),
        F.percentile(d, F.lit(0.95)).alias("p95"),
    )
    return a.withColumn("success_rate", F.col("success") / F.col("runs") * 100)


def job_daily_stats(runs: DataFrame) -> DataFrame:
    """Per job and UTC day: runs, average duration, successes."""
    return runs.groupBy("job_name", F.to_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg("duration_seconds").alias("avg_duration"),
        _count_if(F.col("status") == "success").alias("success"),
    )


def job_overall_stats(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Totals over the window: runs, distinct jobs, average and total duration, success %."""
    r = _window(runs, as_of, days)
    a = r.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_runs"),
        F.countDistinct("job_name").cast("bigint").alias("jobs"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.sum("duration_seconds").alias("total_duration"),
        _count_if(F.col("status") == "success").alias("ok"),
    )
    return a.select(
        "total_runs",
        "jobs",
        "avg_duration",
        "total_duration",
        F.when(F.col("total_runs") > 0, F.col("ok") / F.col("total_runs") * 100).otherwise(0.0).alias("success_rate"),
    )


def job_hourly_pattern(runs: DataFrame) -> DataFrame:
    """Per job and UTC hour of day: run count and average duration."""
    return runs.groupBy("job_name", F.hour("start_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"), F.avg("duration_seconds").alias("avg_duration")
    )


def job_trend(runs: DataFrame, as_of, days: int = 30, span: int = 7, band: float = 10.0) -> DataFrame:
    """First versus last ``span`` daily average durations of the window per job."""
    r = _window(runs, as_of, days)
    daily = (
        r.groupBy("job_name", F.to_date("start_time").alias("day"))
        .agg(
            F.avg("duration_seconds").alias("avg_d"),
            (_count_if(F.col("status") == "success") / F.count(F.lit(1)) * 100).alias("rate"),
        )
        .where(F.col("avg_d").isNotNull())
    )
    w = Window.partitionBy("job_name")
    ranked = daily.withColumn("asc", F.row_number().over(w.orderBy("day"))).withColumn(
        "desc", F.row_number().over(w.orderBy(F.desc("day")))
    )
    a = ranked.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg(F.when(F.col("asc") <= span, F.col("avg_d"))).alias("first7"),
        F.avg(F.when(F.col("desc") <= span, F.col("avg_d"))).alias("last7"),
        F.max(F.when(F.col("desc") == 1, F.col("avg_d"))).alias("latest_avg"),
        F.avg("rate").alias("mean_success_rate"),
    ).where(F.col("days") >= span)
    change = F.try_divide(F.col("last7") - F.col("first7"), "first7") * 100
    trend = F.when(change > band, "increasing").when(change < -band, "decreasing").otherwise("stable")
    return a.select(
        "job_name", "days", "first7", "last7", change.alias("change_pct"), trend.alias("trend"), "latest_avg",
        "mean_success_rate",
    )


def recent_job_errors(runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest failed runs per job (ties: larger run_id first)."""
    w = Window.partitionBy("job_name").orderBy(F.desc("start_time"), F.desc("run_id"))
    failed = runs.where(F.col("status") == "failed")
    return (
        failed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("job_name", F.col("rank").cast("int").alias("rank"), "run_id", "start_time", "error_message")
    )


def monitoring_overview(runs: DataFrame) -> DataFrame:
    """Latest run per job (ties: larger run_id) and the job's total run count."""
    last = F.max(F.struct("start_time", "run_id", "end_time", "status", "duration_seconds")).alias("__l")
    a = runs.groupBy("job_name").agg(last, F.count(F.lit(1)).cast("bigint").alias("runs_total"))
    return a.select(
        "job_name",
        F.col("__l.run_id").alias("run_id"),
        F.col("__l.start_time").alias("start_time"),
        F.col("__l.end_time").alias("end_time"),
        F.col("__l.status").alias("status"),
        F.col("__l.duration_seconds").alias("duration_seconds"),
        "runs_total",
    )


def with_thresholds(spark: SparkSession, runs: DataFrame) -> DataFrame:
    return runs.join(F.broadcast(thresholds(spark)), "job_name", "left")


def job_threshold_violations(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Runs whose duration exceeded the job's threshold, with the excess."""
    j = with_thresholds(spark, runs).where(F.col("duration_seconds") > F.col("threshold"))
    return j.select(
        "run_id", "job_name", "start_time", "duration_seconds", "threshold",
        (F.col("duration_seconds") - F.col("threshold")).alias("exceeded_by"),
    )


def job_performance_report(spark: SparkSession, runs: DataFrame, day) -> DataFrame:
    """One day's per-job report: outcomes, success rate, duration statistics, threshold
    violations and a grade (EXCELLENT / GOOD / FAIR / POOR)."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    r = runs.where(
        (F.col("start_time") >= F.lit(d))
        & (F.col("start_time") < F.lit(d + dt.timedelta(days=1)))
        & F.col("status").isin("success", "failed")
    )
    r = with_thresholds(spark, r)
    dur = F.col("duration_seconds")
    a = r.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        _count_if(F.col("status") == "success").alias("success"),
        _count_if(F.col("status") == "failed").alias("failed"),
        F.avg(dur).alias("mean_duration"),
        F.min(dur).alias("min_duration"),
        F.max(dur).alias("max_duration"),
        F.percentile(dur, F.lit(0.5)).alias("median_duration"),
        F.stddev_samp(dur).alias("sd"),
        F.count(dur).alias("nd"),
        _count_if(dur > F.col("threshold")).alias("violations"),
    )
    rate = F.col("success") / F.col("runs") * 100
    a = a.withColumn("success_rate", rate)
    grade = (
        F.when((F.col("success_rate") >= 95) & (F.col("violations") == 0), "EXCELLENT")
        .when((F.col("success_rate") >= 90) & (F.col("violations") <= 1), "GOOD")
        .when(F.col("success_rate") >= 80, "FAIR")
        .otherwise("POOR")
    )
    return a.select(
        "job_name", "runs", "success", "failed", "success_rate", "mean_duration", "min_duration", "max_duration",
        "median_duration",
        F.when(F.col("nd") == 1, 0.0).otherwise(F.col("sd")).alias("stdev_duration"),
        "violations",
        grade.alias("grade"),
    )
