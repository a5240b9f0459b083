"""Table maintenance reports: sync verification, retention, archive period keys and
storage statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import attach_row
from fillwise.session import utc_time

#: Retention of downloaded bars per bar size, in days.
BAR_RETENTION_DAYS = {"1 min": 7, "5 mins": 30, "1 hour": 90, "1 day": 365}
#: Retention of executions, in days.
EXECUTION_RETENTION_DAYS = 180


def sync_count_verification(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: source rows, rows of the de-duplicated copy, difference, % and status
    ('ok' under 1 %)."""
    out = None
    for name, df in tables.items():
        src = df.agg(F.count(F.lit(1)).alias("source_rows"))
        dst = df.distinct().agg(F.count(F.lit(1)).alias("target_rows"))
        row = attach_row(src, dst).select(F.lit(name).alias("table_name"), "source_rows", "target_rows")
        out = row if out is None else out.unionByName(row)
    diff = F.abs(F.col("source_rows") - F.col("target_rows"))
    pct = F.when(F.col("source_rows") == 0, 0.0).otherwise(diff / F.col("source_rows") * 100)
    return out.select(
        "table_name",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("target_rows").cast("bigint").alias("target_rows"),
        diff.cast("bigint").alias("diff"),
        pct.alias("diff_pct"),
        F.when(pct < 1, "ok").otherwise("mismatch").alias("status"),
    )


def bar_cutoff(as_of: dt.datetime) -> Column:
    """Per-row retention cutoff of a bar by its size; null (keep) for unknown sizes."""
    expr = F.lit(None).cast("timestamp")
    for size, days in BAR_RETENTION_DAYS.items():
        expr = F.when(F.col("bar_size") == size, F.lit(utc_time(as_of) - dt.timedelta(days=days))).otherwise(expr)
    return expr


def execution_cutoff(as_of: dt.datetime) -> Column:
    return F.lit(utc_time(as_of) - dt.timedelta(days=EXECUTION_RETENTION_DAYS))


def retention_report(bars: DataFrame, executions: DataFrame, bars_kept: DataFrame, executions_kept: DataFrame) -> DataFrame:
    """Rows before, deleted and kept per bar size and for executions, by counting both."""

    def counts(bars: DataFrame, executions: DataFrame, name: str) -> DataFrame:
        b = bars.groupBy("bar_size").agg(F.count("*").alias(name)).select(F.lit("bar_history").alias("table_name"), "bar_size", name)
        e = executions.agg(F.count("*").alias(name)).select(F.lit("executions").alias("table_name"), F.lit(None).cast("string").alias("bar_size"), name)
        return b.unionByName(e)

    before, kept = counts(bars, executions, "rows_before"), counts(bars_kept, executions_kept, "rows_kept").toDF("t", "s", "rows_kept")
    both = before.join(kept, (F.col("table_name") == F.col("t")) & F.col("bar_size").eqNullSafe(F.col("s")), "left")
    left = F.coalesce("rows_kept", F.lit(0).cast("bigint"))
    return both.select("table_name", "bar_size", "rows_before", (F.col("rows_before") - left).alias("rows_deleted"), left.alias("rows_kept"))


def period_keys(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Daily, Monday-start weekly, monthly and yearly keys from the UTC date of ``time_col``."""
    d = F.to_date(time_col)
    monday = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return df.select(
        *df.columns,
        F.date_format(d, "yyyyMMdd").alias("day_key"),
        F.date_format(monday, "yyyyMMdd").alias("week_key"),
        F.date_format(d, "yyyyMM").alias("month_key"),
        F.date_format(d, "yyyy").alias("year_key"),
    )


#: Age after which a table's day partitions count as compressible, in days.
COMPRESS_AFTER_DAYS = {"executions": 30, "price_ticks": 7, "bar_history": 30}


def storage_stats(tables: dict[str, tuple[DataFrame, str]], top: int = 3) -> DataFrame:
    """Per table: rows, bytes and files on disk, day partitions, oldest and newest data,
    the share of day partitions old enough to compress, and the largest partitions.

    File sizes come from the scan's ``_metadata`` column; everything is one aggregate
    per table plus one per (table, day).
    """
    out = None
    for name, (df, time_col) in tables.items():
        meta = df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("size"),
            F.to_date(time_col).alias("day"),
            F.col(time_col).alias("t"),
        )
        files = meta.groupBy("file").agg(F.max("size").alias("size")).agg(
            F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
        )
        days = meta.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
        newest_day = days.agg(F.max("day").alias("newest_day"))
        age = COMPRESS_AFTER_DAYS.get(name, 30)
        w = Window.orderBy(F.desc("n"), "day")
        largest = (
            days.withColumn("rk", F.row_number().over(w))
            .where(F.col("rk") <= top)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("rk"), F.col("day"), F.col("n").alias("rows")))).alias("largest"))
            .select(F.transform("largest", lambda x: F.struct(x["day"].alias("day"), x["rows"].alias("rows"))).alias("largest_partitions"))
        )
        per_day = attach_row(days, newest_day)
        share = per_day.agg(
            F.count(F.lit(1)).alias("partitions"),
            F.try_divide(F.count(F.when(F.col("day") < F.date_sub("newest_day", age), 1)), F.count(F.lit(1))).alias("compressible_share"),
        )
        span = meta.agg(F.count(F.lit(1)).alias("rows"), F.min("t").alias("oldest"), F.max("t").alias("newest"))
        row = span
        for part in (files, share, largest):
            row = attach_row(row, part)
        row = row.select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("bytes").cast("bigint").alias("bytes"),
            F.col("files").cast("bigint").alias("files"),
            F.col("partitions").cast("bigint").alias("partitions"),
            "oldest",
            "newest",
            "compressible_share",
            "largest_partitions",
        )
        out = row if out is None else out.unionByName(row)
    return out
