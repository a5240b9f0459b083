"""Data collection and its backups: what to collect, what failed, what may be deleted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions.keys import pick_per_key
from fillwise.session import utc_time

BAR_SIZES = {"1m": "1 min", "5m": "5 mins", "1h": "1 hour", "1d": "1 day"}
BACKUP_DAYS = {"daily": 7, "weekly": 30, "monthly": 365}


def collection_failures(attempts: DataFrame, symbol: str | None = None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Contracts and days whose latest attempt did not succeed, with the number of attempts
    and the latest error; optionally one symbol and the days from ``start`` to ``end``."""
    if start is not None:
        attempts = attempts.where(F.col("target_date") >= F.lit(start))
    if end is not None:
        attempts = attempts.where(F.col("target_date") <= F.lit(end))
    order = F.struct("attempted_at", "attempt_id")
    found = attempts.groupBy("con_id", "target_date").agg(
        F.max_by(F.struct("symbol", "status", "attempted_at"), order).alias("last"),
        F.count("*").alias("attempts"),
        F.max_by("error_message", F.when(F.col("error_message").isNotNull(), order)).alias("error"),
    )
    failed = found.where(~F.col("last.status").eqNullSafe("success"))
    if symbol is not None:
        failed = failed.where(F.col("last.symbol") == symbol)
    return failed.select("con_id", "target_date", "last.symbol", "last.status", "attempts", "error", F.col("last.attempted_at").alias("last_attempt"))


def exchange_contract_map(intervals: DataFrame, contracts: DataFrame, exchanges: DataFrame, bars: DataFrame) -> DataFrame:
    """Every interval to collect of each active contract, its exchange and region, and how
    far its bars have been downloaded."""
    items = F.array_remove(F.array_distinct(F.transform(F.split("intervals", ","), lambda item: F.trim(item))), "")
    wanted = intervals.where("is_active = 'Y'").select("con_id", (F.col("is_live") == "Y").alias("is_live"), F.explode(items).alias("interval"))
    size = F.lit(None).cast("string")
    for name, bar_size in BAR_SIZES.items():
        size = F.when(F.col("interval") == name, bar_size).otherwise(size)
    had = bars.groupBy("con_id", "bar_size").agg(F.countDistinct("bar_time").alias("bars"), F.max("bar_time").alias("newest_bar"))
    known = wanted.join(contracts.select("con_id", "symbol", "exchange"), "con_id").join(exchanges.select("exchange", "region"), "exchange", "left")
    return known.withColumn("bar_size", size).join(had, ["con_id", "bar_size"], "left").select(
        "con_id", "interval", "symbol", "exchange", "region", "is_live", F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars"), "newest_bar"
    )


def backup_files_with_expiry(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The latest entry of each path, and whether its backup is past its retention."""
    expired = F.lit(False)
    for kind, days in BACKUP_DAYS.items():
        expired = F.when(F.col("backup_type") == kind, F.col("backup_time") < F.lit(utc_time(as_of) - dt.timedelta(days=days))).otherwise(expired)
    return pick_per_key(files, ["path"], ["written_at", "file_id"]).select(*files.columns, expired.alias("expired"))


def backup_stats(files: DataFrame) -> DataFrame:
    """Backups of each type, their files and bytes, and what expiry frees."""
    size = F.coalesce("size_bytes", F.lit(0))
    return files.groupBy("backup_type").agg(
        F.countDistinct("backup_time").alias("backups"),
        F.count("*").alias("files"),
        F.sum(size).alias("bytes"),
        F.min("backup_time").alias("oldest"),
        F.max("backup_time").alias("newest"),
        F.countDistinct(F.when(F.col("expired"), F.col("backup_time"))).alias("expired_backups"),
        F.coalesce(F.sum(F.when(F.col("expired"), size)), F.lit(0)).alias("freed_bytes"),
    )
