"""Jobs that apply a keyed change to a stored table and return the table as written:
positions sync, bar merge, holiday insert, fill de-duplication, order archive-delete and
order quarantine.

Each job keeps its tables under a fresh folder of the session's checkpoint root, writes
the new contents to staging first and then replaces the affected partitions, and writes
a small report table beside them.  The rows returned are the rows of the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.functions.keys import pick_per_key
from fillwise.operators import calendars, downloads, execution_quality, gaps, integrity, upserts
from fillwise.session import fresh_dir
from fillwise.sources import sinks
from fillwise.sources.tables import Tables

ARCHIVE_BEFORE = "2024-02-01 00:00:00"
HOLIDAY_YEAR = 2026


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest non-zero broker positions into the positions table.

    The table starts as the oldest snapshot per key; incoming keys replace position,
    average cost, price and updated_at and become active; keys not incoming stay as they
    were.  The synced table is written and read back.
    """
    snaps = Tables(spark, data_dir).position_snapshots
    store = fresh_dir(spark, "positions")
    current = pick_per_key(snaps, ["account_id", "con_id"], ["updated_at"], latest=False).select(
        "account_id", "con_id", "symbol", "position", "avg_cost", "market_price",
        (F.col("position") != 0).alias("is_active"), "updated_at",
    )
    current.write.mode("overwrite").parquet(f"{store}/positions_v0")
    merged = upserts.positions_upsert(snaps)
    merged.write.mode("overwrite").parquet(f"{store}/positions")
    return spark.read.parquet(f"{store}/positions").select(*upserts.POSITION_COLUMNS)


def merge_bar_downloads(spark: SparkSession, bars: DataFrame, table: str, staging: str) -> DataFrame:
    """Merge bar downloads into the bar table at ``table`` (partitioned by bar size and
    date): per (con_id, bar_size, bar_time) the latest download wins, against both the
    batch and the stored rows.  Merging the same downloads again changes nothing."""
    incoming = downloads.merge_upsert_bars(bars)
    schema = incoming.withColumn("bar_date", F.to_date("bar_time")).schema
    if sinks.table_exists(spark, table):
        stored = sinks.read_partitioned(spark, table, schema).select(*bars.columns)
        touched = incoming.select("bar_size", F.to_date("bar_time").alias("bar_date")).distinct()
        current = stored.withColumn("bar_date", F.to_date("bar_time")).join(touched, ["bar_size", "bar_date"], "left_semi")
        incoming = downloads.merge_upsert_bars(current.select(*bars.columns).unionByName(incoming))
    rows = incoming.withColumn("bar_date", F.to_date("bar_time"))
    if sinks.table_exists(spark, table):
        sinks.overwrite_partitions(spark, rows, table, ["bar_size", "bar_date"], staging)
    else:
        sinks.write_partitioned(rows, table, ["bar_size", "bar_date"])
    return sinks.read_partitioned(spark, table, schema).select(*bars.columns)


def merge_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping bar downloads into the bar table, partitioned by bar size and
    date; merging the same downloads again leaves the table unchanged."""
    bars = Tables(spark, data_dir).bar_history
    store = fresh_dir(spark, "bars-merge")
    return merge_bar_downloads(spark, bars, f"{store}/bars", f"{store}/_staging")


def holiday_calendar_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert next year's fixed-date holidays into the calendar (existing dates ignored),
    stamping created_at and updated_at on the inserted rows; returns the inserted rows."""
    hol = Tables(spark, data_dir).market_holidays
    store = fresh_dir(spark, "holidays")
    new = calendars.fixed_holidays_for_year(hol, HOLIDAY_YEAR)
    stamp = F.lit(_now())
    rows = new.select(
        "market", "holiday_date", "holiday_name", "is_fixed", F.lit(None).cast("string").alias("description"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    rows.write.mode("overwrite").parquet(f"{store}/inserted")
    hol.unionByName(spark.read.parquet(f"{store}/inserted")).write.mode("overwrite").parquet(f"{store}/market_holidays")
    return spark.read.parquet(f"{store}/inserted").select("market", "holiday_date", "holiday_name", "is_fixed")


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fill table with one row per exec_id and report the rows removed per
    kind (fills, order updates, bars) and in total."""
    t = Tables(spark, data_dir)
    store = fresh_dir(spark, "dedupe")
    kept = integrity.remove_duplicates(t.executions)
    kept = kept.withColumn("trade_date", F.to_date("time"))
    sinks.write_partitioned(kept, f"{store}/executions", ["trade_date"])
    report = integrity.duplicate_report(t.executions, t.order_updates, t.bar_history)
    total = report.agg(F.sum("removed").cast("bigint").alias("removed")).select(F.lit("total").alias("kind"), "removed")
    report.unionByName(total).write.mode("overwrite").parquet(f"{store}/report")
    return sinks.read_partitioned(spark, f"{store}/executions", kept.schema).select(*t.executions.columns)


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive-delete orders last updated before February 2024: their status history is
    removed, the order reference on their fills is cleared, and the rows deleted and fills
    unlinked are reported.  Returns the fills' (exec_id, original and new order_id)."""
    t = Tables(spark, data_dir)
    store = fresh_dir(spark, "archive-delete")
    remaining = integrity.remaining_order_history(t.order_updates, ARCHIVE_BEFORE)
    remaining.write.mode("overwrite").parquet(f"{store}/order_updates")
    links = integrity.cascade_delete_orders(t.order_updates, t.executions, ARCHIVE_BEFORE)
    links.write.mode("overwrite").parquet(f"{store}/fill_links")
    written = spark.read.parquet(f"{store}/fill_links")
    deleted = t.order_updates.agg(F.count(F.lit(1)).alias("n")).first()["n"] - spark.read.parquet(f"{store}/order_updates").count()
    unlinked = written.where(F.col("order_id").isNull() & F.col("original_order_id").isNotNull()).count()
    sinks.append_rows(spark, [(_now(), int(deleted), int(unlinked))], "run_at timestamp, history_rows_deleted bigint, fills_unlinked bigint", f"{store}/report")
    return written


def order_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every order row and write the invalid ones, with their reason, to the
    quarantine table; returns all rows with their validity."""
    orders = Tables(spark, data_dir).order_updates
    store = fresh_dir(spark, "quarantine")
    checked = integrity.order_validation_quarantine(orders)
    checked.write.mode("overwrite").parquet(f"{store}/checked")
    out = spark.read.parquet(f"{store}/checked")
    out.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{store}/order_quarantine")
    return out


BAR_ORIGIN = ["con_id", "bar_size", "bar_time", "open", "high", "low", "close", "volume", "ticks", "origin"]
REPAIRED_BARS = (
    "con_id bigint, bar_size string, bar_time timestamp, open double, high double, low double, close double, "
    "volume bigint, ticks bigint, origin string, bar_date date"
)


def repair_bar_table(spark: SparkSession, ticks: DataFrame, table: str) -> int:
    """Add the bars that the bar table lacks, rebuilt from ``ticks``; returns how many.  The table
    has its own bars by then, so repairing it again adds none."""
    stored = spark.read.schema(REPAIRED_BARS).parquet(table)
    staged = f"{fresh_dir(spark, 'rebuilt-bars')}/bars"
    gaps.missing_bars(stored, ticks).withColumn("origin", F.lit("rebuilt")).select(*BAR_ORIGIN).write.parquet(staged)
    found = spark.read.schema(REPAIRED_BARS).parquet(staged)
    sinks.write_partitioned(found.withColumn("bar_date", F.to_date("bar_time")), table, ["bar_date"], mode="append")
    return found.count()


def bar_gap_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar history with one bar for each contract, size and time, each marked as
    ``downloaded`` or ``rebuilt``, and return the rebuilt ones."""
    t = Tables(spark, data_dir)
    table = f"{fresh_dir(spark, 'repaired-bars')}/bars"
    bars = downloads.merge_upsert_bars(t.bar_history).withColumns({"ticks": F.lit(None).cast("bigint"), "origin": F.lit("downloaded")}).select(*BAR_ORIGIN)
    sinks.write_partitioned(bars.withColumn("bar_date", F.to_date("bar_time")), table, ["bar_date"], mode="append")
    repair_bar_table(spark, t.price_ticks, table)
    return spark.read.schema(REPAIRED_BARS).parquet(table).where("origin = 'rebuilt'").select(*BAR_ORIGIN[:-1])


INTEGRITY_LOG = "check_type string, symbol string, exec_id string, issue_type string, old_value string, new_value string, details string, checked_at timestamp"


def append_findings(spark: SparkSession, findings: DataFrame, log: str) -> int:
    """Append ``findings`` (the columns of the integrity log but ``checked_at``) to the log, without
    those that it holds already; returns how many were new."""
    names = [c for c in findings.columns]
    staged = f"{fresh_dir(spark, 'findings')}/rows"
    new = findings.dropDuplicates()
    if sinks.table_exists(spark, log):
        held = spark.read.schema(INTEGRITY_LOG).parquet(log).select(*(F.col(c).alias(f"held_{c}") for c in names))
        same = F.lit(True)
        for c in names:
            same = same & F.col(c).eqNullSafe(F.col(f"held_{c}"))
        new = new.join(held, same, "left_anti")
    new.withColumn("checked_at", F.lit(_now())).write.parquet(staged)
    found = spark.read.schema(INTEGRITY_LOG).parquet(staged)
    found.write.mode("append").parquet(log)
    return found.count()


def order_findings(differences: DataFrame) -> DataFrame:
    """Differences between orders and fills as rows of the integrity log."""
    null = F.lit(None).cast("string")
    return differences.select(
        F.lit("order").alias("check_type"),
        null.alias("symbol"),
        null.alias("exec_id"),
        F.concat(F.lit("order_"), F.col("issue")).alias("issue_type"),
        F.col("reported").cast("string").alias("old_value"),
        F.col("executed").cast("string").alias("new_value"),
        F.to_json(F.struct("order_id", "difference")).alias("details"),
    )


def order_fill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose reported filled quantity isn't the sum of their fills; each difference is
    appended to the integrity log once."""
    t = Tables(spark, data_dir)
    store = fresh_dir(spark, "order-check")
    execution_quality.order_fill_reconciliation(t.executions, t.order_updates).write.parquet(f"{store}/differences")
    found = spark.read.parquet(f"{store}/differences")
    append_findings(spark, order_findings(found), f"{store}/integrity_log")
    return found
