"""Downloaded bar history: merging re-downloads, latest bars, completeness, download
planning and the choice of contracts to collect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import pick_per_key
from fillwise.session import utc_time

#: Bar sizes in the order used to break ties (finest first).
BAR_SIZES = ("1 min", "5 mins", "1 hour", "1 day")

#: Longest request span per bar size, in days.
MAX_SPAN_DAYS = {"1 min": 7, "5 mins": 30, "1 hour": 30, "1 day": 365}

#: Exchanges whose contracts are collected.
COLLECTED_EXCHANGES = ("CME", "CBOT", "NYMEX", "COMEX", "EUREX", "HKFE")


def bar_size_rank(c: str = "bar_size") -> Column:
    expr = F.lit(len(BAR_SIZES))
    for i, s in reversed(list(enumerate(BAR_SIZES))):
        expr = F.when(F.col(c) == s, i).otherwise(expr)
    return expr


def merge_upsert_bars(bars: DataFrame) -> DataFrame:
    """One bar per (con_id, bar_size, bar_time): the latest download, ties by greatest
    close, then volume.  Idempotent: merging the result with any part of the input again
    gives the same rows."""
    merged = pick_per_key(bars, ["con_id", "bar_size", "bar_time"], ["downloaded_at", "close", "volume"])
    return merged.select(*bars.columns)


def latest_bar(bars: DataFrame) -> DataFrame:
    """Newest bar per (exchange, symbol) across sizes; ties by latest download, then the
    finer bar size."""
    order = [F.col("bar_time"), F.col("downloaded_at"), -bar_size_rank()]
    latest = pick_per_key(bars, ["exchange", "symbol"], order)
    return latest.select("exchange", "symbol", "con_id", "bar_size", "bar_time", "open", "high", "low", "close", "volume")


def data_quality_report(bars: DataFrame) -> DataFrame:
    """Completeness of hourly bars per contract between its first and last bar (null where
    no full hour lies between them)."""
    h = bars.where(F.col("bar_size") == "1 hour")
    a = h.groupBy("con_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("bar_time").alias("present"),
        F.min("bar_time").alias("first"),
        F.max("bar_time").alias("last"),
    )
    first_hour = F.date_trunc("hour", F.col("first") + F.expr("INTERVAL 3599999999 MICROSECONDS"))
    last_hour = F.date_trunc("hour", "last")
    expected = F.greatest(F.lit(0), F.floor((F.unix_seconds(last_hour) - F.unix_seconds(first_hour)) / 3600) + 1)
    a = a.withColumn("expected", expected.cast("bigint"))
    return a.select(
        "con_id",
        "expected",
        F.col("present").cast("bigint").alias("present"),
        (F.col("expected") - F.col("present")).cast("bigint").alias("missing"),
        (F.col("rows") - F.col("present")).cast("bigint").alias("duplicates"),
        (F.try_divide("present", "expected") * 100).alias("completion_pct"),
    )


def backfill_windows(contracts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Request windows per futures contract and bar size, walking back from ``end``."""
    sizes = F.array(*[F.struct(F.lit(k).alias("bar_size"), F.lit(v).alias("span")) for k, v in MAX_SPAN_DAYS.items()])
    total = (end - start).total_seconds()
    fut = contracts.where(F.col("sec_type") == "FUT").select("con_id", "symbol", F.explode(sizes).alias("s"))
    fut = fut.select("con_id", "symbol", F.col("s.bar_size").alias("bar_size"), F.col("s.span").alias("span"))
    n = F.ceil(F.lit(total) / (F.col("span") * 86400)).cast("int")
    w = fut.select("*", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("window_no"))
    span = F.make_dt_interval(F.col("span"))
    start, end = F.lit(utc_time(start)), F.lit(utc_time(end))
    w_end = end - span * (F.col("window_no") - 1)
    w_start = F.greatest(start, end - span * F.col("window_no"))
    return w.select(
        "con_id", "symbol", "bar_size", F.col("window_no").cast("int").alias("window_no"),
        w_start.alias("window_start"), w_end.alias("window_end"),
    )


def contracts_for_collection(contracts: DataFrame, limit: int = 50) -> DataFrame:
    """Contracts on the collected exchanges, first ``limit`` by exchange, symbol, con_id."""
    c = contracts.where(F.col("exchange").isin(*COLLECTED_EXCHANGES)).orderBy("exchange", "symbol", "con_id").limit(limit)
    rank = F.row_number().over(Window.orderBy("exchange", "symbol", "con_id"))
    return c.select(rank.cast("int").alias("rank"), "con_id", "symbol", "exchange", "sec_type")
