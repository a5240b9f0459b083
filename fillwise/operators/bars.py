"""Bars from ticks: time, tick-count, volume and range bars.

Time bars are a plain grouped aggregate over (con_id, bin); open and close are the
minimum and maximum of a struct led by the tick order, so the aggregate combines
map-side and a hot contract is spread over its many bins.  Tick and volume bars need a
tick's position or cumulative size within its contract; those come from the chunked
ordered scan.  Range bars depend on the bar's own open price; ``range_bars`` splits them by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions.ordered import ordered_scan
from fillwise.functions.ticks import TICK_ORDER, TICK_TOTAL_ORDER, clean_ticks
from fillwise.operators.range_bars import range_bars

BAR_COLUMNS = ["con_id", "bar_no", "start_ts", "end_ts", "open", "high", "low", "close", "volume"]
BAR_SCHEMA = (
    "con_id bigint, bar_no bigint, start_ts timestamp, end_ts timestamp, open double, "
    "high double, low double, close double, volume bigint"
)


def _ohlc_aggs(size_col: str = "size"):
    first = F.min(F.struct(*TICK_ORDER))
    last = F.max(F.struct(*TICK_ORDER))
    return [
        first.alias("__first"),
        last.alias("__last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum(F.coalesce(F.col(size_col), F.lit(0))).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    ]


def time_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """OHLCV per contract in fixed bins aligned to midnight UTC, labelled by bin start."""
    secs = minutes * 60
    bin_start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / secs) * secs)
    return (
        clean_ticks(ticks)
        .groupBy("con_id", bin_start.alias("bar_time"))
        .agg(*_ohlc_aggs())
        .select(
            "con_id",
            "bar_time",
            F.col("__first.price").alias("open"),
            "high",
            "low",
            F.col("__last.price").alias("close"),
            "volume",
            "ticks",
        )
    )


def _numbered_bars(numbered: DataFrame) -> DataFrame:
    return (
        numbered.groupBy("con_id", "bar_no")
        .agg(*_ohlc_aggs())
        .select(
            "con_id",
            "bar_no",
            F.col("__first.ts").alias("start_ts"),
            F.col("__last.ts").alias("end_ts"),
            F.col("__first.price").alias("open"),
            "high",
            "low",
            F.col("__last.price").alias("close"),
            "volume",
            "ticks",
        )
    )


def tick_bars(ticks: DataFrame, n: int = 100, chunk_unit: str = "hour") -> DataFrame:
    """Every ``n`` consecutive ticks of a contract form a bar; a short last group is dropped."""
    numbered = ordered_scan(
        clean_ticks(ticks),
        ["con_id"],
        F.date_trunc(chunk_unit, "ts"),
        TICK_TOTAL_ORDER,
        position="__k",
    ).withColumn("bar_no", (F.floor(F.col("__k") / n) + 1).cast("bigint"))
    return _numbered_bars(numbered).where(F.col("ticks") == n).select(*BAR_COLUMNS)


def volume_bars(ticks: DataFrame, n: int = 5000, chunk_unit: str = "hour") -> DataFrame:
    """A new bar starts each time the contract's cumulative size crosses a multiple of ``n``."""
    size = F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    scanned = ordered_scan(
        clean_ticks(ticks),
        ["con_id"],
        F.date_trunc(chunk_unit, "ts"),
        TICK_TOTAL_ORDER,
        sums=[("__cum", size)],
    )
    numbered = scanned.withColumn(
        "bar_no", (F.floor((F.col("__cum") - size) / n) + 1).cast("bigint")
    )
    return _numbered_bars(numbered).select(*BAR_COLUMNS)


def range_bars_plain(prices: list[float], sizes: list[int], range_size: float) -> list[tuple]:
    """Plain-Python range bars over one contract's ordered ticks (for checks)."""
    bars, cur = [], None
    for p, s in zip(prices, sizes):
        if cur is None:
            cur = [p, p, p, p, s]
            continue
        cur[1] = max(cur[1], p)
        cur[2] = min(cur[2], p)
        cur[3] = p
        cur[4] += s
        if abs(p - cur[0]) >= range_size:
            bars.append(tuple(cur))
            cur = [p, p, p, p, 0]
    return bars


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLCV bars with tick count and VWAP, for the regional bar tables.

    open: earliest tick by (ts, received_at), remaining ties lowest price; close: latest,
    ties highest price.  vwap = sum(price*size)/sum(size), null when no size traded.
    """
    size = F.coalesce(F.col("size"), F.lit(0))
    return (
        clean_ticks(ticks)
        .groupBy("con_id", F.date_trunc("minute", "ts").alias("bar_time"))
        .agg(
            F.max("symbol").alias("symbol"),
            F.max("exchange").alias("exchange"),
            F.min(F.struct(*TICK_ORDER)).alias("__first"),
            F.max(F.struct(*TICK_ORDER)).alias("__last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum(size).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("tick_count"),
            F.sum(F.col("price") * size).alias("__pv"),
        )
        .select(
            "con_id",
            "symbol",
            "exchange",
            "bar_time",
            F.col("__first.price").alias("open"),
            "high",
            "low",
            F.col("__last.price").alias("close"),
            "volume",
            "tick_count",
            F.when(F.col("volume") > 0, F.col("__pv") / F.col("volume")).alias("vwap"),
        )
    )


def resample(ticks: DataFrame, mode: str, contracts: DataFrame | None = None, **params) -> DataFrame:
    """Bars of the requested kind: 'time' (minutes=...), 'range' (ticks_per_range=...,
    needs contracts), 'tick' (n=...) or 'volume' (n=...)."""
    if mode == "time":
        return time_bars(ticks, **params)
    if mode == "range":
        if contracts is None:
            raise ValueError("range bars need the contracts table for min_tick")
        return range_bars(ticks, contracts, **params)
    if mode == "tick":
        return tick_bars(ticks, **params)
    if mode == "volume":
        return volume_bars(ticks, **params)
    raise ValueError(f"unknown bar mode: {mode}")
