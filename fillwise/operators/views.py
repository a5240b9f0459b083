"""Dashboard list views and small helpers: paged fills, live positions, current orders,
the activity feed, job summaries, the market overview and time-range filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_fills, latest_fills_between, latest_positions
from fillwise.functions.ticks import daily_closes
from fillwise.operators import bus, integrity

#: Lower bound of a dashboard time range, in days before the as-of date ('all': none).
TIME_RANGES = {"1d": 1, "1w": 7, "1m": 30, "3m": 90, "6m": 180, "1y": 365, "all": None}


def list_trades(executions: DataFrame, symbol: str | None = None, start=None, end=None, skip: int = 0, limit: int = 100) -> DataFrame:
    """Fills newest first (ties by exec_id), optionally one symbol and a time range
    [start, end), paged by ``skip`` and ``limit``."""
    f = latest_fills(executions)
    if symbol is not None:
        f = f.where(F.col("symbol") == symbol)
    if start is not None:
        f = f.where(F.col("time") >= F.lit(start))
    if end is not None:
        f = f.where(F.col("time") < F.lit(end))
    return f.orderBy(F.desc("time"), F.desc("exec_id")).offset(skip).limit(limit)


def time_range_filter(executions: DataFrame, time_range: str, as_of: dt.date) -> DataFrame:
    """Fills on or after the lower bound of a dashboard range ('1d' .. '1y', 'all')."""
    days = TIME_RANGES[time_range]
    if days is None:
        return latest_fills(executions)
    return latest_fills_between(executions, as_of - dt.timedelta(days=days), as_of + dt.timedelta(days=1))


def live_positions(snapshots: DataFrame) -> DataFrame:
    """Non-zero latest positions in the live shape, ordered by symbol."""
    p = latest_positions(snapshots).where(F.col("position") != 0)
    return p.select(
        "account_id", "con_id", "symbol",
        F.col("position").cast("double").alias("quantity"),
        F.col("avg_cost").cast("double").alias("avg_cost"),
        "market_price",
        F.col("market_value").cast("double").alias("market_value"),
        F.col("unrealized_pnl").cast("double").alias("unrealized_pnl"),
        F.col("realized_pnl").cast("double").alias("realized_pnl"),
        "exchange",
    ).orderBy("symbol", "account_id", "con_id")


def list_orders(order_updates: DataFrame, status: str | None = None, symbol: str | None = None, limit: int | None = None) -> DataFrame:
    """Current orders (latest status), optionally filtered, newest first; all of them
    unless a ``limit`` is given."""
    o = integrity.open_orders_status(order_updates)
    if status is not None:
        o = o.where(F.col("status") == status)
    if symbol is not None:
        o = o.where(F.col("symbol") == symbol)
    o = o.orderBy(F.desc("last_update"), F.desc("order_id"))
    return o if limit is None else o.limit(limit)


def activity_feed(messages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest trade and alert messages with their event type."""
    rows = bus.event_log_rows(bus.first_delivery(messages))
    top = rows.orderBy(F.desc("received_at"), F.desc("msg_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("received_at"), F.desc("msg_id")))
    return top.select(rank.cast("int").alias("rank"), "msg_id", "channel", "event_type", "received_at")


def job_summary(runs: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures and mean duration, most-run first."""
    a = runs.groupBy("job_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count(F.when(F.col("status") == "success", 1)).cast("bigint").alias("success"),
        F.count(F.when(F.col("status") == "failed", 1)).cast("bigint").alias("failed"),
        F.avg("duration_seconds").alias("avg_duration"),
    )
    return a.orderBy(F.desc("runs"), "job_name")


def market_overview(ticks: DataFrame) -> DataFrame:
    """The benchmark contract (most ticks): latest daily close, change and % change against
    the previous close, and a sentiment label."""
    bench = (
        ticks.where(F.col("price") > 0).groupBy("con_id").count().orderBy(F.desc("count"), "con_id").limit(1).select("con_id")
    )
    closes = daily_closes(ticks).join(F.broadcast(bench), "con_id")
    w = Window.partitionBy("con_id").orderBy(F.desc("day"))
    c = closes.withColumn("prev", F.lead("close").over(w)).withColumn("rk", F.row_number().over(w)).where("rk = 1")
    change = F.col("close") - F.col("prev")
    pct = F.when(F.col("prev") != 0, change / F.col("prev") * 100)
    return c.select(
        "con_id", "day", F.col("close").alias("price"), change.alias("change"), pct.alias("change_pct"),
        F.when(change > 0, "bullish").when(change < 0, "bearish").otherwise("neutral").alias("sentiment"),
    )


def week_of_year_sunday(c: Column) -> Column:
    """Week of the year with weeks starting on Sunday (days before the first Sunday are
    week 0)."""
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def scalar_suite(executions: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per fill exercising the scalar functions the jobs rely on: dates and
    truncations, period and partition names, age, interval arithmetic, number formatting,
    null-safe division, string slicing and JSON round trips."""
    f = latest_fills(executions)
    price = F.col("executed_price").cast("double")
    qty = F.col("executed_qty").cast("double")
    pnl = F.coalesce(F.col("realized_pnl"), F.lit(0)).cast("double")
    return f.select(
        "exec_id",
        F.to_date("time").alias("trade_date"),
        F.date_trunc("day", "time").alias("day_start"),
        F.date_trunc("hour", "time").alias("hour_start"),
        F.hour("time").alias("hour"),
        F.year("time").alias("year"),
        (F.col("time") + F.expr("INTERVAL 1 DAY")).alias("next_day_same_time"),
        F.datediff(F.lit(as_of), F.to_date("time")).alias("age_days"),
        F.date_format("time", "yyyy-MM").alias("month_key"),
        F.date_format("time", "yyyyMMdd").alias("day_key"),
        F.upper(F.date_format("time", "EEE")).alias("day_name"),
        F.format_string("%d_w%02d", F.year("time"), week_of_year_sunday(F.col("time"))).alias("week_name"),
        F.format_string("%02d:00", F.hour("time")).alias("hour_key"),
        F.concat(F.lit("$"), F.format_number(price * qty, 2)).alias("turnover_text"),
        F.concat(F.when(pnl >= 0, "+").otherwise(""), F.format_number(pnl / F.nullif(price * qty, F.lit(0.0)) * 100, 2), F.lit("%")).alias(
            "pnl_pct_text"
        ),
        F.round(F.sqrt(F.abs(pnl)), 2).alias("sqrt_abs_pnl"),
        F.round(F.log(price), 6).alias("ln_price"),
        F.pow(qty, 2).alias("qty_squared"),
        (pnl / F.nullif(qty, F.lit(0.0))).alias("pnl_per_unit"),
        F.substring("exec_id", 1, 6).alias("exec_prefix6"),
        F.split("exec_id", r"\.").getItem(0).alias("exec_head"),
        F.col("symbol").like("%!%").alias("invalid_symbol"),
        F.to_json(F.struct("symbol", "side", qty.alias("qty"))).alias("as_json"),
        F.get_json_object(F.to_json(F.struct("symbol")), "$.symbol").alias("symbol_from_json"),
    )
