"""Desk dashboards and daily-batch views over a folder of tables: day summaries, trading
statistics, performance history, contract views, holiday calendars, list views and
the analytic view catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.operators import calendars, contracts, statistics, views
from fillwise.operators import positions as position_ops
from fillwise.sources.tables import Tables

REPORT_DAY = "2024-03-15"
RANGE_START, RANGE_END = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
DASHBOARD_DAY = dt.date(2024, 6, 28)


def trading_summary_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the report day's fills."""
    return statistics.trading_summary_day(Tables(spark, data_dir).executions, REPORT_DAY)


def trading_by_symbol_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol breakdown of the report day."""
    return statistics.trading_by_symbol_day(Tables(spark, data_dir).executions, REPORT_DAY)


def trading_by_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour breakdown of the report day."""
    return statistics.trading_by_hour_day(Tables(spark, data_dir).executions, REPORT_DAY)


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy/sell counts, turnover and P&L of the report day."""
    return statistics.daily_trade_summary(Tables(spark, data_dir).executions, REPORT_DAY)


def v_daily_trading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and symbol summary of all fills."""
    return statistics.daily_trading_summary(Tables(spark, data_dir).executions)


def v_hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour-bucket performance of all fills."""
    return statistics.hourly_performance(Tables(spark, data_dir).executions)


def v_symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol performance of all fills."""
    return statistics.symbol_performance(Tables(spark, data_dir).executions)


def trading_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen trading statistics over all fills."""
    return statistics.trading_statistics(Tables(spark, data_dir).executions)


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen trading statistics per day of the first half of 2024, zero-filled."""
    return statistics.daily_statistics(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def daily_pnl_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net P&L of the last 30 days up to the dashboard day."""
    return statistics.daily_pnl_series(spark, Tables(spark, data_dir).executions, DASHBOARD_DAY, days=30)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty symbols with the highest net P&L."""
    return statistics.top_performers(Tables(spark, data_dir).executions, n=20)


def weighted_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-weighted win rate and P&L per fill per month."""
    return statistics.weighted_win_rate(Tables(spark, data_dir).executions)


def performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equity, returns and drawdown from 100 000 capital."""
    return statistics.performance_history(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def symbol_stats_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and symbol: trading statistics with the current position."""
    t = Tables(spark, data_dir)
    return statistics.symbol_stats_with_position(t.executions, t.position_snapshots)


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and unrealized P&L totals of positions revalued at the latest prices."""
    t = Tables(spark, data_dir)
    return statistics.portfolio_totals(position_ops.live_position_monitor(t.price_ticks, t.position_snapshots))


def import_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols to import from the contract master."""
    return contracts.import_symbols(Tables(spark, data_dir).contracts)


def target_future_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid futures roots."""
    return contracts.target_future_contracts(Tables(spark, data_dir).contracts)


def future_month_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures contracts with their contract month."""
    return contracts.future_months(Tables(spark, data_dir).contracts)


def bars_with_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded bars stamped with their contract."""
    t = Tables(spark, data_dir)
    return contracts.bars_with_contract(t.bar_history, t.contracts)


def position_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per contract symbol with zero defaults."""
    t = Tables(spark, data_dir)
    return contracts.position_or_zero(t.contracts, t.position_snapshots)


def market_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and day of the first half of 2024: weekend, holiday and trading flags."""
    return calendars.market_days(Tables(spark, data_dir).market_holidays, RANGE_START, RANGE_END)


def next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next and previous trading day of every market and day of the first half of 2024."""
    return calendars.next_previous_trading_day(Tables(spark, data_dir).market_holidays, RANGE_START, RANGE_END)


def holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and open markets per day of the first half of 2024."""
    return calendars.holiday_info(Tables(spark, data_dir).market_holidays, RANGE_START, RANGE_END)


def should_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether global and per-market batches run on each day of the first half of 2024."""
    return calendars.should_run(Tables(spark, data_dir).market_holidays, RANGE_START, RANGE_END)


def holiday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """US non-trading days of the first half of 2024."""
    return calendars.holiday_range(Tables(spark, data_dir).market_holidays, "US", RANGE_START, RANGE_END)


def session_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session type of every trading-hours entry."""
    return calendars.session_types(Tables(spark, data_dir).contracts)


def exchange_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and calendar date: whether it has an open session."""
    return calendars.exchange_trading_days(Tables(spark, data_dir).contracts)


def trading_hours_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every exchange on 14 March 2024, by opening time."""
    s = calendars.exchange_sessions(Tables(spark, data_dir).contracts)
    return s.where(F.col("trading_date") == F.lit(dt.date(2024, 3, 14))).orderBy("exchange", "start_utc")


def list_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (100) of fills, newest first."""
    return views.list_trades(Tables(spark, data_dir).executions, skip=0, limit=100)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills of the last month up to the dashboard day."""
    return views.time_range_filter(Tables(spark, data_dir).executions, "1m", DASHBOARD_DAY)


def live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero positions in the live shape."""
    return views.live_positions(Tables(spark, data_dir).position_snapshots)


def list_orders(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    """Current state of every order, or of those with one status, newest first."""
    return views.list_orders(Tables(spark, data_dir).order_updates, status=status)


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred newest trade and alert messages."""
    return views.activity_feed(Tables(spark, data_dir).bus_messages, n=100)


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per job, most-run first."""
    return views.job_summary(Tables(spark, data_dir).job_runs)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close and change of the benchmark contract."""
    return views.market_overview(Tables(spark, data_dir).price_ticks)


def scalar_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar functions used by the jobs, over every fill."""
    return views.scalar_suite(Tables(spark, data_dir).executions, DASHBOARD_DAY)


def symbol_contract_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract of every traded symbol, unknown symbols defaulting to stocks."""
    t = Tables(spark, data_dir)
    return contracts.symbol_contract_default(t.order_updates, t.contracts)


def remove_flat_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions table without the (account, contract) keys whose latest snapshot is
    flat."""
    from fillwise.functions.keys import latest_positions
    from fillwise.operators import upserts

    t = Tables(spark, data_dir)
    table = upserts.positions_upsert(t.position_snapshots)
    flat = latest_positions(t.position_snapshots).where(F.col("position") == 0)
    return contracts.remove_by_key(table, flat, ["account_id", "con_id"])


def strategy_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred newest entry or exit signals of the moving-average cross strategy."""
    from fillwise.operators import backtest

    s = backtest.strategy_signals(Tables(spark, data_dir).price_ticks).where(
        (F.col("strategy") == "sma_cross") & (F.col("entry") | F.col("exit"))
    )
    s = s.select("strategy", "con_id", "bar_time", "close", F.when(F.col("entry"), "buy").otherwise("sell").alias("signal"))
    return s.orderBy(F.desc("bar_time"), "con_id").limit(100)
