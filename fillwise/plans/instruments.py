"""Calendar, contract, bar-download, price-statistics and snapshot jobs over a folder
of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fillwise.operators import calendars, downloads, prices, upserts
from fillwise.sources.tables import Tables

STATUS_FROM = dt.datetime(2024, 3, 11, 0, 0)
STATUS_TO = dt.datetime(2024, 3, 15, 23, 0)
DAYS_FROM, DAYS_TO = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
BACKFILL_FROM, BACKFILL_TO = dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 29)
SNAPSHOT_CUTOFF = "2024-06-20 00:00:00"
SYNC_WATERMARK = "2024-04-01 00:00:00"
HOLIDAY_YEAR = 2026


def trading_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading, holiday and weekend days per market and month of the first half of 2024."""
    return calendars.trading_days_between(Tables(spark, data_dir).market_holidays, DAYS_FROM, DAYS_TO)


def holiday_calendar_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-date holidays of 2026 not yet in the calendar."""
    return calendars.fixed_holidays_for_year(Tables(spark, data_dir).market_holidays, HOLIDAY_YEAR)


def ticks_in_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks flagged by whether their contract was in session."""
    t = Tables(spark, data_dir)
    return calendars.ticks_in_session(t.price_ticks, t.contracts)


def market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly exchange status for 11-15 March 2024."""
    return calendars.market_status(Tables(spark, data_dir).contracts, STATUS_FROM, STATUS_TO)


def market_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sessions per exchange."""
    return calendars.market_schedule(Tables(spark, data_dir).contracts)


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minutes of overlapping sessions between regions."""
    return calendars.market_overlap(Tables(spark, data_dir).contracts)


def open_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly connect decision from critical and high-priority exchanges."""
    return calendars.open_by_priority(Tables(spark, data_dir).contracts, STATUS_FROM, STATUS_TO)


def merge_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per contract, size and time from overlapping downloads."""
    return downloads.merge_upsert_bars(Tables(spark, data_dir).bar_history)


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest bar per exchange and symbol."""
    return downloads.latest_bar(Tables(spark, data_dir).bar_history)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bar completeness per contract."""
    return downloads.data_quality_report(Tables(spark, data_dir).bar_history)


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download request windows per futures contract and bar size."""
    return downloads.backfill_windows(Tables(spark, data_dir).contracts, BACKFILL_FROM, BACKFILL_TO)


def contracts_for_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts to collect in this run."""
    return downloads.contracts_for_collection(Tables(spark, data_dir).contracts, limit=50)


def price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick direction against the previous tick."""
    return prices.price_direction(Tables(spark, data_dir).price_ticks)


def log_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick log-return volatility per contract."""
    return prices.log_return_volatility(Tables(spark, data_dir).price_ticks)


def sharpe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-return Sharpe per contract with a 0.02 risk-free rate."""
    return prices.sharpe_by_group(Tables(spark, data_dir).price_ticks, rf=0.02)


def risk_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value at risk, beta and correlation per account."""
    t = Tables(spark, data_dir)
    return prices.risk_var(t.price_ticks, t.position_snapshots)


def forecast_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 16-close patches of each contract's last 512 hourly closes."""
    return prices.forecast_patches(Tables(spark, data_dir).price_ticks)


def positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions table after syncing the latest non-zero broker positions."""
    return upserts.positions_upsert(Tables(spark, data_dir).position_snapshots)


def version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions as of 20 June 2024."""
    return upserts.version_as_of(Tables(spark, data_dir).position_snapshots, SNAPSHOT_CUTOFF)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the positions before 20 June 2024 and the latest ones."""
    return upserts.snapshot_diff(Tables(spark, data_dir).position_snapshots, SNAPSHOT_CUTOFF)


def partial_update_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills after applying later corrections as partial updates."""
    return upserts.partial_update_fills(Tables(spark, data_dir).executions)
