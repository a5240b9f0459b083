"""Trading jobs over a folder of tables: P&L series, risk, FIFO, positions and accounts.

Each function reads the tables it needs and applies the operator with the desk's default
parameters (report day 2024-03-15, P&L range 2024-01-01 .. 2024-06-30, and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.operators import fifo, performance, positions, reports
from fillwise.plans import writers
from fillwise.session import fresh_dir
from fillwise.sources import sinks
from fillwise.sources.tables import Tables

REPORT_DAY = "2024-03-15"
RANGE_START, RANGE_END = "2024-01-01", "2024-06-30"
CHECK_AS_OF = "2024-06-30 00:00:00"
DASHBOARD_DAY = "2024-06-28"


def risk_metrics_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day risk metrics of daily net P&L up to the report day."""
    return performance.risk_metrics_30d(Tables(spark, data_dir).executions, REPORT_DAY)


def trading_efficiency_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win/loss efficiency of the report day."""
    return performance.trading_efficiency_day(Tables(spark, data_dir).executions, REPORT_DAY)


def key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fills and worst losses of the report day."""
    return performance.key_events(Tables(spark, data_dir).executions, REPORT_DAY)


def recommendation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based recommendations for the report day."""
    t = Tables(spark, data_dir)
    return performance.recommendation_rules(t.executions, t.position_snapshots, REPORT_DAY)


def pnl_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, monthly and yearly net P&L over the range."""
    return performance.pnl_calendar_rollup(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def total_return_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return and unannualised Sharpe of the daily series."""
    return performance.total_return_sharpe(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def drawdown_cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum drawdown of cumulative daily P&L."""
    return performance.drawdown_cumulative_pnl(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def extended_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sortino, Calmar, downside deviation, expected shortfall, drawdown duration."""
    return performance.extended_performance(spark, Tables(spark, data_dir).executions, RANGE_START, RANGE_END)


def balance_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash balance curve report per account from 100 000 starting cash."""
    return performance.balance_curve_report(Tables(spark, data_dir).executions, cash=100000.0)


def fifo_lot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which buy lots each sell consumed under FIFO."""
    return fifo.fifo_lot_matches(Tables(spark, data_dir).executions)


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO realized P&L of every fill."""
    return fifo.fifo_realized_pnl(Tables(spark, data_dir).executions)


def verify_pnl_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent fills whose reported P&L disagrees with FIFO.  Each is appended to the integrity log,
    and the fills are written with the corrected P&L."""
    executions, store = Tables(spark, data_dir).executions, fresh_dir(spark, "pnl-check")
    # matching lots is the costly part: the check and the correction read its result
    matched = reports.recalculated_fills(executions)
    matched.write.parquet(f"{store}/recalculated")
    recalc = spark.read.schema(matched.schema).parquet(f"{store}/recalculated")
    fifo.verify_pnl_fifo(executions, CHECK_AS_OF, recalc=recalc).write.parquet(f"{store}/mismatches")
    found = spark.read.parquet(f"{store}/mismatches")
    writers.append_findings(spark, reports.pnl_findings(found), f"{store}/integrity_log")
    sinks.write_partitioned(reports.corrected_fills(executions, recalc).withColumn("day", F.to_date("time")), f"{store}/executions", ["day"])
    return found


def recalc_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions recalculated from fills."""
    return positions.recalc_positions(Tables(spark, data_dir).executions)


def verify_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker positions that disagree with the fills.  Each is appended to the integrity log, and
    the positions are written with the corrected values."""
    t, store = Tables(spark, data_dir), fresh_dir(spark, "position-check")
    positions.verify_positions(t.executions, t.position_snapshots).write.parquet(f"{store}/mismatches")
    found = spark.read.parquet(f"{store}/mismatches")
    writers.append_findings(spark, reports.position_findings(found), f"{store}/integrity_log")
    reports.corrected_positions(t.executions, t.position_snapshots).write.parquet(f"{store}/positions")
    return found


def position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-position summary per account."""
    return positions.position_summary(Tables(spark, data_dir).position_snapshots)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio summary per account with cash and net liquidation."""
    t = Tables(spark, data_dir)
    return positions.portfolio_summary(t.position_snapshots, t.account_values)


def account_summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest account summary tags as one wide row per account."""
    return positions.account_summary_pivot(Tables(spark, data_dir).account_values)


def trading_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open positions, orders submitted and fills on the dashboard day."""
    t = Tables(spark, data_dir)
    return positions.trading_status_counts(t.position_snapshots, t.order_updates, t.executions, DASHBOARD_DAY)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline per account on the dashboard day."""
    t = Tables(spark, data_dir)
    return positions.dashboard_summary(t.executions, t.position_snapshots, t.account_values, DASHBOARD_DAY)


def v_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running position per symbol after each fill."""
    return positions.v_position_history(Tables(spark, data_dir).executions)


def live_position_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open positions revalued at the latest tick prices (batch form of the live view)."""
    t = Tables(spark, data_dir)
    return positions.live_position_monitor(t.price_ticks, t.position_snapshots)


def overall_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average P&L per fill, FIFO holding time and best/worst symbol per account."""
    return fifo.overall_extras(Tables(spark, data_dir).executions)
