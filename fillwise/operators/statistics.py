"""Trading statistics of the dashboard and the daily batch: per day, per symbol, per hour,
zero-filled daily series, top performers, performance history and portfolio totals.

Fills are reduced to one row per exec_id first.  Sums stay in decimal and are cast to
double at the end; per-day series aggregate to one row per day before any global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_fills, latest_fills_between, latest_positions
from fillwise.operators.performance import day_spine


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def _on(day) -> Column:
    d = _d(day)
    return (F.col("time") >= F.lit(d)) & (F.col("time") < F.lit(d + dt.timedelta(days=1)))


def _fills_on(executions: DataFrame, day) -> DataFrame:
    d = _d(day)
    return latest_fills_between(executions, d, d + dt.timedelta(days=1))


def _pnl() -> Column:
    return F.coalesce(F.col("realized_pnl"), F.lit(0))


def _comm() -> Column:
    return F.coalesce(F.col("commission"), F.lit(0))


def _turnover() -> Column:
    return F.col("executed_qty") * F.col("executed_price")


def _dbl(c: Column) -> Column:
    return c.cast("double")


def stats_aggs() -> list[Column]:
    """The thirteen trading statistics as aggregate expressions (nulls count as 0)."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_trades"),
        _dbl(F.sum(_turnover())).alias("total_volume"),
        _dbl(F.sum(_pnl())).alias("gross_pnl"),
        _dbl(F.sum(_pnl() - _comm())).alias("net_pnl"),
        _dbl(F.sum(_comm())).alias("commission"),
        F.count(F.when(_pnl() > 0, 1)).cast("bigint").alias("win_trades"),
        F.count(F.when(_pnl() < 0, 1)).cast("bigint").alias("loss_trades"),
        _dbl(F.max(F.when(_pnl() > 0, _pnl()))).alias("largest_win"),
        _dbl(F.min(F.when(_pnl() < 0, _pnl()))).alias("largest_loss"),
        _dbl(F.avg(F.when(_pnl() > 0, _pnl()))).alias("avg_win"),
        _dbl(F.avg(F.when(_pnl() < 0, _pnl()))).alias("avg_loss"),
        _dbl(F.sum(F.when(_pnl() > 0, _pnl()))).alias("__gp"),
        _dbl(F.sum(F.when(_pnl() < 0, _pnl()))).alias("__gl"),
    ]


def _finish_stats(df: DataFrame, *keys: str) -> DataFrame:
    n = F.coalesce(F.col("total_trades"), F.lit(0))
    z = F.lit(0.0)
    return df.select(
        *keys,
        n.cast("bigint").alias("total_trades"),
        *[F.coalesce(F.col(c), z).alias(c) for c in ("total_volume", "gross_pnl", "net_pnl", "commission")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("win_trades", "loss_trades")],
        F.when(n > 0, F.coalesce(F.col("win_trades"), F.lit(0)) / n * 100).otherwise(z).alias("win_rate"),
        *[F.coalesce(F.col(c), z).alias(c) for c in ("largest_win", "largest_loss", "avg_win", "avg_loss")],
        F.when(F.col("__gl") < 0, F.coalesce(F.col("__gp"), z) / F.abs("__gl")).otherwise(z).alias("profit_factor"),
    )


def trading_statistics(executions: DataFrame) -> DataFrame:
    """The thirteen statistics over all fills (all zero without fills)."""
    return _finish_stats(latest_fills(executions).agg(*stats_aggs()))


def daily_statistics(spark: SparkSession, executions: DataFrame, start, end) -> DataFrame:
    """The thirteen statistics per calendar day of [start, end], zero-filled."""
    lo, hi = _d(start), _d(end)
    f = latest_fills(executions).where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi + dt.timedelta(days=1))))
    per_day = f.groupBy(F.to_date("time").alias("session_date")).agg(*stats_aggs())
    return _finish_stats(day_spine(spark, lo, hi).withColumnRenamed("day", "session_date").join(per_day, "session_date", "left"), "session_date")


def trading_summary_day(executions: DataFrame, day) -> DataFrame:
    """One day's summary: fills, distinct symbols and orders, quantity, turnover, P&L,
    commission, price range and net P&L (zeros without fills)."""
    f = _fills_on(executions, day)
    a = f.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trades"),
        F.countDistinct("symbol").cast("bigint").alias("unique_symbols"),
        F.countDistinct("order_id").cast("bigint").alias("unique_orders"),
        _dbl(F.coalesce(F.sum("executed_qty"), F.lit(0))).alias("total_volume"),
        _dbl(F.coalesce(F.sum(_turnover()), F.lit(0))).alias("total_turnover"),
        _dbl(F.coalesce(F.sum(_pnl()), F.lit(0))).alias("total_pnl"),
        _dbl(F.coalesce(F.sum(_comm()), F.lit(0))).alias("total_commission"),
        _dbl(F.coalesce(F.avg("executed_price"), F.lit(0))).alias("avg_price"),
        _dbl(F.coalesce(F.max("executed_price"), F.lit(0))).alias("max_price"),
        _dbl(F.coalesce(F.min("executed_price"), F.lit(0))).alias("min_price"),
    )
    return a.withColumn("net_pnl", F.col("total_pnl") - F.col("total_commission"))


def trading_by_symbol_day(executions: DataFrame, day) -> DataFrame:
    """Per symbol of one day: fills, buy/sell/net quantity, turnover, P&L, commission, net,
    price average/high/low/range and distinct orders."""
    f = _fills_on(executions, day)
    buy = F.when(F.col("side") == "BUY", F.col("executed_qty")).otherwise(0)
    sell = F.when(F.col("side") == "SELL", F.col("executed_qty")).otherwise(0)
    a = f.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        _dbl(F.sum(buy)).alias("buy_volume"),
        _dbl(F.sum(sell)).alias("sell_volume"),
        _dbl(F.sum(buy - sell)).alias("net_volume"),
        _dbl(F.sum(_turnover())).alias("turnover"),
        _dbl(F.sum(_pnl())).alias("pnl"),
        _dbl(F.sum(_comm())).alias("commission"),
        _dbl(F.sum(_pnl() - _comm())).alias("net_pnl"),
        _dbl(F.avg("executed_price")).alias("avg_price"),
        _dbl(F.max("executed_price")).alias("high_price"),
        _dbl(F.min("executed_price")).alias("low_price"),
        _dbl(F.max("executed_price") - F.min("executed_price")).alias("price_range"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
    )
    return a


def trading_by_hour_day(executions: DataFrame, day) -> DataFrame:
    """Per UTC hour of one day ('HH:00'): fills, quantity, turnover and P&L."""
    f = _fills_on(executions, day)
    return f.groupBy(F.format_string("%02d:00", F.hour("time")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        _dbl(F.sum("executed_qty")).alias("volume"),
        _dbl(F.sum(_turnover())).alias("turnover"),
        _dbl(F.sum(_pnl())).alias("pnl"),
    )


def daily_trade_summary(executions: DataFrame, day) -> DataFrame:
    """One day's fills: total, buys, sells, turnover, commission, P&L and net."""
    f = _fills_on(executions, day)
    a = f.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trades"),
        F.count(F.when(F.col("side") == "BUY", 1)).cast("bigint").alias("buy_trades"),
        F.count(F.when(F.col("side") == "SELL", 1)).cast("bigint").alias("sell_trades"),
        _dbl(F.coalesce(F.sum(_turnover()), F.lit(0))).alias("total_volume"),
        _dbl(F.coalesce(F.sum(_comm()), F.lit(0))).alias("total_commission"),
        _dbl(F.coalesce(F.sum(_pnl()), F.lit(0))).alias("total_pnl"),
    )
    return a.withColumn("net_pnl", F.col("total_pnl") - F.col("total_commission"))


def daily_trading_summary(executions: DataFrame) -> DataFrame:
    """Per (UTC day, symbol): fills, quantity, turnover, P&L, commission, price range."""
    f = latest_fills(executions)
    return f.groupBy(F.to_date("time").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        _dbl(F.sum("executed_qty")).alias("total_volume"),
        _dbl(F.sum(_turnover())).alias("total_turnover"),
        _dbl(F.sum(_pnl())).alias("total_pnl"),
        _dbl(F.sum(_comm())).alias("total_commission"),
        _dbl(F.avg("executed_price")).alias("avg_price"),
        _dbl(F.min("executed_price")).alias("min_price"),
        _dbl(F.max("executed_price")).alias("max_price"),
    )


def hourly_performance(executions: DataFrame) -> DataFrame:
    """Per UTC hour bucket: fills, P&L, commission, distinct symbols and turnover."""
    f = latest_fills(executions)
    return f.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        _dbl(F.sum(_pnl())).alias("total_pnl"),
        _dbl(F.sum(_comm())).alias("total_commission"),
        F.countDistinct("symbol").cast("bigint").alias("unique_symbols"),
        _dbl(F.sum(_turnover())).alias("total_turnover"),
    )


def symbol_performance(executions: DataFrame) -> DataFrame:
    """Per symbol: fills, wins, losses, total and mean P&L, commission, quantity, first and
    last fill time."""
    f = latest_fills(executions)
    return f.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trades"),
        F.count(F.when(_pnl() > 0, 1)).cast("bigint").alias("winning_trades"),
        F.count(F.when(_pnl() < 0, 1)).cast("bigint").alias("losing_trades"),
        _dbl(F.sum(_pnl())).alias("total_pnl"),
        _dbl(F.avg(_pnl())).alias("avg_pnl"),
        _dbl(F.sum(_comm())).alias("total_commission"),
        _dbl(F.sum("executed_qty")).alias("total_volume"),
        F.min("time").alias("first_trade"),
        F.max("time").alias("last_trade"),
    )


def daily_pnl_series(spark: SparkSession, executions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Net P&L and fills of each of the last ``days`` days up to ``as_of``, zero-filled."""
    hi = _d(as_of)
    lo = hi - dt.timedelta(days=days - 1)
    f = latest_fills_between(executions, lo, hi + dt.timedelta(days=1))
    per = f.groupBy(F.to_date("time").alias("day")).agg(_dbl(F.sum(_pnl() - _comm())).alias("pnl"), F.count(F.lit(1)).alias("n"))
    return day_spine(spark, lo, hi).join(per, "day", "left").select(
        "day", F.coalesce("pnl", F.lit(0.0)).alias("pnl"), F.coalesce("n", F.lit(0)).cast("bigint").alias("trades")
    )


def top_performers(executions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` symbols with the highest net P&L, ranked."""
    p = latest_fills(executions).groupBy("symbol").agg(
        _dbl(F.sum(_pnl() - _comm())).alias("pnl"), F.count(F.lit(1)).cast("bigint").alias("trades")
    )
    top = p.orderBy(F.desc("pnl"), "symbol").limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("pnl"), "symbol")).cast("int").alias("rank"), "symbol", "pnl", "trades")


def weighted_win_rate(executions: DataFrame) -> DataFrame:
    """Per month: win rate weighted by fills (sum of win rate x fills over symbols divided by
    fills) and average P&L per fill."""
    f = latest_fills(executions)
    per = f.groupBy(F.date_format("time", "yyyy-MM").alias("month"), "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(_pnl() > 0, 1)).alias("w"), F.sum(_pnl()).alias("p")
    )
    per = per.withColumn("rate", F.col("w") / F.col("n") * 100)
    return per.groupBy("month").agg(
        (F.sum(F.col("rate") * F.col("n")) / F.sum("n")).alias("win_rate"),
        _dbl(F.sum("p") / F.sum("n")).alias("avg_pnl_per_trade"),
        F.sum("n").cast("bigint").alias("trades"),
    )


def performance_history(spark: SparkSession, executions: DataFrame, start, end, capital: float = 100000.0) -> DataFrame:
    """Per day: equity (capital plus cumulative net P&L), daily and cumulative return in %,
    drawdown from the running equity peak in %, turnover and fills; zero-filled."""
    lo, hi = _d(start), _d(end)
    f = latest_fills(executions).where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi + dt.timedelta(days=1))))
    per = f.groupBy(F.to_date("time").alias("day")).agg(
        _dbl(F.sum(_pnl() - _comm())).alias("pnl"), _dbl(F.sum(_turnover())).alias("volume"), F.count(F.lit(1)).alias("trades")
    )
    d = day_spine(spark, lo, hi).join(per, "day", "left").fillna(0, subset=["pnl", "volume", "trades"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("equity", F.lit(capital) + F.sum("pnl").over(w))
    prev = F.coalesce(F.lag("equity").over(Window.orderBy("day")), F.lit(capital))
    return d.select(
        "day",
        "equity",
        (F.col("pnl") / prev * 100).alias("daily_return"),
        ((F.col("equity") - capital) / capital * 100).alias("cumulative_return"),
        ((F.max("equity").over(w) - F.col("equity")) / F.max("equity").over(w) * 100).alias("drawdown"),
        "volume",
        F.col("trades").cast("bigint").alias("trades"),
    )


def symbol_stats_with_position(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per (account, symbol): fill statistics and the current position (null when none)."""
    f = latest_fills(executions)
    stats = f.groupBy("account_id", "symbol").agg(*stats_aggs())
    stats = _finish_stats(stats, "account_id", "symbol")
    pos = latest_positions(snapshots).groupBy("account_id", "symbol").agg(
        _dbl(F.sum("position")).alias("position"), _dbl(F.sum("market_value")).alias("market_value")
    )
    return stats.join(pos, ["account_id", "symbol"], "left")


def portfolio_totals(revalued: DataFrame) -> DataFrame:
    """Totals of revalued positions per account: value, unrealized P&L and P&L % of cost
    (value - P&L), 0 when the value is not positive."""
    a = revalued.groupBy("account_id").agg(F.sum("market_value").alias("total_value"), F.sum("unrealized_pnl").alias("total_pnl"))
    return a.select(
        "account_id",
        "total_value",
        "total_pnl",
        F.when(F.col("total_value") > 0, F.col("total_pnl") / (F.col("total_value") - F.col("total_pnl")) * 100)
        .otherwise(0.0)
        .alias("pnl_pct"),
    )
