"""Signal backtests on hourly closes and per-strategy performance.

Rules: a strategy's position after a bar is its last signal, flat before the first one.  A
decision taken on a bar fills at that bar's close, so the position held over the next bar
earns that bar's close-to-close return.  Equity compounds per contract; a round trip runs
from the bar the position opens to the bar it closes.  Everything is windows per (strategy,
contract) over the hourly-close table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import attach_row, latest_fills
from fillwise.functions.ticks import hourly_closes
from fillwise.operators.execution_quality import execution_slippage
from fillwise.operators.signals import EXACT_PRICE

Strategy = Callable[[DataFrame], DataFrame]
POSITIONS = {"long": (1, 0), "short": (-1, 0), "both": (1, -1)}  # after an entry, after an exit


def strategy_signals(ticks: DataFrame, fast: int = 10, slow: int = 20, rsi_period: int = 14) -> DataFrame:
    """(strategy, con_id, bar_time, close, entry, exit) for the three built-in strategies:
    'sma_cross', 'sma_reversal' and 'rsi'."""
    h = hourly_closes(ticks)
    w = Window.partitionBy("con_id").orderBy("bar_time")
    exact = F.col("close").cast(EXACT_PRICE)
    ff, sf = w.rowsBetween(-(fast - 1), 0), w.rowsBetween(-(slow - 1), 0)
    rf = w.rowsBetween(-(rsi_period - 1), 0)
    change = F.col("close") - F.lag("close").over(w)
    b = (
        h.withColumn("fs", F.when(F.count("close").over(ff) == fast, F.sum(exact).over(ff) * slow))
        .withColumn("ss", F.when(F.count("close").over(sf) == slow, F.sum(exact).over(sf) * fast))
        .withColumn("chg", change)
    )
    full = F.count("chg").over(rf) == rsi_period
    b = b.withColumn("g", F.when(full, F.avg(F.greatest("chg", F.lit(0.0))).over(rf))).withColumn(
        "l", F.when(full, F.avg(F.greatest(-F.col("chg"), F.lit(0.0))).over(rf))
    )
    rsi = F.when((F.col("l") == 0) & (F.col("g") == 0), 50.0).when(F.col("l") == 0, 100.0).otherwise(
        100 - 100 / (1 + F.col("g") / F.col("l"))
    )
    b = b.withColumn("rsi", F.when(F.col("g").isNotNull(), rsi))
    up = F.coalesce(F.col("fs") > F.col("ss"), F.lit(False))
    down = F.coalesce(F.col("fs") < F.col("ss"), F.lit(False))
    strategies = F.array(
        F.struct(F.lit("sma_cross").alias("strategy"), up.alias("entry"), down.alias("exit")),
        F.struct(F.lit("sma_reversal").alias("strategy"), down.alias("entry"), up.alias("exit")),
        F.struct(
            F.lit("rsi").alias("strategy"),
            F.coalesce(F.col("rsi") < 30, F.lit(False)).alias("entry"),
            F.coalesce(F.col("rsi") > 70, F.lit(False)).alias("exit"),
        ),
    )
    return b.select("con_id", "bar_time", "close", F.explode(strategies).alias("s")).select(
        "s.strategy", "con_id", "bar_time", "close", "s.entry", "s.exit"
    )


def custom_signals(ticks: DataFrame, strategies: Mapping[str, Strategy]) -> DataFrame:
    """Signals of your own strategies, in the form of ``strategy_signals``.

    Each function gets the hourly closes (con_id, bar_time, close) and returns them with the
    boolean columns ``entry`` and ``exit``; null is no signal, and an entry wins over an exit.
    """
    closes = hourly_closes(ticks).select("con_id", "bar_time", "close")
    found = [func(closes).select(F.lit(name).alias("strategy"), "con_id", "bar_time", "close", "entry", "exit") for name, func in strategies.items()]
    signals = found[0]
    for more in found[1:]:
        signals = signals.unionByName(more)
    return signals


def backtest(signals: DataFrame, fee: float | Column = 0.0, slippage: float | Column = 0.0, direction: str = "long") -> DataFrame:
    """Per (strategy, con_id, bar): position, bar return of the strategy, compounded equity,
    drawdown from the running peak and, where a round trip closes, its start and return.

    ``direction`` says what an entry opens: a long or a short position, which an exit closes,
    or, with "both", a long one that an exit turns into a short one.  ``fee`` and ``slippage``
    are shares of the value that changes hands: slippage worsens the fill price, a fee is paid
    on top.  An equity that is lost whole stays lost.
    """
    after_entry, after_exit = POSITIONS[direction]
    w = Window.partitionBy("strategy", "con_id").orderBy("bar_time")
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    sig = F.when(F.col("entry"), after_entry).when(F.col("exit"), after_exit)
    b = signals.withColumns({"fee": F.lit(fee), "slippage": F.lit(slippage), "pos": F.coalesce(F.last(sig, ignorenulls=True).over(upto), F.lit(0))})
    b = b.withColumns({"prev_pos": F.coalesce(F.lag("pos").over(w), F.lit(0)), "bar_ret": F.col("close") / F.lag("close").over(w) - 1})
    cost = (F.col("fee") + F.col("slippage")) * F.abs(F.col("pos") - F.col("prev_pos"))
    b = b.withColumn("strat_ret", F.coalesce(F.col("prev_pos") * F.col("bar_ret"), F.lit(0.0)) - cost)
    b = b.withColumn("equity", F.when(F.min("strat_ret").over(upto) <= -1, 0.0).otherwise(F.exp(F.sum(F.log1p("strat_ret")).over(upto))))
    b = b.withColumn("drawdown", 1 - F.col("equity") / F.greatest(F.max("equity").over(upto), F.lit(1.0)))

    changed = F.col("pos") != F.col("prev_pos")
    opened = F.when(changed & (F.col("pos") != 0), F.struct("bar_time", (F.col("close") * (1 + F.col("slippage") * F.col("pos"))).alias("price")))
    b = b.withColumn("opened", F.last(opened, ignorenulls=True).over(before))
    grown = F.col("close") * (1 - F.col("slippage") * F.col("prev_pos")) / F.col("opened.price")
    earned = F.col("prev_pos") * (grown - 1) - F.col("fee") * (1 + grown)
    return b.withColumn("trip_return", F.when(changed & (F.col("prev_pos") != 0), earned))


def round_trips(bt: DataFrame) -> DataFrame:
    """Closed round trips: when each began and ended, its side (1 long, -1 short) and its
    return after costs."""
    return bt.where("trip_return is not null").select(
        "strategy", "con_id", F.col("opened.bar_time").alias("entry_time"), F.col("bar_time").alias("exit_time"), F.col("prev_pos").alias("side"), "trip_return"
    )


def performance(bt: DataFrame, *keys: str) -> DataFrame:
    """Per strategy (and ``keys``): mean compounded return over contracts, per-bar Sharpe
    (pooled bars, population std, not annualised), worst drawdown, round-trip counts, win
    rate, profit factor and average winning and losing returns.

    One aggregate over the backtest's bars, combined before its shuffle.
    """
    latest = F.lead("bar_time").over(Window.partitionBy("strategy", "con_id", *keys).orderBy("bar_time")).isNull()
    r, held = F.col("trip_return"), F.when(F.col("bar_ret").isNotNull(), F.col("strat_ret"))
    sums = bt.withColumn("latest", latest).groupBy("strategy", *keys).agg(
        F.avg(F.when(F.col("latest"), F.col("equity") - 1)).alias("total_return"),
        F.max("drawdown").alias("max_drawdown"),
        F.avg(held).alias("m"),
        F.stddev_pop(held).alias("sd"),
        F.max(F.when(F.col("bar_ret").isNotNull(), F.col("bar_time"))).alias("last_updated"),
        F.count(r).alias("total_trades"),
        F.count_if(r > 0).alias("winning_trades"),
        F.count_if(r < 0).alias("losing_trades"),
        F.sum(F.when(r > 0, r)).alias("gross_win"),
        F.sum(F.when(r < 0, r)).alias("gross_loss"),
    )
    won, lost = F.coalesce("gross_win", F.lit(0.0)), F.coalesce("gross_loss", F.lit(0.0))
    return sums.select(
        F.col("strategy").alias("strategy_name"),
        *keys,
        "total_return",
        F.when(F.col("sd") > 0, F.col("m") / F.col("sd")).otherwise(0.0).alias("sharpe_ratio"),
        "max_drawdown",
        F.when(F.col("total_trades") > 0, F.col("winning_trades") / F.col("total_trades") * 100).otherwise(0.0).alias("win_rate"),
        F.when(lost < 0, won / -lost).otherwise(0.0).alias("profit_factor"),
        "total_trades",
        "winning_trades",
        "losing_trades",
        F.when(F.col("winning_trades") > 0, won / F.col("winning_trades")).otherwise(0.0).alias("avg_profit"),
        F.when(F.col("losing_trades") > 0, lost / F.col("losing_trades")).otherwise(0.0).alias("avg_loss"),
        "last_updated",
    )


def strategy_performance(ticks: DataFrame, fee: float = 0.0, slippage: float = 0.0, direction: str = "long") -> DataFrame:
    """``performance`` of the built-in strategies."""
    return performance(backtest(strategy_signals(ticks), fee, slippage, direction))


def performance_after_costs(ticks: DataFrame, executions: DataFrame) -> DataFrame:
    """``performance`` of the built-in strategies in each direction, charged with what the
    desk's own fills cost: commission and slippage as shares of their value.

    Slippage is the mean over fills with an earlier market price; fills that beat the market
    on the whole are taken to cost nothing.
    """
    value = (F.col("executed_qty") * F.col("executed_price")).cast("double")
    paid = latest_fills(executions).agg(F.coalesce(F.sum(F.abs("commission").cast("double")) / F.nullif(F.sum(value), F.lit(0.0)), F.lit(0.0)).alias("paid_fee"))
    lost = execution_slippage(executions, ticks).agg(F.greatest(F.coalesce(F.avg("slippage_bps") / 10_000, F.lit(0.0)), F.lit(0.0)).alias("paid_slippage"))
    signals = attach_row(attach_row(strategy_signals(ticks), paid), lost)
    tests = [backtest(signals, F.col("paid_fee"), F.col("paid_slippage"), way).withColumn("direction", F.lit(way)) for way in POSITIONS]
    return performance(tests[0].unionByName(tests[1]).unionByName(tests[2]), "direction", "fee", "slippage")
