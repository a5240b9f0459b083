"""Strategy signals on hourly closes, order intents, exits and backtests.

Signals are windows over the hourly-close table, which has one row per contract and hour
(its size follows the time span, not the tick volume), so per-contract windows are cheap.
A strategy is a function ``DataFrame -> DataFrame`` of column expressions; no Python runs
per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_positions
from fillwise.functions.ticks import hourly_closes


def _by_contract() -> Window:
    return Window.partitionBy("con_id").orderBy("bar_time")


def sma(col: str, n: int) -> Column:
    """Mean of the last ``n`` values including the current one; null until ``n`` exist."""
    frame = _by_contract().rowsBetween(-(n - 1), 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


#: Prices are compared as exact decimals so that equal means stay equal on any engine.
EXACT_PRICE = "decimal(18,8)"


def _with_means(bars: DataFrame, fast: int, slow: int) -> DataFrame:
    """Adds fast/slow means (double) and their exact difference sign inputs."""
    w = _by_contract()
    exact = F.col("close").cast(EXACT_PRICE)
    f_frame = w.rowsBetween(-(fast - 1), 0)
    s_frame = w.rowsBetween(-(slow - 1), 0)
    return (
        bars.withColumn("fast", sma("close", fast))
        .withColumn("slow", sma("close", slow))
        .withColumn("__fs", F.when(F.count("close").over(f_frame) == fast, F.sum(exact).over(f_frame) * slow))
        .withColumn("__ss", F.when(F.count("close").over(s_frame) == slow, F.sum(exact).over(s_frame) * fast))
    )


def sma_cross_signals(ticks: DataFrame, fast: int = 10, slow: int = 20) -> DataFrame:
    """Trend following: long entry when fast SMA > slow SMA, exit when below.

    The short side is never filled and the combined direction equals the long side.
    """
    bars = _with_means(hourly_closes(ticks), fast, slow)
    entry = _false_if_null(F.col("__fs") > F.col("__ss"))
    exit_ = _false_if_null(F.col("__fs") < F.col("__ss"))
    return bars.select(
        "con_id",
        "bar_time",
        "close",
        "fast",
        "slow",
        entry.alias("long_entry"),
        exit_.alias("long_exit"),
        F.lit(False).alias("short_entry"),
        F.lit(False).alias("short_exit"),
        entry.alias("both_entry"),
        exit_.alias("both_exit"),
    )


def sma_reversal_signals(ticks: DataFrame, fast: int = 10, slow: int = 20) -> DataFrame:
    """Mean reversion: enter when fast SMA < slow SMA, exit when above."""
    bars = _with_means(hourly_closes(ticks), fast, slow)
    return bars.select(
        "con_id",
        "bar_time",
        "fast",
        "slow",
        _false_if_null(F.col("__fs") < F.col("__ss")).alias("entry"),
        _false_if_null(F.col("__fs") > F.col("__ss")).alias("exit"),
    )


def rsi_signals(ticks: DataFrame, period: int = 14, oversold: float = 30, overbought: float = 70) -> DataFrame:
    """Simple-average RSI over the last ``period`` changes; buy below, sell above the bands."""
    w = _by_contract()
    frame = w.rowsBetween(-(period - 1), 0)
    bars = hourly_closes(ticks).withColumn("change", F.col("close") - F.lag("close").over(w))
    full = F.count("change").over(frame) == period
    gain = F.when(full, F.avg(F.greatest(F.col("change"), F.lit(0.0))).over(frame))
    loss = F.when(full, F.avg(F.greatest(-F.col("change"), F.lit(0.0))).over(frame))
    bars = bars.withColumn("g", gain).withColumn("l", loss)
    rsi = (
        F.when(F.col("g").isNull(), F.lit(None).cast("double"))
        .when((F.col("l") == 0) & (F.col("g") == 0), F.lit(50.0))
        .when(F.col("l") == 0, F.lit(100.0))
        .otherwise(100 - 100 / (1 + F.col("g") / F.col("l")))
    )
    bars = bars.withColumn("rsi", rsi)
    signal = F.when(F.col("rsi") < oversold, "buy").when(F.col("rsi") > overbought, "sell").otherwise("hold")
    return bars.select("con_id", "bar_time", "rsi", signal.alias("signal"))


def last_bar_action(signals: DataFrame, entry: str = "long_entry", exit_: str = "long_exit") -> DataFrame:
    """Signal of each contract's last bar: entry -> 'buy', else exit -> 'sell', else 'hold'."""
    last = signals.groupBy("con_id").agg(F.max(F.struct("bar_time", entry, exit_)).alias("__b"))
    return last.select(
        "con_id",
        F.col("__b.bar_time").alias("bar_time"),
        F.when(F.col(f"__b.{entry}"), "buy").when(F.col(f"__b.{exit_}"), "sell").otherwise("hold").alias("signal"),
    )


def signal_to_order(ticks: DataFrame, snapshots: DataFrame, q: float = 1.0) -> DataFrame:
    """Order intents from each contract's latest cross signal and each account's position.

    buy: long -> nothing; short -> BUY |p| + q; flat -> BUY q.  sell mirrored.  hold ->
    nothing.  Nothing is sent; the result is an intent table.
    """
    action = last_bar_action(sma_cross_signals(ticks))
    pos = latest_positions(snapshots).select("account_id", "con_id", F.col("position").cast("double").alias("p"))
    p = F.col("p")
    joined = pos.join(action, "con_id")
    buy = F.col("signal") == "buy"
    sell = F.col("signal") == "sell"
    act = F.when(buy & (p <= 0), "BUY").when(sell & (p >= 0), "SELL")
    qty = (
        F.when(buy & (p < 0), F.abs(p) + q)
        .when(buy & (p == 0), F.lit(q))
        .when(sell & (p > 0), p + q)
        .when(sell & (p == 0), F.lit(q))
    )
    return joined.select(
        "account_id", "con_id", act.alias("action"), qty.cast("double").alias("quantity"), F.col("signal").alias("reason")
    ).where(F.col("action").isNotNull())


def _exits_for_contract(pdf: pd.DataFrame, stop: float, target: float) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_time").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=np.float64)
    times = pdf["bar_time"]
    entry = pdf["long_entry"].to_numpy(dtype=bool)
    prev = np.concatenate([[False], entry[:-1]])
    rows = []
    for i in np.flatnonzero(entry & ~prev):
        e = close[i]
        later = close[i + 1 :]
        hit = np.flatnonzero((later <= e * (1 - stop)) | (later >= e * (1 + target)))
        if hit.size:
            j = i + 1 + hit[0]
            outcome = "stop" if close[j] <= e * (1 - stop) else "target"
            rows.append((pdf["con_id"].iat[0], times.iat[i], e, times.iat[j], close[j], outcome, close[j] / e - 1))
        else:
            rows.append((pdf["con_id"].iat[0], times.iat[i], e, pd.NaT, np.nan, "open", np.nan))
    return pd.DataFrame(
        rows,
        columns=["con_id", "entry_time", "entry_price", "exit_time", "exit_price", "outcome", "return"],
    )


def stop_take_profit(ticks: DataFrame, stop: float = 0.02, target: float = 0.05) -> DataFrame:
    """Exit each cross entry at the first later hourly close past the stop or the target.

    Entries are bars where long_entry turns true.  The forward search runs per contract
    over its hourly bars (one row per hour, bounded by the time span) in pandas.
    """
    sig = sma_cross_signals(ticks).select("con_id", "bar_time", "close", "long_entry")
    schema = (
        "con_id bigint, entry_time timestamp, entry_price double, exit_time timestamp, "
        "exit_price double, outcome string, return double"
    )
    return sig.groupBy("con_id").applyInPandas(lambda pdf: _exits_for_contract(pdf, stop, target), schema)
