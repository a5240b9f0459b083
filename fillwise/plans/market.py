"""Market-data jobs over a folder of tables: bars, signals, exits and price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillwise.operators import bars, continuous, execution_quality, signals, walk_forward
from fillwise.sources.tables import Tables


def time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute OHLCV bars per contract."""
    return bars.time_bars(Tables(spark, data_dir).price_ticks, minutes=5)


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of 100 consecutive ticks per contract."""
    return bars.tick_bars(Tables(spark, data_dir).price_ticks, n=100)


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of 5000 traded units per contract."""
    return bars.volume_bars(Tables(spark, data_dir).price_ticks, n=5000)


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range bars of 20 minimum ticks per contract."""
    t = Tables(spark, data_dir)
    return bars.range_bars(t.price_ticks, t.contracts, ticks_per_range=20)


def sma_cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """10/20 hourly moving-average cross signals."""
    return signals.sma_cross_signals(Tables(spark, data_dir).price_ticks)


def sma_reversal_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """10/20 hourly moving-average mean-reversion signals."""
    return signals.sma_reversal_signals(Tables(spark, data_dir).price_ticks)


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI signals on hourly closes."""
    return signals.rsi_signals(Tables(spark, data_dir).price_ticks)


def signal_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order intents per account from the latest cross signal."""
    t = Tables(spark, data_dir)
    return signals.signal_to_order(t.price_ticks, t.position_snapshots, q=1.0)


def stop_take_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 % stop / 5 % target exits of cross entries."""
    return signals.stop_take_profit(Tables(spark, data_dir).price_ticks, stop=0.02, target=0.05)


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest performance of the built-in strategies on hourly closes."""
    from fillwise.operators import backtest

    return backtest.strategy_performance(Tables(spark, data_dir).price_ticks)


def performance_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in strategies, long, short and both, after the costs that the desk's fills had."""
    from fillwise.operators import backtest

    t = Tables(spark, data_dir)
    return backtest.performance_after_costs(t.price_ticks, t.executions)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the cross strategy chosen on prices before April 2024 and tested on later ones."""
    return walk_forward.walk_forward_backtest(Tables(spark, data_dir).price_ticks, split="2024-04-01")


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous daily series of every futures root."""
    t = Tables(spark, data_dir)
    return continuous.continuous_futures(t.contracts, t.price_ticks)


def execution_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fill against the last market price before it."""
    t = Tables(spark, data_dir)
    return execution_quality.execution_slippage(t.executions, t.price_ticks)
