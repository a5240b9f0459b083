"""Tick cleaning and per-period closes shared by bars, signals and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order of ticks within a contract: exchange time, then arrival, then price.
TICK_ORDER = ("ts", "received_at", "price")

#: TICK_ORDER completed to a total order over distinct ticks, so that ordered results
#: are the same when a lost partition is recomputed.
TICK_TOTAL_ORDER = ("ts", "received_at", "price", "size", "symbol", "exchange")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Positive prices only, exact repeated rows once."""
    return ticks.where(F.col("price") > 0).dropDuplicates()


def period_closes(ticks: DataFrame, unit: str, label: str = "bar_time") -> DataFrame:
    """Close per (con_id, period): the last tick by (ts, received_at), ties highest price.

    ``unit`` is a ``date_trunc`` unit ('hour', 'day').  Repeated ticks do not change a
    maximum, so no de-duplication is needed; the aggregate combines map-side.
    """
    last = F.max(F.struct("ts", "received_at", "price"))
    return (
        ticks.where(F.col("price") > 0)
        .groupBy("con_id", F.date_trunc(unit, "ts").alias(label))
        .agg(last.alias("__last"))
        .select("con_id", label, F.col("__last.price").alias("close"))
    )


def hourly_closes(ticks: DataFrame) -> DataFrame:
    return period_closes(ticks, "hour")


def daily_closes(ticks: DataFrame) -> DataFrame:
    return period_closes(ticks, "day", "day").withColumn("day", F.to_date("day"))
