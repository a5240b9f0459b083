"""Continuous futures: one price series for each root, across the expiry of its contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.ticks import daily_closes


def expiry_date(text: Column) -> Column:
    """Last dealing day from ``yyyyMMdd``, or the month's last day from ``yyyyMM``; else null."""
    day = F.when(text.rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")
    month = F.when(text.rlike("^[0-9]{6}$"), F.try_to_timestamp(F.concat(text, F.lit("01")), F.lit("yyyyMMdd"))).cast("date")
    return F.coalesce(day, F.last_day(month))


def continuous_futures(contracts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each root's daily series: the contract nearest to expiry, its close and return, whether the
    series changed contracts, and a level from 100 that follows the returns.

    A return always compares two closes of one contract, so a roll leaves no gap in the level.
    Ticks are reduced to daily closes before anything is put in order.
    """
    futures = contracts.where((F.col("sec_type") == "FUT") & ~F.col("symbol").contains("!")).select(
        "con_id", "exchange", "symbol", expiry_date(F.col("last_trade_date")).alias("expiry")
    )
    before = F.lag("close").over(Window.partitionBy("con_id").orderBy("day"))
    closes = daily_closes(ticks).withColumn("return", F.col("close") / before - 1)
    nearest = (
        closes.join(futures, "con_id")
        .where(F.col("expiry") >= F.col("day"))
        .groupBy("exchange", "symbol", F.col("day").alias("date"))
        .agg(F.min(F.struct("expiry", "con_id", "close", "return")).alias("row"))
        .select("exchange", "symbol", "date", "row.con_id", "row.close", "row.return")
    )
    series = Window.partitionBy("exchange", "symbol").orderBy("date")
    growth = F.product(1 + F.coalesce("return", F.lit(0.0))).over(series.rowsBetween(Window.unboundedPreceding, 0))
    rolled = F.coalesce(F.col("con_id") != F.lag("con_id").over(series), F.lit(False))
    return nearest.select("exchange", "symbol", "date", "con_id", "close", "return", rolled.alias("rolled"), (100 * growth).alias("level"))
