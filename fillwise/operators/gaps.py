"""Bars that were never downloaded, rebuilt from ticks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions.ticks import TICK_ORDER, clean_ticks
from fillwise.session import fresh_dir

#: Seconds of each bar size.
BAR_SIZES = {"1 min": 60, "5 mins": 300, "1 hour": 3600, "1 day": 86400}


def missing_bars(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each contract and bar size in ``bars``, the bars from its first one on that ``bars``
    lacks, as far as there are ticks to build them from.

    There is no grid of all bins: only bins with ticks are looked up.  Ticks are summed up by the
    minute once and written; each longer size is made from these minutes by tasks of its own.
    """
    size = F.coalesce(F.col("size"), F.lit(0))
    by_minute = (
        clean_ticks(ticks)
        .groupBy("con_id", F.date_trunc("minute", "ts").alias("bar_time"))
        .agg(F.min(F.struct(*TICK_ORDER)).alias("first"), F.max(F.struct(*TICK_ORDER)).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"), F.sum(size).alias("volume"), F.count("*").alias("ticks"))
    )
    path = f"{fresh_dir(ticks.sparkSession, 'minutes')}/minutes"
    by_minute.write.parquet(path)
    minutes = ticks.sparkSession.read.schema(by_minute.schema).parquet(path)

    def of_size(name: str, seconds: int) -> DataFrame:
        rows = minutes
        if seconds > 60:
            rows = minutes.groupBy("con_id", F.timestamp_seconds(F.floor(F.unix_seconds("bar_time") / seconds) * seconds).alias("bar_time")).agg(
                F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"), F.sum("ticks").alias("ticks")
            )
        return rows.select(
            "con_id", F.lit(name).alias("bar_size"), "bar_time", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), F.col("volume").cast("bigint").alias("volume"), F.col("ticks").cast("bigint").alias("ticks")
        )

    of_sizes = [of_size(*size) for size in BAR_SIZES.items()]
    first = bars.groupBy("con_id", "bar_size").agg(F.min("bar_time").alias("since"))
    built = reduce(DataFrame.unionByName, of_sizes).join(first, ["con_id", "bar_size"]).where("bar_time >= since").drop("since")
    return built.join(bars.select("con_id", "bar_size", "bar_time"), ["con_id", "bar_size", "bar_time"], "left_anti")
