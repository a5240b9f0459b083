"""Execution quality: what fills cost against the market, and whether orders and fills agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_fills

LAST_TICK = ("ts", "received_at", "price")


def execution_slippage(executions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every fill beside the last market price before it, with the slippage in basis points and
    in money; positive is worse than the market.

    Work is split by contract and hour.  Only hours with fills are put in order; of all others
    the last tick is enough, which is carried on to the next hour with fills.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    good = ticks.where(F.col("price") > 0).select("con_id", hour, "ts", "received_at", "price")
    fills = latest_fills(executions).withColumn("hour", F.date_trunc("hour", "time"))
    hours = fills.select("con_id", "hour").distinct()

    # last tick of each hour, then of all hours before each hour with fills
    closes = good.groupBy("con_id", "hour").agg(F.max(F.struct(*LAST_TICK)).alias("last"))
    earlier = Window.partitionBy("con_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = closes.join(hours.withColumn("asked", F.lit(True)), ["con_id", "hour"], "full").select(
        "con_id", "hour", "asked", F.last("last", ignorenulls=True).over(earlier).alias("carried")
    )

    same = good.join(hours, ["con_id", "hour"], "left_semi").select("con_id", "hour", F.col("ts").alias("at"), F.struct(*LAST_TICK).alias("tick"), F.lit(None).cast("string").alias("exec_id"))
    asked = fills.select("con_id", "hour", F.col("time").alias("at"), F.lit(None).cast(same.schema["tick"].dataType).alias("tick"), "exec_id")
    up_to = Window.partitionBy("con_id", "hour").orderBy("at", F.col("exec_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = same.unionByName(asked).withColumn("within", F.max("tick").over(up_to)).where("exec_id is not null").select("exec_id", "con_id", "hour", "within")
    market = within.join(carried.where("asked"), ["con_id", "hour"]).select("exec_id", F.coalesce("within", "carried").alias("market"))

    price, worse = F.col("market.price"), F.when(F.col("side") == "BUY", 1.0).otherwise(-1.0)
    difference = (F.col("executed_price").cast("double") - price) * worse
    return fills.join(market, "exec_id").select(
        "exec_id",
        "account_id",
        "con_id",
        "side",
        F.col("market.ts").alias("market_ts"),
        price.alias("market_price"),
        (difference / price * 10_000).alias("slippage_bps"),
        (difference * F.col("executed_qty").cast("double")).alias("cost"),
    )


def order_fill_reconciliation(executions: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Orders whose reported filled quantity isn't the sum of their fills, and which side is at
    fault: the order has no history, no fills, or another quantity."""
    fills = latest_fills(executions).where("order_id is not null").groupBy("order_id").agg(F.sum("executed_qty").alias("executed"))
    orders = order_updates.groupBy("order_id").agg(F.max("filled_qty").alias("reported"), F.lit(True).alias("known"))
    difference = F.coalesce("executed", F.lit(0)) - F.coalesce("reported", F.lit(0))
    issue = F.when(F.col("known").isNull(), "no_history").when(F.col("executed").isNull(), "no_fills").otherwise("quantity")
    return orders.join(fills, "order_id", "full").where(difference != 0).select(
        "order_id", issue.alias("issue"), F.col("reported").cast("double").alias("reported"), F.col("executed").cast("double").alias("executed"), difference.cast("double").alias("difference")
    )
