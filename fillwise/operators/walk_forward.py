"""Walk-forward test: window lengths chosen on early prices, judged on later ones."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.ticks import hourly_closes
from fillwise.session import utc_time

FAST, SLOW = (5, 10, 15), (20, 40, 60)
LARGEST_MOVE = 0.5


def walk_forward_backtest(ticks: DataFrame, split, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW) -> DataFrame:
    """The moving-average cross with the pair of windows that earned most before ``split`` on each
    contract, and what that pair earned from then on.

    All pairs are followed in one pass over the hourly closes: long while the fast mean is above
    the slow one, short while it is below.  Moves of more than half the price are bad prints and
    earn nothing.  Contracts without bars on both sides of ``split`` are left out.
    """
    order = Window.partitionBy("con_id").orderBy("bar_time")
    past = order.rowsBetween(Window.unboundedPreceding, -1)

    def mean(n: int) -> Column:
        held = order.rowsBetween(1 - n, 0)
        return F.when(F.count("close").over(held) == n, F.avg("close").over(held))

    closes = hourly_closes(ticks)
    means = closes.select("*", *(mean(n).alias(f"mean_{n}") for n in (*fast, *slow)), (F.col("close") / F.lag("close").over(order) - 1).alias("move"))
    pairs = list(product(fast, slow))

    def side(f: int, s: int) -> Column:
        apart = F.col(f"mean_{f}") - F.col(f"mean_{s}")
        return F.when(F.abs(apart) > 1e-9, F.signum(apart))

    sides = means.select("con_id", "bar_time", "move", *(side(f, s).alias(f"side_{f}_{s}") for f, s in pairs))
    move = F.when(F.abs("move") <= LARGEST_MOVE, F.col("move")).otherwise(0.0)
    held = lambda f, s: F.coalesce(F.last(f"side_{f}_{s}", ignorenulls=True).over(past), F.lit(0.0))
    early = (F.col("bar_time") < F.lit(utc_time(split))).alias("early")
    earned = sides.select("con_id", early, *((1 + held(f, s) * move).alias(f"grown_{f}_{s}") for f, s in pairs))

    total = lambda f, s, when: F.round(F.product(F.when(when, F.col(f"grown_{f}_{s}")).otherwise(1.0)) - 1, 9)
    results = [F.struct(total(f, s, F.col("early")).alias("train_return"), F.lit(-f).alias("f"), F.lit(-s).alias("s"), total(f, s, ~F.col("early")).alias("test_return")) for f, s in pairs]
    best = earned.groupBy("con_id").agg(F.array_max(F.array(*results)).alias("best"), F.count_if("early").alias("before"), F.count_if(~F.col("early")).alias("after"))
    return best.where("before > 0 and after > 0").select("con_id", (-F.col("best.f")).alias("fast"), (-F.col("best.s")).alias("slow"), "best.train_return", "best.test_return")
