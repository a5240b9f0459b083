"""Price statistics: tick direction, log-return volatility, Sharpe per contract, portfolio
value at risk and beta, forecasting patches.

Tick-to-tick work (previous price) uses the chunked ordered scan so a hot contract is
spread over its hours; daily and hourly work starts from per-period closes, one row per
contract and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import attach_row, latest_positions
from fillwise.functions.ordered import ordered_scan
from fillwise.functions.ticks import TICK_TOTAL_ORDER, clean_ticks, daily_closes, hourly_closes


def with_previous_price(ticks: DataFrame, chunk_unit: str = "hour") -> DataFrame:
    """Clean ticks with the previous tick's price of the same contract (null first)."""
    return ordered_scan(
        clean_ticks(ticks), ["con_id"], F.date_trunc(chunk_unit, "ts"), TICK_TOTAL_ORDER, previous=[("prev_price", F.col("price"))]
    )


def price_direction(ticks: DataFrame) -> DataFrame:
    """Per tick: 'up', 'down' or 'neutral' against the previous tick; null for the first."""
    t = with_previous_price(ticks)
    d = (
        F.when(F.col("prev_price").isNull(), F.lit(None).cast("string"))
        .when(F.col("price") > F.col("prev_price"), "up")
        .when(F.col("price") < F.col("prev_price"), "down")
        .otherwise("neutral")
    )
    return t.select("con_id", "ts", "received_at", "price", d.alias("direction"))


def log_return_volatility(ticks: DataFrame) -> DataFrame:
    """Per contract: tick count and population std of tick-to-tick log returns (0 when
    fewer than two prices)."""
    t = with_previous_price(ticks)
    r = F.log(F.col("price") / F.col("prev_price"))
    a = t.groupBy("con_id").agg(F.count(F.lit(1)).cast("bigint").alias("ticks"), F.stddev_pop(r).alias("v"))
    return a.select("con_id", "ticks", F.when(F.col("ticks") < 2, 0.0).otherwise(F.coalesce("v", F.lit(0.0))).alias("volatility"))


def daily_returns(ticks: DataFrame) -> DataFrame:
    """(con_id, day, ret): close-to-close return between consecutive dates of a contract."""
    c = daily_closes(ticks)
    w = Window.partitionBy("con_id").orderBy("day")
    return c.withColumn("ret", F.col("close") / F.lag("close").over(w) - 1).where(F.col("ret").isNotNull())


def sharpe_by_group(ticks: DataFrame, rf: float = 0.02) -> DataFrame:
    """Per contract: number of daily returns and (mean - rf) / population std (0 when the
    std is 0)."""
    a = daily_returns(ticks).groupBy("con_id").agg(
        F.count("ret").cast("bigint").alias("n"), F.avg("ret").alias("m"), F.stddev_pop("ret").alias("sd")
    )
    return a.select("con_id", "n", F.when(F.col("sd") > 0, (F.col("m") - rf) / F.col("sd")).otherwise(0.0).alias("sharpe"))


def risk_var(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per account: historical VaR at 95 and 99 %, beta and correlation to the benchmark
    (the contract with the most ticks) and the largest absolute position weight.

    An account's portfolio return on a benchmark date is the weighted sum of its holdings'
    returns that date, 0 when none of them has one.  Only the non-zero days are built
    (holdings joined to returns on con_id); the zero days enter the percentiles as one
    weighted row (``percentile`` with a frequency) and the moments through their count,
    so no account-by-date grid is materialised.
    """
    rets = daily_returns(ticks).select("con_id", "day", "ret")
    bench_id = (
        ticks.where(F.col("price") > 0)
        .groupBy("con_id")
        .count()
        .orderBy(F.desc("count"), "con_id")
        .limit(1)
        .select(F.col("con_id").alias("bench"))
    )
    bench = rets.join(F.broadcast(bench_id), rets["con_id"] == bench_id["bench"]).select("day", F.col("ret").alias("b"))
    bench_stats = bench.agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("sb"), F.sum(F.col("b") * F.col("b")).alias("sbb"))
    hold = latest_positions(snapshots).where(F.col("position") != 0).select(
        "account_id", "con_id", (F.col("position").cast("double") * F.col("market_price")).alias("exposure")
    )
    gross = hold.groupBy("account_id").agg(F.sum(F.abs("exposure")).alias("gross"))
    hold = hold.join(gross, "account_id").withColumn("weight", F.when(F.col("gross") > 0, F.col("exposure") / F.col("gross")).otherwise(0.0))
    daily = (
        hold.join(rets, "con_id")
        .join(bench, "day")
        .groupBy("account_id", "day")
        .agg(F.sum(F.col("weight") * F.col("ret")).alias("p"), F.first("b").alias("b"))
    )
    accounts = attach_row(hold.groupBy("account_id").agg(F.max(F.abs("weight")).alias("max_weight")), bench_stats)
    moments = daily.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("p").alias("sp"),
        F.sum(F.col("p") * F.col("p")).alias("spp"),
        F.sum(F.col("p") * F.col("b")).alias("spb"),
    )
    m = accounts.join(moments, "account_id", "left").fillna(0, subset=["k", "sp", "spp", "spb"])
    zeros = m.where(F.col("n") > F.col("k")).select(
        "account_id", F.lit(0.0).alias("p"), (F.col("n") - F.col("k")).cast("bigint").alias("freq")
    )
    series = daily.select("account_id", "p", F.lit(1).cast("bigint").alias("freq")).unionByName(zeros)
    pct = series.groupBy("account_id").agg(
        (-F.expr("percentile(p, 0.05, freq)")).alias("var95"), (-F.expr("percentile(p, 0.01, freq)")).alias("var99")
    )
    n = F.col("n")
    cov = F.col("spb") / n - (F.col("sp") / n) * (F.col("sb") / n)
    var_b = F.col("sbb") / n - F.pow(F.col("sb") / n, 2)
    var_p = F.col("spp") / n - F.pow(F.col("sp") / n, 2)
    eps = 1e-18
    out = m.join(pct, "account_id", "left")
    return out.select(
        "account_id",
        "var95",
        "var99",
        F.when(var_b > eps, cov / var_b).alias("beta"),
        F.when((var_b > eps) & (var_p > eps), cov / F.sqrt(var_b * var_p)).alias("correlation"),
        "max_weight",
    )


def forecast_patches(ticks: DataFrame, context: int = 512, patch: int = 16, stride: int = 8) -> DataFrame:
    """Each contract's latest ``context`` hourly closes, scaled by their mean absolute
    value and cut into overlapping patches (contracts with fewer closes are skipped)."""
    h = hourly_closes(ticks)
    w = Window.partitionBy("con_id").orderBy(F.desc("bar_time"))
    recent = h.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= context)
    a = recent.groupBy("con_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("close")).alias("scale"),
        F.array_sort(F.collect_list(F.struct("bar_time", "close"))).alias("ctx"),
    ).where(F.col("n") == context)
    n_patches = (context - patch) // stride + 1
    p = a.select("con_id", "scale", "ctx", F.explode(F.sequence(F.lit(0), F.lit(n_patches - 1))).alias("patch_no"))
    values = F.transform(F.slice("ctx", F.col("patch_no") * stride + 1, patch), lambda x: x["close"] / F.col("scale"))
    return p.select("con_id", F.col("patch_no").cast("int").alias("patch_no"), values.alias("values"), "scale")
