"""Live views over the tick stream: current prices, one-minute bars, range bars, moving-
average signals, abrupt-move alerts, a two-hour price window and revalued positions.

Event-time rules: ticks may arrive up to six hours behind the newest exchange time seen
(``LATE_TICKS``); windows are final once the watermark passes them.  Range bars, alerts and
the price window keep a small table per contract from batch to batch (open bar, last price,
last two hours), and never hold all ticks of a contract in memory.
Range bars and alerts depend on the order of arrival, so ``arrival_order`` first holds ticks
until none that arrived earlier is expected; exact repeated ticks are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_positions
from fillwise.functions.ticks import TICK_ORDER
from fillwise.operators import bars as batch_bars
from fillwise.operators import positions as batch_positions
from fillwise.operators.signals import EXACT_PRICE
from fillwise.sources.tables import Tables
from fillwise.streaming import runner

LATE_TICKS = "6 hours"
#: Arrival order completed to a total order, for a deterministic replay of a batch.
ARRIVAL_TOTAL_ORDER = ["received_at", "ts", "price", "size"]
#: Batch number of the ticks released at the end of a replay.
LAST_RELEASE = (1 << 31) - 1


def _clean(stream: DataFrame) -> DataFrame:
    """Positive prices, exact repeats once (repeats seen within the lateness bound)."""
    return stream.where(F.col("price") > 0).withWatermark("ts", LATE_TICKS).dropDuplicates()


# ---------------------------------------------------------------- latest price


def latest_price_stream(ticks: DataFrame) -> DataFrame:
    """Streaming aggregate: current price per contract (greatest ts, then arrival, then
    price) and the number of distinct ticks."""
    return _clean(ticks).groupBy("con_id").agg(
        F.max(F.struct("ts", "received_at", "price", "symbol")).alias("__l"), F.count(F.lit(1)).alias("ticks")
    ).select(
        "con_id",
        F.col("__l.symbol").alias("symbol"),
        F.col("__l.price").alias("price"),
        F.col("__l.ts").alias("last_ts"),
        F.col("ticks").cast("bigint").alias("ticks"),
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price per contract after replaying the tick stream."""
    ckpt, out = runner.workspace(spark, "latest-price")
    agg = latest_price_stream(runner.replay(spark, data_dir, "price_ticks"))
    w = agg.writeStream.outputMode("complete").foreachBatch(lambda df, bid: runner.write_version(df, out, bid))
    runner.run_available(w, ckpt, "latest_price")
    return runner.read_latest(spark, out)


def live_position_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open positions revalued at the live price of their contract (final state after the
    stream); each batch of price updates rewrites the revalued positions."""
    ckpt, out = runner.workspace(spark, "position-monitor")
    pos = latest_positions(Tables(spark, data_dir).position_snapshots).where(F.col("position") != 0).select(
        "account_id", "con_id", "symbol", "position", "avg_cost"
    )
    prices = _clean(runner.replay(spark, data_dir, "price_ticks")).groupBy("con_id").agg(
        F.max(F.struct("ts", "received_at", "price")).alias("__l")
    )

    def revalue(batch: DataFrame, batch_id: int) -> None:
        current = batch.select("con_id", F.col("__l.price").alias("current_price"))
        runner.write_version(batch_positions.mark_to_market(pos, current), out, batch_id)

    runner.run_available(prices.writeStream.outputMode("complete").foreachBatch(revalue), ckpt, "position_monitor")
    return runner.read_latest(spark, out)


# ---------------------------------------------------------------- time bars


def minute_bar_stream(ticks: DataFrame) -> DataFrame:
    """Append-mode one-minute OHLCV bars, each emitted once its minute is final."""
    agg = (
        _clean(ticks)
        .groupBy("con_id", F.window("ts", "1 minute"))
        .agg(
            F.min(F.struct(*TICK_ORDER)).alias("__first"),
            F.max(F.struct(*TICK_ORDER)).alias("__last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("bigint").alias("volume"),
            F.count(F.lit(1)).cast("bigint").alias("ticks"),
        )
    )
    return agg.select(
        "con_id",
        F.col("window.start").alias("bar_time"),
        F.col("__first.price").alias("open"),
        "high",
        "low",
        F.col("__last.price").alias("close"),
        "volume",
        "ticks",
    )


def close_open_windows(emitted: DataFrame, source: DataFrame, compute, keys: list[str], tail_from) -> DataFrame:
    """End of session: bars whose window never became final are computed from the source
    ticks at or after ``tail_from`` and added to the emitted ones (keys not yet emitted)."""
    tail = compute(source.where(F.col("ts") >= F.lit(tail_from)))
    return emitted.unionByName(tail.join(emitted.select(*keys), keys, "left_anti"))


def stream_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars from the tick stream, appended once final; at the end of the replay
    the still-open minutes are closed."""
    ckpt, out = runner.workspace(spark, "time-bars")
    bars_ = minute_bar_stream(runner.replay(spark, data_dir, "price_ticks"))
    w = bars_.writeStream.outputMode("append").foreachBatch(lambda df, bid: runner.append_batch(df, out, bid))
    runner.run_available(w, ckpt, "time_bars")
    emitted = runner.read_appended(spark, out, "con_id bigint, bar_time timestamp, open double, high double, low double, close double, volume bigint, ticks bigint")
    src = Tables(spark, data_dir).price_ticks
    newest = src.where("price > 0").agg(F.max("ts")).first()[0]
    if newest is None:
        return emitted
    tail_from = newest - dt.timedelta(hours=6, minutes=2)
    return close_open_windows(emitted, src, lambda t: batch_bars.time_bars(t, minutes=1), ["con_id", "bar_time"], tail_from)


# ---------------------------------------------------------------- arrival order


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick stream in the order of ``received_at``, whatever order its files come in.

    Files may be up to ``LATE_TICKS`` behind the newest arrival seen.  Until then a tick waits
    in the state of an aggregate over whole rows, which also drops exact repeats.  Ticks still
    waiting at the end of the replay are released last.  A contract's ticks of one release
    share a file, so a reader sees all of them or none.
    """
    ckpt, out = runner.workspace(spark, "arrival-order")
    feed = runner.replay(spark, data_dir, "price_ticks").where("price > 0").withWatermark("received_at", LATE_TICKS)
    settled = feed.groupBy(*feed.columns).count().drop("count")
    w = settled.writeStream.outputMode("append").foreachBatch(lambda df, bid: runner.append_batch(df.repartition("con_id"), out, bid))
    runner.run_available(w, ckpt, "arrival_order")
    source = Tables(spark, data_dir).price_ticks.where("price > 0").select(*feed.columns)
    newest = source.agg(F.max("received_at")).first()[0]
    waiting = F.col("received_at").isNull()
    if newest is not None:
        waiting |= F.col("received_at") >= F.lit(newest - dt.timedelta(hours=6, minutes=1))
    released = runner.read_appended(spark, out, source.schema).select(*feed.columns)
    rest = source.where(waiting).subtract(released.where(waiting))
    runner.append_batch(rest.repartition("con_id"), out, LAST_RELEASE)
    return spark.readStream.schema(source.schema).option("recursiveFileLookup", True).parquet(out)


# ---------------------------------------------------------------- range bars

#: Completed bars, and each contract's bar still open after the batch.
RANGE_STEPS = f"{batch_bars.BAR_SCHEMA}, done boolean"


def _range_bar_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Range bars of rows sorted by contract, each starting with its open bar if it has one,
    then in arrival order.  Only one Arrow batch is in memory."""
    columns = [*batch_bars.BAR_COLUMNS, "done"]
    cur = None  # [con_id, bar_no, start_ts, end_ts, open, high, low, close, volume, done]
    for pdf in batches:
        out = []
        sizes = pdf["size"].fillna(0).astype("int64")
        for con, no, ts, price, size, high, low, close, rng in zip(
            pdf["con_id"], pdf["bar_no"], pdf["ts"], pdf["price"], sizes, pdf["high"], pdf["low"], pdf["close"], pdf["range_size"]
        ):
            if cur is None or cur[0] != con:
                if cur is not None:
                    out.append(cur)
                cur = [con, 1, ts, pd.NaT, price, price, price, price, size, False]
                if no > 0:
                    cur[1], cur[5:8] = int(no), [high, low, close]
                continue
            cur[5], cur[6], cur[7] = max(cur[5], price), min(cur[6], price), price
            cur[8] += size
            if abs(price - cur[4]) >= rng:
                out.append([*cur[:3], ts, *cur[4:9], True])
                cur = [con, cur[1] + 1, ts, pd.NaT, price, price, price, price, 0, False]
        if out:
            yield pd.DataFrame(out, columns=columns)
    if cur is not None:
        yield pd.DataFrame([cur], columns=columns)


def range_bar_steps(ticks: DataFrame, contracts: DataFrame, still_open: DataFrame | None, ticks_per_range: float = 20.0) -> DataFrame:
    """Bars that a batch of ticks completes (``done``) and those open after it, going on from
    the bars ``still_open`` before it."""
    sizes = contracts.select("con_id", (F.col("min_tick") * ticks_per_range).alias("range_size"))
    none = F.lit(None).cast("double")
    rows = ticks.where(F.col("price") > 0).join(F.broadcast(sizes), "con_id").select(
        "con_id", F.lit(0).cast("bigint").alias("bar_no"), "received_at", "ts", "price", "size", none.alias("high"), none.alias("low"), none.alias("close"), "range_size"
    )
    if still_open is not None:
        rows = rows.unionByName(
            still_open.select(
                "con_id", "bar_no", F.lit(None).cast("timestamp").alias("received_at"), F.col("start_ts").alias("ts"), F.col("open").alias("price"),
                F.col("volume").alias("size"), "high", "low", "close", none.alias("range_size"),
            )
        )
    ordered = rows.repartition("con_id").sortWithinPartitions("con_id", F.desc("bar_no"), *ARRIVAL_TOTAL_ORDER)
    return ordered.mapInPandas(_range_bar_steps, RANGE_STEPS)


def stream_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range bars kept live per contract over the replayed tick stream."""
    ckpt, out = runner.workspace(spark, "range-bars")
    contracts = Tables(spark, data_dir).contracts

    def write(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(RANGE_STEPS).parquet(f"{out}/batch_id={batch_id - 1}").where("not done") if batch_id else None
        runner.append_batch(range_bar_steps(batch, contracts, before), out, batch_id)

    runner.run_available(arrival_order(spark, data_dir).writeStream.foreachBatch(write), ckpt, "range_bars")
    return runner.read_appended(spark, out, RANGE_STEPS).where("done").drop("done")


# ---------------------------------------------------------------- abrupt moves

ALERT_SCHEMA = "con_id bigint, ts timestamp, received_at timestamp, prev_price double, price double, change_pct double, severity string"


def price_moves(ticks: DataFrame, last: DataFrame | None, threshold: float = 1.0) -> DataFrame:
    """Alerts for moves of at least ``threshold`` % from the contract's previous tick (arrival
    order); before a contract's first tick comes its price in ``last``.

    Ticks are compared within an hour of arrival, and the first of each hour with the end of
    the hour before it, so a contract's hours are worked on side by side.
    """
    from pyspark.sql import Window

    t = ticks.where(F.col("price") > 0).select("con_id", *ARRIVAL_TOTAL_ORDER, F.date_trunc("hour", "received_at").alias("__hour"))
    inside = t.withColumn("prev_price", F.lag("price").over(Window.partitionBy("con_id", "__hour").orderBy(*ARRIVAL_TOTAL_ORDER)))
    tick = F.struct(*ARRIVAL_TOTAL_ORDER)
    hours = t.groupBy("con_id", "__hour").agg(F.min(tick).alias("__first"), F.max(tick).alias("__last"))
    before = F.lag("__last.price").over(Window.partitionBy("con_id").orderBy("__hour"))
    starts = hours.select("con_id", "__hour", "__first.*", before.alias("prev_price"))
    if last is not None:
        starts = starts.join(last, "con_id", "left").withColumn("prev_price", F.coalesce("prev_price", "last_price")).drop("last_price")
    change = (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100
    size = F.abs("change_pct")
    moves = inside.where(F.col("prev_price").isNotNull()).unionByName(starts).withColumn("change_pct", change)
    return moves.where((size >= threshold) & ~F.isnan("change_pct")).select(
        "con_id", "ts", "received_at", "prev_price", "price", "change_pct",
        F.when(size >= 5, "critical").when(size >= 3, "warning").otherwise("info").alias("severity"),
    )


def last_prices(before: DataFrame | None, ticks: DataFrame) -> DataFrame:
    """``last_price`` of each contract after a batch of ticks."""
    new = ticks.where(F.col("price") > 0).groupBy("con_id").agg(F.max(F.struct(*ARRIVAL_TOTAL_ORDER)).alias("__l")).select("con_id", F.col("__l.price").alias("last_price"))
    return new if before is None else before.join(new, "con_id", "left_anti").unionByName(new)


def recent_alerts_view(alerts: DataFrame, n: int = 100) -> DataFrame:
    """The live view: the last ``n`` alerts per contract."""
    from pyspark.sql import Window

    w = Window.partitionBy("con_id").orderBy(F.desc("received_at"), F.desc("ts"), F.desc("price"))
    return alerts.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= n).drop("__rk")


def write_price_alerts(spark: SparkSession, ticks: DataFrame, checkpoint: str, out: str, recent: str) -> None:
    """All alerts of ``ticks`` to ``out``, and the last hundred of each contract to ``recent``;
    last prices are kept beside ``out``."""
    prices = f"{out}-last"
    keep_prices = runner.merge_into_state(spark, prices, last_prices)
    keep = runner.merge_into_state(spark, recent, lambda before, new: recent_alerts_view(new if before is None else before.unionByName(new)))

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(price_moves(batch, runner.read_latest(spark, prices, before=batch_id)), out, batch_id)
        keep_prices(batch, batch_id)
        keep(spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/batch_id={batch_id}"), batch_id)

    runner.run_available(ticks.writeStream.foreachBatch(write), checkpoint, "price_alerts")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abrupt-move alerts over the replayed tick stream."""
    ckpt, out = runner.workspace(spark, "price-alerts")
    write_price_alerts(spark, arrival_order(spark, data_dir), ckpt, out, f"{out}-recent")
    return runner.read_appended(spark, out, ALERT_SCHEMA)


# ---------------------------------------------------------------- price window

WINDOW_SCHEMA = "con_id bigint, ts timestamp, received_at timestamp, price double, size bigint"


def price_window(before: DataFrame | None, ticks: DataFrame, hours: int = 2) -> DataFrame:
    """Per contract, the ticks of the last ``hours`` of exchange time, from the window before
    and a batch of ticks; exact repeats once."""
    t = ticks.where(F.col("price") > 0).select("con_id", "ts", "received_at", "price", F.col("size").cast("bigint").alias("size"))
    rows = t if before is None else before.unionByName(t)
    newest = rows.groupBy("con_id").agg(F.max("ts").alias("__newest"))
    recent = rows.join(F.broadcast(newest), "con_id").where(F.col("ts") > F.col("__newest") - F.expr(f"INTERVAL {hours} HOURS"))
    return recent.drop("__newest").dropDuplicates()


def stream_price_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final two-hour price window per contract after replaying the tick stream."""
    ckpt, out = runner.workspace(spark, "price-window")
    w = runner.replay(spark, data_dir, "price_ticks").writeStream.foreachBatch(runner.merge_into_state(spark, out, price_window))
    runner.run_available(w, ckpt, "price_window")
    latest = runner.read_latest(spark, out)
    return latest if latest is not None else spark.createDataFrame([], WINDOW_SCHEMA)


# ---------------------------------------------------------------- signals


def hourly_close_stream(ticks: DataFrame) -> DataFrame:
    """Append-mode hourly closes (last tick of the hour), each emitted once final."""
    agg = (
        ticks.where(F.col("price") > 0)
        .withWatermark("ts", LATE_TICKS)
        .groupBy("con_id", F.window("ts", "1 hour"))
        .agg(F.max(F.struct("ts", "received_at", "price")).alias("__l"))
    )
    return agg.select("con_id", F.col("window.start").alias("bar_time"), F.col("__l.price").alias("close"))


def signals_from_closes(closes: DataFrame, fast: int = 10, slow: int = 20) -> DataFrame:
    """Signal of each contract's last close from its last ``slow`` closes: 'buy' when the
    fast mean is above the slow mean, 'sell' when below, else 'hold'."""
    from pyspark.sql import Window

    w = Window.partitionBy("con_id").orderBy(F.desc("bar_time"))
    recent = closes.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= slow)
    exact = F.col("close").cast(EXACT_PRICE)
    a = recent.groupBy("con_id").agg(
        F.max("bar_time").alias("bar_time"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("__rk") <= fast, F.col("close"))).alias("f"),
        F.avg("close").alias("s"),
        F.sum(F.when(F.col("__rk") <= fast, exact)).alias("fs"),
        F.sum(exact).alias("ss"),
    )
    fast_v = F.when(F.col("n") >= fast, F.col("f"))
    slow_v = F.when(F.col("n") >= slow, F.col("s"))
    fs = F.when(F.col("n") >= fast, F.col("fs") * slow)
    ss = F.when(F.col("n") >= slow, F.col("ss") * fast)
    action = F.when(fs > ss, "buy").when(fs < ss, "sell").otherwise("hold")
    return a.select("con_id", "bar_time", fast_v.alias("fast"), slow_v.alias("slow"), action.alias("action"))


def stream_signals(spark: SparkSession, data_dir: str, slow: int = 20) -> DataFrame:
    """Live moving-average signal per contract: each completed hourly close is added to
    the contract's last ``slow`` closes and its signal recomputed; at the end of the
    replay the last hour counts as complete."""
    ckpt, closes_out = runner.workspace(spark, "signals")

    def keep_recent(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        allc = batch if previous is None else previous.unionByName(batch)
        from pyspark.sql import Window

        w = Window.partitionBy("con_id").orderBy(F.desc("bar_time"))
        return allc.withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") <= slow).drop("__rk")

    s = hourly_close_stream(runner.replay(spark, data_dir, "price_ticks"))
    w = s.writeStream.outputMode("append").foreachBatch(runner.merge_into_state(spark, closes_out, keep_recent))
    runner.run_available(w, ckpt, "signals")
    src = Tables(spark, data_dir).price_ticks
    newest = src.where("price > 0").agg(F.max("ts")).first()[0]
    closes = runner.read_latest(spark, closes_out)
    if closes is None:
        closes = spark.createDataFrame([], "con_id bigint, bar_time timestamp, close double")
    if newest is not None:
        from fillwise.functions.ticks import hourly_closes

        tail_from = newest - dt.timedelta(hours=7)
        closes = close_open_windows(closes, src, hourly_closes, ["con_id", "bar_time"], tail_from)
    return signals_from_closes(keep_recent(None, closes))


__all__ = [
    "stream_latest_price",
    "live_position_monitor",
    "stream_time_bars",
    "stream_range_bars",
    "stream_price_alerts",
    "stream_price_window",
    "stream_signals",
]
