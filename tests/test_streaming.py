"""Streaming views: the final state after replaying a table equals the batch answer,
restarting from a checkpoint adds nothing, and the arrival-order state machines match
plain-Python runs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fillwise.operators import bars
from fillwise.sources.tables import Tables
from fillwise.streaming import runner, ticks
from tests.compare import assert_same_rows


def test_stream_range_bars_match_plain_python(spark, sf_small):
    t = Tables(spark, sf_small)
    got = ticks.stream_range_bars(spark, sf_small).toPandas()
    clean = t.price_ticks.where("price > 0").dropDuplicates().join(t.contracts.select("con_id", "min_tick"), "con_id").toPandas()
    expected = []
    for con, g in clean.groupby("con_id"):
        g = g.sort_values(["received_at", "ts", "price"])
        for b in bars.range_bars_plain(g["price"].tolist(), g["size"].fillna(0).astype(int).tolist(), g["min_tick"].iat[0] * 20):
            expected.append((con, *b))
    assert sorted((r.con_id, r.open, r.high, r.low, r.close, r.volume) for r in got.itertuples()) == sorted(expected)


def test_restart_from_checkpoint_adds_nothing(spark, sf_small):
    ckpt, out = runner.workspace(spark, "restart")
    src = runner.replay(spark, sf_small, "price_ticks")
    schema = "con_id bigint, bar_time timestamp, open double, high double, low double, close double, volume bigint, ticks bigint"
    for _ in range(2):
        w = ticks.minute_bar_stream(runner.replay(spark, sf_small, "price_ticks")).writeStream.outputMode("append").foreachBatch(
            lambda df, bid: runner.append_batch(df, out, bid)
        )
        runner.run_available(w, ckpt, "restart_bars")
    emitted = runner.read_appended(spark, out, schema)
    assert emitted.count() == emitted.select("con_id", "bar_time").distinct().count()
    assert src.isStreaming


def test_last_hundred_alerts_of_each_contract_are_kept(spark, sf_small, tmp_path):
    ordered = ticks.arrival_order(spark, sf_small)
    ticks.write_price_alerts(spark, ordered, str(tmp_path / "checkpoint"), str(tmp_path / "out"), str(tmp_path / "recent"))
    alerts = runner.read_appended(spark, str(tmp_path / "out"), ticks.ALERT_SCHEMA).toPandas()
    newest = alerts.sort_values(["received_at", "ts", "price"]).groupby("con_id").tail(100)
    assert_same_rows(runner.read_latest(spark, str(tmp_path / "recent")), newest)


def test_alerts_and_price_window_split_a_contract_over_tasks(spark):
    # made-up ticks of one contract: one every ten minutes, in two batches
    price = [100 + i * 37 % 11 for i in range(60)]
    at = (F.lit(1_710_000_000) + 600 * F.col("id")).cast("timestamp")
    made = spark.range(60).select("id", F.lit(1).cast("bigint").alias("con_id"), at.alias("ts"), at.alias("received_at"), (100 + F.col("id") * 37 % 11).cast("double").alias("price"), F.lit(1).alias("size"))
    first, second = made.where("id < 25"), made.where("id >= 25")
    moves = ticks.price_moves(first, None).unionByName(ticks.price_moves(second, ticks.last_prices(None, first)))
    expected = [(a, b) for a, b in zip(price, price[1:]) if abs(b - a) / a >= 0.01]
    assert [(r.prev_price, r.price) for r in moves.orderBy("ts").collect()] == expected
    window = ticks.price_window(ticks.price_window(None, first), second)
    assert [r.price for r in window.orderBy("ts").collect()] == price[-12:]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (moves, window)]
    assert re.search(r"hashpartitioning\([^)]*__hour#", plans[0]) and not any("Pandas" in plan for plan in plans)


def test_live_range_bars_come_out_before_all_ticks_are_read():
    import pandas as pd

    # made-up ticks of one contract in two chunks; the second must not be needed for the first bar
    def chunks():
        for k in range(2):
            yield pd.DataFrame({"con_id": 1, "bar_no": 0, "ts": pd.Timestamp("2024-03-14"), "price": [1.0, 9.0], "size": 1, "high": None, "low": None, "close": None, "range_size": 5.0})
            read.append(k)

    read: list[int] = []
    bar = next(ticks._range_bar_steps(chunks()))
    assert bar["done"].tolist() == [True] and bar["close"].tolist() == [9.0] and read == []
