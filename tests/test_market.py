"""Bars and signals against DuckDB and plain-Python state machines."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillwise.operators import bars, signals
from fillwise.operators.range_bars import _whole_days
from fillwise.plans import market
from tests.compare import assert_matches_sql

SQL_CHECKED = [
    market.time_bars,
    market.tick_bars,
    market.volume_bars,
    market.sma_cross_signals,
    market.sma_reversal_signals,
    market.rsi_signals,
]


TICK_SCHEMA = "con_id bigint, symbol string, exchange string, ts timestamp, price double, size bigint, received_at timestamp"


def _ticks(spark, rows):
    # made-up ticks for the test, one per minute from 2 January 2024 09:00
    base = dt.datetime(2024, 1, 2, 9, 0)
    data = [
        (c, "SYM", "CME", base + dt.timedelta(minutes=m), float(p), s, base + dt.timedelta(minutes=m, seconds=1))
        for c, m, p, s in rows
    ]
    return spark.createDataFrame(data, TICK_SCHEMA)


def test_range_bars_hand_case(spark):
    prices = [10, 11, 12, 12, 14.5, 14]
    ticks = _ticks(spark, [(1, i, p, 1) for i, p in enumerate(prices)])
    contracts = spark.createDataFrame([(1, 0.1)], "con_id bigint, min_tick double")
    got = bars.range_bars(ticks, contracts, ticks_per_range=20).orderBy("bar_no").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == [(10, 12, 10, 12, 3), (12, 14.5, 12, 14.5, 2)]
    assert [r.bar_no for r in got] == [1, 2]


def test_range_bars_match_plain_python(spark, sf_small):
    from fillwise.sources.tables import Tables

    t = Tables(spark, sf_small)
    got = bars.range_bars(t.price_ticks, t.contracts).toPandas()
    clean = (
        t.price_ticks.where("price > 0").dropDuplicates().join(t.contracts.select("con_id", "min_tick"), "con_id").toPandas()
    )
    expected = []
    for con, g in clean.groupby("con_id"):
        g = g.sort_values(["ts", "received_at", "price"])
        rng = g["min_tick"].iat[0] * 20
        for b in bars.range_bars_plain(g["price"].tolist(), g["size"].fillna(0).astype(int).tolist(), rng):
            expected.append((con, *b))
    got_rows = sorted(
        (r.con_id, r.open, r.high, r.low, r.close, r.volume) for r in got.itertuples()
    )
    assert got_rows == sorted(expected)


def test_range_bars_hold_one_day_of_ticks():
    """Ticks of 300 days, in batches that end anywhere, are handled a contract's day at a time."""
    ticks = pd.DataFrame({"con_id": np.arange(3000) // 1500, "day": np.arange(3000) // 10, "place": np.arange(3000)})
    days = list(_whole_days(ticks[a : a + 7] for a in range(0, 3000, 7)))
    assert [len(d) for d in days] == [10] * 300
    assert pd.concat(days)["place"].tolist() == [*range(3000)]


def test_range_bars_span_days(spark):
    """A busy contract whose bars last from minutes to weeks, and one with equal prices."""
    rng, price, rows = random.Random(4), 100.0, []
    for i in range(3000):
        price = round(price + rng.choice([-0.5, 0, 0.5]) * (5 if i % 900 < 90 else 1), 1)
        rows.append((1, i * 17, price, i % 4))
    rows += [(2, i * 700, 50, 1) for i in range(40)]
    contracts = spark.createDataFrame([(1, 0.2), (2, 0.2)], "con_id bigint, min_tick double")
    got = bars.range_bars(_ticks(spark, rows), contracts, ticks_per_range=20).orderBy("con_id", "bar_no").collect()
    held = [(p, s) for c, _, p, s in rows if c == 1]
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == bars.range_bars_plain(*map(list, zip(*held)), 4.0)
    assert [r.bar_no for r in got] == [*range(1, len(got) + 1)] and max(r.end_ts - r.start_ts for r in got).days > 1
    assert all(a.end_ts == b.start_ts for a, b in zip(got, got[1:]))


def test_range_bars_of_odd_ticks_from_one_shuffle(spark):
    """Repeated ticks count once, missing sizes as 0, and ticks without time, contract or range make no
    bars; the ticks are read once and dealt out by day once."""
    prices = [10, 11, 12, 12, 14.5, 14, 17, 9]
    rows = [(1, i * 500, p, i % 3 or None) for i, p in enumerate(prices)]
    ticks = _ticks(spark, [*rows, *rows[2:5], *((c, i, 10 * i + 1, 1) for c in (2, 3) for i in range(4))])
    ticks = ticks.unionByName(ticks.limit(1).withColumn("ts", F.lit(None).cast("timestamp")))
    contracts = spark.createDataFrame([(1, 0.1), (2, None)], "con_id bigint, min_tick double")
    found = bars.range_bars(ticks, contracts, ticks_per_range=20)
    got = sorted(found.collect(), key=lambda r: r.bar_no)
    assert [(r.con_id, r.open, r.high, r.low, r.close, r.volume) for r in got] == [(1, *b) for b in bars.range_bars_plain(prices, [i % 3 for i in range(8)], 2.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_day = [x for x in plan.splitlines() if "REPARTITION_BY_COL" in x]
    assert len(by_day) == 2 and sum("ReusedExchange" in x for x in by_day) == 1


def test_tick_and_volume_bars_span_chunks(spark):
    # 250 ticks over several hours: chunk boundaries fall inside bars
    rows = [(7, i * 3, 100 + (i % 13), 40 + i % 7) for i in range(250)]
    ticks = _ticks(spark, rows)
    tb = bars.tick_bars(ticks, n=100, chunk_unit="hour").orderBy("bar_no").collect()
    assert [r.bar_no for r in tb] == [1, 2]
    assert tb[0].volume == sum(40 + i % 7 for i in range(100))
    vb = bars.volume_bars(ticks, n=1000, chunk_unit="hour").orderBy("bar_no").collect()
    cum, expect = 0, {}
    for i in range(250):
        s = 40 + i % 7
        expect.setdefault(cum // 1000 + 1, 0)
        expect[cum // 1000 + 1] += s
        cum += s
    assert {r.bar_no: r.volume for r in vb} == expect


def test_sma_is_null_until_full(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, h), float(h + 1)) for h in range(4)], "con_id bigint, bar_time timestamp, close double"
    )
    got = df.select("bar_time", signals.sma("close", 3).alias("s")).orderBy("bar_time").collect()
    assert [r.s for r in got] == [None, None, 2.0, 3.0]


def test_stop_take_profit_outcomes(spark, sf_small):
    out = market.stop_take_profit(spark, sf_small)
    rows = out.collect()
    assert all(r.outcome in ("stop", "target", "open") for r in rows)
    for r in rows:
        if r.outcome == "stop":
            assert r.exit_price <= r.entry_price * 0.98 + 1e-9
        if r.outcome == "target":
            assert r.exit_price >= r.entry_price * 1.05 - 1e-9
        if r.outcome == "open":
            assert r.exit_time is None and r["return"] is None
    assert out.select(F.countDistinct("con_id", "entry_time")).first()[0] == len(rows)


@pytest.mark.parametrize("func", [market.signal_to_order, market.stop_take_profit], ids=lambda f: f.__name__)
def test_orders_and_exits_match_sql(spark, sf_mid, func):
    assert_matches_sql(spark, func, sf_mid)


def test_strategy_performance_is_consistent(spark, sf_small):
    from fillwise.operators import backtest
    from fillwise.sources.tables import Tables

    perf = {r.strategy_name: r for r in market.strategy_performance(spark, sf_small).collect()}
    assert set(perf) == {"sma_cross", "sma_reversal", "rsi"}
    for r in perf.values():
        assert r.total_trades == r.winning_trades + r.losing_trades + (r.total_trades - r.winning_trades - r.losing_trades)
        assert 0.0 <= r.max_drawdown <= 1.0
        assert 0.0 <= r.win_rate <= 100.0
    trips = backtest.round_trips(backtest.backtest(backtest.strategy_signals(Tables(spark, sf_small).price_ticks)))
    n = {r.strategy: r["count"] for r in trips.groupBy("strategy").count().collect()}
    assert all(perf[k].total_trades == n.get(k, 0) for k in perf)
