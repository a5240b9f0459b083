"""Slippage, reconciliation, continuous futures, walk-forward tests and bar repair."""

from __future__ import annotations

import datetime as dt
import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from fillwise.operators import backtest, continuous, execution_quality, gaps, walk_forward
from fillwise.plans import market, operations, trading, writers
from fillwise.session import fresh_dir
from tests.compare import assert_matches_sql

T0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
TICKS = "con_id bigint, symbol string, exchange string, ts timestamp, price double, size bigint, received_at timestamp"
CHECKED = [writers.order_fill_reconciliation, market.continuous_futures, writers.bar_gap_repair_job, market.execution_slippage]


@pytest.mark.parametrize("func", CHECKED, ids=lambda f: f.__name__)
def test_matches_sql(spark, sf_mid, func):
    assert_matches_sql(spark, func, sf_mid)


def ticks(spark, rows):
    """Made-up ticks: contract, minutes from T0, price."""
    return spark.createDataFrame([(c, "S", "X", T0 + dt.timedelta(minutes=m), float(p), 1, T0 + dt.timedelta(minutes=m)) for c, m, p in rows], TICKS)


def test_slippage_finds_the_last_price_before_each_fill(spark):
    """A hot contract with quiet hours, bad prints, a fill at a tick's own time and one before any."""
    prices = [(1, m, 100 + m % 7 if m % 11 else -1) for m in range(5, 3000, 3) if not 600 < m < 1500] + [(2, 9000, 5)]
    fills = [(f"e{m}", 1, m) for m in range(0, 3600, 50)] + [("x", 2, 10), ("y", 3, 10)]
    schema = "exec_id string, account_id string, con_id bigint, side string, executed_qty decimal(18,4), executed_price decimal(18,6), time timestamp, updated_at timestamp"
    frame = spark.createDataFrame([(e, "A", c, "SELL" if m % 100 else "BUY", 2, 103, T0 + dt.timedelta(minutes=m), T0) for e, c, m in fills], "exec_id string, account_id string, con_id bigint, side string, executed_qty int, executed_price int, time timestamp, updated_at timestamp")
    frame = frame.select(*(F.col(c.split()[0]).cast(c.split(" ", 1)[1]) for c in schema.split(", ")))
    got = {r.exec_id: r for r in execution_quality.execution_slippage(frame, ticks(spark, prices)).collect()}
    assert len(got) == len(fills)
    for e, c, m in fills:
        earlier = [(at, p) for k, at, p in prices if k == c and at <= m and p > 0]
        if not earlier:
            assert (got[e].market_ts, got[e].market_price, got[e].slippage_bps, got[e].cost) == (None,) * 4
            continue
        price = max(earlier)[1]
        worse = (103 - price) * (-1 if m % 100 else 1)
        assert got[e].market_price == price and math.isclose(got[e].cost, 2 * worse, abs_tol=1e-9)
        assert math.isclose(got[e].slippage_bps, worse / price * 1e4, abs_tol=1e-6)


def test_series_rolls_without_a_gap(spark):
    """The near contract expires on 3 January and has no close on the 2nd; one expiry is no date."""
    rows = [(1, "X", "R", "FUT", "20240103"), (2, "X", "R", "FUT", "202401"), (3, "X", "R", "FUT", "soon"), (4, "X", "R!", "FUT", "202406"), (5, "X", "R", "STK", None)]
    contracts = spark.createDataFrame(rows, "con_id bigint, exchange string, symbol string, sec_type string, last_trade_date string")
    day = lambda c, d, p: (c, 1440 * d + 60, p)
    prices = [day(2, 0, 200), day(1, 1, 100), day(2, 1, 220), day(1, 2, 150), day(2, 2, 240), day(3, 0, 1), day(4, 0, 1), day(5, 0, 1), day(2, 40, 9)]
    got = continuous.continuous_futures(contracts, ticks(spark, prices)).orderBy("date").collect()
    assert [(r.con_id, r.close, r.rolled) for r in got] == [(2, 200, False), (1, 100, True), (2, 240, True)]
    assert [r["return"] for r in got][:2] == [None, None] and got[2].level == pytest.approx(100 * 240 / 220)


def test_walk_forward_equals_a_plain_backtest(spark):
    """Flat prices, a bad print and a contract without later bars."""
    wave = lambda h: 100 + 9 * math.sin(h / 17) + h % 5
    rows = [(1, 60 * h, wave(h) if h != 150 else 1000) for h in range(400)] + [(2, 60 * h, 50) for h in range(300)] + [(3, 60 * h, wave(h)) for h in range(90)]
    split = T0 + dt.timedelta(hours=200)
    got = {r.con_id: tuple(r)[1:] for r in walk_forward.walk_forward_backtest(ticks(spark, rows), split).collect()}
    assert set(got) == {1, 2}
    for con in got:
        closes, results = [p for c, _, p in rows if c == con], []
        for fast, slow in product((5, 10, 15), (20, 40, 60)):
            side, grown = 0, [1.0, 1.0]
            for h, close in enumerate(closes):
                move = close / closes[h - 1] - 1 if h else 0
                grown[h >= 200] *= 1 + side * move * (abs(move) <= 0.5)
                if h + 1 >= slow:
                    apart = sum(closes[h + 1 - fast : h + 1]) / fast - sum(closes[h + 1 - slow : h + 1]) / slow
                    side = side if abs(apart) <= 1e-9 else math.copysign(1, apart)
            results.append((round(grown[0] - 1, 9), -fast, -slow, round(grown[1] - 1, 9)))
        train, fast, slow, test = max(results)
        assert got[con][:2] == (-fast, -slow) and got[con][2:] == pytest.approx((train, test), abs=2e-9)


def test_repairing_bars_again_adds_none(spark, sf_small):
    table = f"{fresh_dir(spark, 'bars')}/t"
    held = spark.createDataFrame([(1, "1 hour", T0 + dt.timedelta(hours=h)) for h in (1, 3)], "con_id bigint, bar_size string, bar_time timestamp")
    found = gaps.missing_bars(held, ticks(spark, [(1, 30, 5), (1, 70, 6), (1, 130, 7), (1, 140, 3), (1, 300, 8), (2, 300, 9)])).orderBy("bar_time").collect()
    assert [(r.bar_time.hour, r.open, r.high, r.low, r.close, r.volume, r.ticks) for r in found] == [(2, 7, 7, 3, 3, 2, 2), (5, 8, 8, 8, 8, 1, 1)]
    full = spark.createDataFrame([(1, "1 day", T0, 1.0, 1.0, 1.0, 1.0, 1, None, "downloaded", T0.date())], writers.REPAIRED_BARS)
    full.write.partitionBy("bar_date").parquet(table)
    more = ticks(spark, [(1, 5, 5), (1, 2000, 6), (1, 5000, 7)])
    assert [writers.repair_bar_table(spark, more, table) for _ in range(2)] == [2, 0]


def test_minutes_are_not_repeated_for_each_bar_size(spark, capsys):
    """No task holds every minute once for each size that it goes into."""
    held = spark.createDataFrame([(1, name, T0) for name in gaps.BAR_SIZES], "con_id bigint, bar_size string, bar_time timestamp")
    found = gaps.missing_bars(held, ticks(spark, [(1, 90_001, 5), (1, 90_002, 6)]))
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted((r.bar_size, r.ticks) for r in found.collect()) == [("1 day", 2), ("1 hour", 2), ("1 min", 1), ("1 min", 1), ("5 mins", 2)]


def test_findings_are_logged_once(spark, tmp_path):
    rows = [(1, "quantity", 2.0, 3.0, 1.0), (2, "no_fills", 2.0, None, -2.0)]
    found = writers.order_findings(spark.createDataFrame(rows, "order_id bigint, issue string, reported double, executed double, difference double"))
    log = f"{tmp_path}/log"
    assert [writers.append_findings(spark, x, log) for x in (found.limit(1), found, found)] == [1, 1, 0]
    assert spark.read.parquet(log).count() == 2


@pytest.mark.parametrize("job, issue, table", [(trading.verify_pnl_fifo, "pnl_mismatch", "executions"), (trading.verify_positions, "position_mismatch", "positions"), (operations.orphan_executions, "orphan_order_ids", None)])
def test_checks_log_what_they_find(spark, sf_small, monkeypatch, tmp_path, job, issue, table):
    for module in (trading, operations):
        monkeypatch.setattr(module, "fresh_dir", lambda *_: f"{tmp_path}/store")
    found = job(spark, sf_small).count()
    log = spark.read.parquet(f"{tmp_path}/store/integrity_log").collect()
    assert found and {r.issue_type for r in log} == {issue}
    assert len(log) == (found if table else 1)
    if table:
        assert spark.read.parquet(f"{tmp_path}/store/{table}").count() > found
    else:
        assert f'"n":{found}' in log[0].details


@pytest.mark.parametrize("direction", ["long", "short", "both"])
def test_backtest_of_a_strategy_of_ones_own_equals_a_plain_one(spark, direction):
    """Entries at even prices, exits at multiples of three, and a price that ruins a short position."""
    prices = {1: [100, 101, 103, 99, 105, 104, 110, 111, 97, 98, 95], 2: [7, 8, 30, 9, 8, 11], 3: [5]}
    fee, slippage, (after_entry, after_exit) = 0.001, 0.002, backtest.POSITIONS[direction]
    rule = lambda bars: bars.withColumns({"entry": F.col("close") % 2 == 0, "exit": F.when(F.col("close") % 3 == 0, True)})
    rows = [(c, 60 * h, p) for c, every in prices.items() for h, p in enumerate(every)]
    tested = backtest.backtest(backtest.custom_signals(ticks(spark, rows), {"own": rule}), fee, slippage, direction)

    equity, trips = {}, []
    for c, every in prices.items():
        position, worth, entered = 0, 1.0, None
        for h, p in enumerate(every):
            new = after_entry if p % 2 == 0 else after_exit if p % 3 == 0 else position
            gain = position * (p / every[h - 1] - 1) if h else 0
            worth *= max(0, 1 + gain - (fee + slippage) * abs(new - position))
            if new != position and position:
                grown = p * (1 - slippage * position) / entered
                trips.append((c, position, position * (grown - 1) - fee * (1 + grown)))
            if new != position and new:
                entered = p * (1 + slippage * new)
            position = new
            equity[c, h] = worth
    got = {(r.con_id, n): r.equity for c in prices for n, r in enumerate(tested.where(F.col("con_id") == c).orderBy("bar_time").collect())}
    assert got == pytest.approx(equity)
    found = [(r.con_id, r.side, r.trip_return) for r in backtest.round_trips(tested).orderBy("con_id", "exit_time").collect()]
    assert [x[:2] for x in found] == [x[:2] for x in trips] and [x[2] for x in found] == pytest.approx([x[2] for x in trips])
    summary = backtest.performance(tested).first()
    assert summary.total_trades == len(trips) and summary.winning_trades == sum(x[2] > 0 for x in trips)
    assert summary.total_return == pytest.approx(sum(equity[c, len(e) - 1] - 1 for c, e in prices.items()) / 3)


def test_costs_of_fills_lower_returns(spark, sf_small):
    charged = {r.strategy_name: r for r in market.performance_after_costs(spark, sf_small).where("direction = 'long'").collect()}
    free = {r.strategy_name: r for r in market.strategy_performance(spark, sf_small).collect()}
    assert charged.keys() == free.keys()
    for name, r in charged.items():
        assert r.fee + r.slippage > 0 and r.total_trades == free[name].total_trades and r.total_return < free[name].total_return
