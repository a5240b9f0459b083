"""Calendars, contracts, bar downloads, price statistics and snapshots against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from fillwise.operators import calendars, downloads, prices
from fillwise.plans import instruments

SQL_CHECKED = [
    instruments.trading_days_between,
    instruments.holiday_calendar_update,
    instruments.ticks_in_session,
    instruments.market_status,
    instruments.market_schedule,
    instruments.market_overlap,
    instruments.open_by_priority,
    instruments.merge_upsert_bars,
    instruments.latest_bar,
    instruments.data_quality_report,
    instruments.backfill_windows,
    instruments.contracts_for_collection,
    instruments.price_direction,
    instruments.log_return_volatility,
    instruments.sharpe_by_group,
    instruments.risk_var,
    instruments.forecast_patches,
    instruments.positions_upsert,
    instruments.version_as_of,
    instruments.snapshot_diff,
    instruments.partial_update_fills,
]


def test_volatility_check_vector(spark):
    prices_ = [100, 101, 99, 102, 98, 103]
    base = dt.datetime(2024, 1, 2, 10)
    ticks = spark.createDataFrame(
        [(1, "X", "CME", base + dt.timedelta(minutes=i), float(p), 1, base + dt.timedelta(minutes=i)) for i, p in enumerate(prices_)],
        "con_id bigint, symbol string, exchange string, ts timestamp, price double, size bigint, received_at timestamp",
    )
    import math
    import statistics

    rets = [math.log(b / a) for a, b in zip(prices_, prices_[1:])]
    got = prices.log_return_volatility(ticks).first()
    assert got.ticks == 6 and got.volatility == pytest.approx(statistics.pstdev(rets))


def test_sessions_parse_overnight_and_malformed(spark):
    # made-up hours string: one overnight session, one closed day, one malformed segment
    c = spark.createDataFrame(
        [(1, "CME", "US/Central", "20240311:1700-20240312:1600;20240313:CLOSED;2024031:9999")],
        "con_id bigint, exchange string, time_zone_id string, trading_hours string",
    )
    rows = calendars.contract_sessions(c).orderBy("trading_date").collect()
    assert len(rows) == 2
    assert rows[0].start_utc == dt.datetime(2024, 3, 11, 22, 0) and rows[0].end_utc == dt.datetime(2024, 3, 12, 21, 0)
    assert rows[1].closed


def test_backfill_walks_back_to_start(spark):
    c = spark.createDataFrame([(5, "ES", "FUT")], "con_id bigint, symbol string, sec_type string")
    w = downloads.backfill_windows(c, dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 29)).where("bar_size = '1 day'").collect()
    assert [(r.window_no, r.window_start, r.window_end) for r in w] == [(1, dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 29))]
