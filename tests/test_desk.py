"""Desk dashboards, day summaries, contract views and calendars against DuckDB."""

from __future__ import annotations

import pytest

from fillwise.plans import desk

SQL_CHECKED = [
    desk.trading_summary_day,
    desk.trading_by_symbol_day,
    desk.trading_by_hour_day,
    desk.daily_trade_summary,
    desk.v_daily_trading_summary,
    desk.v_hourly_performance,
    desk.v_symbol_performance,
    desk.trading_statistics,
    desk.daily_statistics,
    desk.daily_pnl_series,
    desk.top_performers,
    desk.weighted_win_rate,
    desk.job_summary,
    desk.import_symbols,
    desk.target_future_contracts,
    desk.future_month_project,
    desk.market_trading_day,
    desk.live_positions,
    desk.bars_with_contract,
    desk.position_or_zero,
    desk.list_trades,
    desk.time_range_filter,
    desk.performance_history,
    desk.portfolio_totals,
    desk.symbol_contract_default,
    desk.should_run,
    desk.holiday_range,
    desk.next_trading_day,
    desk.holiday_info,
    desk.list_orders,
    desk.activity_feed,
    desk.market_overview,
    desk.exchange_trading_day,
]


def test_every_order_is_listed_unless_a_status_is_given(spark, sf_small):
    from fillwise.sources.tables import Tables

    listed = desk.list_orders(spark, sf_small)
    orders = Tables(spark, sf_small).order_updates.select("order_id").distinct().count()
    assert listed.count() == orders > 0
    filled = desk.list_orders(spark, sf_small, status="Filled")
    assert 0 < filled.count() == listed.where("status = 'Filled'").count() < orders


def test_next_trading_day_matches_brute_force(spark, sf_small):
    import datetime as dt

    from fillwise.operators import calendars
    from fillwise.sources.tables import Tables

    hol = Tables(spark, sf_small).market_holidays
    flags = calendars.market_days(hol, dt.date(2023, 12, 1), dt.date(2024, 8, 1)).collect()
    trading = {(r.market, r.day) for r in flags if r.is_trading_day}
    for r in desk.next_trading_day(spark, sf_small).collect():
        after = [r.day + dt.timedelta(days=k) for k in range(1, 11)]
        before = [r.day - dt.timedelta(days=k) for k in range(1, 11)]
        assert r.next_trading_day == next((d for d in after if (r.market, d) in trading), None)
        assert r.previous_trading_day == next((d for d in before if (r.market, d) in trading), None)


def test_should_run_global_is_any_main_market(spark, sf_small):
    from pyspark.sql import functions as F

    s = desk.should_run(spark, sf_small)
    g = s.where("market_type = 'GLOBAL'").select("day", F.col("should_run").alias("g"))
    any_main = s.where(F.col("market_type").isin("US", "KR", "JP", "HK", "EU")).groupBy("day").agg(F.max("should_run").alias("a"))
    assert g.join(any_main, "day").where("g <> a").count() == 0


def test_week_name_uses_sunday_weeks(spark):
    import datetime as dt

    from fillwise.operators.views import week_of_year_sunday

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_of_year_sunday(df.d).alias("w")).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_remove_flat_positions_drops_only_flat_keys(spark, sf_small):
    from pyspark.sql import functions as F

    from fillwise.functions.keys import latest_positions
    from fillwise.plans import instruments
    from fillwise.sources.tables import Tables

    kept = desk.remove_flat_positions(spark, sf_small)
    flat = latest_positions(Tables(spark, sf_small).position_snapshots).where(F.col("position") == 0)
    assert kept.join(flat, ["account_id", "con_id"], "left_semi").count() == 0
    table = instruments.positions_upsert(spark, sf_small)
    assert kept.count() == table.join(flat.select("account_id", "con_id"), ["account_id", "con_id"], "left_anti").count()


def test_signal_history_is_newest_hundred(spark, sf_small):
    rows = desk.strategy_signal_history(spark, sf_small).collect()
    assert len(rows) <= 100
    assert [r.bar_time for r in rows] == sorted((r.bar_time for r in rows), reverse=True)
    assert {r.signal for r in rows} <= {"buy", "sell"}
