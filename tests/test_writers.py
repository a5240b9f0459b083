"""Jobs that write keyed changes: the table as written equals the SQL statement of the
change, and the side tables (reports, quarantine) agree with it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fillwise.operators import integrity
from fillwise.plans import writers
from fillwise.sources.tables import Tables

SQL_CHECKED = [
    writers.positions_upsert,
    writers.merge_upsert_bars,
    writers.holiday_calendar_update,
    writers.remove_duplicates,
    writers.cascade_delete_orders,
    writers.order_validation_quarantine,
]


def test_quarantine_holds_the_invalid_rows(spark, sf_small):
    checked = writers.order_validation_quarantine(spark, sf_small)
    base = checked.inputFiles()[0].split("/checked/")[0]
    quarantine = spark.read.parquet(f"{base}/order_quarantine")
    assert quarantine.count() == checked.where(~F.col("is_valid")).count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_dedupe_report_totals(spark, sf_small):
    t = Tables(spark, sf_small)
    kept = writers.remove_duplicates(spark, sf_small)
    base = kept.inputFiles()[0].split("/executions/")[0]
    report = {r.kind: r.removed for r in spark.read.parquet(f"{base}/report").collect()}
    assert report["total"] == sum(v for k, v in report.items() if k != "total")
    assert kept.count() == t.executions.select("exec_id").distinct().count()
    assert report.get("execution", 0) == t.executions.count() - kept.count()


def test_archive_delete_report(spark, sf_small):
    t = Tables(spark, sf_small)
    links = writers.cascade_delete_orders(spark, sf_small)
    base = links.inputFiles()[0].split("/fill_links/")[0]
    rep = spark.read.parquet(f"{base}/report").first()
    remaining = spark.read.parquet(f"{base}/order_updates")
    gone = integrity.deleted_orders(t.order_updates, writers.ARCHIVE_BEFORE)
    assert remaining.join(gone, "order_id", "left_semi").count() == 0
    assert rep.history_rows_deleted == t.order_updates.count() - remaining.count()
    assert rep.fills_unlinked == links.where(F.col("order_id").isNull() & F.col("original_order_id").isNotNull()).count()


def test_merging_the_same_downloads_again_changes_nothing(spark, sf_small):
    from fillwise.session import fresh_dir
    from tests.compare import assert_same_rows

    bars = Tables(spark, sf_small).bar_history
    store = fresh_dir(spark, "remerge")
    first = writers.merge_bar_downloads(spark, bars, f"{store}/bars", f"{store}/_s1").toPandas()
    again = writers.merge_bar_downloads(spark, bars.sample(0.5, seed=3), f"{store}/bars", f"{store}/_s2")
    assert_same_rows(again, first)
