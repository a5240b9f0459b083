"""Metamorphic checks: how the input is split into partitions or micro-batches must not
change any result."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from fillwise.sources.tables import DESK_TABLES
from fillwise.streaming import ticks
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def split_feed(spark, sf_small):
    """A copy of the small tables where ticks, fills and bus messages are folders of
    several files cut by arrival time, to be streamed one file per micro-batch."""
    root = Path(tempfile.mkdtemp(prefix="split-feed-"))
    for name in DESK_TABLES:
        src = Path(sf_small) / f"{name}.parquet"
        if name in ("price_ticks", "executions", "bus_messages"):
            continue
        shutil.copy(src, root / f"{name}.parquet")
    arrival = {"price_ticks": "received_at", "executions": "updated_at", "bus_messages": "received_at"}
    for name, col in arrival.items():
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        cuts = df.select(F.percentile_approx(col, [0.2, 0.4, 0.6, 0.8]).alias("q")).first()["q"]
        bounds = [None, *cuts, None]
        # chunks appended one after another, so files arrive in arrival order
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col(col) > F.lit(lo))
            if hi is not None:
                part = part.where(F.col(col) <= F.lit(hi))
            part.coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))
    yield str(root)
    shutil.rmtree(root, ignore_errors=True)


def _one_file_per_batch(monkeypatch):
    from fillwise.streaming import runner

    original = runner.replay

    def replay(spark, data_dir, name, files_per_batch=None):
        return original(spark, data_dir, name, files_per_batch=1)

    monkeypatch.setattr(runner, "replay", replay)


@pytest.mark.parametrize("func", [ticks.stream_range_bars, ticks.stream_price_alerts], ids=lambda f: f.__name__)
def test_file_of_earlier_arrivals_read_later_changes_nothing(spark, sf_small, tmp_path, monkeypatch, func):
    # made-up ticks: one a minute, dealt alternately over two files
    con_id, step = spark.read.parquet(f"{sf_small}/contracts.parquet").where("min_tick > 0").select("con_id", "min_tick").first()
    arrived = (F.lit(1_710_000_000) + 60 * F.col("id")).cast("timestamp")
    made = spark.range(120).select(
        F.lit(con_id).alias("con_id"), F.lit("MADEUP").alias("symbol"), F.lit("X").alias("exchange"), arrived.alias("ts"),
        (F.lit(step) * (200 + F.col("id") * 37 % 61)).alias("price"), F.lit(1).cast("bigint").alias("size"), arrived.alias("received_at"), "id",
    )
    for folder in ("one", "two"):
        (tmp_path / folder).mkdir()
        shutil.copy(f"{sf_small}/contracts.parquet", tmp_path / folder)
    made.drop("id").coalesce(1).write.parquet(str(tmp_path / "one/price_ticks.parquet"))
    for rest in (1, 0):
        made.where(F.col("id") % 2 == rest).drop("id").coalesce(1).write.mode("append").parquet(str(tmp_path / "two/price_ticks.parquet"))
    expected = func(spark, str(tmp_path / "one")).toPandas()
    assert len(expected)
    _one_file_per_batch(monkeypatch)
    assert_same_rows(func(spark, str(tmp_path / "two")), expected)
