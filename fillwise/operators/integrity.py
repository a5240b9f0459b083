"""Data integrity: duplicate keys, de-duplication, referential checks, order status and
validation, cascading deletes.

Referential checks against the contract master are anti joins: the rows are reduced to
their distinct keys first, and the master's keys are few.  Order ids grow with the data on
both sides, so fills and orders are reduced together by order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_fills, pick_per_key
from fillwise.session import utc_time

TS_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def ts_text(c: str) -> Column:
    """UTC timestamp as fixed-width ISO text with microseconds."""
    return F.date_format(F.col(c), TS_TEXT)


def find_duplicates(executions: DataFrame, order_updates: DataFrame, bars: DataFrame) -> DataFrame:
    """Keys that occur more than once: fills by exec_id, order updates by
    (order_id, event_time), bars by (con_id, bar_size, bar_time)."""
    keyed = [
        ("execution", executions.select(F.col("exec_id").alias("k"))),
        ("order", order_updates.select(F.concat_ws("|", F.col("order_id").cast("string"), ts_text("event_time")).alias("k"))),
        (
            "bar",
            bars.select(
                F.concat_ws("|", F.col("con_id").cast("string"), F.col("bar_size"), ts_text("bar_time")).alias("k")
            ),
        ),
    ]
    out = None
    for kind, df in keyed:
        d = df.groupBy("k").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1).select(
            F.lit(kind).alias("kind"), F.col("k").alias("dup_key"), F.col("cnt").cast("bigint").alias("cnt")
        )
        out = d if out is None else out.unionByName(d)
    return out


def remove_duplicates(executions: DataFrame) -> DataFrame:
    """One row per exec_id: the latest updated_at, then the greatest by all columns."""
    return latest_fills(executions)


def duplicate_report(executions: DataFrame, order_updates: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows a de-duplication removes per kind (sum of count - 1 over duplicate keys)."""
    dups = find_duplicates(executions, order_updates, bars)
    return dups.groupBy("kind").agg(F.sum(F.col("cnt") - 1).cast("bigint").alias("removed"))


def orphan_executions(executions: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Order ids on fills with no order history, with the number of fills carrying each.

    Both tables hold about as many order ids, so they are counted together: a join would
    gather and sort the ids of each table beside those of the other.
    """
    on_fills = executions.select("order_id", F.lit(1).alias("fill"), F.lit(False).alias("known"))
    on_orders = order_updates.select("order_id", F.lit(None).cast("int").alias("fill"), F.lit(True).alias("known"))
    return (
        on_fills.unionByName(on_orders)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("fill").cast("bigint").alias("fills"), F.max("known").alias("known"))
        .where(~F.col("known"))
        .select("order_id", "fills")
    )


def invalid_symbols(order_updates: DataFrame, contracts: DataFrame) -> DataFrame:
    """Order symbols equal to no contract symbol (exact), with distinct orders using each."""
    known = contracts.select("symbol").distinct()
    return (
        order_updates.groupBy("symbol")
        .agg(F.countDistinct("order_id").cast("bigint").alias("orders"))
        .join(F.broadcast(known), "symbol", "left_anti")
    )


def invalid_conids(bars: DataFrame, ticks: DataFrame, positions: DataFrame, contracts: DataFrame) -> DataFrame:
    """(table, con_id) pairs whose con_id is missing from the contract master, with rows."""
    known = contracts.select("con_id").distinct()
    out = None
    for name, df in (("bar_history", bars), ("price_ticks", ticks), ("position_snapshots", positions)):
        d = (
            df.where(F.col("con_id").isNotNull())
            .groupBy("con_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .join(F.broadcast(known), "con_id", "left_anti")
            .select(F.lit(name).alias("table_name"), "con_id", "rows")
        )
        out = d if out is None else out.unionByName(d)
    return out


#: Order statuses in lifecycle order, used to break ties at equal event times.
STATUS_ORDER = ("PreSubmitted", "Submitted", "Filled", "Cancelled", "Inactive", "ApiCancelled")
OPEN_STATUSES = ("PreSubmitted", "Submitted")


def status_rank(c: str = "status") -> Column:
    expr = F.lit(-1)
    for i, s in enumerate(STATUS_ORDER):
        expr = F.when(F.col(c) == s, i).otherwise(expr)
    return expr


def open_orders_status(order_updates: DataFrame) -> DataFrame:
    """Current status per order: latest event, ties by lifecycle order; open flag."""
    latest = pick_per_key(order_updates, ["order_id"], ["event_time", status_rank()])
    return latest.select(
        "order_id",
        "account_id",
        "symbol",
        "action",
        "order_type",
        F.col("total_quantity").cast("double").alias("total_quantity"),
        "status",
        F.col("filled_qty").cast("double").alias("filled_qty"),
        F.col("remaining_qty").cast("double").alias("remaining_qty"),
        F.col("event_time").alias("last_update"),
        F.col("status").isin(*OPEN_STATUSES).alias("is_open"),
    )


#: Allowed enumerations of an order row (compared exactly).
ALLOWED_ACTIONS = ("BUY", "SELL")
ALLOWED_ORDER_TYPES = ("MKT", "LMT", "STP", "STP LMT")
ALLOWED_TIFS = ("DAY", "GTC", "IOC", "GTD")


def order_validation_quarantine(order_updates: DataFrame) -> DataFrame:
    """Every order row with is_valid and the first failing rule as reason."""
    reason = (
        F.when(~F.coalesce(F.col("action").isin(*ALLOWED_ACTIONS), F.lit(False)), "action")
        .when(~F.coalesce(F.col("order_type").isin(*ALLOWED_ORDER_TYPES), F.lit(False)), "order_type")
        .when(~F.coalesce(F.col("tif").isin(*ALLOWED_TIFS), F.lit(False)), "tif")
        .when(~F.coalesce(F.col("total_quantity") > 0, F.lit(False)), "quantity")
    )
    return order_updates.withColumn("reason", reason).select(
        *order_updates.columns, F.col("reason").isNull().alias("is_valid"), "reason"
    )


def deleted_orders(order_updates: DataFrame, before) -> DataFrame:
    """Order ids whose latest event is before the cut-off."""
    return order_updates.groupBy("order_id").agg(F.max("event_time").alias("last")).where(F.col("last") < F.lit(utc_time(before))).select(
        "order_id"
    )


def cascade_delete_orders(order_updates: DataFrame, executions: DataFrame, before) -> DataFrame:
    """Fills with their order reference cleared when the order is archive-deleted."""
    gone = deleted_orders(order_updates, before).withColumn("__gone", F.lit(True))
    fills = latest_fills(executions).select("exec_id", F.col("order_id").alias("original_order_id"))
    j = fills.join(gone, fills["original_order_id"] == gone["order_id"], "left")
    return j.select(
        "exec_id",
        "original_order_id",
        F.when(F.col("__gone"), F.lit(None).cast("bigint")).otherwise(F.col("original_order_id")).alias("order_id"),
    )


def remaining_order_history(order_updates: DataFrame, before) -> DataFrame:
    """Order status history with the rows of archive-deleted orders removed."""
    return order_updates.join(deleted_orders(order_updates, before), "order_id", "left_anti")
