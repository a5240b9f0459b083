"""Picking one row per key.

Every "latest row per key" in the desk's data is an aggregate, not a window: the row is
packed into a struct whose leading fields are the ordering columns and reduced with
``max`` (or ``min``).  A hash aggregate combines partially before the shuffle, so a key
with millions of repeated rows sends one row per map task, and ties fall through to the
remaining columns, which makes the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    latest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the greatest (``latest``) or least row by ``order``.

    Remaining ties are broken by the other columns in table order, so exact repeats
    collapse to one row and the result does not depend on partitioning.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_fields = [_as_col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in others])
    reduce = F.max if latest else F.min
    return df.groupBy(*keys).agg(reduce(packed).alias("__row")).select(
        *keys, *[F.col(f"__row.{c}").alias(c) for c in others]
    )


def latest_fills(executions: DataFrame) -> DataFrame:
    """Executions reduced to one row per exec_id: the row with the latest updated_at."""
    return pick_per_key(executions, ["exec_id"], ["updated_at"]).select(*executions.columns)


def latest_positions(snapshots: DataFrame) -> DataFrame:
    """Position snapshots reduced to the latest row per (account_id, con_id)."""
    return pick_per_key(snapshots, ["account_id", "con_id"], ["updated_at"]).select(*snapshots.columns)


def money(c: str | Column) -> Column:
    """Decimal money to double, once, at the end of a computation; null counts as 0."""
    return F.coalesce(_as_col(c), F.lit(0)).cast("double")


def signed_qty(side: str = "side", qty: str = "executed_qty") -> Column:
    """+qty for BUY and -qty for SELL."""
    return F.when(F.col(side) == "BUY", F.col(qty)).otherwise(-F.col(qty))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global ``agg``) to every row of ``df``.

    The aggregate becomes one scalar subquery (its columns packed in a struct), evaluated
    once and read by every row; no join is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("__v")).scalar()
    return df.withColumn("__row", packed).select(
        *df.columns, *[F.col(f"__row.{c}").alias(c) for c in one_row.columns]
    )


def latest_fills_between(executions: DataFrame, lo, hi) -> DataFrame:
    """Latest row per exec_id for the fills whose latest row has ``lo <= time < hi``.

    Only exec_ids with some row in the range can qualify, so they are found first with a
    time filter that reaches the Parquet scan; just their rows are de-duplicated (a small
    semi join, broadcast when the id set is small), then the range is applied to the
    latest rows.
    """
    in_range = (F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi))
    candidates = executions.where(in_range).select("exec_id").distinct()
    return latest_fills(executions.join(candidates, "exec_id", "left_semi")).where(in_range)
