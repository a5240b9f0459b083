"""Assembled reports: the daily trading report (one JSON document per date) and the
data-integrity log with corrected tables.

The daily report is built for every date at once: each section is a grouped aggregate
keyed by date (per-date lists such as symbols, hours and key events are bounded by the
symbols, 24 hours and ten events), and the 30-day risk section is a range window over the
one-row-per-day table.  Nothing loops over dates on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.functions.keys import attach_row, latest_fills, latest_positions, pick_per_key
from fillwise.operators import fifo, integrity, positions
from fillwise.operators.performance import RECOMMENDATION_RULES


def _dbl(c: Column) -> Column:
    return c.cast("double")


def daily_reports(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(report_date, report_json) for every date with fills."""
    fills = latest_fills(executions).withColumn("day", F.to_date("time"))
    pnl = F.coalesce(F.col("realized_pnl"), F.lit(0))
    comm = F.coalesce(F.col("commission"), F.lit(0))
    turnover = F.col("executed_qty") * F.col("executed_price")
    fills = fills.withColumn("pnl", pnl).withColumn("comm", comm).withColumn("turnover", turnover)

    summary = fills.groupBy("day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("symbol").alias("symbols"),
        F.countDistinct("order_id").alias("orders"),
        _dbl(F.sum("executed_qty")).alias("volume"),
        _dbl(F.sum("turnover")).alias("turnover"),
        _dbl(F.sum("pnl")).alias("pnl"),
        _dbl(F.sum("comm")).alias("commission"),
        _dbl(F.avg("executed_price")).alias("avg_price"),
        _dbl(F.max("executed_price")).alias("max_price"),
        _dbl(F.min("executed_price")).alias("min_price"),
        _dbl(F.sum(F.col("pnl") - F.col("comm"))).alias("net_pnl"),
        F.count(F.when(F.col("pnl") > 0, 1)).alias("wins"),
        F.count(F.when(F.col("pnl") < 0, 1)).alias("losses"),
        _dbl(F.sum(F.when(F.col("pnl") > 0, F.col("pnl")).otherwise(0))).alias("win_sum"),
        _dbl(F.sum(F.when(F.col("pnl") < 0, -F.col("pnl")).otherwise(0))).alias("loss_sum"),
        F.avg(F.when(F.col("turnover") > 0, _dbl(F.col("comm")) / _dbl(F.col("turnover")) * 100)).alias("commission_rate"),
    )

    sym = fills.groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        _dbl(F.sum(F.when(F.col("side") == "BUY", F.col("executed_qty")).otherwise(0))).alias("buy_volume"),
        _dbl(F.sum(F.when(F.col("side") == "SELL", F.col("executed_qty")).otherwise(0))).alias("sell_volume"),
        _dbl(F.sum("turnover")).alias("turnover"),
        _dbl(F.sum("pnl")).alias("pnl"),
        _dbl(F.sum("comm")).alias("commission"),
        _dbl(F.avg("executed_price")).alias("avg_price"),
        _dbl(F.max("executed_price")).alias("high"),
        _dbl(F.min("executed_price")).alias("low"),
        F.countDistinct("order_id").alias("orders"),
    )
    sym_cols = [c for c in sym.columns if c != "day"]
    by_symbol = sym.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("turnover")).alias("k"), *sym_cols))).alias("__s"),
        F.max("turnover").alias("top_t"),
    ).select(
        "day",
        F.transform("__s", lambda x: F.struct(*[x[c].alias(c) for c in sym_cols])).alias("by_symbol"),
        "top_t",
    )

    hourly = (
        fills.groupBy("day", F.hour("time").alias("h"))
        .agg(F.count(F.lit(1)).alias("trades"), _dbl(F.sum("executed_qty")).alias("volume"), _dbl(F.sum("turnover")).alias("turnover"), _dbl(F.sum("pnl")).alias("pnl"))
        .groupBy("day")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.format_string("%02d:00", "h"), F.struct("trades", "volume", "turnover", "pnl")))
            ).alias("hourly")
        )
    )

    daynum = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    w30 = Window.orderBy(daynum).rangeBetween(-30, 0)
    risk = summary.select(
        "day",
        F.struct(
            F.count("net_pnl").over(w30).alias("days"),
            F.stddev_samp("net_pnl").over(w30).alias("volatility"),
            F.avg("net_pnl").over(w30).alias("avg_daily"),
            F.min("net_pnl").over(w30).alias("max_drawdown"),
            F.max("net_pnl").over(w30).alias("best_day"),
            (F.count(F.when(F.col("net_pnl") > 0, 1)).over(w30) / F.count("net_pnl").over(w30) * 100).alias("win_rate"),
            F.coalesce(
                F.when(
                    F.stddev_samp("net_pnl").over(w30) > 0,
                    F.avg("net_pnl").over(w30) / F.stddev_samp("net_pnl").over(w30) * F.sqrt(F.lit(252.0)),
                ),
                F.lit(0.0),
            ).alias("sharpe"),
        ).alias("risk"),
    )

    wk = Window.partitionBy("day")
    large = (
        fills.where(F.col("turnover") > 100000)
        .withColumn("rk", F.row_number().over(wk.orderBy(F.desc("turnover"), "exec_id")))
        .where("rk <= 10")
        .groupBy("day")
        .agg(F.sort_array(F.collect_list(F.struct("rk", "exec_id", "symbol", "side", _dbl(F.col("turnover")).alias("turnover")))).alias("large_trades"))
    )
    losses = (
        fills.where(F.col("realized_pnl") < -1000)
        .withColumn("rk", F.row_number().over(wk.orderBy("realized_pnl", "exec_id")))
        .where("rk <= 5")
        .groupBy("day")
        .agg(F.sort_array(F.collect_list(F.struct("rk", "exec_id", "symbol", "side", _dbl(F.col("realized_pnl")).alias("realized_pnl")))).alias("large_losses"))
    )

    pos = positions.position_summary(snapshots).agg(
        F.sum("total").alias("total"),
        F.sum("long").alias("long"),
        F.sum("short").alias("short"),
        F.sum("gross_cost").alias("gross_cost"),
        F.sum("unrealized").alias("unrealized"),
        F.sum("realized").alias("realized"),
    )
    value = latest_positions(snapshots).agg(_dbl(F.sum("market_value")).alias("portfolio_value"))

    r = (
        summary.join(by_symbol, "day", "left")
        .join(hourly, "day", "left")
        .join(risk, "day", "left")
        .join(large, "day", "left")
        .join(losses, "day", "left")
    )
    r = attach_row(attach_row(r, pos), value)
    metrics = r.select(
        "*",
        F.when(F.col("portfolio_value") != 0, F.col("net_pnl") / F.col("portfolio_value") * 100).alias("return_pct"),
        (F.col("wins") / F.col("trades") * 100).alias("win_rate"),
        (F.col("top_t") / F.col("turnover")).alias("top_share"),
        F.col("net_pnl").alias("net"),
    )
    rules = F.filter(
        F.array(*[F.when(F.coalesce(cond(), F.lit(False)), F.lit(code)) for code, cond in RECOMMENDATION_RULES]),
        lambda x: x.isNotNull(),
    )
    avg_win = F.col("win_sum") / F.col("trades")
    avg_loss = F.col("loss_sum") / F.col("trades")
    doc = F.struct(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.struct(
            "trades", "symbols", "orders", "volume", "turnover", "pnl", "commission", "avg_price", "max_price", "min_price", "net_pnl"
        ).alias("summary"),
        F.coalesce("by_symbol", F.array()).alias("by_symbol"),
        "hourly",
        "risk",
        F.struct(
            avg_win.alias("avg_win"),
            avg_loss.alias("avg_loss"),
            "wins",
            "losses",
            F.coalesce("commission_rate", F.lit(0.0)).alias("commission_rate"),
            F.when(avg_loss == 0, 0.0).otherwise(avg_win / avg_loss).alias("win_loss_ratio"),
            F.col("return_pct").alias("daily_return_pct"),
        ).alias("efficiency"),
        F.struct("total", "long", "short", "gross_cost", "unrealized", "realized").alias("positions"),
        F.struct(F.coalesce("large_trades", F.array()).alias("large_trades"), F.coalesce("large_losses", F.array()).alias("large_losses")).alias(
            "key_events"
        ),
        rules.alias("recommendations"),
    )
    return metrics.select(F.col("day").alias("report_date"), F.to_json(doc).alias("report_json"))


LOG_SCHEMA_COLUMNS = ["check_type", "symbol", "exec_id", "issue_type", "old_value", "new_value", "details"]


def position_findings(mismatches: DataFrame) -> DataFrame:
    """Position mismatches as rows of the integrity log."""
    return mismatches.select(
        F.lit("position").alias("check_type"),
        "symbol",
        F.lit(None).cast("string").alias("exec_id"),
        F.lit("position_mismatch").alias("issue_type"),
        F.col("stored_position").cast("string").alias("old_value"),
        F.col("recalc_position").cast("string").alias("new_value"),
        F.to_json(F.struct("account_id", "con_id", "diff", "corrected_avg_price")).alias("details"),
    )


def pnl_findings(mismatches: DataFrame) -> DataFrame:
    """P&L mismatches as rows of the integrity log."""
    return mismatches.select(
        F.lit("pnl").alias("check_type"),
        "symbol",
        "exec_id",
        F.lit("pnl_mismatch").alias("issue_type"),
        F.col("reported").cast("string").alias("old_value"),
        F.col("recalc").cast("string").alias("new_value"),
        F.to_json(F.struct("account_id", "diff")).alias("details"),
    )


def reference_findings(df: DataFrame, issue: str, key: str, count=F.countDistinct) -> DataFrame:
    """One row of the integrity log: how many ids refer to nothing, and up to five of them."""
    null = F.lit(None).cast("string")
    ids = df.select(F.col(key).cast("string").alias("id")).where("id is not null")
    examples = ids.orderBy("id").limit(5).agg(F.sort_array(F.collect_list("id")).alias("examples"))
    found = ids.agg(count("id").alias("n")).unionByName(examples, allowMissingColumns=True)
    return found.agg(F.max("n").alias("n"), F.max("examples").alias("examples")).select(
        F.lit("referential").alias("check_type"),
        null.alias("symbol"),
        null.alias("exec_id"),
        F.lit(issue).alias("issue_type"),
        null.alias("old_value"),
        F.col("n").cast("string").alias("new_value"),
        F.to_json(F.struct("n", "examples")).alias("details"),
    )


def integrity_log(
    executions: DataFrame,
    order_updates: DataFrame,
    snapshots: DataFrame,
    contracts: DataFrame,
    bars: DataFrame,
    ticks: DataFrame,
    as_of,
) -> DataFrame:
    """All findings of a full integrity run as log rows: position and FIFO P&L mismatches,
    duplicates removed per kind and the three referential checks (with up to five example
    ids)."""
    null = F.lit(None).cast("string")
    pos = position_findings(positions.verify_positions(executions, snapshots))
    pnl = pnl_findings(fifo.verify_pnl_fifo(executions, as_of))
    dups = integrity.duplicate_report(executions, order_updates, bars).select(
        F.lit("duplicate").alias("check_type"),
        null.alias("symbol"),
        null.alias("exec_id"),
        F.concat(F.col("kind"), F.lit("_duplicates_removed")).alias("issue_type"),
        null.alias("old_value"),
        F.col("removed").cast("string").alias("new_value"),
        F.to_json(F.struct("kind", "removed")).alias("details"),
    )

    orphans = reference_findings(integrity.orphan_executions(executions, order_updates), "orphan_order_ids", "order_id")
    symbols = reference_findings(integrity.invalid_symbols(order_updates, contracts), "invalid_symbols", "symbol")
    conids = reference_findings(integrity.invalid_conids(bars, ticks, snapshots, contracts), "invalid_conids", "con_id", F.count)
    out = pos
    for part in (pnl, dups, orphans, symbols, conids):
        out = out.unionByName(part)
    return out


def recalculated_fills(executions: DataFrame) -> DataFrame:
    """Fills de-duplicated, with all their columns and their realized P&L under FIFO."""
    given = ("exec_id", "account_id", "symbol", "side", "time")
    return fifo.fifo_realized_pnl(executions, *(c for c in executions.columns if c not in given))


def corrected_fills(executions: DataFrame, recalc: DataFrame | None = None) -> DataFrame:
    """Fills de-duplicated, with realized P&L replaced by the FIFO value where the broker's
    disagrees by more than a cent.  ``recalc`` is what ``recalculated_fills`` gives, if that is at
    hand."""
    if recalc is None:
        recalc = recalculated_fills(executions)
    r = F.col("recalc_pnl")
    fix = F.col("exec_id").isNotNull() & F.col("realized_pnl").isNotNull() & (F.abs(F.col("realized_pnl").cast("double") - r) > 0.01)
    return recalc.select(
        *[
            F.when(fix, r.cast("decimal(18,6)")).otherwise(F.col("realized_pnl")).alias("realized_pnl")
            if c == "realized_pnl"
            else F.col(c)
            for c in executions.columns
        ]
    )


def corrected_positions(executions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest snapshots with mismatching positions replaced by the recalculated ones."""
    latest = pick_per_key(snapshots, ["account_id", "con_id"], ["updated_at"]).select(*snapshots.columns)
    fix = positions.verify_positions(executions, snapshots).select(
        "account_id", "con_id", F.col("recalc_position").alias("__p"), F.col("corrected_avg_price").alias("__a")
    )
    j = latest.join(fix, ["account_id", "con_id"], "left")
    return j.select(
        *[
            F.coalesce(F.col("__p").cast("decimal(18,4)"), F.col("position")).alias("position")
            if c == "position"
            else F.coalesce(F.col("__a").cast("decimal(18,6)"), F.col("avg_cost")).alias("avg_cost")
            if c == "avg_cost"
            else F.col(c)
            for c in snapshots.columns
        ]
    )
