"""Contract master views: symbol import lists, futures targets and contract months,
bars stamped with their contract, positions per symbol with zero defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions.keys import latest_positions


def import_symbols(contracts: DataFrame) -> DataFrame:
    """Symbols to import (symbol, exchange, currency, sec_type), non-null, ordered."""
    return (
        contracts.where(F.col("symbol").isNotNull())
        .select("symbol", "exchange", "currency", "sec_type")
        .distinct()
        .orderBy("symbol", "exchange", "currency", "sec_type")
    )


def target_future_contracts(contracts: DataFrame) -> DataFrame:
    """Distinct futures roots to collect months for, excluding '!' (invalid) symbols."""
    return (
        contracts.where((F.col("sec_type") == "FUT") & ~F.col("symbol").contains("!"))
        .select("symbol", "exchange", "currency")
        .distinct()
        .orderBy("symbol", "exchange", "currency")
    )


def future_months(contracts: DataFrame) -> DataFrame:
    """Futures contracts with their contract month: the first six characters of the last
    trading date ('' when unknown)."""
    fut = contracts.where(F.col("sec_type") == "FUT")
    return fut.select(
        "con_id", "symbol", "exchange", "local_symbol", "last_trade_date",
        F.coalesce(F.substring("last_trade_date", 1, 6), F.lit("")).alias("contract_month"),
        "multiplier", "min_tick",
    )


def bars_with_contract(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """Downloaded bars stamped with their contract's symbol, exchange and type; bars of
    unknown contracts keep nulls."""
    c = contracts.select("con_id", F.col("symbol").alias("contract_symbol"), F.col("exchange").alias("contract_exchange"), "sec_type", "currency")
    return bars.join(F.broadcast(c), "con_id", "left")


def position_or_zero(contracts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per contract symbol: each account's net latest position and its average cost; a
    symbol nobody holds gets one row with no account, position 0 and average 0."""
    pos = latest_positions(snapshots).groupBy("account_id", "symbol").agg(
        F.sum("position").alias("position"),
        F.sum(F.col("position") * F.col("avg_cost")).alias("cost"),
    )
    symbols = contracts.select("symbol").distinct()
    j = symbols.join(pos, "symbol", "left")
    return j.select(
        "symbol",
        "account_id",
        F.coalesce(F.col("position").cast("double"), F.lit(0.0)).alias("position"),
        F.coalesce(F.when(F.col("position") != 0, F.col("cost") / F.col("position")).cast("double"), F.lit(0.0)).alias("avg_cost"),
    )


def symbol_contract_default(order_updates: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract of every traded symbol: the symbol's futures contract with the latest
    last trading date when it has one, else its contract of another type; symbols missing
    from the master default to a stock with con_id 0."""
    traded = order_updates.select("symbol").distinct()
    is_fut = (F.col("sec_type") == "FUT").cast("int")
    known = contracts.groupBy("symbol").agg(
        F.max(F.struct(is_fut.alias("fut"), F.coalesce("last_trade_date", F.lit("")).alias("ltd"), "con_id", "sec_type", "exchange")).alias("__c")
    )
    j = traded.join(F.broadcast(known), "symbol", "left")
    return j.select(
        "symbol",
        F.coalesce(F.col("__c.con_id"), F.lit(0).cast("bigint")).alias("con_id"),
        F.coalesce(F.col("__c.sec_type"), F.lit("STK")).alias("sec_type"),
        F.coalesce(F.col("__c.exchange"), F.lit("SMART")).alias("exchange"),
        F.col("__c.con_id").isNull().alias("defaulted"),
    )


def remove_by_key(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``df`` without the rows whose key appears in ``keys`` (a delete by key list)."""
    return df.join(keys.select(*on).distinct(), on, "left_anti")
