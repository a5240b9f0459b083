"""Reading the desk's tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillwise.session import use_utc

DESK_TABLES = (
    "contracts",
    "market_holidays",
    "executions",
    "order_updates",
    "price_ticks",
    "bar_history",
    "position_snapshots",
    "account_values",
    "job_runs",
    "bus_messages",
    "exchanges",
    "contract_intervals",
    "collection_attempts",
    "backup_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table lazily; column pruning and filters reach the Parquet scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).executions`` reads ``executions.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def schema_of(self, name: str):
        return read_table(self.spark, self.data_dir, name).schema
