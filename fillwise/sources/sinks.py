"""Writing tables: partitioned Parquet with dynamic partition overwrite, gzip CSV backups
with an exact restore, and small state tables (watermarks, sync metadata).

There is no table format here, so every rewrite follows one rule: the new contents are
written completely to a staging folder first and only then replace the affected
partitions, so a job never overwrites a path it is still reading and a rerun after a
failure starts again from the same inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``partition_by``.  Rows are first brought together by the
    partition columns, in parts of even size: a large partition is written by several tasks
    and small ones share a task.  Overwriting replaces only the partitions in ``df``."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_partitions(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str], staging: str, touched: DataFrame | None = None
) -> None:
    """Replace only the partitions present in ``df`` under ``path``, and those in ``touched``
    (one row each) that ``df`` has no rows for any more, which are left empty.

    ``df`` is first written to ``staging`` (it may read from ``path``), then the staged
    rows replace their partitions with dynamic partition overwrite.
    """
    df.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    # found before the write, which replaces files that ``touched`` may be read from
    emptied = [] if touched is None else touched.join(staged.select(*partition_by).distinct(), list(partition_by), "left_anti").collect()
    write_partitioned(staged, path, partition_by, mode="overwrite")
    if emptied:
        empty = staged.drop(*partition_by).limit(0)
        for row in emptied:
            empty.write.mode("overwrite").parquet(f"{path}/{partition_dir({c: str(row[c]) for c in partition_by})}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert_partitioned(
    spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str], staging: str
) -> None:
    """Upsert ``rows`` into the partitioned table at ``path`` by ``keys``: incoming rows win
    over stored ones, only the partitions the incoming rows touch are rewritten, and a
    table that does not exist yet is created.  Upserting the same rows twice changes
    nothing."""
    from fillwise.functions.keys import pick_per_key

    if not table_exists(spark, path):
        write_partitioned(rows, path, partition_by)
        return
    stored = read_partitioned(spark, path, rows.schema).select(*rows.columns)
    touched = rows.select(*partition_by).distinct()
    both = stored.join(touched, list(partition_by), "left_semi").withColumn("__src", F.lit(0)).unionByName(
        rows.withColumn("__src", F.lit(1))
    )
    merged = pick_per_key(both, list(keys), ["__src"]).select(*rows.columns)
    overwrite_partitions(spark, merged, path, partition_by, staging)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with the given schema (partition values keep the
    declared types instead of inferred ones)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def backup_csv(df: DataFrame, path: str) -> None:
    """Back a table up as gzip-compressed CSV with a header row.

    Nulls are written as \\N so they stay distinct from empty strings, every field is
    quoted so leading and trailing blanks survive, and timestamps keep microseconds and
    their UTC offset.  Text that starts with a backslash gets a second one, so it is never
    taken for a null.
    """
    texts = [f.name for f in df.schema if f.dataType == StringType()]
    df = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in texts})
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def restore_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV backup with the table's schema (decimal scales and types restored)."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    texts = [f.name for f in df.schema if f.dataType == StringType()]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in texts})


def append_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Append a few bookkeeping rows (watermarks, run metadata) to a small table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def partition_dir(values: dict[str, str]) -> str:
    return "/".join(f"{k}={v}" for k, v in values.items())


__all__ = [
    "write_partitioned",
    "overwrite_partitions",
    "upsert_partitioned",
    "table_exists",
    "read_partitioned",
    "backup_csv",
    "restore_csv",
    "append_rows",
    "partition_dir",
]
