"""What the text operators share: reading documents, Arrow batches of texts, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillwise.session import fresh_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: its lineage ends here, so a lost
    executor costs a read and not the work before it, and later readers share one result."""
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def map_texts(docs: DataFrame, func: Callable[[bytes], tuple], ddl: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document beside ``func`` of its UTF-8 text (null: empty).

    ``ddl`` names the columns that ``func`` returns.  One pass over Arrow batches, no shuffle.
    """
    slim = docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema[: len(keep)])
    schema = f"{kept}, {ddl}"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = record_batch([func(text) for text in batch.column(len(keep)).to_pylist()], pa.schema(list(out)[len(keep) :]))
            yield pa.RecordBatch.from_arrays([*(batch.column(i).cast(out.field(i).type) for i in range(len(keep))), *found.columns], schema=out)

    return slim.mapInArrow(run, schema)


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, from which jobs choose how many parts to work in."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
