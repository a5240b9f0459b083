"""Running the live views as Structured Streaming queries.

* ``replay`` opens a table folder (or file) as a file stream with its own schema, so the
  same code runs against a landing folder that keeps receiving files.
* ``run_available`` runs a query over everything available (``Trigger.AvailableNow``)
  with a checkpoint in the session's checkpoint root and waits for it.
* Sinks written from ``foreachBatch`` are keyed by the micro-batch id: a batch that is
  replayed after a failure overwrites its own output instead of adding to it, which with
  the checkpointed offsets gives exactly-once results.  ``append_batch`` is for event
  sinks; ``write_version``/``read_latest`` keep small keyed state tables (one version
  per batch, the newest is current).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fillwise.session import fresh_dir, use_utc
from fillwise.sources.sinks import table_exists
from fillwise.sources.tables import table_path


def replay(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` under ``data_dir`` as a streaming DataFrame."""
    use_utc(spark)
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.load(path)
    # a table kept as one file: watch its folder for that file name
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).load(path.rsplit("/", 1)[0])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) for one run of a streaming job."""
    base = fresh_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def append_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch of events under its own batch folder (idempotent per batch)."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def read_appended(spark: SparkSession, out: str, schema, before: int | None = None) -> DataFrame:
    """Events appended by ``append_batch``; with ``before``, those of earlier batches alone.

    A batch that runs again after a failure must not see what it wrote the first time.
    Nothing written yet gives an empty table.
    """
    if not table_exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(out)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def _versions(spark: SparkSession, out: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(out)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_latest(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a keyed state table (older than ``before``)."""
    versions = [v for v in _versions(spark, out) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{out}/v={versions[-1]}")


def write_version(df: DataFrame, out: str, batch_id: int) -> None:
    """Write the state table as of ``batch_id``."""
    df.write.mode("overwrite").parquet(f"{out}/v={batch_id}")


def merge_into_state(
    spark: SparkSession, out: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into the keyed state table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_latest(spark, out, before=batch_id)
        write_version(merge(previous, batch), out, batch_id)

    return handle
