"""Token files: the ids of whole documents in compressed files that are read in part.

A file is a row of independent Zstandard frames, one for each document, each with the
format's own checksum; then a skippable frame with the seek table (one ``ENTRY`` for each
document and a ``FOOTER``).  Readers find the table from the end of the file and
decompress only the documents asked for.  Spark's text writer puts ``SEPARATOR``, an empty
skippable frame, behind each block it writes, so any Zstandard reader takes the whole file,
and files appear under Spark's commit protocol on any storage that Spark can write.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwise.llm.common import arrow_schema, record_batch, saved, text_bytes
from fillwise.llm.tokens import IDS, encoder

SKIPPABLE = b"P*M\x18"
SEPARATOR = SKIPPABLE + bytes(4)
FOOTER = "<Q8s"
MAGIC = b"TOKENS01"
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("at", "<u8"), ("size", "<u4"), ("tokens", "<u8")])
FILE_BYTES = 16 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, file_bytes: int = FILE_BYTES) -> None:
    """Write ``docs`` in ascending ``doc_id`` order (file after file), each document as its
    ids and ``end_id``.

    ``file_bytes`` is the text a file holds on average.  A null or empty text is its end id
    alone; null ids come first; repeated rows are written as often as they come, and rows
    of one id in the order of a hash of their texts.  However many rows share an id or have none,
    files hold about as many rows each.  An empty table makes a folder without documents.
    """
    files = max(1, -(-text_bytes(docs) // file_bytes))
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], IDS).tobytes()
        compress = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True).compress
        entries, at = [], 0
        for batch in batches:
            block = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                block.append(compress(ids))
                entries.append((doc_id or 0, doc_id is not None, at, len(block[-1]), len(ids) // 4))
                at += len(block[-1])
            if block:
                at += len(SEPARATOR)
                yield pa.record_batch({"value": pa.array([b"".join(block)], pa.binary())})
        if entries:
            table = np.array(entries, ENTRY).tobytes() + struct.pack(FOOTER, len(entries), MAGIC)
            yield pa.record_batch({"value": pa.array([SKIPPABLE + struct.pack("<I", len(table)) + table], pa.binary())})

    keyed = slim.withColumns({"key": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = keyed.repartitionByRange(files, "doc_id", "key", "row").sortWithinPartitions("doc_id", "key").select("doc_id", "text")
    blocks = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    blocks.write.option("lineSep", SEPARATOR.decode()).option("compression", "none").text(path)


def seek_table(content: bytes) -> np.ndarray:
    """The entries of one file's documents, in file order."""
    end = len(content) - len(SEPARATOR)
    footer = end - struct.calcsize(FOOTER)
    count, magic = struct.unpack_from(FOOTER, content, footer)
    if magic != MAGIC:
        raise ValueError("not a token file")
    return np.frombuffer(content, ENTRY, count, footer - count * ENTRY.itemsize)


def read_ids(content: bytes, entry: np.void) -> bytes:
    """Decompress one document and check it; a damaged frame raises ``ZstdError``."""
    at, size = int(entry["at"]), int(entry["size"])
    return zstandard.ZstdDecompressor().decompress(content[at : at + size])


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of the files under ``path``: file number, place in the file, ``doc_id``,
    ``file_start`` (ids before it in its file), ``n_tokens``, the crc32 of its ids and, if
    asked for, the ids.  With ``doc_ids`` only those documents are decompressed."""
    ddl = "file int, place bigint, doc_id bigint, file_start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    schema, wanted = arrow_schema(ddl), None if doc_ids is None else set(doc_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                if not content:
                    continue
                rows, start = [], 0
                for place, entry in enumerate(seek_table(content)):
                    doc_id = int(entry["doc_id"]) if entry["has_id"] else None
                    if wanted is None or doc_id in wanted:
                        ids = read_ids(content, entry)
                        rows.append((number, place, doc_id, start, int(entry["tokens"]), zlib.crc32(ids), *([np.frombuffer(ids, IDS)] if with_ids else [])))
                    start += int(entry["tokens"])
                yield record_batch(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = F.regexp_extract(F.col("path"), r"part-(\d+)[^/]*$", 1).cast("int")
    return files.select(number.alias("file"), "content").mapInArrow(run, ddl)


def token_offsets(read: DataFrame) -> DataFrame:
    """``read`` (all documents of a folder) with ``start``, the ids of all documents before
    each one.  Only one row for each file is gathered to add the files up."""
    read = saved(read, "token-offsets")
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    return read.join(base, "file").withColumn("start", F.col("base") + F.col("file_start")).drop("base")
