"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Copies share a fingerprint, so the search works on distinct fingerprints alone.  Two that
differ in at most ``radius`` of 64 bits agree on all but ``radius`` of eight bytes; sharding
by the bytes left over therefore brings each such pair together at least once, and a shard
holds no more than ``256 ** radius`` fingerprints however large a group of near copies is.
Every shard is searched with a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.bktree import BKTree
from fillwise.llm.common import arrow_schema, map_texts, saved
from fillwise.llm.components import connected_components

SEED = 42
CHUNK = 1 << 14


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed number.

    Letters A-Z count as lower case, and ASCII white space parts words.  A bit is set if it
    is in over half of the shingles' XXH64 hashes, repeats included.  A text of fewer words
    is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts, stops = [0, *ends[: n - 1].tolist()], (ends[-n:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + CHUNK], stops[at : at + CHUNK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), signed=True)


def near_fingerprints(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints (column ``code``) at most ``radius``
    bits apart: enough of them to connect all that are connected."""
    masks = [sum(0xFF << 8 * i for i in range(8) if i not in free) for free in combinations(range(8), radius)]
    keys = [F.struct(F.lit(k).alias("mask"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("agreed")) for k, m in enumerate(masks)]
    dealt = codes.select("code", F.explode(F.array(*keys)).alias("shard"))
    shards = dealt.groupBy("shard").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1).select("codes")
    schema = arrow_schema("a bigint, b bigint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for codes in batch.column(0).to_pylist() for x in _links(codes, radius)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], schema=schema)

    return shards.mapInArrow(search, "a bigint, b bigint").distinct()


def _links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """A chain of links through each group of connected codes of one shard."""
    unsigned = {c & 0xFFFFFFFFFFFFFFFF: c for c in sorted(codes)}
    tree, open_codes, links = BKTree(unsigned), set(unsigned), []
    while open_codes:
        todo = [open_codes.pop()]
        while todo:
            at = todo.pop()
            for near in tree.within(at, radius):
                if near in open_codes:
                    open_codes.discard(near)
                    links.append((unsigned[at], unsigned[near]))
                    todo.append(near)
    return links


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def group_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that links of at most ``radius`` bits reach.

    Null, empty and blank texts have fingerprint zero and are linked like any other.  Null
    ids take part but are not counted as smallest (a group of such alone has a null
    component); repeated rows are returned as often as they come; an empty table gives none.
    """
    prints = saved(map_texts(docs, lambda text: (simhash(text, shingle),), "code bigint"), "fingerprints")
    named = _roots(prints, F.min("doc_id"), radius).withColumnRenamed("first", "component_id")
    return prints.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def _roots(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """Each distinct ``code``, its group's ``root`` and the least ``first`` of the whole group."""
    codes = saved(prints.groupBy("code").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(codes.select("code"), radius), "a", "b").toDF("code", "root")
    grouped = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    return grouped.drop("first").join(grouped.groupBy("root").agg(F.min("first").alias("first")), "root")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    All columns stay.  An id that comes with several texts names several documents, of which
    each group keeps one at most; documents without an id come after all others.  Rows that
    repeat an id and its text are reduced to one, and null texts count as empty.
    """
    mark = "text_hash"
    while mark in map(str.lower, docs.columns):
        mark += "_"
    marked = docs.withColumn(mark, F.xxhash64(F.coalesce("text", F.lit(""))))
    prints = map_texts(marked.withColumn("doc_id", F.col("doc_id").cast("bigint")), lambda text: (simhash(text, shingle),), "code bigint", ("doc_id", mark))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(mark).alias("hash"))
    keep = _roots(saved(prints, "fingerprints"), F.min(first), radius).select("first.*").distinct()
    kept = marked.join(keep, marked["doc_id"].eqNullSafe(keep["doc_id"]) & (marked[mark] == keep["hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", mark]).drop(mark)
