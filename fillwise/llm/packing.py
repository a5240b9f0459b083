"""Packing documents into training sequences of a fixed length with next to no padding.

Documents are dealt at random into groups of bounded size and each group is packed alone:
first-fit decreasing with a tournament tree over the free room of its sequences.  The gaps
that are left are filled by cutting up the emptiest sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import arrow_schema, record_batch, text_bytes
from fillwise.llm.tokens import IDS, encoder

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
GROUP_BYTES = 8 << 20

Piece = tuple[int, int, int]  # document, start, length


class FreeRoom:
    """A tournament tree over the free room of up to ``size`` bins: each inner node holds
    the larger room of its two children, so the first bin with enough room is found by one
    walk from the root."""

    def __init__(self, size: int, room: int):
        self.leaves = 1 << max(0, size - 1).bit_length()
        self.tree = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Put ``length`` into the first bin that has the room; the bin's number."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        found = node - self.leaves
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return found


def pack(lengths: list[int], room: int) -> list[list[Piece]]:
    """Sequences of pieces for documents of these lengths.

    Every sequence is full, but for those whose length is a power of two; only the last
    tokens of a group go into such.
    """
    full = [[(doc, at, room)] for doc, n in enumerate(lengths) for at in range(0, n - room + 1, room)]
    rest = sorted(((n % room, doc) for doc, n in enumerate(lengths) if n % room), key=lambda x: (-x[0], x[1]))
    bins: list[list[Piece]] = [[] for _ in rest]
    free = FreeRoom(len(rest), room)
    for n, doc in rest:
        bins[free.take(n)].append((doc, lengths[doc] - n, n))
    return full + _fill_gaps([b for b in bins if b], room)


def _fill_gaps(bins: list[list[Piece]], room: int) -> list[list[Piece]]:
    """Cut up the emptiest sequences to fill the gaps of the others."""
    held = lambda b: sum(n for _, _, n in b)
    done = [b for b in bins if held(b) == room]
    open_bins = sorted((b for b in bins if held(b) < room), key=held)
    spare: list[Piece] = []
    while open_bins:
        gap = room - held(open_bins[-1])
        while gap and (spare or len(open_bins) > 1):
            if not spare:
                spare = open_bins.pop(0)
            piece, rest = _cut(spare.pop(), gap)
            open_bins[-1].append(piece)
            gap -= piece[2]
            spare += rest
        if gap:
            spare = open_bins.pop()
            break
        done.append(open_bins.pop())
    while spare:
        sequence, gap = [], 1 << (held(spare).bit_length() - 1)
        while gap:
            piece, rest = _cut(spare.pop(), gap)
            sequence.append(piece)
            gap -= piece[2]
            spare += rest
        done.append(sequence)
    return done


def _cut(piece: Piece, most: int) -> tuple[Piece, list[Piece]]:
    doc, start, n = piece
    return (piece, []) if n <= most else ((doc, start, most), [(doc, start + most, n - most)])


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 2048, end_id: int = 1, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row for each piece of a document, with the sequence and the offset it lies at.

    Each document is its token ids and ``end_id``; ``room`` must be a power of two.  A null
    or empty text is its end id alone; repeated rows are packed like any others, and a null
    ``doc_id`` is kept.  An empty table gives no pieces.  ``group_bytes`` is the text a group
    holds on average; groups are dealt by a hash of the row and its place in the input, so
    equal rows spread too, and a task that runs again returns the same sequences.
    """
    if room & (room - 1):
        raise ValueError("room must be a power of two")
    groups = max(1, -(-text_bytes(docs) // group_bytes))
    schema = arrow_schema(PIECES)

    def run(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, np.array([end_id], IDS).tobytes()
        found = [(doc_id, encode(text) + end) for batch in tables for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
        found.sort(key=lambda x: (x[0] is not None, x[0], x[1]))
        rows, first = [], key[0].as_py() << 32
        for k, sequence in enumerate(pack([len(ids) // 4 for _, ids in found], room)):
            offset = 0
            for doc, start, n in sequence:
                doc_id, ids = found[doc]
                rows.append((doc_id, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), len(ids) // 4, first + k, offset))
                offset += n
        yield record_batch(rows, schema)

    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    dealt = slim.withColumn("part", F.pmod(F.xxhash64("doc_id", "text", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(run, PIECES)
