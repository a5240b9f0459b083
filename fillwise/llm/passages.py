"""Removing passages that an earlier document already has, byte for byte.

A string of ``LENGTH`` bytes is represented by the least hash of the ``GRAM``-byte strings in
it, so equal strings always meet in the same shard.  Documents are kept in blocks.  A first
exchange finds the hashes that come up in more than one document; a second one sends the
text around those, each text once per block, to the shards, where a suffix array and its
common prefixes bring equal strings together and tell the first document that has each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import arrow_schema, record_batch, saved, text_bytes
from fillwise.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50
GRAM = 24
HASH_BYTES = 6
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
LARGEST_ID = np.iinfo(np.int64).max
REPORT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of ``LENGTH`` bytes with the same least hash: the place of the
    first, the one after the last, and the hash.  Strings stay inside texts, which end at ``ends``."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    count = len(data) - GRAM + 1
    least = words[:count].copy()
    for at in range(8, GRAM, 8):
        least = least * np.uint64(31) + words[at : at + count]
    least *= np.uint64(0x9E3779B97F4A7C15)
    least >>= np.uint64(8 * (8 - HASH_BYTES))
    width, have = LENGTH - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[: len(least) - step], least[step:]), have + step
    inside = np.ones(n + 1, bool)
    for end in ends:
        inside[max(0, end - LENGTH + 1) : end] = False
    inside[n] = False
    first = np.flatnonzero(inside[:-1] & np.append(True, (least[1:] != least[:-1]) | ~inside[:-2]))
    stop = np.flatnonzero(inside[:-1] & np.append((least[1:] != least[:-1]) | ~inside[1:-1], True)) + 1
    return first, stop, least[first]


class Block:
    """Some documents in ascending order of their ids, and their stretches.

    Those without an id come last; ``ids`` has none for them, and they count as the largest.
    """

    def __init__(self, ids: bytes, lengths: bytes, texts: bytes):
        named, self.lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64)
        self.named = len(named)
        self.ids = np.append(named, np.full(len(self.lengths) - len(named), LARGEST_ID))
        self.text = zstandard.ZstdDecompressor().decompress(texts)
        self.ends = np.cumsum(self.lengths)
        self.first, self.stop, self.key = stretches(np.frombuffer(self.text, np.uint8), self.ends)
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def repeated(self, keys: set[int] | np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
        """The stretches with one of ``keys``, the number of each one's text, these texts, and
        the first stretch that has each."""
        at = np.flatnonzero(np.isin(self.key, keys))
        seen: dict[bytes, int] = {}
        number = [seen.setdefault(self.text[a:b], len(seen)) for a, b in zip(self.first[at].tolist(), (self.stop[at] + LENGTH - 1).tolist())]
        number = np.array(number, np.int64)
        return at, number, list(seen), at[np.unique(number, return_index=True)[1]]


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES``, each text whole."""
    ddl = "ids binary, lengths binary, texts binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            held.sort(key=lambda x: (x[0] is None, x[0]))
            ids, lengths = np.array([x[0] for x in held if x[0] is not None], np.int64), np.array([len(x[1]) for x in held], np.int64)
            return record_batch([(ids.tobytes(), lengths.tobytes(), zstandard.ZstdCompressor(3).compress(b"".join(x[1] for x in held)))], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc_id, text))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return saved(slim.mapInArrow(run, ddl).withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _map_blocks(blocks: DataFrame, func, ddl: str) -> DataFrame:
    """Rows that ``func`` yields for each block and the values beside it."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, ids, lengths, texts, *more = (c[row].as_py() for c in batch.columns)
                yield record_batch(list(func(block, Block(ids, lengths, texts), *more)), schema)

    return blocks.mapInArrow(run, ddl)


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    hashes = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return hashes.view(np.uint64)[:, 0]


def _shard_rows(shards: int, number: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each shard that has any, the places of its hashes in ``number``."""
    shard = number % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for own in np.split(order, cuts) if len(order) else []:
        yield int(shard[own[0]]), own


def _split(joined: bytes, sizes: bytes) -> Iterator[bytes]:
    text, at = zstandard.ZstdDecompressor().decompress(joined), 0
    for size in np.frombuffer(sizes, np.uint32).tolist():
        yield text[at : at + size]
        at += size


def _first_owners(texts: list[bytes], keys: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """For every string of ``LENGTH`` bytes in each of these different texts, the least owner
    of a text with it.  A text that is alone with its key shares no string with another."""
    _, of, count = np.unique(keys, return_inverse=True, return_counts=True)
    first = [np.full(len(t) - LENGTH + 1, owner) for t, owner in zip(texts, owners)]
    mixed = np.flatnonzero(count[of] > 1)
    if not len(mixed):
        return first
    data = np.frombuffer(b"".join([texts[i] for i in mixed]), np.uint8)
    lengths = np.array([len(texts[i]) for i in mixed])
    ends = np.cumsum(lengths)
    text_at = np.repeat(np.arange(len(mixed)), lengths)
    order = suffix_array(data, LENGTH)
    order = order[order + LENGTH <= ends[text_at[order]]]
    new = np.flatnonzero(np.append(True, common_prefixes(data, order, LENGTH)[order[1:]] < LENGTH))
    least = np.minimum.reduceat(owners[mixed][text_at[order]], new)
    found = np.empty(len(data), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(new, len(order))))
    for i, end, n in zip(mixed, ends, lengths):
        first[i] = found[end - n : end - LENGTH + 1]
    return first


def remove_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every document without the bytes that any string of ``LENGTH`` bytes covers which also
    starts in a document with a smaller ``doc_id``.

    Returns its bytes, those removed, the removed runs, the SHA-256 of what is kept and, if
    asked for, that itself.  Null texts are empty.  Documents without an id count as if they had
    the largest one; rows with the same id take nothing from each other.  An empty
    table gives no rows.
    """
    shards = max(1, -(-text_bytes(docs) // SHARD_BYTES))
    keys_schema, first_schema = arrow_schema("block bigint, keys binary"), arrow_schema("block bigint, numbers binary, first binary")
    blocks = _blocks(docs).select("block", "ids", "lengths", "texts")

    def hashes(block: int, b: Block):
        order = np.argsort(b.key, kind="stable")
        key, owner = b.key[order], b.ids[b.doc[order]]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        keys, shared = key[first], owner[first] != owner[np.append(first[1:], len(key))[: len(first)] - 1]
        for shard, own in _shard_rows(shards, keys):
            yield shard, block, _packed(keys[own]), np.packbits(shared[own]).tobytes()

    def meet(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.select(["block", "keys", "shared"]).to_pylist()]
        keys = [_unpacked(r["keys"]) for r in rows]
        every, count = np.unique(np.concatenate(keys), return_counts=True)
        common = every[count > 1]
        found = []
        for r, own in zip(rows, keys):
            shared = np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=len(own)).astype(bool)
            found.append((r["block"], _packed(own[shared | np.isin(own, common, assume_unique=True)])))
        yield record_batch([x for x in found if x[1]], keys_schema)

    def around(block: int, b: Block, keys: list[bytes]):
        _, _, texts, first = b.repeated(_unpacked(b"".join(keys)))
        for shard, own in _shard_rows(shards, b.key[first]):
            sizes = np.array([len(texts[i]) for i in own], np.uint32)
            joined = zstandard.ZstdCompressor(3).compress(b"".join([texts[i] for i in own]))
            yield shard, block, own.astype(np.uint32).tobytes(), _packed(b.key[first[own]]), b.ids[b.doc[first[own]]].tobytes(), sizes.tobytes(), joined

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.select(["block", "numbers", "keys", "owners", "sizes", "texts"]).to_pylist()]
        seen: dict[bytes, int] = {}
        number = np.array([seen.setdefault(t, len(seen)) for r in rows for t in _split(r["texts"], r["sizes"])])
        owners = np.full(len(seen), LARGEST_ID)
        np.minimum.at(owners, number, np.concatenate([np.frombuffer(r["owners"], np.int64) for r in rows]))
        keys = np.empty(len(seen), np.uint64)
        keys[number] = np.concatenate([_unpacked(r["keys"]) for r in rows])
        first, at, found = _first_owners(list(seen), keys, owners), 0, []
        for r in rows:
            own = [first[i] for i in number[at : at + len(r["sizes"]) // 4]]
            at += len(own)
            found.append((r["block"], r["numbers"], zstandard.ZstdCompressor(1).compress(np.concatenate(own).tobytes())))
        yield record_batch(found, first_schema)

    def remove(block: int, b: Block, keys: list[bytes] | None, found: list[dict] | None):
        covered = np.zeros(len(b.text) + 1, np.int32)
        if keys and found:
            at, number, texts, _ = b.repeated(_unpacked(b"".join(keys)))
            first: list[np.ndarray] = [None] * len(texts)
            for part in found:
                numbers = np.frombuffer(part["numbers"], np.uint32)
                every = np.frombuffer(zstandard.ZstdDecompressor().decompress(part["first"]), np.int64)
                for i, own in zip(numbers, np.split(every, np.cumsum([len(texts[i]) - LENGTH + 1 for i in numbers])[:-1])):
                    first[i] = own
            size = b.stop[at] - b.first[at]
            place = np.repeat(b.first[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
            gone = place[np.concatenate([first[i] for i in number]) < np.repeat(b.ids[b.doc[at]], size)]
            covered[gone] += 1
            covered[gone + LENGTH] -= 1
        covered = covered.cumsum()[:-1] > 0
        data = np.frombuffer(b.text, np.uint8)
        for doc_id, end, n in zip(b.ids[: b.named].tolist() + [None] * (len(b.ids) - b.named), b.ends, b.lengths):
            own = covered[end - n : end]
            kept = data[end - n : end][~own].tobytes()
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            yield doc_id, int(n), int(own.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None

    met = _map_blocks(blocks, hashes, "shard bigint, block bigint, keys binary, shared binary").groupBy("shard").applyInArrow(meet, "block bigint, keys binary")
    keys = saved(met.groupBy("block").agg(F.collect_list("keys").alias("keys")), "repeated-hashes")
    sent = _map_blocks(blocks.join(keys, "block"), around, "shard bigint, block bigint, numbers binary, keys binary, owners binary, sizes binary, texts binary")
    first = sent.groupBy("shard").applyInArrow(compare, "block bigint, numbers binary, first binary")
    first = saved(first.groupBy("block").agg(F.collect_list(F.struct("numbers", "first")).alias("found")), "first-owners")
    return _map_blocks(blocks.join(keys, "block", "left").join(first, "block", "left"), remove, REPORT)
