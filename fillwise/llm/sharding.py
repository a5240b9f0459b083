"""Dealing keys to shards by jump consistent hashing, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, without any table of shards.

    A key at shard ``b`` (first among one shard) stays there as shards are appended, until
    their number passes ``(b + 1) / u``; ``u`` in (0, 1] is drawn from a hash of the key and
    ``b``.  There it jumps to the newest shard.  So one more shard takes its fair share of
    keys and moves no other.  All null keys share a shard.
    """

    def jump(at: Column, _: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(2.0**53)
        after = F.floor((at + 1) / u)
        return F.when(after < shards, after).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("bigint"), jump).cast("int")


def shard_documents(docs: DataFrame, shards: int = 16, parts: int = PARTS) -> DataFrame:
    """Shard, slot and digest of every document.

    ``size`` is the UTF-8 length of the text plus one (null: one), ``grown_shard`` the shard
    the row would have with one more.  ``slot`` numbers a shard's rows from 0 without a gap:
    rows are counted in ``parts`` parts of each shard, by a hash of the row, and numbered
    within their part, so no shard passes through one task, nor do all rows without an id.  Repeated rows get a slot each,
    and an empty table gives no rows.
    """
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit("part")), F.lit(parts)).alias("part")
    shard = jump_shard(F.col("doc_id"), shards).alias("shard")
    counts = docs.select(shard, part).groupBy("shard", "part").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("shard", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard,
        part,
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(base, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot"), "grown_shard")
    )
