"""Finding passages of benchmark items in documents by winnowed fingerprints.

Every run of ``SPAN`` words is stood for by the least hash of the ``GRAM``-word strings in
it.  Neighbouring runs mostly share it, so a document has few fingerprints, and yet two
texts that share a run share its fingerprint.  Documents and items are joined on these, and
the runs behind a match are then compared word by word.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.functions.keys import attach_row
from fillwise.llm.common import saved

SPAN = 13
GRAM = 8
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_CASED_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words: runs of digits, letters and characters outside ASCII; A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def _upto(n: Column) -> Column:
    """1 to ``n``; nothing if ``n`` is less."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _from(values: Column, i: Column, n: int) -> list[Column]:
    """``n`` elements from the ``i``-th; unlike ``slice`` this does not copy the array."""
    return [F.get(values, i + k) for k in range(-1, n - 1)]


def fingerprints(words: Column) -> Column:
    """For each stretch of runs with the same fingerprint: ``code``, the first run ``at`` and
    the one after the last, ``until`` (from 0)."""
    width = SPAN - GRAM + 1

    def stretches(least: Column) -> Column:
        runs = F.transform(least, lambda code, at: F.struct(code.alias("code"), at.alias("at")))
        first = F.filter(runs, lambda run: ~run.code.eqNullSafe(F.get(least, run.at - 1)))
        return let(first, lambda f: F.transform(f, lambda run, i: F.struct(run.code.alias("code"), run["at"].alias("at"), F.coalesce(F.get(f, i + 1)["at"], F.size(least)).alias("until"))))

    hashes = F.transform(_upto(F.size(words) - GRAM + 1), lambda i: F.xxhash64(*_from(words, i, GRAM)))
    return let(hashes, lambda h: let(F.transform(_upto(F.size(h) - width + 1), lambda i: F.least(*_from(h, i, width))), stretches))


def _short(words: Column, length: int) -> Column:
    """Every run of ``length`` words with a hash of its own, in the shape of ``fingerprints``."""
    return F.transform(_upto(F.size(words) - length + 1), lambda i: F.struct(F.xxhash64(*_from(words, i, length)).alias("code"), (i - 1).alias("at"), i.alias("until")))


def _bitmap(codes: DataFrame) -> DataFrame:
    """One row with ``bits``: a bit is set for every code, at its remainder by their number (a power
    of two, some 32 for each code up to 1 MB)."""
    longs = 1 << min(17, max(0, codes.count() - 1).bit_length())
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("code", F.lit(64)).cast("int"))
    held = codes.select(F.floor(F.pmod("code", F.lit(64 * longs)) / 64).alias("at"), bit.alias("bits"))
    empty = codes.sparkSession.range(longs).select(F.col("id").alias("at"), F.lit(0).cast("bigint").alias("bits"))
    filled = held.unionByName(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda x: x.bits).alias("bits"))


def _may_occur(code: Column, bits: Column) -> Column:
    """Whether ``code`` is among those of the bitmap; a few others pass too."""
    held = F.get(bits, F.floor(F.pmod(code, 64 * F.size(bits)) / 64).cast("int"))
    return F.call_function("shiftrightunsigned", held, F.pmod(code, F.lit(64)).cast("int")).bitwiseAND(F.lit(1)) == 1


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_key`` (a hash of its text), ``n_words``, ``n_hit``
    (words inside passages of items) and ``items`` (ids of these items as sorted strings).

    A passage is ``SPAN`` consecutive words of an item, or all words of a shorter one.  Null
    and empty texts have no words; items without words occur nowhere; an item without an id
    marks words but is not listed.  Repeated rows are reported each, rows with a null
    ``doc_id`` too.  Long texts are searched to their end.  Empty tables on either side give no
    hits.

    Texts are never shuffled: where a fingerprint may be one of the benchmark's, its words go on
    from there, and only these are compared with the passages.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = saved(items, "benchmark-words")
    shorter = sorted(row[0] for row in items.where(F.size("words") < SPAN).select(F.size("words")).distinct().collect())
    shape = lambda length, found: F.transform(found, lambda x: F.struct(F.lit(length).alias("length"), x["code"].alias("code"), x["at"].alias("at"), x["until"].alias("until")))
    every = lambda words: F.concat(shape(SPAN, fingerprints(words)), *(shape(n, _short(words, n)) for n in shorter))

    own = items.select(F.least(F.size("words"), F.lit(SPAN)).alias("own"), F.explode(let(F.col("words"), every)).alias("x")).where("x.length = own")
    bits = saved(_bitmap(own.select("x.code").distinct()), "benchmark-fingerprints")
    starts = F.explode(_upto(F.size("words") - F.least(F.size("words"), F.lit(SPAN)) + 1))
    passages = items.select("item", "words", starts.alias("i")).select("item", F.array_join(F.slice("words", F.col("i"), F.lit(SPAN)), " ").alias("passage"))
    passages = saved(passages.groupBy("passage").agg(F.collect_set("item").alias("items")), "benchmark-passages")

    texts = docs.select(F.col("doc_id").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    runs = let(words_of(F.col("text")), lambda words: _extended(words, F.filter(every(words), lambda x: _may_occur(x["code"], F.col("bits")))))
    extended = attach_row(texts, bits).select("doc_id", "text_key", F.explode(runs).alias("x")).select("doc_id", "text_key", "x.*")
    found = extended.join(passages, "passage").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("at", "until"))).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    found = found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), _covered(F.col("runs")).alias("n_hit"), "items")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return texts.select("doc_id", "text_key", F.size(F.array_remove(F.split("text", BETWEEN_CASED_WORDS), "")).cast("bigint").alias("n_words")).join(found, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _extended(words: Column, hits: Column) -> Column:
    """The runs of ``words`` behind ``hits``: ``at``, ``until`` and their text."""
    runs = F.flatten(F.transform(hits, lambda h: F.transform(F.sequence(h["at"], h["until"] - 1), lambda at: F.struct(at.alias("at"), (at + h["length"]).alias("until")))))
    return F.transform(runs, lambda r: F.struct(r["at"].alias("at"), r["until"].alias("until"), F.array_join(F.slice(words, r["at"] + 1, r["until"] - r["at"]), " ").alias("passage")))


def _covered(runs: Column) -> Column:
    """How many words lie in any of the sorted ``runs``."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    add = lambda s, r: F.struct((s["n"] + F.greatest(r["until"] - F.greatest(r["at"], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], r["until"]).alias("end"))
    return F.aggregate(runs, start, add, lambda s: s["n"])


def contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` is part of a benchmark passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay, and so do all other rows."""
    bad = find_contamination(docs, benchmark).where(contaminated()).select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == bad["bad_key"])
    return docs.join(bad, same, "left_anti")
