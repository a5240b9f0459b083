"""Fingerprints of texts that don't depend on the order of their passages, and can be edited.

Each passage is hashed to a wide vector of signs, and a text's fingerprint is the sum of its
passages' vectors, modulo a power of two in each place.  So passages are put in or taken out
by adding or subtracting their own fingerprint, without the rest of the text, and fingerprints
of texts with common passages point in similar directions.  All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = 2
MODULUS = 1 << 16
#: A passage ends with its line, its sentence, or after eight words.
PASSAGE = r"(?:\S++(?<![.!?])[^\S\n]++){0,7}\S++"


def _in_range(total: Column) -> Column:
    """``total`` modulo ``MODULUS``, as the representative nearest to 0."""
    return (F.pmod(total + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("smallint")


def _hash(seed: int, passage: Column) -> Column:
    return F.xxhash64(F.lit(seed), passage)


def fingerprint(text: Column) -> Column:
    """64 * ``HASHES`` sums of signs, as an array of short integers.

    Equal texts, and texts with the same passages in any order, have equal fingerprints.  Null
    texts and those without words have all zeros.  Long texts are read to their end; a passage
    that comes more than 32,767 times still counts for equality, but no longer for likeness.
    """

    def signs(hashes: Column) -> Column:
        ones = lambda bit: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: total + F.call_function("shiftrightunsigned", h, bit).bitwiseAND(F.lit(1)))
        return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: _in_range(2 * ones(bit) - F.size(hashes)))

    def hashed(passages: Column) -> Column:
        hashes = [F.transform(passages, partial(_hash, seed)) for seed in range(HASHES)]
        return F.flatten(F.transform(F.array(*hashes), signs))

    # a one-element array stands for a variable, so that the text is cut only once
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.get(F.transform(F.array(passages), hashed), F.lit(0))


def with_passages(of_text: Column, of_passages: Column) -> Column:
    """The fingerprint of a text after whole lines or sentences were put into it."""
    return F.zip_with(of_text, of_passages, lambda a, b: _in_range(a.cast("int") + b))


def without_passages(of_text: Column, of_passages: Column) -> Column:
    """The fingerprint of a text after whole lines or sentences were taken out of it."""
    return F.zip_with(of_text, of_passages, lambda a, b: _in_range(a.cast("int") - b))


def likeness(a: Column, b: Column) -> Column:
    """The share of passages that two texts have in common, estimated from their fingerprints.

    It is the cosine of the two vectors, at least 0: 1 for equal fingerprints, around 0 (up to
    some 0.2 by chance) for texts without a common passage, 0 if only one has any passages.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("bigint") * q), F.lit(0).cast("bigint"), lambda total, p: total + p)
    cosine = dot(a, b) / F.sqrt(dot(a, a).cast("double") * dot(b, b))
    empty = (dot(a, a) == 0) | (dot(b, b) == 0)
    return F.when(a == b, 1.0).when(empty, 0.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text: four hexadecimal digits for each place."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(F.pmod(x.cast("int"), F.lit(MODULUS)))), 4, "0")), "")
