"""Trigram queries for regular expressions, and an inverted index to answer them.

A text can match a pattern only if it holds certain three-byte strings.  ``required``
derives them as a Boolean query: all of its clauses must hold; a clause holds if any of its
alternatives does, and an alternative if all of its trigrams occur.  Letters A-Z count as
lower case on both sides.
"""

from __future__ import annotations

import re
from functools import reduce
from re import _constants as op
from re import _parser as parser

import numpy as np

Clause = frozenset[frozenset[bytes]]
MOST_STRINGS = 64
SLICE = 4 << 20


def required(pattern: str, flags: int = 0) -> list[Clause]:
    """The clauses that every match of ``pattern`` fulfils; none: any text may match."""
    strings, clauses = _sequence(parser.parse(pattern, flags), bool(flags & re.IGNORECASE))
    return clauses + _clause(strings)


def _clause(strings: set[str] | None) -> list[Clause]:
    grams = [s.encode() for s in strings or [""]]
    if min(map(len, grams)) < 3:
        return []
    return [frozenset(frozenset(g[i : i + 3] for i in range(len(g) - 2)) for g in grams)]


def _sequence(items, fold: bool) -> tuple[set[str] | None, list[Clause]]:
    """Either all strings that ``items`` match, or None and the clauses found."""
    strings, clauses, whole = {""}, [], True
    for kind, value in items:
        own, more = _item(kind, value, fold)
        clauses += more
        joined = {a + b for a in strings for b in own} if own is not None else None
        if joined is None or len(joined) > MOST_STRINGS:
            clauses += _clause(strings)
            strings, whole = own or {""}, False
        else:
            strings = joined
    return (strings, clauses) if whole and not clauses else (None, clauses + _clause(strings))


def _item(kind, value, fold: bool) -> tuple[set[str] | None, list[Clause]]:
    if kind is op.LITERAL:
        return (None, []) if fold and value > 127 else ({chr(value).lower() if value < 128 else chr(value)}, [])
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        found = [_item(*x, fold)[0] for x in value]
        return (None, []) if None in found else (set().union(*found), [])
    if kind is op.SUBPATTERN:
        return _sequence(value[3], fold or bool(value[1] & re.IGNORECASE))
    if kind is op.ATOMIC_GROUP:
        return _sequence(value, fold)
    if kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
        return {""}, []
    if kind is op.BRANCH:
        arms = [_sequence(arm, fold) for arm in value[1]]
        if all(strings is not None for strings, _ in arms):
            return set().union(*(strings for strings, _ in arms)), []
        each = [clauses + (_clause(strings) if strings is not None else []) for strings, clauses in arms]
        return None, [reduce(frozenset.union, (min(c, key=len) for c in each))] if all(each) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, clauses = _sequence(inner, fold)
        if most == 1 and strings is not None:
            return (strings | {""} if least == 0 else strings), []
        return None, (clauses + (_clause(strings) if strings is not None else [])) if least else []
    return None, []


class TrigramIndex:
    """Postings of chosen trigrams over a segment of texts: for each, the texts that hold it."""

    def __init__(self, trigrams: set[bytes]):
        self.trigrams = sorted(trigrams)
        self.number = np.zeros(1 << 24, np.uint16)
        for i, gram in enumerate(self.trigrams, 1):
            self.number[int.from_bytes(gram)] = i
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[65:91] += 32

    def postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        data = self.fold[np.frombuffer(b"".join(texts), np.uint8)]
        ends = np.cumsum([len(t) for t in texts])
        grams, rows = [], []
        for at in range(0, len(data), SLICE):
            part = data[at : at + SLICE + 2].astype(np.int32)
            number = self.number[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            found = np.flatnonzero(number)
            row = np.searchsorted(ends, found + at, "right")
            inside = found + at + 2 < ends[row]
            grams.append(number[found[inside]])
            rows.append(row[inside])
        keys = np.unique(np.concatenate(grams).astype(np.int64) << 32 | np.concatenate(rows)) if grams else np.empty(0, np.int64)
        cuts = np.searchsorted(keys >> 32, np.arange(1, len(self.trigrams) + 2))
        return {gram: keys[a:b] & 0xFFFFFFFF for gram, a, b in zip(self.trigrams, cuts, cuts[1:])}


def candidates(query: list[Clause], postings: dict[bytes, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that fulfil ``query``; all of them if it has no clause."""
    found = np.arange(n_texts)
    for clause in query:
        any_of = [reduce(np.intersect1d, (postings[g] for g in sorted(alternative))) for alternative in clause]
        found = np.intersect1d(found, reduce(np.union1d, any_of))
    return found
