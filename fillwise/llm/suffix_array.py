"""Suffix arrays by induced sorting, a bucket at a time in numpy, and their common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes) in the order of the suffixes there, of which only the
    first ``depth`` bytes need count.

    A suffix is smaller (S) or larger (L) than the next one.  The leftmost smaller ones are
    put in order first; all others follow from them in two passes over the buckets of equal
    first bytes.
    """
    s = np.append(text.astype(np.int16) + 1, 0)
    n = len(s)
    change = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    to = np.repeat(change, np.diff(np.append(-1, change)))
    small = np.append(s[to[:-1]] < s[np.minimum(to[:-1] + 1, n - 1)], True)
    starts = np.flatnonzero(small & ~np.append(True, small[:-1]))
    rough = _induce(s, small, starts[np.argsort(s[starts], kind="stable")])
    return _induce(s, small, _order(s, starts, rough, depth))[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """By position in ``text``, how many bytes each suffix in ``order`` shares with the one
    before it there.  Counts of ``depth`` and more may be too low, but not below ``depth``.

    Where a suffix and the one before it both move on by a byte, they share one byte less.
    Along such a run each byte is compared once, and only its end needs a look ahead.
    """
    n = len(text)
    before, shared = np.full(n, -1), np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    other = before[at]
    if not len(at):
        return shared
    last = np.append((np.diff(at) != 1) | (np.diff(other) != 1), True)
    a, b = at[last] + 1, other[last] + 1
    eight = np.lib.stride_tricks.as_strided(np.append(text, np.zeros(8, np.uint8))[:8].view(np.uint64), (n + 1,), (1,))
    ahead, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(0, depth, 8):
        apart = eight[np.minimum(a[left] + step, n)] ^ eight[np.minimum(b[left] + step, n)]
        same = np.bitwise_count((apart & -apart) - np.uint64(1)) >> 3
        ahead[left] += same
        left = left[same == 8]
    more = np.zeros(len(at), np.int64)
    more[last] = 1 + np.minimum(ahead, n - np.maximum(a, b))
    differ = text[at] != text[other]
    more[differ] = 0
    place = np.arange(len(at))
    stop = np.minimum.accumulate(np.where(differ | last, place, len(at))[::-1])[::-1]
    shared[at] = stop - place + more[stop]
    return shared


def _order(s: np.ndarray, starts: np.ndarray, rough: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` (the leftmost smaller suffixes) in full order.  ``rough`` has them by their
    substrings up to the next start; ties are settled by the ranks of those that follow,
    over twice as many with each round (each has two bytes of its own at least)."""
    where = np.full(len(s), -1)
    where[starts] = np.arange(len(starts))
    order = where[rough][where[rough] >= 0]
    length = np.diff(np.append(starts, len(s))) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    for k in range(int(min(depth, length.max(initial=0)))):
        left = np.flatnonzero(same & (length[a] > k))
        if not len(left):
            break
        same[left] = s[np.minimum(starts[a[left]] + k, len(s) - 1)] == s[np.minimum(starts[b[left]] + k, len(s) - 1)]
    rank = np.empty(len(starts), np.int64)  # where the group of equal ones begins in order
    place = np.arange(len(starts))
    rank[order] = np.maximum.accumulate(np.where(np.append(True, ~same), place, 0)[: len(starts)])
    step = 1
    while 2 * step <= depth:
        equal = rank[order[1:]] == rank[order[:-1]]
        tied = np.flatnonzero(np.append(equal, False) | np.append(False, equal)[: len(starts)])
        if not len(tied):
            break
        group = order[tied]
        key = rank[group] * (len(starts) + 1) + np.append(rank + 1, np.zeros(step, np.int64))[group + step]
        by = np.argsort(key, kind="stable")
        group, key = group[by], key[by]
        order[tied] = group
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[group] = np.maximum.accumulate(np.where(new, tied, 0))
        step *= 2
    return starts[order]


def _induce(s: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of ``starts``."""
    size = np.bincount(s, minlength=257)
    end = np.cumsum(size)
    begin, sa = end - size, np.full(len(s), -1, np.int32)
    held = np.bincount(s[starts], minlength=257)
    placed = np.cumsum(held)
    head, tail = begin.copy(), end.copy()

    def put(items: np.ndarray, place: np.ndarray, way: int) -> None:
        """``items``, in order, at the open side of their buckets."""
        first = s[items]
        order = np.argsort(first, kind="stable")
        first, items = first[order], items[order]
        count = np.bincount(first, minlength=257)
        nth = np.arange(len(items)) - np.repeat(np.cumsum(count) - count, count)
        sa[place[first] + nth if way > 0 else place[first] - 1 - nth] = items
        place += way * count

    for c in np.flatnonzero(size):
        done = begin[c]
        while done < head[c]:
            wave, done = sa[done : head[c]], head[c]
            before = wave[wave > 0] - 1
            put(before[~small[before]], head, 1)
        own = starts[placed[c] - held[c] : placed[c]]
        before = own[own > 0] - 1
        put(before[~small[before]], head, 1)
    for c in np.flatnonzero(size)[::-1]:
        done = end[c]
        if c == 0:
            sa[0] = len(s) - 1
            continue
        while done > tail[c]:
            wave, done = sa[tail[c] : done][::-1], tail[c]
            before = wave[wave > 0] - 1
            put(before[small[before]], tail, -1)
        wave = sa[begin[c] : head[c]][::-1]
        before = wave[wave > 0] - 1
        put(before[small[before]], tail, -1)
    return sa
