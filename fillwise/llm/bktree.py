"""BK-trees over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable


class BKTree:
    """Each child hangs on an edge named by its distance to the parent.  For codes within
    ``radius`` of a query at distance ``d`` from a node, only edges from ``d - radius`` to
    ``d + radius`` can lead there."""

    def __init__(self, codes: Iterable[int] = ()):
        self.root: tuple[int, dict] | None = None
        for code in codes:
            self.add(code)

    def add(self, code: int) -> None:
        """Put in ``code``; one that is there already stays single."""
        if self.root is None:
            self.root = (code, {})
            return
        at, edges = self.root
        while d := (at ^ code).bit_count():
            if d not in edges:
                edges[d] = (code, {})
                return
            at, edges = edges[d]

    def within(self, code: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            at, edges = open_nodes.pop()
            d = (at ^ code).bit_count()
            if d <= radius:
                found.append(at)
            if edges:
                open_nodes += [edges[e] for e in range(max(1, d - radius), d + radius + 1) if e in edges]
        return found
