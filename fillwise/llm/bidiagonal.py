"""Leading right singular vectors of a small triangular matrix.

Householder reflections bring it to two diagonals, differential quotient-difference sweeps
with shifts find the singular values to high relative accuracy, and twisted factorisations
give the vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection maps ``x`` onto its first axis (zeros for a zero ``x``)."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length > 0 else v


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, upper diagonal, right)`` with ``a.T @ a = right @ b.T @ b @ right.T``."""
    a, n = np.array(a, float), len(a)
    right = np.eye(n)
    for k in range(n):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential sweep: squares of the matrix for ``b @ b.T - shift``, and its pivots.

    A negative pivot means that ``shift`` exceeds the least eigenvalue."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], []
    for k in range(len(e)):
        pivots.append(d)
        if d < 0:
            return new_q, new_e, pivots
        total = d + e[k]
        ratio = q[k + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if total > 0 else q[k + 1] - shift
    return [*new_q, d], new_e, [*pivots, d]


def _least_of_two(q: list[float], e: list[float]) -> float:
    """Less eigenvalue of the last two rows of ``b.T @ b``, which no shift should exceed."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
    half = (a + c) / 2
    return max(0.0, (a * c - b) / (half + np.hypot((a - c) / 2, b**0.5))) if half > 0 else 0.0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """Squares of a bidiagonal matrix's singular values, in no set order."""
    found, open_blocks = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    while open_blocks:
        q, e, shifted = open_blocks.pop()
        while len(q) > 1:
            cut = next((k for k, x in enumerate(e) if x <= (10 * EPS) ** 2 * (shifted + q[k + 1])), None)
            if cut is not None:
                open_blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _least_of_two(q, e)
            new_q, new_e, pivots = _sweep(q, e, shift)
            while pivots[-1] < 0:
                # only the last pivot negative: adding it gives a close lower bound
                shift = max(0.0, shift + pivots[-1]) if len(pivots) == len(q) and shift + pivots[-1] < shift * (1 - EPS) else shift / 4
                shift = shift if shift > EPS * EPS * (shifted + min(q)) else 0.0
                new_q, new_e, pivots = _sweep(q, e, shift)
            q, e, shifted = new_q, new_e, shifted + shift
        found += [max(0.0, x + shifted) for x in q]
    return found


def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of ``b.T @ b`` for ``value``: factorisations from the top and from the
    bottom meet where the remainder is least."""
    n, tiny = len(diagonal), EPS * EPS * max(value, 1e-300)
    safe = lambda x: x if abs(x) > tiny else tiny
    d, ratio = diagonal**2, upper / diagonal[:-1]
    down, s = np.zeros(n - 1), np.full(n, -value)
    for k in range(n - 1):
        down[k] = d[k] * ratio[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * ratio[k] * s[k] - value
    up, p = np.zeros(n - 1), np.full(n, d[-1] - value)
    for k in range(n - 2, -1, -1):
        part = d[k] / safe(d[k] * ratio[k] ** 2 + p[k + 1])
        up[k] = ratio[k] * part
        p[k] = p[k + 1] * part - value
    meet = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[meet] = 1.0
    for k in range(meet - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(meet, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest singular values of the square matrix ``a``, falling, and their right
    vectors as columns.  Values that rounding can't tell from 0 are left out."""
    size = np.abs(a).max(initial=0.0)
    if size == 0:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonal, upper, right = bidiagonalise(a / size)
    top = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal[np.abs(diagonal) < EPS * EPS * top] = EPS * EPS * top
    upper[np.abs(upper) < EPS * top / 8] = 0.0
    ends = [*(np.flatnonzero(upper == 0) + 1), len(a)]
    found = []
    for first, end in zip([0, *ends], ends):
        d, e = diagonal[first:end], upper[first : end - 1]
        found += [(value, first, end) for value in squared_singular_values(d, e)]
    found.sort(key=lambda x: (-x[0], x[1]))
    found = [x for x in found[:most] if x[0] > (8 * len(a) * EPS) ** 2 * found[0][0]]

    vectors = np.zeros((len(a), len(found)))
    for i, (value, first, end) in enumerate(found):
        d, e = diagonal[first:end], upper[first : end - 1]
        z = _twisted_vector(d, e, value)
        near = [j for j in range(i) if found[j][1] == first and found[j][0] - value < 1e-3 * value]
        if near:
            z = _apart(d, e, value, z, vectors[first:end, near])
        vectors[first:end, i] = z
    vectors = right @ vectors
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(found))])
    return size * np.sqrt([x[0] for x in found]), vectors * signs


def _apart(diagonal: np.ndarray, upper: np.ndarray, value: float, z: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``z`` made perpendicular to the vectors of close values.  If little of it is left, inverse
    iteration finds the missing direction of their common space."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * (1 + 4 * EPS) * np.eye(len(b))
    clear = lambda x: x - others @ (others.T @ x)
    rest = clear(clear(z))
    if np.linalg.norm(rest) < 0.9:
        rest = clear(np.random.default_rng(0).standard_normal(len(b)))
        for _ in range(4):
            rest = clear(clear(np.linalg.solve(shifted, rest / np.linalg.norm(rest))))
            rest /= np.linalg.norm(rest)
    return rest / np.linalg.norm(rest)
