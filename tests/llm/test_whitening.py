"""Whitening and its solver, against a plain eigendecomposition of random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwise.llm import vectors
from fillwise.llm.bidiagonal import right_singular
from fillwise.llm.whitening import whiten

RNG = np.random.default_rng(5)


@pytest.mark.parametrize(
    "a",
    [
        RNG.standard_normal((90, 30)),
        np.repeat(RNG.standard_normal((90, 4)), 3, axis=1),
        np.vstack([np.eye(20)] * 5) + 1e-13 * RNG.standard_normal((100, 20)),
        RNG.standard_normal((12, 12)) @ np.diag(10.0 ** -np.arange(12)),
        np.eye(6) * 3,
        np.zeros((5, 5)),
        np.array([[2.0]]),
    ],
    ids=["random", "dependent", "close", "graded", "equal", "zero", "single"],
)
def test_singular_vectors(a):
    r = np.linalg.qr(a, "r")
    values, right = right_singular(r, 20)
    plain = np.linalg.svd(r)[1]
    assert len(values) == min(20, int((plain > 1e-12 * max(plain[0], 1e-9)).sum()))
    assert np.allclose(values, plain[: len(values)], rtol=1e-11)
    assert np.allclose(right.T @ right, np.eye(len(values)), atol=1e-11)
    assert np.allclose(r.T @ (r @ right), right * values**2, atol=1e-13 * max(plain[0], 1) ** 2)


def test_whitened_coordinates(spark):
    x = (RNG.standard_normal((700, 12)) * np.arange(12, 0, -1) * 99).astype(int) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    df = spark.createDataFrame([*rows, rows[0]], "vec_id bigint, vector array<bigint>, n string").repartition(40)
    got = whiten(df, components=3).orderBy("vec_id", "component").collect()
    x = np.vstack([x[:1], x])
    n, off = len(x), x - x.mean(0)
    values, right = np.linalg.eigh(off.T @ off / n)
    plain = off @ right[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert len(got) == 3 * n and {r.n for r in got} == {n}
    found = np.array([[r.whitened for r in got if r.component == k] for k in (1, 2, 3)]).T
    assert np.allclose(np.abs(found), np.abs(plain), atol=1e-10)
    assert [int(r.deviation) for r in got if r.component == 1] == [sum((n * a - b) ** 2 for a, b in zip(v, x.sum(0).tolist())) for v in x.tolist()]
    assert np.allclose([r.explained for r in got[-3:]], values[:-4:-1] / values.sum()) and got[0].identity_error < 1e-10


@pytest.mark.parametrize("rows", [[], [[3, 4]], [[3, 4]] * 9, [None, None]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, vector array<bigint>")).count() == 0


def test_deviations_beyond_a_long_integer_are_exact(spark):
    big = 1 << 40
    got = whiten(spark.createDataFrame([(1, [big, 1]), (2, [-big, 0]), (3, [0, 0])], "vec_id bigint, vector array<bigint>"), components=1)
    assert {r.vec_id: int(r.deviation) for r in got.collect()} == {1: (3 * big) ** 2 + 4, 2: (3 * big) ** 2 + 1, 3: 1}


def test_fixed_point_leaves_out_what_is_no_number(spark):
    cases = [([0.5, -0.26], [2, -2]), ([1e9, 0.0], [4 * 10**9, 0]), ([1.0, None], None), ([float("nan")], None), ([float("inf")], None), ([1e30], None), (None, None), ([], [])]
    df = spark.createDataFrame([(v, w) for v, w in cases], "v array<double>, w array<bigint>")
    assert all(r[0] == r[1] for r in df.select(vectors.fixed_point(F.col("v"), 4), "w").collect())
