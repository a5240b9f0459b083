"""Hard negatives against all inner products, on random vectors with ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from fillwise.llm import hard_negatives
from fillwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, anchor_id int"


def plain(rows, every, positives, negatives):
    found = []
    for anchor, label, vector in sorted({(i, k, v) for i, k, v in rows if i % every == 0}):
        score = lambda v: sum(a * b for a, b in zip(v, vector))
        best = sorted((-score(v), i, k) for i, k, v in rows)
        for s, positive, _ in [x for x in best if x[2] == label and x[1] != anchor][:positives]:
            inside = [(n, i) for n, i, k in best if k != label and -30 * s <= -100 * n <= -90 * s][:negatives]
            found += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("group", [1000, 3])
@pytest.mark.parametrize("spread", [3, 90])
def test_all_windows_equal_a_plain_search(spark, monkeypatch, spread, group):
    monkeypatch.setattr(hard_negatives, "FIRST_BLOCK", 40)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (4, 11))
    rows = [(int(i), int(k), tuple((centres[k] + rng.integers(-spread, spread + 1, 11)).tolist())) for i, k in enumerate(rng.choice(4, 500, p=[0.7, 0.1, 0.1, 0.1]))]
    rows += [rows[3], rows[3], (900, 9, (1,) * 11)]
    odd = [(1, None, [1] * 11), (None, 1, [1] * 11), (20, 1, None), (40, 1, []), (60, 1, [5]), (80, 1, [1 << 40] * 11)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).repartition(5)
    got = mine_hard_negatives(df, every=20, positives=3, negatives=4, group=group)
    assert sorted(map(tuple, got.collect())) == plain(rows, 20, 3, 4)


def test_tables_without_anchors_give_no_rows(spark):
    for rows in ([], [(7, 1, [1, 2], 0)], [(100, 1, [1, 2], 0)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).count() == 0
