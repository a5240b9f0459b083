"""Hard negatives: for an anchor and a text like it, the most similar texts of another label.

Vectors lie in blocks by column.  Each anchor reads the columns in falling order of its own
components, so that its largest products come first; from the range of the columns not yet
read it is known how far each score can still move, and rows that can't reach the anchor's
windows are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwise.llm.common import arrow_schema, saved
from fillwise.llm.vectors import as_matrix

#: Anchors that are compared with all rows at a time; they are sent to every task.
GROUP = 32_768
FIRST_BLOCK, BLOCK = 1024, 32_768
STEP = 8
FOUND = "anchor_id bigint, place int, score bigint, vec_id bigint"


class _Rows:
    """A block of rows in order of their labels, with its vectors by column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T, dtype=float)
        self.ranges = {}

    def part(self, label: int | None) -> tuple[int, np.ndarray, np.ndarray]:
        """First place, columns and least and greatest values of a label's rows (None: all)."""
        if label not in self.ranges:
            first, end = (0, len(self.ids)) if label is None else np.searchsorted(self.labels, [label, label + 1])
            held = self.columns[:, first:end]
            self.ranges[label] = first, held, np.stack([held.min(1), held.max(1)]) if end > first else None
        return self.ranges[label]


def _scan(columns: np.ndarray, ranges: np.ndarray, anchor: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all rows that score between ``least`` and ``most``."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(ranges[:, order] * anchor[order], axis=0)
    rest = np.column_stack([ends[:, ::-1].cumsum(1)[:, ::-1], [0.0, 0.0]])
    at, score = None, np.zeros(columns.shape[1])
    for k in range(0, len(order), STEP):
        now = order[k : k + STEP]
        score += anchor[now] @ (columns[now] if at is None else columns[np.ix_(now, at)])
        down, up = rest[:, min(k + STEP, len(order))]
        alive = (score >= least - up) & (score <= most - down)
        left = np.count_nonzero(alive)
        if left < 0.7 * len(alive) or k + STEP >= len(order):
            at, score = np.flatnonzero(alive) if at is None else at[alive], score[alive]
        if not left:
            break
    return at, score


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[_Rows]:
    """Blocks of growing size: what the first ones hold sets the bar for the others."""
    held, size = [], FIRST_BLOCK
    for batch in batches:
        for at in range(0, len(batch), FIRST_BLOCK):
            held.append(batch.slice(at, FIRST_BLOCK))
            if sum(map(len, held)) >= size:
                yield _block(held, width)
                held, size = [], min(BLOCK, 4 * size)
    if held:
        yield _block(held, width)


def _block(held: list[pa.RecordBatch], width: int) -> _Rows:
    table = pa.Table.from_batches(held).combine_chunks()
    return _Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), as_matrix(table["vector"].chunk(0), width))


def _best(rows: DataFrame, anchors: list, most: int, same_label: bool) -> DataFrame:
    """For each window of each anchor, its ``most`` best rows within each task.

    ``anchors`` are ``(vec_id, label, vector, windows)``; a window is the least and the greatest
    score.  Rows of the anchor's own id don't count."""
    width, schema = len(anchors[0][2]), arrow_schema(FOUND)
    sent = rows.sparkSession.sparkContext.broadcast([(i, label, np.array(v, float), w) for i, label, v, w in anchors])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[(np.zeros(0), np.zeros(0, np.int64))] * len(windows) for *_, windows in sent.value]
        for block in _blocks(batches, width):
            for (anchor_id, label, vector, windows), found in zip(sent.value, best):
                first, columns, ranges = block.part(label if same_label else None)
                if ranges is None or not windows:
                    continue
                bars = [score[-1] if len(score) == most else low for (low, _), (score, _) in zip(windows, found)]
                at, score = _scan(columns, ranges, vector, min(bars), max(high for _, high in windows))
                ids = block.ids[first + at]
                fit = (ids != anchor_id) if same_label else (block.labels[first + at] != label)
                ids, score = ids[fit], score[fit]
                for k, ((_, high), bar) in enumerate(zip(windows, bars)):
                    inside = (score >= bar) & (score <= high)
                    if inside.any():
                        scores, names = np.append(found[k][0], score[inside]), np.append(found[k][1], ids[inside])
                        order = np.lexsort((names, -scores))[:most]
                        found[k] = scores[order], names[order]
        kept = [(anchor[0], k, scores, names) for anchor, found in zip(sent.value, best) for k, (scores, names) in enumerate(found) if len(scores)]
        if kept:
            sizes = [len(scores) for _, _, scores, _ in kept]
            yield pa.record_batch(
                [
                    pa.array(np.repeat([a for a, *_ in kept], sizes)),
                    pa.array(np.repeat([k for _, k, *_ in kept], sizes).astype(np.int32)),
                    pa.array(np.concatenate([s for _, _, s, _ in kept]).astype(np.int64)),
                    pa.array(np.concatenate([n for *_, n in kept])),
                ],
                schema=schema,
            )

    ranked = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return rows.mapInArrow(run, FOUND).select("*", ranked).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), group: int = GROUP) -> DataFrame:
    """Hard negatives for the rows whose ``vec_id`` is divisible by ``every``, the anchors.

    ``rows`` have ``vec_id``, ``label`` and ``vector`` (whole numbers); scores are inner products
    with the anchor.  An anchor's positives are its ``positives`` best other rows of its label,
    the negatives of each are the ``negatives`` best rows of other labels whose score is between
    ``window[0]`` and ``window[1]`` percent of the positive's: closer ones are likely to be
    positives with a wrong label.  Equal scores go by ``vec_id``.

    Rows with a null in any of the three columns take no part, nor do those with vectors of another
    length than most, or with components so large that scores can't be exact (2**53 at
    most).  Repeated rows count each, but an anchor only once.  Anchors without positives, and
    positives whose window is empty, have no rows.
    """
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and size(vector) > 0")
    lengths = rows.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first()
    if lengths is None:
        return spark.createDataFrame([], columns)
    largest = isqrt(2**53 // lengths[0])
    rows = rows.where((F.size("vector") == lengths[0]) & F.forall("vector", lambda x: F.abs(x) <= largest))

    chosen = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    chosen = saved(chosen, "anchors")
    groups = -(-chosen.count() // group)
    mined = []
    for part in range(groups):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == part).collect()
        if not anchors:
            continue
        found = _best(rows, [(*a, [(-np.inf, np.inf)]) for a in anchors], positives, same_label=True)
        alike = saved(found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        windows = {}
        for anchor_id, place, _, score in alike.orderBy("anchor_id", "place").collect():
            windows.setdefault(anchor_id, []).append((-(-window[0] * score // 100), window[1] * score // 100))
        hard = _best(rows, [(*a, windows.get(a.vec_id, [])) for a in anchors], negatives, same_label=False)
        hard = hard.select("anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        mined.append(saved(hard.join(alike, ["anchor_id", "place"]).select(*(c.split()[0] for c in columns.split(", "))), "hard-negatives"))
    result = spark.createDataFrame([], columns) if not mined else mined[0]
    for more in mined[1:]:
        result = result.unionByName(more)
    return result
