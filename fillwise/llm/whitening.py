"""Whitening: embeddings as coordinates that are uncorrelated and vary alike.

Rows are centred exactly and reduced to one small triangular matrix by QR in blocks, so their
covariance, which would square the errors, is never formed.  The matrix's singular vectors
are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.bidiagonal import right_singular
from fillwise.llm.common import arrow_schema, saved
from fillwise.llm.vectors import as_matrix

FAN_IN = 32
BLOCK = 4096
TRIANGLE = "part bigint, r array<double>"


def _merged(triangles: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(triangles), "r")


def _triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the centred rows' QR decomposition: one for each task, merged ``FAN_IN`` at a time."""
    width, schema = len(sums), arrow_schema(TRIANGLE)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            centred = (n * as_matrix(batch.column(0), width) - sums) / n
            for at in range(0, len(centred), BLOCK):
                r = _merged([r, centred[at : at + BLOCK]])
        if len(r):
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([r.ravel()])], schema=schema)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        r = _merged([np.array(x).reshape(-1, width) for x in table["r"].to_pylist()])
        return pa.table([[table["part"][0].as_py() // FAN_IN], [r.ravel()]], schema=schema)

    parts = saved(rows.select("vector").mapInArrow(reduce, TRIANGLE), "triangles")
    while parts.count() > 1:
        parts = saved(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, TRIANGLE), "triangles")
    return _merged([np.zeros((width, width)), np.array(parts.first().r).reshape(-1, width)])


def _deviation(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of ``(n * x - sums)**2`` over each row, exactly."""
    off = n * rows - sums
    if off.shape[1] * float(np.abs(off).max(initial=0)) ** 2 < 2**62:
        return pa.array((off * off).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in off.tolist()], pa.decimal128(38, 0))


def _identity_error(rows: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""
    width, k = directions.shape

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = (n * as_matrix(batch.column(0), width) - sums) / n @ directions
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

    summed = rows.select("vector").mapInArrow(moments, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect()
    total = np.array([x for _, x in sorted(map(tuple, summed))]).reshape(k + 1, k + 1) / n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of ``vectors`` (``vec_id``, ``vector`` of whole numbers) along the directions
    in which all of them vary most.

    One row for each vector and component, numbered from 1: ``n`` (vectors in all), ``deviation``
    (squared distance of ``n`` times the vector from the sum of all, exact), ``whitened`` (the
    coordinate, with mean 0 and variance 1 over all vectors), ``explained`` (the component's share
    of all variance), ``identity_error`` (how far the coordinates' covariance is from the identity).

    Null and empty vectors are left out, and so are those whose length isn't the most frequent
    one.  Repeated rows count each.  Vectors that vary in fewer directions than ``components``
    give as many as there are: equal vectors, a single one or none give no rows.
    """
    columns = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector")).where(F.size("vector") > 0)
    lengths = rows.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first()
    nothing = vectors.sparkSession.createDataFrame([], columns)
    if lengths is None:
        return nothing
    width, n = lengths
    rows = rows.where(F.size("vector") == width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((as_matrix(batch.column(0), width).sum(0) for batch in batches), np.zeros(width, np.int64))
        yield pa.record_batch({"place": pa.array(np.arange(width)), "total": pa.array(total)})

    summed = rows.select("vector").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect()
    sums = np.array([x for _, x in sorted(map(tuple, summed))])

    r = _triangle(rows, n, sums)
    values, directions = right_singular(r, components)
    if not len(values):
        return nothing
    explained = values**2 / (r**2).sum()
    directions = directions * (n**0.5 / values)
    error = _identity_error(rows, n, sums, directions)
    schema = arrow_schema(columns)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            held = as_matrix(batch.column(1), width)
            each = np.repeat(np.arange(len(held)), k)
            white = (n * held - sums) / n @ directions
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(held))),
                    pa.array(np.full(len(each), n)),
                    _deviation(held, n, sums).take(pa.array(each)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(held))),
                    pa.array(np.full(len(each), error)),
                ],
                schema=schema,
            )

    return rows.mapInArrow(project, columns)
