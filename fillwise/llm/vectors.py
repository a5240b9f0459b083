"""Vectors of whole numbers, which add up and multiply exactly in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest component, up or down.
LARGEST = 1 << 40


def fixed_point(vector: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector is null, or a component is
    null, not finite or beyond ``LARGEST``."""
    usable = lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False))
    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow column, all ``width`` long, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
