"""Vectors as whole numbers, whose sums and products are exact in any order."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str, dims: int | None = None) -> Column:
    """Whether an array has components (`dims` of them, if given), none null or non-finite."""
    sized = F.size(vector) > 0 if dims is None else F.size(vector) == dims
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sized & finite, F.lit(False))


def most(dims: int) -> int:
    """The largest component with which distances of `dims` components stay exact as doubles."""
    return math.isqrt(2**51 // max(1, dims))


def whole_numbers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component of usable vectors with `dims` components, a row for each.
    Larger numbers than `most` (beyond 90,000 for 64 components and scale 64) are cut to it."""
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    limit = most(dims)
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)
