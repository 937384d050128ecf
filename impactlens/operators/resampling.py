"""Confidence intervals by resampling blocks of neighbouring months."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RESAMPLES = 4000


def block_means(values: np.ndarray, block: int, resamples: int, draw: np.random.Generator) -> np.ndarray:
    """Means of series redrawn from blocks of successive values; after the last comes the first."""
    starts = draw.integers(0, len(values), (resamples, -(-len(values) // block)))
    places = (starts[:, :, None] + np.arange(block)) % len(values)
    return values[places.reshape(resamples, -1)[:, : len(values)]].mean(axis=1)


def ratio_interval(before: Column, after: Column, key: Column, block: int = 3, seed: int = 1) -> Column:
    """struct(low, high): the 2.5% and 97.5% points of mean(after) / mean(before) over resamples.

    ``before`` and ``after`` are arrays in month order. Each row draws from its own generator, seeded by
    ``seed`` and ``key`` (a long), so results don't depend on where or with which other rows it is computed.
    Null where a side is null or empty.
    """

    @F.arrow_udf("low double, high double")
    def interval(before: pa.Array, after: pa.Array, key: pa.Array) -> pa.Array:
        found = []
        for x, y, k in zip(before.to_pylist(), after.to_pylist(), key.to_pylist(), strict=True):
            if not x or not y:
                found.append(None)
                continue
            draw = np.random.default_rng([seed, k % 2**64])
            base, top = (block_means(np.array(v, dtype=np.float64), block, RESAMPLES, draw) for v in (x, y))
            low, high = np.quantile(top / base, [0.025, 0.975], method="inverted_cdf")
            found.append({"low": float(low), "high": float(high)})
        return pa.array(found, pa.struct([("low", pa.float64()), ("high", pa.float64())]))

    return interval(before, after, key)
