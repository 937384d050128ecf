"""Joins on key columns that may hold nulls (a release with a null day is still a release)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with null-safe equality on ``keys``; the result keeps the left key columns."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_sources(df: DataFrame, sources: list[str]) -> DataFrame:
    """One copy of every row per source name, as a ``source`` column."""
    return df.withColumn("source", F.explode(F.array(*[F.lit(s) for s in sources])))
