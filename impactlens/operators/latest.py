"""Current state of recrawled records: one version per id, the latest crawl.

The winner of an id is the maximum of a struct that starts with the ordering
columns and continues with every other column. Struct ordering puts nulls
lowest, and the trailing columns make the choice a total order, so the
result does not depend on arrival order, batching or replays. It is a plain
aggregate, partially combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POST_ORDER = ["retrieved_on", "num_comments", "score"]
REPLY_ORDER = ["retrieved_on", "score"]


def latest_versions(df: DataFrame, order: list[str], key: str = "id", group: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the version greatest by ``order`` (nulls lowest).

    ``group`` (default: just the key) may add columns that are functions of
    the key, such as a storage bucket, so an existing partitioning by them is
    reused instead of shuffling again.
    """
    group = group or [key]
    columns = df.columns
    rest = [c for c in columns if c not in order and c not in group]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in order + rest])).alias("_best")
    winners = df.where(F.col(key).isNotNull()).groupBy(*group).agg(best)
    return winners.select(*[(F.col(c) if c in group else F.col("_best").getField(c)).alias(c) for c in columns])
