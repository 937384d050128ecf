"""The monthly rollup and the per-release monthly series derived from it.

The rollup is the central table: one row per source, community and month,
built with one scan and one partially aggregated shuffle per source. Every
comparison downstream costs communities x months instead of raw rows, and
map-side partial aggregation absorbs communities that hold a large share of
all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import month_index
from impactlens.operators.calendar import RELEASE_KEYS, as_release_columns, dated_releases

GROUP = ["subreddit", "year", "month"]
SOURCE_POSTS = "submissions"
SOURCE_REPLIES = "comments"


def _placed(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("subreddit").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )


def source_rollup(activity: DataFrame, source: str, measure: str | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Rows per (subreddit, year, month) of one source, plus an optional measure.

    Columns named in ``within`` are further group keys and are returned first.

    ``n_measured`` counts rows whose measure is non-null and ``measure_sum``
    sums it (null when nothing is measured); without a measure both are null.
    """
    if measure is None:
        aggs = [
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(None).cast("bigint").alias("n_measured"),
            F.lit(None).cast("bigint").alias("measure_sum"),
        ]
    else:
        aggs = [
            F.count(F.lit(1)).alias("n_rows"),
            F.count(measure).alias("n_measured"),
            F.sum(measure).cast("bigint").alias("measure_sum"),
        ]
    return (
        _placed(activity)
        .groupBy(*within, *GROUP)
        .agg(*aggs)
        .select(*within, F.lit(source).alias("source"), *GROUP, "n_rows", "n_measured", "measure_sum")
    )


def monthly_rollup(posts: DataFrame, replies: DataFrame, measure: str = "num_comments") -> DataFrame:
    """source, subreddit, year, month, n_rows, n_measured, measure_sum for both sources."""
    return source_rollup(posts, SOURCE_POSTS, measure).unionByName(
        source_rollup(replies, SOURCE_REPLIES)
    )


def with_period(df: DataFrame) -> DataFrame:
    """'before' for months earlier than the release month, else 'after'."""
    before = month_index("year", "month") < month_index("release_year", "release_month")
    return df.withColumn("period", F.when(before, "before").otherwise("after"))


def monthly_activity(rollup: DataFrame, calendar: DataFrame, value: str = "n_rows") -> DataFrame:
    """Per release, source and month with rows: the month's count and its side.

    The whole release month counts as 'after', whatever the release day.
    Months without rows are absent; two releases of one community are
    separate groups.
    """
    releases = as_release_columns(dated_releases(calendar).select(*RELEASE_KEYS))
    joined = rollup.join(releases, "subreddit")
    return with_period(joined).select(
        "subreddit",
        "release_year",
        "release_month",
        "release_day",
        "source",
        "period",
        "year",
        "month",
        F.col(value).alias("count"),
    )


def monthly_samples(activity: DataFrame) -> DataFrame:
    """Per release, source and period: the (year, month, count) list in month order.

    A group is one community's months on one side of one release, so its
    size is bounded by the number of months in the archive.
    """
    keys = ["subreddit", "release_year", "release_month", "release_day", "source", "period"]
    return activity.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("year", "month", "count"))).alias("samples")
    )
