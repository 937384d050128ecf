"""The release comparison: activity in the release month against the month before.

Each calendar row yields two target months, its own month ('release') and its
previous month ('previous', only for releases early in the month). One join of
the monthly rollup with these targets and one conditional aggregation give
both sides for every community at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import NO_MONTH

RELEASE = "release"
PREVIOUS = "previous"


def release_targets(calendar: DataFrame) -> DataFrame:
    """(subreddit, year, month, side): the months each calendar row compares."""
    sides = F.array(
        F.struct(F.lit(RELEASE).alias("side"), F.col("year"), F.col("month")),
        F.struct(
            F.lit(PREVIOUS).alias("side"),
            F.col("previous_year").alias("year"),
            F.col("previous_month").alias("month"),
        ),
    )
    return (
        calendar.select("subreddit", F.inline(sides))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .where((F.col("year") != NO_MONTH) & (F.col("month") != NO_MONTH))
    )


def compare_release_months(rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per community: rows, measured rows and measure sums on both sides.

    ``rollup`` is one source's monthly rollup. A community appears only when it
    has rows in a release month and in a previous month; calendar rows of one
    community add up, and overlapping targets count each time.
    """
    joined = rollup.join(release_targets(calendar), ["subreddit", "year", "month"])

    def on(side: str, column: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    return (
        joined.groupBy("subreddit")
        .agg(
            on(RELEASE, "n_rows").alias("release_rows"),
            on(PREVIOUS, "n_rows").alias("previous_rows"),
            on(RELEASE, "n_measured").alias("release_measured"),
            on(PREVIOUS, "n_measured").alias("previous_measured"),
            on(RELEASE, "measure_sum").alias("release_sum"),
            on(PREVIOUS, "measure_sum").alias("previous_sum"),
        )
        .where((F.col("release_rows") > 0) & (F.col("previous_rows") > 0))
    )


def release_comparison(post_rollup: DataFrame, calendar: DataFrame, measure: str = "count") -> DataFrame:
    """The flagship: posts in the release month against the previous month.

    ``measure="count"`` counts posts with a non-null comment count (the
    output columns keep the name "total comments", but they count posts);
    ``measure="sum"`` gives the real comment totals.
    """
    compared = compare_release_months(post_rollup, calendar)
    if measure == "count":
        return compared.select(
            "subreddit",
            F.col("release_measured").cast("bigint").alias("release_total_comments"),
            F.col("previous_measured").cast("bigint").alias("previous_total_comments"),
        )
    if measure == "sum":
        return compared.select(
            "subreddit",
            F.col("release_sum").cast("bigint").alias("release_sum"),
            F.col("previous_sum").cast("bigint").alias("previous_sum"),
        )
    raise ValueError(f"measure must be 'count' or 'sum', not {measure!r}")


def reply_release_comparison(reply_rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replies in the release month against the previous month, per community."""
    return compare_release_months(reply_rollup, calendar).select(
        "subreddit",
        F.col("release_rows").cast("bigint").alias("release_replies"),
        F.col("previous_rows").cast("bigint").alias("previous_replies"),
    )


def comparison_series(comparison: DataFrame) -> DataFrame:
    """Chart rows of a comparison: 'Before Release' and 'After Release' per community."""
    return comparison.select(
        "subreddit",
        F.inline(
            F.array(
                F.struct(F.lit("Before Release").alias("label"), F.col("previous_total_comments").alias("value")),
                F.struct(F.lit("After Release").alias("label"), F.col("release_total_comments").alias("value")),
            )
        ),
    )


def score_release_comparison(score_rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean post score in the release month against the previous month, per community.

    ``score_rollup`` is the posts' rollup measured on ``score``. The mean is
    over posts with a score; a side without any is null.
    """
    compared = compare_release_months(score_rollup, calendar)
    return compared.select(
        "subreddit",
        F.col("release_rows").cast("bigint").alias("release_posts"),
        F.col("previous_rows").cast("bigint").alias("previous_posts"),
        F.try_divide(F.col("release_sum"), F.col("release_measured")).cast("double").alias("release_mean_score"),
        F.try_divide(F.col("previous_sum"), F.col("previous_measured")).cast("double").alias("previous_mean_score"),
    )
