"""Row filters and row-level calendar joins of activity.

All are column expressions or equi-joins against the (small) calendar, so
Catalyst pushes the predicates into the scan and, on archives partitioned by
year and month, prunes partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import month_index
from impactlens.operators.calendar import RELEASE_AS, RELEASE_KEYS, dated_releases


def filter_entity(activity: DataFrame, name: str) -> DataFrame:
    """Rows of one community (exact, case-sensitive)."""
    return activity.where(F.col("subreddit") == name)


def filter_entities_in(activity: DataFrame, names: DataFrame) -> DataFrame:
    """Rows whose community is listed in ``names`` (a ``subreddit`` column)."""
    listed = names.where(F.col("subreddit").isNotNull()).select("subreddit").distinct()
    kept = activity.join(listed, "subreddit", "left_semi")
    return kept.select(*[F.col(f"`{c}`") for c in activity.columns])


def years_predicate(years: Iterable[int], from_year: int | None = None) -> Column:
    cond = F.col("year").isin(*list(years))
    if from_year is not None:
        cond = cond | (F.col("year") >= from_year)
    return cond


def months_predicate(months: Iterable[int]) -> Column:
    return F.col("month").isin(*list(months))


def filter_years(activity: DataFrame, years: Iterable[int], from_year: int | None = None) -> DataFrame:
    """Rows of the listed years, or of ``from_year`` onward."""
    return activity.where(years_predicate(years, from_year))


def filter_months(activity: DataFrame, months: Iterable[int]) -> DataFrame:
    """Rows of the listed months of any year."""
    return activity.where(months_predicate(months))


def _with_releases(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    releases = dated_releases(calendar).select(*RELEASE_KEYS).withColumnsRenamed(RELEASE_AS)
    return activity.join(releases, "subreddit")


def filter_before_release(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of each release's community in months before the release month."""
    rel = month_index("release_year", "release_month")
    return _with_releases(activity, calendar).where(month_index("year", "month") < rel)


def filter_from_release(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of each release's community in the release month and later."""
    rel = month_index("release_year", "release_month")
    return _with_releases(activity, calendar).where(month_index("year", "month") >= rel)


def filter_release_month(activity: DataFrame, name: str, year: int, month: int) -> DataFrame:
    """One community's rows in exactly one month."""
    return activity.where(
        (F.col("subreddit") == name) & (F.col("year") == year) & (F.col("month") == month)
    )


def join_release_month(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows in their community's release month, with the calendar row's day and previous month."""
    cal = calendar.select("subreddit", "year", "month", "day", "previous_year", "previous_month")
    return activity.join(cal, ["subreddit", "year", "month"])


def join_previous_month(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows in their community's previous month of a release (day 1-10 releases only)."""
    cal = calendar.select(
        "subreddit",
        F.col("previous_year").alias("year"),
        F.col("previous_month").alias("month"),
        F.col("year").alias("release_year"),
        F.col("month").alias("release_month"),
        F.col("day").alias("release_day"),
    )
    return activity.join(cal, ["subreddit", "year", "month"])
