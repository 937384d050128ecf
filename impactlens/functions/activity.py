"""Predicates and derived columns shared by activity operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from impactlens.functions.dates import epoch_text_seconds, month_index, utc_day

DELETED_AUTHOR = "[deleted]"


def active_author(author: str = "author") -> Column:
    """A real author name: non-null and not the deleted-account placeholder."""
    return F.col(author).isNotNull() & (F.col(author) != DELETED_AUTHOR)


def placed(*extra: str) -> Column:
    """subreddit, year and month (and any ``extra`` columns) are all non-null."""
    cond = F.col("subreddit").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    for name in extra:
        cond = cond & F.col(name).isNotNull()
    return cond


def created_seconds(column: str = "created_utc") -> Column:
    return epoch_text_seconds(F.col(column))


def created_day(column: str = "created_utc") -> Column:
    return utc_day(created_seconds(column))


def activity_month_index() -> Column:
    return month_index("year", "month")


def name_key(column: Column) -> Column:
    """Comparison key of a community name: without white space around it, and case-folded.

    The Greek final sigma folds to the ordinary one, which lower-casing leaves apart.
    """
    bare = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
    return F.translate(F.lower(bare), "ς", "σ")
