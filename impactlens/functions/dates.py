"""Calendar arithmetic on (year, month) pairs and date text.

Time in the activity tables is the (year, month) pair of creation. A month
index ``year * 12 + month`` orders months and makes "the month before"
simple integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the calendar uses for "no previous month" (releases after the cutoff day).
NO_MONTH = -1
DEFAULT_CUTOFF_DAY = 10


def month_index(year: Column | str, month: Column | str) -> Column:
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return year * 12 + month


def previous_month_columns(
    year: Column, month: Column, day: Column, cutoff_day: int = DEFAULT_CUTOFF_DAY
) -> tuple[Column, Column]:
    """(previous_year, previous_month) of a release.

    A release on day 1..cutoff_day has the month before it (January rolls back
    to December of the year before). Later or null days get ``-1, -1``. With
    an early day but a null year or month, both values are null.
    """
    early = day.between(1, cutoff_day)
    unknown = year.isNull() | month.isNull()
    prev_year = (
        F.when(~early | day.isNull(), F.lit(NO_MONTH))
        .when(unknown, F.lit(None))
        .when(month == 1, year - 1)
        .otherwise(year)
    )
    prev_month = (
        F.when(~early | day.isNull(), F.lit(NO_MONTH))
        .when(unknown, F.lit(None))
        .when(month == 1, F.lit(12))
        .otherwise(month - 1)
    )
    return prev_year.cast("int"), prev_month.cast("int")


def iso_date(text: Column) -> Column:
    """The calendar date written at the start of ISO-8601 text, read as written.

    Only the part before the first ``T`` counts, so the time and the offset
    never move the date into another day. The part must be
    ``YYYY-M-D`` (one or two digits for month and day) and a real date;
    anything else gives null.
    """
    head = F.substring_index(text, "T", 1)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        F.try_to_date(head, "yyyy-M-d"),
    )


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    return F.year(date).cast("int"), F.month(date).cast("int"), F.dayofmonth(date).cast("int")


def epoch_text_seconds(text: Column) -> Column:
    """Epoch seconds from text that is digits, optionally followed by ``.0``.

    Other text (and numbers beyond 64 bits) gives null.
    """
    return F.when(
        text.rlike(r"^[0-9]+(\.0)?\z"),
        F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint"),
    )


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch second, independent of the session time zone.

    Null for seconds that lie outside the calendar (after the year 9999).
    """
    day = F.floor(seconds / F.lit(86400))
    return F.date_from_unix_date(F.when(day.between(-719_162, 2_932_896), day).cast("int"))
