"""Release calendars: typed, de-duplicated release rows with their previous month.

A release is the row (subreddit, year, month, day). Names are kept exactly as
written; matching against activity is exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import (
    DEFAULT_CUTOFF_DAY,
    date_parts,
    iso_date,
    previous_month_columns,
)
from impactlens.sources.archive import is_json_object

RELEASE_KEYS = ["subreddit", "year", "month", "day"]
# The calendar's date columns under the names used when joined to activity.
RELEASE_AS = {"year": "release_year", "month": "release_month", "day": "release_day"}

_PAYLOAD_SCHEMA = "data struct<aired: struct<`from`: string>>"


def with_previous_month(df: DataFrame, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> DataFrame:
    prev_year, prev_month = previous_month_columns(
        F.col("year"), F.col("month"), F.col("day"), cutoff_day
    )
    return df.withColumns({"previous_year": prev_year, "previous_month": prev_month})


def release_calendar(releases: DataFrame, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> DataFrame:
    """Distinct release rows plus ``previous_year`` and ``previous_month``.

    Whole-row duplicates are removed once, here, so every join downstream sees
    each release a single time.
    """
    distinct = releases.select(*RELEASE_KEYS).distinct()
    return with_previous_month(distinct, cutoff_day)


def dated_releases(calendar: DataFrame) -> DataFrame:
    """Calendar rows that can be placed in time (non-null year and month)."""
    return calendar.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def as_release_columns(calendar: DataFrame) -> DataFrame:
    """The calendar with its date columns renamed release_year/_month/_day."""
    return calendar.withColumnsRenamed(RELEASE_AS)


def calendar_from_payloads(payloads: DataFrame, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> DataFrame:
    """Typed calendar rows from fetched title metadata documents.

    The start date is read from ``data.aired.from``. A null, malformed or
    incomplete document, or one without that path, gives a null text; the date
    parts are taken from the text before the first ``T`` and are null unless
    they form a real calendar date.
    """
    doc = F.when(is_json_object(F.col("payload")), F.from_json("payload", _PAYLOAD_SCHEMA))
    aired = doc.getField("data").getField("aired").getField("from")
    parsed = payloads.select("title_id", "subreddit", aired.alias("aired_from"))
    year, month, day = date_parts(iso_date(F.col("aired_from")))
    typed = parsed.withColumns({"year": year, "month": month, "day": day})
    return with_previous_month(typed, cutoff_day)


def calendar_communities(releases: DataFrame) -> DataFrame:
    """One row: every non-null release name, duplicates kept, in binary order.

    This is the filter list an extract is handed; its size is the calendar's.
    """
    return releases.agg(
        F.sort_array(F.collect_list("subreddit")).alias("communities"),
        F.count("subreddit").alias("n"),
    )
