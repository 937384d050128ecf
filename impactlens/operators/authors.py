"""Author head-counts: distinct authors around releases, newcomers, retention.

Distinct counts are exact unless the name says otherwise. Each plan first
reduces rows to one per (community, author[, month]); grouping by the author
spreads a community that holds a large share of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.activity import active_author, activity_month_index, placed
from impactlens.functions.dates import month_index
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases
from impactlens.operators.keys import join_on_keys

# Target relative standard deviation of the approximate distinct counts.
APPROX_LG_K = 14


def _authored(df: DataFrame) -> DataFrame:
    return df.where(placed("author") & active_author())


def author_span(activity: DataFrame) -> DataFrame:
    """(source, subreddit, author, first_index, last_index) over month indexes."""
    return (
        _authored(activity)
        .groupBy("source", "subreddit", "author")
        .agg(
            F.min(activity_month_index()).alias("first_index"),
            F.max(activity_month_index()).alias("last_index"),
        )
    )


def distinct_authors_before_after(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct authors per release, source and side of the release month.

    An author is on the 'before' side when any of their rows precedes the
    release month and on the 'after' side when any row is in it or later, so
    each author's first and last month decide both sides.
    """
    spans = author_span(activity)
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    rel_index = month_index(F.col("year"), F.col("month"))
    joined = spans.join(releases, "subreddit")
    counted = joined.groupBy(*RELEASE_KEYS, "source").agg(
        F.count(F.when(F.col("first_index") < rel_index, 1)).alias("before"),
        F.count(F.when(F.col("last_index") >= rel_index, 1)).alias("after"),
    )
    sides = counted.select(
        *RELEASE_KEYS,
        "source",
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("period"), F.col("before").alias("authors")),
                F.struct(F.lit("after").alias("period"), F.col("after").alias("authors")),
            )
        ),
    )
    return sides.where(F.col("authors") > 0).withColumn("authors", F.col("authors").cast("bigint"))


def new_commenters_by_month(replies: DataFrame) -> DataFrame:
    """Per community and month: authors whose first reply in the community falls then."""
    firsts = (
        _authored(replies)
        .groupBy("subreddit", "author")
        .agg(F.min(F.struct("year", "month")).alias("first"))
    )
    return firsts.groupBy(
        "subreddit", F.col("first.year").alias("year"), F.col("first.month").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_authors"))


def release_author_retention(activity: DataFrame, calendar: DataFrame, months_after: int = 3) -> DataFrame:
    """Authors active in the release month, and how many return in the months after."""
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    rel_index = month_index(F.col("year"), F.col("month"))
    authored = (
        _authored(activity)
        .select("subreddit", "author", activity_month_index().alias("a_index"))
        .distinct()
    )
    near = authored.join(releases, "subreddit").where(
        F.col("a_index").between(rel_index, rel_index + months_after)
    )
    per_author = near.groupBy(*RELEASE_KEYS, "author").agg(
        F.max((F.col("a_index") == rel_index).cast("int")).alias("active"),
        F.max((F.col("a_index") > rel_index).cast("int")).alias("later"),
    )
    counts = per_author.where(F.col("active") == 1).groupBy(*RELEASE_KEYS).agg(
        F.count(F.lit(1)).alias("active"), F.sum("later").alias("retained")
    )
    out = join_on_keys(releases, counts, RELEASE_KEYS, "left")
    active = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    retained = F.coalesce(F.col("retained"), F.lit(0)).cast("bigint")
    return out.select(
        *RELEASE_KEYS,
        active.alias("active"),
        retained.alias("retained"),
        F.when(active > 0, retained / active).alias("rate"),
    )


def approx_distinct_authors_monthly(activity: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct authors per source, community and month.

    The sketch is exact for small groups and holds up to 2^``lg_k`` slots for large ones.
    """
    return (
        _authored(activity)
        .groupBy("source", "subreddit", "year", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)).cast("bigint").alias("authors"))
    )


def shared_author_spillover(activity: DataFrame, calendar: DataFrame, months_before: int = 3) -> DataFrame:
    """Neighbouring communities of each release and their activity around it.

    A release's audience is the set of authors active in its community in
    the ``months_before`` months before the release month. A neighbour is any
    other community where at least one audience member was active in those
    same months; for it the job reports the shared authors and its rows
    (posts and replies) in the release month and in the month before.

    Activity is first reduced to distinct (community, author, month). The
    audience side is bounded by the calendar and meets the other side by author
    and month, so an author who is active everywhere is spread over months.
    """
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    rel_index = month_index(F.col("year"), F.col("month"))
    monthly = (
        _authored(activity)
        .select("subreddit", "author", activity_month_index().alias("a_index"))
        .distinct()
    )
    audience = (
        monthly.join(releases, "subreddit")
        .where(F.col("a_index").between(rel_index - months_before, rel_index - 1))
        .select(*RELEASE_KEYS, "author")
        .distinct()
        .withColumn("w_index", F.explode(F.sequence(rel_index - months_before, rel_index - 1)))
    )
    elsewhere = monthly.select(
        F.col("subreddit").alias("neighbour"), F.col("author").alias("n_author"), F.col("a_index").alias("n_index")
    )
    shared = (
        audience.join(elsewhere, (F.col("author") == F.col("n_author")) & (F.col("w_index") == F.col("n_index")))
        .where(F.col("neighbour") != F.col("subreddit"))
        .groupBy(*RELEASE_KEYS, "neighbour")
        .agg(F.countDistinct("author").alias("shared_authors"))
    )
    rows = activity.where(placed()).groupBy(
        F.col("subreddit").alias("neighbour"), activity_month_index().alias("r_index")
    ).agg(F.count(F.lit(1)).alias("rows"))
    at = month_index(F.col("year"), F.col("month"))
    in_month = rows.select(F.col("neighbour").alias("m_name"), F.col("r_index").alias("m_index"), F.col("rows").alias("release_rows"))
    before = rows.select(F.col("neighbour").alias("p_name"), F.col("r_index").alias("p_index"), F.col("rows").alias("previous_rows"))
    out = shared.join(in_month, (F.col("neighbour") == F.col("m_name")) & (F.col("m_index") == at), "left")
    out = out.join(before, (F.col("neighbour") == F.col("p_name")) & (F.col("p_index") == at - 1), "left")
    return out.select(
        *RELEASE_KEYS,
        "neighbour",
        F.col("shared_authors").cast("bigint"),
        F.coalesce(F.col("release_rows"), F.lit(0)).cast("bigint").alias("neighbour_release_rows"),
        F.coalesce(F.col("previous_rows"), F.lit(0)).cast("bigint").alias("neighbour_previous_rows"),
    )
