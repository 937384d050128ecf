"""Reports on the days and posts around each release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions.activity import created_day
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases

WINDOW_DAYS = 30
WEEKS_BEFORE = 4
WEEKS_AFTER = 8
TOP_POSTS = 10
# Candidates are first ranked within this many hash buckets of the post id, so
# no single task sorts all posts of a very large release month.
RANK_BUCKETS = 64


def real_release_dates(calendar: DataFrame) -> DataFrame:
    date = F.try_to_date(F.concat_ws("-", F.col("year"), F.col("month"), F.col("day")), "yyyy-M-d")
    return (
        calendar.select(*RELEASE_KEYS)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
        .withColumn("release_date", date)
        .where(F.col("release_date").isNotNull())
    )


def daily_activity_around_release(
    posts: DataFrame, replies: DataFrame, calendar: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Posts and replies per day from ``days`` before to ``days`` after each release day.

    Activity is first counted per (community, creation day), then joined to
    every release's 2 * days + 1 offsets; absent days count 0.
    """
    return release_window_days(posts, replies, calendar, days, days)


def weekly_activity_around_release(
    posts: DataFrame,
    replies: DataFrame,
    calendar: DataFrame,
    weeks_before: int = WEEKS_BEFORE,
    weeks_after: int = WEEKS_AFTER,
) -> DataFrame:
    """Posts and replies per week counted from each release day.

    Week w covers release day + 7w to + 7w + 6, for w from -weeks_before to
    weeks_after; weeks without rows count 0. Daily counts per community are
    folded into weeks on the small release grid.
    """
    days = release_window_days(posts, replies, calendar, 7 * weeks_before, 7 * weeks_after + 6)
    weekly = days.withColumn("week", F.floor(F.col("offset") / 7).cast("int")).groupBy(*RELEASE_KEYS, "week").agg(
        F.sum("posts").cast("bigint").alias("posts"), F.sum("replies").cast("bigint").alias("replies")
    )
    return weekly


def release_window_days(
    posts: DataFrame, replies: DataFrame, calendar: DataFrame, before: int, after: int
) -> DataFrame:
    """Posts and replies per day from ``before`` days before to ``after`` days after each release."""
    releases = real_release_dates(calendar)
    names = releases.select("subreddit").distinct()

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select("subreddit", created_day().alias("day_date"))
            .where(F.col("day_date").isNotNull())
            .join(names, "subreddit", "left_semi")
            .groupBy("subreddit", "day_date")
            .agg(F.count(F.lit(1)).alias(name))
        )

    daily = per_day(posts, "posts").join(per_day(replies, "replies"), ["subreddit", "day_date"], "full")
    grid = releases.withColumn("offset", F.explode(F.sequence(F.lit(-before), F.lit(after)))).withColumn(
        "day_date", F.date_add("release_date", F.col("offset"))
    )
    joined = grid.join(daily, ["subreddit", "day_date"], "left")
    return joined.select(
        *RELEASE_KEYS,
        F.col("offset").cast("int"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce(F.col("replies"), F.lit(0)).cast("bigint").alias("replies"),
    )


def daily_window_samples(
    posts: DataFrame, replies: DataFrame, calendar: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Daily counts per release and source: ``days`` days before the release day
    ('before') and the release day with the ``days - 1`` days after it ('after').

    Days without rows count 0: the window is fixed, so an empty day is an
    observation, unlike a month missing from a monthly series.
    """
    window = release_window_days(posts, replies, calendar, days, days - 1)
    period = F.when(F.col("offset") < 0, F.lit("before")).otherwise(F.lit("after"))
    return window.select(
        *RELEASE_KEYS,
        period.alias("period"),
        F.inline(
            F.array(
                F.struct(F.lit("submissions").alias("source"), F.col("posts").alias("count")),
                F.struct(F.lit("comments").alias("source"), F.col("replies").alias("count")),
            )
        ),
    )


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, bucket_of: Column) -> DataFrame:
    """The first ``k`` rows of each ``keys`` group by ``order``, with their ``rank``.

    Ranking runs twice: within hash buckets of a group, then over the at most
    k * buckets survivors, so a huge group never sorts in one task.
    """
    bucketed = df.withColumn("_bucket", bucket_of)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    survivors = bucketed.withColumn("_r", F.row_number().over(inner)).where(F.col("_r") <= k)
    outer = Window.partitionBy(*keys).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(outer)).where(F.col("rank") <= k)
    return ranked.drop("_bucket", "_r")


def top_posts_release_month(posts: DataFrame, calendar: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    """The ``k`` posts with most comments in each release month (ties by id)."""
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    months = releases.select("subreddit", "year", "month").distinct()
    candidates = (
        posts.where(F.col("id").isNotNull())
        .join(months, ["subreddit", "year", "month"], "left_semi")
        .groupBy("subreddit", "year", "month", "id")
        .agg(F.max("num_comments").alias("num_comments"))
        .where(F.col("num_comments").isNotNull())
    )
    per_release = candidates.join(releases, ["subreddit", "year", "month"])
    ranked = top_k(
        per_release,
        RELEASE_KEYS,
        [F.col("num_comments").desc(), F.col("id").asc()],
        k,
        F.pmod(F.xxhash64("id"), F.lit(RANK_BUCKETS)),
    )
    return ranked.select(*RELEASE_KEYS, F.col("rank").cast("int"), "id", "num_comments")
