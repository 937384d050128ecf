"""Activity jobs: authors, trends, daily windows, top posts and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators import approx, authors, graphs, mann_whitney, release_window, rollup, trends
from impactlens.operators import calendar as cal
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases
from impactlens.operators.keys import with_sources
from impactlens.plans import inputs
from impactlens.sources import tables
from impactlens.workspace import run_folder

_TEST_KEYS = ["subreddit", "release_year", "release_month", "release_day", "source"]
_RELEASE_OUT = {"release_year": "year", "release_month": "month", "release_day": "day"}
_SOURCES = [rollup.SOURCE_POSTS, rollup.SOURCE_REPLIES]


def _activity(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Posts and replies together with a ``source`` column, narrowed to ``columns``."""
    return (
        tables.posts(spark, root)
        .select(*columns)
        .withColumn("source", F.lit(rollup.SOURCE_POSTS))
        .unionByName(
            tables.replies(spark, root).select(*columns).withColumn("source", F.lit(rollup.SOURCE_REPLIES))
        )
    )


def distinct_authors_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors per release, source and side of the release month."""
    activity = _activity(spark, root, "subreddit", "author", "year", "month")
    return authors.distinct_authors_before_after(activity, inputs.calendar(spark, root))


def shared_author_spillover(spark: SparkSession, root: str) -> DataFrame:
    """Communities sharing authors with a releasing community, and their activity around the release."""
    activity = _activity(spark, root, "subreddit", "author", "year", "month")
    return authors.shared_author_spillover(activity, inputs.calendar(spark, root))


def new_commenters_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reply authors writing their first reply in a community, per month."""
    return authors.new_commenters_by_month(tables.replies(spark, root))


def release_author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Release-month authors still active in the three months after."""
    activity = _activity(spark, root, "subreddit", "author", "year", "month")
    return authors.release_author_retention(activity, inputs.calendar(spark, root))


def approx_distinct_authors_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per source, community and month."""
    activity = _activity(spark, root, "subreddit", "author", "year", "month")
    return authors.approx_distinct_authors_monthly(activity)


def monthly_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each community's post and reply counts."""
    return trends.monthly_growth_rates(inputs.rollup(spark, root))


def replies_per_post_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Replies per post for each community and month."""
    return trends.replies_per_post_monthly(inputs.rollup(spark, root))


def _series_and_grid(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    calendar = inputs.calendar(spark, root)
    activity = rollup.monthly_activity(inputs.rollup(spark, root), calendar)
    releases = cal.as_release_columns(dated_releases(calendar).select(*RELEASE_KEYS))
    return activity, with_sources(releases, _SOURCES)


def trend_counterfactual(spark: SparkSession, root: str) -> DataFrame:
    """The pre-release linear trend extrapolated to the release month."""
    activity, grid = _series_and_grid(spark, root)
    return trends.trend_counterfactual(activity, grid, _TEST_KEYS).withColumnsRenamed(_RELEASE_OUT)


def interrupted_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Level and slope change of monthly activity at the release month."""
    activity, grid = _series_and_grid(spark, root)
    return trends.interrupted_time_series(activity, grid, _TEST_KEYS).withColumnsRenamed(_RELEASE_OUT)


def activity_changepoint(spark: SparkSession, root: str) -> DataFrame:
    """The month where each community's monthly reply count shifts most."""
    return trends.activity_changepoint(inputs.reply_rollup(spark, root))


def daily_activity_around_release(spark: SparkSession, root: str) -> DataFrame:
    """Daily posts and replies from 30 days before to 30 days after each release."""
    return release_window.daily_activity_around_release(
        tables.posts(spark, root).select("subreddit", "created_utc"),
        tables.replies(spark, root).select("subreddit", "created_utc"),
        inputs.calendar(spark, root),
    )


def release_week_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts and replies per week from four weeks before to eight weeks after each release day."""
    return release_window.weekly_activity_around_release(
        tables.posts(spark, root).select("subreddit", "created_utc"),
        tables.replies(spark, root).select("subreddit", "created_utc"),
        inputs.calendar(spark, root),
    )


def daily_window_u_test(spark: SparkSession, root: str) -> DataFrame:
    """One-sided U test per release and source on daily counts: the 30 days before the
    release day against the release day and the 29 days after it."""
    samples = release_window.daily_window_samples(
        tables.posts(spark, root).select("subreddit", "created_utc"),
        tables.replies(spark, root).select("subreddit", "created_utc"),
        inputs.calendar(spark, root),
    )
    keys = ["subreddit", "year", "month", "day", "source"]
    return mann_whitney.mann_whitney(samples, keys, alternative=mann_whitney.LESS)


def top_posts_release_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten most commented posts of each release month."""
    return release_window.top_posts_release_month(tables.posts(spark, root), inputs.calendar(spark, root))


def approx_num_comments_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of comments per post, per community."""
    return approx.approx_num_comments_quantiles(tables.posts(spark, root))


def approx_top_threads(spark: SparkSession, root: str) -> DataFrame:
    """The 100 threads drawing the most replies."""
    return approx.top_threads(tables.replies(spark, root))


def sampled_release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The flagship comparison estimated from a 10% sample of posts."""
    place = ["_metadata.file_name", "_metadata.row_index"]
    return approx.sampled_release_comparison(tables.posts(spark, root), inputs.calendar(spark, root), place)


def comment_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every reply in its thread; chains cut by missing parents are broken."""
    return graphs.thread_depth(tables.replies(spark, root), run_folder(spark, "comment_thread_depth"))


def author_reply_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of authors linked by replies."""
    return graphs.author_components(tables.posts(spark, root), tables.replies(spark, root))
