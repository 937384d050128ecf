"""Cheap estimates for exploratory runs over full archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.operators.comparison import compare_release_months
from impactlens.operators.rollup import SOURCE_POSTS, source_rollup

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_THREADS = 100


def approx_num_comments_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact n and approximate median and 90th percentile of num_comments per community."""
    measured = posts.where(F.col("subreddit").isNotNull() & F.col("num_comments").isNotNull())
    q = F.percentile_approx("num_comments", [0.5, 0.9], accuracy)
    return (
        measured.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("subreddit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def top_threads(replies: DataFrame, k: int = TOP_THREADS) -> DataFrame:
    """The ``k`` threads (link_id) with most replies, ranked.

    Reply counts per thread come from a partially aggregated count, so a
    megathread costs one partial count per task; the top ``k`` are then taken
    per partition and merged. The counts are exact, which is within any
    heavy-hitter error bound.
    """
    counts = (
        replies.where(F.col("link_id").isNotNull())
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("replies"))
    )
    top = counts.orderBy(F.col("replies").desc(), F.col("link_id").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("replies").desc(), F.col("link_id").asc()))
        .cast("int")
        .alias("rank"),
        "link_id",
        "replies",
    )


def sampled_release_comparison(
    posts: DataFrame, calendar: DataFrame, row_key: list[str], fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """The flagship comparison estimated from a Bernoulli sample of posts.

    Every post row is kept with probability ``fraction``; each count on the kept
    rows is divided by ``fraction``. A hash of the seed and ``row_key``, columns
    that tell rows apart, decides, so the sample does not depend on how the
    input is split into tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(1_000_000))
    sample = posts.where(drawn < round(fraction * 1_000_000))
    compared = compare_release_months(source_rollup(sample, SOURCE_POSTS, "num_comments"), calendar)
    return compared.select(
        "subreddit",
        (F.col("release_measured") / fraction).alias("release_total_comments"),
        (F.col("previous_measured") / fraction).alias("previous_total_comments"),
    )
