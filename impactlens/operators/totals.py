"""Comment totals per release and the before/after contingency table.

All totals are read from the posts' monthly rollup (``measure_sum`` is the sum
of non-null ``num_comments``), so none of them touches raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import NO_MONTH, month_index
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases

OWN = "own"
POOLED = "pooled"


def _month_sums(post_rollup: DataFrame) -> DataFrame:
    return post_rollup.select(
        "subreddit",
        F.col("year").alias("m_year"),
        F.col("month").alias("m_month"),
        "measure_sum",
    )


def release_month_totals(post_rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum of num_comments in each release's own month (null when none)."""
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    sums = _month_sums(post_rollup)
    cond = [
        releases.subreddit == sums.subreddit,
        releases.year == sums.m_year,
        releases.month == sums.m_month,
    ]
    return releases.join(sums, cond, "left").select(
        releases.subreddit, "year", "month", "day", F.col("measure_sum").alias("total")
    )


def previous_month_totals_own(post_rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum of num_comments in each release's own previous month.

    Releases without a previous month (marker -1) match nothing and get null.
    """
    releases = dated_releases(calendar).select(*RELEASE_KEYS, "previous_year", "previous_month")
    sums = _month_sums(post_rollup)
    cond = [
        releases.subreddit == sums.subreddit,
        releases.previous_year == sums.m_year,
        releases.previous_month == sums.m_month,
    ]
    return releases.join(sums, cond, "left").select(
        releases.subreddit, "year", "month", "day", F.col("measure_sum").alias("total")
    )


def previous_month_totals_pooled(post_rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """The pooled 'before' total, the default baseline of the chi-square test.

    For release r of community e, every (post of e earlier than r's month,
    calendar row q) pair counts where the post lies in q's previous month, q of
    any community. Instead of materialising those pairs, the calendar is
    reduced to how many rows name each previous month, and each month's sum is
    weighted by that multiplicity.
    """
    weights = (
        calendar.where(F.col("previous_year").isNotNull() & (F.col("previous_year") != NO_MONTH))
        .groupBy(F.col("previous_year").alias("w_year"), F.col("previous_month").alias("w_month"))
        .agg(F.count(F.lit(1)).alias("multiplicity"))
    )
    sums = _month_sums(post_rollup)
    weighted = sums.join(
        weights, (sums.m_year == weights.w_year) & (sums.m_month == weights.w_month)
    ).select(
        F.col("subreddit").alias("w_subreddit"),
        month_index("m_year", "m_month").alias("w_index"),
        (F.col("measure_sum") * F.col("multiplicity")).alias("weighted"),
    )
    releases = dated_releases(calendar).select(*RELEASE_KEYS)
    cond = (releases.subreddit == weighted.w_subreddit) & (
        weighted.w_index < month_index(releases.year, releases.month)
    )
    return (
        releases.join(weighted, cond, "left")
        .groupBy(*RELEASE_KEYS)
        .agg(F.sum("weighted").cast("bigint").alias("total"))
    )


def previous_month_totals(post_rollup: DataFrame, calendar: DataFrame, baseline: str = POOLED) -> DataFrame:
    if baseline == POOLED:
        return previous_month_totals_pooled(post_rollup, calendar)
    if baseline == OWN:
        return previous_month_totals_own(post_rollup, calendar)
    raise ValueError(f"baseline must be 'pooled' or 'own', not {baseline!r}")


def contingency_table(before: DataFrame, after: DataFrame) -> DataFrame:
    """Long 2 x k table (release, period, observed) of before/after totals.

    A release is left out when either of its totals is null.
    """
    b = before.select(*RELEASE_KEYS, F.col("total").alias("before"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in RELEASE_KEYS], F.col("total").alias("after"))
    same_release = [b[k].eqNullSafe(a[f"a_{k}"]) for k in RELEASE_KEYS]
    both = b.join(a, same_release).where(F.col("before").isNotNull() & F.col("after").isNotNull())
    return both.select(
        *RELEASE_KEYS,
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("period"), F.col("before").alias("observed")),
                F.struct(F.lit("after").alias("period"), F.col("after").alias("observed")),
            )
        ),
    )
