"""Monthly trend measures: growth, engagement ratio, fitted trends, change points.

All of them start from the monthly rollup or the per-release monthly series,
so windows and regressions run over one community's months at a time.
Least-squares fits are closed-form sums in one aggregation; month indexes
are centred on the release month first so the sums stay well conditioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions.dates import month_index
from impactlens.operators.keys import join_on_keys
from impactlens.operators.rollup import SOURCE_POSTS, SOURCE_REPLIES

MIN_FIT_POINTS = 3
MIN_SEGMENT = 3
MIN_SERIES = 6


def monthly_growth_rates(rollup: DataFrame) -> DataFrame:
    """n_rows against the same source and community's calendar month before."""
    idx = month_index("year", "month")
    w = Window.partitionBy("source", "subreddit").orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_rows = F.when(prev_idx == idx - 1, F.lag("n_rows").over(w)).otherwise(F.lit(0))
    with_prev = rollup.withColumn("prev_rows", prev_rows.cast("bigint"))
    growth = F.when(F.col("prev_rows") > 0, F.col("n_rows") / F.col("prev_rows") - 1)
    return with_prev.select(
        "source", "subreddit", "year", "month", "n_rows", "prev_rows", growth.alias("growth")
    )


def replies_per_post_monthly(rollup: DataFrame) -> DataFrame:
    """Posts, replies and replies per post for each community and month."""
    def rows_of(source: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n_rows"))), F.lit(0))

    counts = rollup.groupBy("subreddit", "year", "month").agg(
        rows_of(SOURCE_POSTS).cast("bigint").alias("posts"),
        rows_of(SOURCE_REPLIES).cast("bigint").alias("replies"),
    )
    ratio = F.when(F.col("posts") > 0, F.col("replies") / F.col("posts"))
    return counts.withColumn("ratio", ratio)


def _line_sums(x: Column, y: Column, where: Column, suffix: str) -> list[Column]:
    xs = F.when(where, x.cast("double"))
    ys = F.when(where, y.cast("double"))
    return [
        F.count(xs).alias(f"n_{suffix}"),
        F.sum(xs).alias(f"sx_{suffix}"),
        F.sum(ys).alias(f"sy_{suffix}"),
        F.sum(xs * xs).alias(f"sxx_{suffix}"),
        F.sum(xs * ys).alias(f"sxy_{suffix}"),
    ]


def _line_fit(suffix: str) -> tuple[Column, Column]:
    """(intercept, slope) of the least-squares line from the sums of ``_line_sums``."""
    n, sx, sy = F.col(f"n_{suffix}"), F.col(f"sx_{suffix}"), F.col(f"sy_{suffix}")
    sxx, sxy = F.col(f"sxx_{suffix}"), F.col(f"sxy_{suffix}")
    denom = n * sxx - sx * sx
    ok = (n >= MIN_FIT_POINTS) & (denom != 0)
    slope = F.when(ok, (n * sxy - sx * sy) / denom)
    intercept = F.when(ok, (sy - slope * sx) / n)
    return intercept, slope


def trend_counterfactual(activity: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """Straight-line trend of the 'before' months, extrapolated to the release month.

    ``activity`` is the per-release monthly series; ``grid`` lists every
    (release, source) to report.
    """
    s = month_index("year", "month") - month_index("release_year", "release_month")
    sums = activity.groupBy(*keys).agg(
        *_line_sums(s, F.col("count"), F.col("period") == "before", "b"),
        F.sum(F.when(s == 0, F.col("count"))).alias("observed"),
    )
    joined = join_on_keys(grid, sums, keys, "left")
    a_s, b = _line_fit("b")
    rel_t = month_index("release_year", "release_month").cast("double")
    return joined.select(
        *keys,
        F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_before"),
        (a_s - b * rel_t).alias("a"),
        b.alias("b"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        a_s.alias("predicted"),
        (F.coalesce(F.col("observed"), F.lit(0)) - a_s).alias("excess"),
    )


def interrupted_time_series(activity: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """Segmented regression count = b0 + b1 s + b2 post + b3 s post around the release.

    With a full interaction the least-squares fit separates into one line per
    side, so b0, b1 come from the 'before' line and b2, b3 are the differences
    of the 'after' line's intercept and slope.
    """
    s = month_index("year", "month") - month_index("release_year", "release_month")
    sums = activity.groupBy(*keys).agg(
        *_line_sums(s, F.col("count"), F.col("period") == "before", "b"),
        *_line_sums(s, F.col("count"), F.col("period") == "after", "a"),
    )
    joined = join_on_keys(grid, sums, keys, "left")
    a0, s0 = _line_fit("b")
    a1, s1 = _line_fit("a")
    both = a0.isNotNull() & a1.isNotNull()
    return joined.select(
        *keys,
        F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint").alias("n_after"),
        F.when(both, a0).alias("b0"),
        F.when(both, s0).alias("b1"),
        F.when(both, a1 - a0).alias("level_change"),
        F.when(both, s1 - s0).alias("slope_change"),
    )


def dense_monthly_counts(rollup: DataFrame) -> DataFrame:
    """One community's months from its first to its last with rows, zeros filled in."""
    idx = month_index("year", "month")
    spans = rollup.groupBy("subreddit").agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"))
    months = spans.select("subreddit", F.explode(F.sequence("lo", "hi")).alias("idx"))
    counts = rollup.select("subreddit", idx.alias("idx"), "n_rows")
    return months.join(counts, ["subreddit", "idx"], "left").select(
        "subreddit", "idx", F.coalesce(F.col("n_rows"), F.lit(0)).cast("double").alias("y")
    )


def activity_changepoint(rollup: DataFrame) -> DataFrame:
    """The single split of each dense monthly series with the least squared error.

    Prefix sums of y and y^2 give both segments' squared deviations for every
    split in one window pass; ties go to the earliest split month.
    """
    dense = dense_monthly_counts(rollup)
    order = Window.partitionBy("subreddit").orderBy("idx")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("subreddit")
    # Counts are whole numbers, so exact decimals find the best split however large they are.
    y = F.col("y").cast("decimal(18,0)")
    pos = dense.withColumns(
        {
            "n1": F.count("y").over(upto),
            "s1": F.coalesce(F.sum(y).over(upto), F.lit(0).cast("decimal(18,0)")),
            "n": F.count("y").over(whole),
            "s": F.sum(y).over(whole),
            "q": F.sum(y * y).over(whole),
        }
    )
    n, n1, n2 = (c.cast("decimal(10,0)") for c in (F.col("n"), F.col("n1"), F.col("n") - F.col("n1")))
    apart = (n * F.col("s1") - n1 * F.col("s")).cast("decimal(19,0)")
    pos = pos.where((F.col("n") >= MIN_SERIES) & (F.col("n1") >= MIN_SEGMENT) & (F.col("n") - F.col("n1") >= MIN_SEGMENT))
    # A split explains gain / n of the squared deviations from the overall mean. Numerators stay
    # whole, and only results become floating-point numbers.
    gain = apart * apart / (n1 * n2)
    left = (n * F.col("q") - F.col("s") * F.col("s")) * (n1 * n2) - apart * apart
    splits = pos.select(
        "subreddit",
        "idx",
        (F.col("s1").cast("double") / F.col("n1")).alias("mean_before"),
        ((F.col("s") - F.col("s1")).cast("double") / (F.col("n") - F.col("n1"))).alias("mean_after"),
        gain.alias("gain"),
        (left.cast("double") / (n * n1 * n2).cast("double")).alias("sse"),
    )
    best = Window.partitionBy("subreddit").orderBy(F.desc("gain"), "idx")
    chosen = splits.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    year = F.floor((F.col("idx") - 1) / 12).cast("int")
    month = (F.col("idx") - year * 12).cast("int")
    return chosen.select(
        "subreddit",
        year.alias("change_year"),
        month.alias("change_month"),
        "mean_before",
        "mean_after",
        "sse",
    )
