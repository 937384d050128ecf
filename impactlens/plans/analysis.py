"""Release-impact jobs: calendars, monthly series, comparisons, totals and tests.

Every function takes (spark, root), where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame over all communities
and releases at once. Most are lazy. Jobs that read a small intermediate from
several branches (the rollup, a contingency table) materialise it in the
shared folder when called, and jobs that also write side outputs (samples,
charts, the stored rollup) write them when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators import calendar as cal
from impactlens.operators import chi_square, comparison, filters, mann_whitney, rollup, totals
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases
from impactlens.operators.keys import join_on_keys, with_sources
from impactlens.operators.rollup import source_rollup
from impactlens.plans import inputs
from impactlens.plans.charts import draw_comparison_charts
from impactlens.sources import tables
from impactlens.workspace import cut_lineage, run_folder

SOURCES = [rollup.SOURCE_POSTS, rollup.SOURCE_REPLIES]
_RELEASE_OUT = {"release_year": "year", "release_month": "month", "release_day": "day"}


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct release rows with their previous month."""
    return cal.release_calendar(tables.releases(spark, root))


def build_release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """A typed calendar from fetched title metadata documents."""
    return cal.calendar_from_payloads(tables.title_payloads(spark, root))


def collect_calendar_communities(spark: SparkSession, root: str) -> DataFrame:
    """The calendar's community names as one sorted list (the extract's filter)."""
    return cal.calendar_communities(tables.releases(spark, root))


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rollup, written as a table partitioned by source and read back."""
    out = run_folder(spark, "monthly_rollup")
    inputs.rollup(spark, root).write.mode("overwrite").partitionBy("source").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select("source", "subreddit", "year", "month", "n_rows", "n_measured", "measure_sum")


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly row counts per release, source and side of the release month."""
    return rollup.monthly_activity(inputs.rollup(spark, root), inputs.calendar(spark, root))


def monthly_samples(spark: SparkSession, root: str) -> DataFrame:
    """The four monthly samples per release, as month-ordered lists."""
    return rollup.monthly_samples(monthly_activity(spark, root))


def release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: posts with a comment count in the release month against the month before."""
    return comparison.release_comparison(
        inputs.post_rollup(spark, root), inputs.calendar(spark, root), "count"
    )


def release_comparison_sum(spark: SparkSession, root: str) -> DataFrame:
    """The flagship comparison in real comment totals."""
    return comparison.release_comparison(
        inputs.post_rollup(spark, root), inputs.calendar(spark, root), "sum"
    )


def reply_release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Replies in the release month against the previous month."""
    return comparison.reply_release_comparison(
        inputs.reply_rollup(spark, root), inputs.calendar(spark, root)
    )


def score_release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean post score in the release month against the month before, per community."""
    scores = source_rollup(tables.posts(spark, root), rollup.SOURCE_POSTS, "score")
    return comparison.score_release_comparison(scores, inputs.calendar(spark, root))


def comparison_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows of the flagship: 'Before Release' and 'After Release' per community.

    The overview chart and one chart per community are drawn from the same
    rows and written as SVG files under the run's folder (``charts/``).
    """
    compared = cut_lineage(release_comparison(spark, root))
    draw_comparison_charts(compared, f"{run_folder(spark, 'comparison_series')}/charts")
    return comparison.comparison_series(compared)


def release_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals.release_month_totals(inputs.post_rollup(spark, root), inputs.calendar(spark, root))


def previous_month_totals_own(spark: SparkSession, root: str) -> DataFrame:
    return totals.previous_month_totals_own(inputs.post_rollup(spark, root), inputs.calendar(spark, root))


def previous_month_totals_pooled(spark: SparkSession, root: str) -> DataFrame:
    return totals.previous_month_totals_pooled(
        inputs.post_rollup(spark, root), inputs.calendar(spark, root)
    )


def _contingency_of(post_rollup: DataFrame, calendar: DataFrame, baseline: str) -> DataFrame:
    before = totals.previous_month_totals(post_rollup, calendar, baseline)
    after = totals.release_month_totals(post_rollup, calendar)
    return totals.contingency_table(before, after)


def _contingency(spark: SparkSession, root: str, baseline: str) -> DataFrame:
    return _contingency_of(inputs.post_rollup(spark, root), inputs.calendar(spark, root), baseline)


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    """The 2 x k before/after table of comment totals (pooled baseline)."""
    return _contingency(spark, root, totals.POOLED)


def _release_column(df: DataFrame) -> DataFrame:
    return df.withColumn("release", F.struct(*RELEASE_KEYS))


def _chi2_of(table: DataFrame) -> DataFrame:
    """The test over a contingency table, materialised first: the margins read it
    several times and a 2 x k table is small by nature."""
    cells = cut_lineage(_release_column(table))
    return chi_square.chi2_independence(cells, [], "period", "release", "observed")


def chi2_independence(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test on the pooled before/after table."""
    return _chi2_of(_contingency(spark, root, totals.POOLED))


def chi2_own_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test with each release's own previous month as 'before'."""
    return _chi2_of(_contingency(spark, root, totals.OWN))


def chi2_expected(spark: SparkSession, root: str) -> DataFrame:
    """Observed and expected counts of every cell of the pooled table."""
    table = cut_lineage(_release_column(contingency_table(spark, root)))
    cells = chi_square.chi2_expected(table, [], "period", "release", "observed")
    return cells.select(
        *[F.col("release")[k].alias(k) for k in RELEASE_KEYS],
        "period",
        F.col("observed").cast("bigint").alias("observed"),
        "expected",
    )


_TEST_KEYS = ["subreddit", "release_year", "release_month", "release_day", "source"]


def _release_grid(calendar: DataFrame, sources: list[str]) -> DataFrame:
    """Every dated release once per source."""
    releases = cal.as_release_columns(dated_releases(calendar).select(*RELEASE_KEYS))
    return with_sources(releases, sources)


def _u_tests(activity: DataFrame, calendar: DataFrame, sources: list[str], alternative: str) -> DataFrame:
    stats = mann_whitney.mann_whitney(activity, _TEST_KEYS, alternative=alternative)
    grid = _release_grid(calendar, sources)
    return join_on_keys(grid, stats, _TEST_KEYS, "left").withColumnsRenamed(_RELEASE_OUT).select(
        *RELEASE_KEYS, "source", "n1", "n2", "u", "p_value", "method"
    ).fillna(0, ["n1", "n2"])


def mann_whitney_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One-sided U test per release and source: fewer monthly rows before the release."""
    calendar = inputs.calendar(spark, root)
    activity = rollup.monthly_activity(inputs.rollup(spark, root, shared=True), calendar)
    return _u_tests(activity, calendar, SOURCES, mann_whitney.LESS)


def mann_whitney_two_sided(spark: SparkSession, root: str) -> DataFrame:
    """The U test per release and source with the two-sided alternative."""
    calendar = inputs.calendar(spark, root)
    activity = rollup.monthly_activity(inputs.rollup(spark, root, shared=True), calendar)
    return _u_tests(activity, calendar, SOURCES, mann_whitney.TWO_SIDED)


def mann_whitney_monthly_comment_sum(spark: SparkSession, root: str) -> DataFrame:
    """One-sided U test per release on monthly sums of num_comments of its posts."""
    calendar = inputs.calendar(spark, root)
    posts = inputs.post_rollup(spark, root).where(F.col("measure_sum").isNotNull())
    activity = rollup.monthly_activity(posts, calendar, value="measure_sum")
    return _u_tests(activity, calendar, [rollup.SOURCE_POSTS], mann_whitney.LESS)


def mann_whitney_monthly_score_sum(spark: SparkSession, root: str) -> DataFrame:
    """One-sided U test per release on the monthly sum of its posts' scores.

    Score sums rarely tie, so short series take the exact path.
    """
    calendar = inputs.calendar(spark, root)
    posts = source_rollup(tables.posts(spark, root), rollup.SOURCE_POSTS, "score").where(
        F.col("measure_sum").isNotNull()
    )
    activity = rollup.monthly_activity(posts, calendar, value="measure_sum")
    return _u_tests(activity, calendar, [rollup.SOURCE_POSTS], mann_whitney.LESS)


def join_release_month(spark: SparkSession, root: str) -> DataFrame:
    """Every post in its community's release month, with the release day."""
    rows = filters.join_release_month(tables.posts(spark, root), inputs.calendar(spark, root))
    return rows.select("id", "subreddit", "year", "month", "day", "num_comments")


def join_previous_month(spark: SparkSession, root: str) -> DataFrame:
    """Every post in the month before its community's release (releases on day 1-10)."""
    rows = filters.join_previous_month(tables.posts(spark, root), inputs.calendar(spark, root))
    return rows.select(
        "id", "subreddit", "year", "month", "release_year", "release_month", "release_day", "num_comments"
    )


def impact_report(shared: DataFrame, calendar: DataFrame) -> DataFrame:
    """U tests per release and source and the pooled chi-square test, over a materialised rollup: test,
    the release's columns, source, statistic and p_value. Results of releases without a date are null."""
    activity = rollup.monthly_activity(shared, calendar)
    stats = mann_whitney.mann_whitney(activity, _TEST_KEYS, alternative=mann_whitney.LESS)
    grid = with_sources(cal.as_release_columns(calendar.select(*RELEASE_KEYS)), SOURCES)
    u_rows = join_on_keys(grid, stats, _TEST_KEYS, "left").withColumnsRenamed(_RELEASE_OUT).select(
        F.lit("mann_whitney").alias("test"),
        *RELEASE_KEYS,
        "source",
        F.col("u").alias("statistic"),
        "p_value",
    )
    chi = _chi2_of(_contingency_of(inputs.posts_of(shared), calendar, totals.POOLED)).select(
        F.lit("chi2").alias("test"),
        F.lit(None).cast("string").alias("subreddit"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("int").alias("day"),
        F.lit(None).cast("string").alias("source"),
        "statistic",
        "p_value",
    )
    return u_rows.unionByName(chi)


def release_impact(spark: SparkSession, root: str) -> DataFrame:
    """The full test report: U tests per release and source plus the pooled chi-square test.

    Releases without a date are reported too, with null results. The monthly
    samples behind the U tests are written alongside, under the run's
    folder (``samples/``), from the same materialised rollup.
    """
    calendar = inputs.calendar(spark, root)
    shared = inputs.rollup(spark, root, shared=True)
    samples = rollup.monthly_samples(rollup.monthly_activity(shared, calendar))
    samples.write.mode("overwrite").parquet(f"{run_folder(spark, 'release_impact')}/samples")
    return impact_report(shared, calendar)


def release_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per release: months and mean monthly counts on each side, both p-values."""
    calendar = inputs.calendar(spark, root)
    activity = rollup.monthly_activity(inputs.rollup(spark, root, shared=True), calendar)
    keys = ["subreddit", "release_year", "release_month", "release_day"]

    def side(source: str, period: str):
        hit = (F.col("source") == source) & (F.col("period") == period)
        return F.count(F.when(hit, 1)), F.avg(F.when(hit, F.col("count")))

    aggs = []
    for prefix, source in (("post", rollup.SOURCE_POSTS), ("reply", rollup.SOURCE_REPLIES)):
        for period in ("before", "after"):
            months, mean = side(source, period)
            aggs += [months.alias(f"{prefix}_months_{period}"), mean.alias(f"{prefix}_mean_{period}")]
    sides = activity.groupBy(*keys).agg(*aggs)
    tests = mann_whitney.mann_whitney(activity, _TEST_KEYS, alternative=mann_whitney.LESS)

    def p_of(source: str, name: str) -> DataFrame:
        return tests.where(F.col("source") == source).select(*keys, F.col("p_value").alias(name))

    releases = cal.as_release_columns(dated_releases(calendar).select(*RELEASE_KEYS))
    wide = join_on_keys(releases, sides, keys, "left")
    wide = join_on_keys(wide, p_of(rollup.SOURCE_POSTS, "post_p"), keys, "left")
    wide = join_on_keys(wide, p_of(rollup.SOURCE_REPLIES, "reply_p"), keys, "left")
    counts = [f"{p}_months_{s}" for p in ("post", "reply") for s in ("before", "after")]
    return wide.fillna(0, counts).withColumnsRenamed(_RELEASE_OUT).select(
        *RELEASE_KEYS,
        "post_months_before", "post_months_after", "post_mean_before", "post_mean_after",
        "reply_months_before", "reply_months_after", "reply_mean_before", "reply_mean_after",
        "post_p", "reply_p",
    )
