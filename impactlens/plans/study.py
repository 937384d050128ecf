"""The study as a whole: its full run, its overall answers and what stands behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators import baselines, calendar as cal, comparison, deletions, kinds, panel, signed_rank, synthetic, terms
from impactlens.operators.discoveries import false_discoveries
from impactlens.operators.resampling import ratio_interval
from impactlens.operators.calendar import RELEASE_KEYS
from impactlens.operators.keys import join_on_keys, with_sources
from impactlens.operators.rollup import SOURCE_POSTS, SOURCE_REPLIES, monthly_rollup
from impactlens.plans import analysis, inputs
from impactlens.plans.charts import draw_comparison_charts
from impactlens.plans.extract import extract
from impactlens.sources import tables
from impactlens.sources.archive import scan_json_folder
from impactlens.workspace import cut_lineage, run_folder, state_folder

_TEXTS = {SOURCE_POSTS: "selftext", SOURCE_REPLIES: "body"}


def run_study(payloads: DataFrame, posts: DataFrame, replies: DataFrame, out: str) -> DataFrame:
    """From title documents and raw activity to the comparison and all tests.

    The calendar comes from the documents. Activity of its communities is written to ``out`` as an extract,
    which replaces an earlier one, and all results are computed from that extract, as they would be on a
    machine that holds nothing else. Charts are drawn under ``out/charts``. Returns the columns result,
    subreddit, year, month, day, source, value and p_value; those that a result doesn't have are null.
    """
    spark = posts.sparkSession
    dated = cal.calendar_from_payloads(payloads).where(F.col("year").isNotNull())
    calendar = cut_lineage(cal.release_calendar(dated))  # a few columns of each title
    extract(posts, replies, calendar, out)
    scanned = [scan_json_folder(spark, f"{out}/{source}", source) for source in (SOURCE_POSTS, SOURCE_REPLIES)]
    rollup = cut_lineage(monthly_rollup(*scanned))
    compared = cut_lineage(comparison.release_comparison(inputs.posts_of(rollup), calendar))
    draw_comparison_charts(compared, f"{out}/charts")
    counts = compared.unpivot("subreddit", ["previous_total_comments", "release_total_comments"], "result", "value")
    null_keys = {name: F.lit(None).cast("int") for name in ("year", "month", "day")}
    counts = counts.withColumns({**null_keys, "source": F.lit(None).cast("string"), "p_value": F.lit(None).cast("double")})
    report = analysis.impact_report(rollup, calendar).withColumnsRenamed({"test": "result", "statistic": "value"})
    columns = ["result", *RELEASE_KEYS, "source", F.col("value").cast("double").alias("value"), "p_value"]
    return counts.select(*columns).unionByName(report.select(*columns))


def full_study(spark: SparkSession, root: str) -> DataFrame:
    """The whole run over the stored tables."""
    out = state_folder(spark, "full_study", root)
    return run_study(tables.title_payloads(spark, root), tables.posts(spark, root), tables.replies(spark, root), out)


def overall_release_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether communities are more or less active in the release month than in the month before, all in all."""
    posts = analysis.release_comparison(spark, root).toDF("subreddit", "after", "before")
    replies = analysis.reply_release_comparison(spark, root).toDF("subreddit", "after", "before")
    pairs = posts.withColumn("source", F.lit(SOURCE_POSTS)).unionByName(replies.withColumn("source", F.lit(SOURCE_REPLIES)))
    tested = signed_rank.signed_rank_test(pairs, ["source"], "before", "after")
    sources = spark.range(1).select(F.explode(F.array(F.lit(SOURCE_POSTS), F.lit(SOURCE_REPLIES))).alias("source"))
    counts = ["pairs", "risen", "fallen", "w"]
    return sources.join(tested, "source", "left").fillna(0, counts).withColumnRenamed("pairs", "communities")


def release_terms(spark: SparkSession, root: str) -> DataFrame:
    """The words that set each release month's replies apart from all earlier ones."""
    calendar = inputs.calendar(spark, root)
    folder = run_folder(spark, "release_terms")
    terms.monthly_terms(tables.replies(spark, root), calendar).write.parquet(folder)
    return terms.release_terms(spark.read.parquet(folder), calendar)


def purge(posts: DataFrame, replies: DataFrame, out: str) -> DataFrame:
    """Write both tables under ``out`` without what later versions show as deleted; all rows stay.
    Returns the items with cleared values: source, id, authors_cleared and texts_cleared."""
    found = []
    for source, rows in ((SOURCE_POSTS, posts), (SOURCE_REPLIES, replies)):
        deletions.deletions(rows, _TEXTS[source]).write.parquet(f"{out}/items/{source}")
        items = rows.sparkSession.read.parquet(f"{out}/items/{source}")
        deletions.clear_deleted(rows, items, _TEXTS[source]).write.parquet(f"{out}/{source}")
        found.append(items.where("authors_cleared > 0 or texts_cleared > 0").withColumn("source", F.lit(source)))
    return found[0].unionByName(found[1]).select("source", "id", "authors_cleared", "texts_cleared")


def purge_deleted_content(spark: SparkSession, root: str) -> DataFrame:
    """Clear deleted authors and texts from every stored version of a post or reply."""
    return purge(tables.posts(spark, root), tables.replies(spark, root), run_folder(spark, "purge_deleted_content"))


def control_group_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each release's change in activity against that of communities without any adaptation."""
    return baselines.against_controls(inputs.rollup(spark, root, shared=True), inputs.calendar(spark, root))


def release_synthetic_control(spark: SparkSession, root: str) -> DataFrame:
    """The year from each release on against a mix of other communities that took the same course before."""
    return synthetic.against_synthetic_control(inputs.rollup(spark, root, shared=True), inputs.calendar(spark, root))


def release_event_curve(spark: SparkSession, root: str) -> DataFrame:
    """How activity typically runs from a year before a release to a year after it."""
    return baselines.event_curve(inputs.rollup(spark, root, shared=True), inputs.calendar(spark, root))


def release_false_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """The U tests of all releases with their false discovery rate controlled."""
    tests = cut_lineage(analysis.mann_whitney_monthly(spark, root).select(*RELEASE_KEYS, "source", "p_value"))
    return false_discoveries(tests)


def release_effect_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly activity after each release against before it, with a 95% interval."""
    samples = analysis.monthly_samples(spark, root).groupBy("subreddit", "release_year", "release_month", "release_day", "source")
    sides = samples.pivot("period", ["before", "after"]).agg(F.first("samples")).toDF(*RELEASE_KEYS, "source", "before", "after")
    grid = with_sources(cal.dated_releases(inputs.calendar(spark, root)).select(*RELEASE_KEYS), analysis.SOURCES)
    series = join_on_keys(grid, sides, [*RELEASE_KEYS, "source"], "left").withColumns(
        {side: F.coalesce(F.col(f"{side}.count"), F.array().cast("array<bigint>")) for side in ("before", "after")}
    )

    def mean(side: str):
        return F.try_divide(F.aggregate(side, F.lit(0.0), lambda a, x: a + x), F.size(side))

    key = F.xxhash64(*RELEASE_KEYS, "source")
    return series.withColumn("interval", ratio_interval(F.col("before"), F.col("after"), key)).select(
        *RELEASE_KEYS, "source",
        F.size("before").cast("bigint").alias("n_before"), F.size("after").cast("bigint").alias("n_after"),
        F.try_divide(mean("after"), mean("before")).alias("effect"), "interval.low", "interval.high",
    )


def adaptation_kind_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The release comparison summed up by the titles' types and genres."""
    payloads = tables.title_payloads(spark, root)
    posts = cut_lineage(inputs.post_rollup(spark, root))
    return kinds.compare_kinds(posts, cal.calendar_from_payloads(payloads), kinds.title_kinds(payloads))


def release_panel_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much more active communities are once an adaptation is out, net of their own level and the forum's."""
    cells = panel.panel_cells(inputs.rollup(spark, root, shared=True), inputs.calendar(spark, root))
    return panel.panel_effect(cells)
