"""The extract: posts and replies of calendar communities in chosen months.

Communities are the exact non-null names of the calendar, applied as a
left-semi join with the (size-checked, broadcast) name list, so no list
travels through the driver and a name listed twice changes nothing. Year
and month predicates are plain column filters: they are pushed into the
scan and prune year/month partitions of a partitioned archive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators.filters import months_predicate, years_predicate
from impactlens.sources import tables
from impactlens.sources.schemas import POST_SCHEMA, REPLY_SCHEMA
from impactlens.sources.sinks import write_json_gzip
from impactlens.workspace import checked_broadcast, state_folder

DEFAULT_YEARS = (2016,)
DEFAULT_FROM_YEAR = 2019
DEFAULT_MONTHS = (3, 4, 9, 10)
SOURCE_SCHEMAS = {"submissions": POST_SCHEMA, "comments": REPLY_SCHEMA}


def calendar_names(releases: DataFrame) -> DataFrame:
    return checked_broadcast(releases.where(F.col("subreddit").isNotNull()).select("subreddit").distinct())


def period_filter(years: Iterable[int], from_year: int | None, months: Iterable[int]) -> Column:
    return years_predicate(years, from_year) & months_predicate(months)


def keep_rows(activity: DataFrame, names: DataFrame, period: Column) -> DataFrame:
    """Rows of a listed community inside the period, columns in source order."""
    kept = activity.where(F.col("subreddit").isNotNull() & period).join(names, "subreddit", "left_semi")
    return kept.select(*[F.col(f"`{c}`") for c in activity.columns])


def extract(
    posts: DataFrame,
    replies: DataFrame,
    releases: DataFrame,
    out: str,
    years: Iterable[int] = DEFAULT_YEARS,
    from_year: int | None = DEFAULT_FROM_YEAR,
    months: Iterable[int] = DEFAULT_MONTHS,
) -> None:
    """Write kept posts to ``out/submissions`` and kept replies to ``out/comments``
    as gzip JSON Lines with all their columns, replacing earlier output."""
    names = calendar_names(releases)
    period = period_filter(list(years), from_year, list(months))
    write_json_gzip(keep_rows(posts, names, period), f"{out}/submissions")
    write_json_gzip(keep_rows(replies, names, period), f"{out}/comments")


def extracted_rows(spark: SparkSession, out: str) -> DataFrame:
    """source, id, subreddit, year, month of every row in an extract folder."""
    parts = [
        spark.read.schema(schema).json(f"{out}/{source}").select(
            F.lit(source).alias("source"), "id", "subreddit", "year", "month"
        )
        for source, schema in SOURCE_SCHEMAS.items()
    ]
    return parts[0].unionByName(parts[1])


def extract_subset(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract with the default years and months; return the kept rows. Where the state
    folder lasts, a rerun replaces the earlier extract."""
    out = state_folder(spark, "extract_subset", root)
    extract(tables.posts(spark, root), tables.replies(spark, root), tables.releases(spark, root), out)
    return extracted_rows(spark, out)


def extract_incremental(
    spark: SparkSession,
    sources: dict[str, str],
    releases: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    years: Iterable[int] = DEFAULT_YEARS,
    from_year: int | None = DEFAULT_FROM_YEAR,
    months: Iterable[int] = DEFAULT_MONTHS,
    files_per_batch: int = 1000,
) -> None:
    """The extract as a restartable stream over archive files as they arrive.

    ``sources`` maps 'submissions'/'comments' to an input folder (or file).
    The stream's checkpoint records which input files are done; the file
    sink's commit log makes each micro-batch's output appear exactly once, so
    a stop at any point and a restart leave neither gaps nor duplicates, and
    rerunning over finished input adds nothing.
    """
    names = calendar_names(releases)
    period = period_filter(list(years), from_year, list(months))
    for source, path in sources.items():
        location, options = tables.stream_input(spark, path, SOURCE_SCHEMAS[source], fmt)
        stream = (
            spark.readStream.schema(SOURCE_SCHEMAS[source])
            .options(**options)
            .option("maxFilesPerTrigger", files_per_batch)
            .format(fmt)
            .load(location)
        )
        query = (
            keep_rows(stream, names, period)
            .writeStream.format("json")
            .option("compression", "gzip")
            .option("ignoreNullFields", "false")
            .option("checkpointLocation", f"{checkpoint}/{source}")
            .trigger(availableNow=True)
            .start(f"{out}/{source}")
        )
        query.awaitTermination()


def extract_subset_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The incremental extract over the stored activity tables; return the kept rows."""
    base = state_folder(spark, "extract_subset_incremental", root)
    extract_incremental(
        spark,
        {s: tables.table_path(root, s) for s in SOURCE_SCHEMAS},
        tables.releases(spark, root),
        f"{base}/out",
        f"{base}/checkpoint",
    )
    return extracted_rows(spark, f"{base}/out")
