"""Table maintenance jobs: partitioned copies, current-state tables, and a
monthly rollup refreshed incrementally as activity batches arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators.latest import POST_ORDER, REPLY_ORDER, latest_versions
from impactlens.operators.rollup import SOURCE_POSTS, SOURCE_REPLIES, source_rollup
from impactlens.sources import tables
from impactlens.sources.schemas import POST_SCHEMA, REPLY_SCHEMA, struct_of
from impactlens.sources.sinks import write_partitioned
from impactlens.sources.store import append_changes, merge_partitions, read_or_empty, replace_partitions
from impactlens.workspace import cut_lineage, run_folder, state_folder


def convert_partitioned(posts: DataFrame, replies: DataFrame, out: str) -> None:
    """Both tables as Parquet folders ``out/<source>`` partitioned by year and month."""
    write_partitioned(posts, f"{out}/{SOURCE_POSTS}", ["year", "month"])
    write_partitioned(replies, f"{out}/{SOURCE_REPLIES}", ["year", "month"])


def convert_archive_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both tables partitioned by year and month; rows written per partition."""
    out = state_folder(spark, "convert_archive_partitioned", root)
    convert_partitioned(tables.posts(spark, root), tables.replies(spark, root), out)
    parts = [
        spark.read.parquet(f"{out}/{source}")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), F.col("year").cast("int"), F.col("month").cast("int"), "rows")
        for source in (SOURCE_POSTS, SOURCE_REPLIES)
    ]
    return parts[0].unionByName(parts[1])


#: Folders over which a current-state table is dealt by id. A merge rewrites those with a changed id.
BUCKETS = 16


def upsert_latest(target: str, batch: DataFrame) -> None:
    """Add a batch of recrawled records to the table at ``target`` without merging it.
    ``store.read_latest`` reads the current state."""
    append_changes(batch.where(F.col("id").isNotNull()), target)


def merge_latest(target: str, batch: DataFrame, order: list[str], buckets: int = BUCKETS) -> None:
    """Merge a batch of recrawled records into the current-state table at ``target``, which keeps the
    version of each id that is greatest by ``order``. All batches must use the same ``buckets``."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    merge_partitions(
        batch.where(F.col("id").isNotNull()).withColumn("bucket", bucket),
        target,
        ["bucket"],
        lambda stored, changes: latest_versions(stored.unionByName(changes), order, group=["bucket", "id"]),
    )


def dedupe_submissions_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current-state post table: the latest crawl of each post id."""
    target = state_folder(spark, "dedupe_submissions_latest", root)
    merge_latest(target, tables.posts(spark, root), POST_ORDER)
    return read_or_empty(spark, target, POST_SCHEMA)


def dedupe_comments_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current-state reply table: the latest crawl of each reply id."""
    target = state_folder(spark, "dedupe_comments_latest", root)
    merge_latest(target, tables.replies(spark, root), REPLY_ORDER)
    return read_or_empty(spark, target, REPLY_SCHEMA)


_LEDGER = struct_of([("batch_id", "string"), ("attempt", "string")])


def applied_batches(spark: SparkSession, store: str) -> DataFrame:
    """The batches whose counts are complete, and the attempt that wrote each."""
    return read_or_empty(spark, f"{store}/ledger", _LEDGER)


def apply_rollup_batches(spark: SparkSession, store: str, posts: DataFrame, replies: DataFrame) -> None:
    """Add the monthly counts of new batches to the rollup kept under ``store``.

    A row's ``batch_id`` names its batch; batches applied before are left out. The counts of each batch
    are stored, and the months that it touches are added up anew and replaced in the rollup. The ledger's
    entries come last, and counts without one don't count, so after a stop at any step the same batches
    can be applied again. One writer at a time.
    """
    attempt = uuid.uuid4().hex
    counts = source_rollup(posts, SOURCE_POSTS, "num_comments", ["batch_id"]).unionByName(
        source_rollup(replies, SOURCE_REPLIES, within=["batch_id"])
    )
    applied = applied_batches(spark, store)
    fresh = counts.join(applied.select("batch_id"), "batch_id", "left_anti")
    append_changes(fresh.withColumn("attempt", F.lit(attempt)), f"{store}/counts")
    every = spark.read.parquet(f"{store}/counts")
    written = every.where(F.col("attempt") == attempt)
    entries = cut_lineage(written.select("batch_id", "attempt").distinct())
    counted = every.join(applied.unionByName(entries), ["batch_id", "attempt"], "left_semi")
    months = counted.join(written.select("year", "month").distinct(), ["year", "month"], "left_semi")
    summed = months.groupBy("source", "subreddit", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_measured", "measure_sum")]
    )
    replace_partitions(summed, f"{store}/rollup", ["year", "month"])
    append_changes(entries, f"{store}/ledger")


_ROLLUP = struct_of(
    [("source", "string"), ("subreddit", "string"), ("year", "int"), ("month", "int")]
    + [(name, "bigint") for name in ("n_rows", "n_measured", "measure_sum")]
)


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The monthly rollup of all applied batches."""
    return read_or_empty(spark, f"{store}/rollup", _ROLLUP)


def arrival_batches(df: DataFrame) -> DataFrame:
    """The crawl year of each row (from retrieved_on) names its arrival batch."""
    return df.withColumn(
        "batch_id", F.coalesce(F.year(F.timestamp_seconds("retrieved_on")).cast("string"), F.lit("unknown"))
    )


def refresh_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The monthly rollup, kept current by one batch for each crawl year."""
    store = run_folder(spark, "refresh_monthly_rollup")
    posts, replies = tables.posts(spark, root), tables.replies(spark, root)
    apply_rollup_batches(spark, store, arrival_batches(posts), arrival_batches(replies))
    return read_rollup(spark, store)
