"""Streaming jobs: results kept current in keyed tables as activity arrives.

Each job reads its input as a file stream, so the checkpoint records which
files are done; every micro-batch is merged into a keyed table in place, where its rows
replace those of the same keys, so a replayed batch after a restart changes nothing.
Jobs keep table and checkpoint in ``workspace.state_folder``: where that lasts, a
job that runs again reads only new files.
Aggregations keep no watermark: a late row, however old its month, still
updates that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from impactlens.operators.alerts import release_alerts
from impactlens.operators.calendar import release_calendar
from impactlens.operators.comparison import release_comparison
from impactlens.operators.latest import REPLY_ORDER
from impactlens.plans.archive import route_lines
from impactlens.plans.storage import merge_latest
from impactlens.sources import tables
from impactlens.sources.schemas import POST_SCHEMA, REPLY_SCHEMA, struct_of
from impactlens.sources.store import merge_partitions, read_or_empty, replacing
from impactlens.workspace import cut_lineage, state_folder

# Files per micro-batch: large enough that per-batch overhead stays small
# next to the work on a big archive, small enough to bound one batch.
FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A stream of the files of the table at ``path``, ``files_per_batch`` files per micro-batch."""
    location, options = tables.stream_input(spark, path, schema, fmt)
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .option("maxFilesPerTrigger", files_per_batch)
        .format(fmt)
        .load(location)
    )


# Default trigger: consume everything available, then stop. Pass e.g.
# {"processingTime": "1 minute"} to keep a job running.
UNTIL_CAUGHT_UP = {"availableNow": True}


def _run(
    stream: DataFrame,
    checkpoint: str,
    handle,
    mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``handle`` per micro-batch; wait when it runs until caught up."""
    trigger = trigger or UNTIL_CAUGHT_UP
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    if trigger == UNTIL_CAUGHT_UP:
        query.awaitTermination()
    return query


MONTH_KEYS = ["subreddit", "year", "month"]
MONTHLY_REPLIES = struct_of([("subreddit", "string"), ("year", "int"), ("month", "int"), ("n_rows", "bigint")])


def maintain_monthly_replies(
    spark: SparkSession, replies: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep (subreddit, year, month, n_rows) of a reply stream in the keyed table ``target``."""
    counts = (
        replies.where(F.col("subreddit").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_partitions(batch, target, ["year", "month"], replacing(MONTH_KEYS))

    return _run(counts, checkpoint, handle, trigger=trigger)


def read_monthly_replies(spark: SparkSession, target: str) -> DataFrame:
    """The current counts in a table that ``maintain_monthly_replies`` keeps."""
    return read_or_empty(spark, target, MONTHLY_REPLIES)


def stream_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reply counts per community maintained from the reply stream."""
    base = state_folder(spark, "stream_monthly_activity", root)
    stream = file_stream(spark, tables.table_path(root, "comments"), REPLY_SCHEMA)
    maintain_monthly_replies(spark, stream, f"{base}/table", f"{base}/checkpoint")
    return read_monthly_replies(spark, f"{base}/table")


def maintain_release_comparison(
    spark: SparkSession,
    posts: DataFrame,
    calendar: DataFrame,
    base: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the flagship comparison current from a post stream.

    Monthly post counts live in a rollup of which each micro-batch rewrites the months that it
    touches. The comparison is small: one row for each community with a release. It is computed from
    the rollup and replaced as a whole.
    """
    counts = (
        posts.where(F.col("subreddit").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("num_comments").alias("n_measured"))
    )
    rollup_path, result_path = f"{base}/rollup", f"{base}/result"

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_partitions(batch, rollup_path, ["year", "month"], replacing(MONTH_KEYS))
        stored = read_or_empty(spark, rollup_path, batch.schema).withColumn("measure_sum", F.lit(None).cast("bigint"))
        cut_lineage(release_comparison(stored, calendar, "count")).write.mode("overwrite").parquet(result_path)

    return _run(counts, checkpoint, handle, trigger=trigger)


def stream_release_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The flagship comparison kept current while posts stream in."""
    base = state_folder(spark, "stream_release_comparison", root)
    calendar = release_calendar(tables.releases(spark, root))
    stream = file_stream(spark, tables.table_path(root, "submissions"), POST_SCHEMA)
    maintain_release_comparison(spark, stream, calendar, base, f"{base}/checkpoint")
    schema = struct_of(
        [("subreddit", "string"), ("release_total_comments", "bigint"), ("previous_total_comments", "bigint")]
    )
    return read_or_empty(spark, f"{base}/result", schema)


RELEASE_ALERTS = struct_of(
    [("subreddit", "string")]
    + [(name, "int") for name in ("year", "month", "day", "alert_year", "alert_month")]
    + [("score", "double")]
)


def maintain_release_alerts(
    spark: SparkSession, replies: DataFrame, calendar: DataFrame, base: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep alerts on lastingly raised activity in ``base/alerts`` as replies arrive.

    Monthly counts are merged month by month. The alerts, at most one for each release, are computed from them
    anew after each micro-batch, since a late row may add, move or withdraw one.
    """
    counts = replies.where(F.col("subreddit").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    counts = counts.groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_partitions(batch, f"{base}/counts", ["year", "month"], replacing(MONTH_KEYS))
        alerts = release_alerts(read_monthly_replies(spark, f"{base}/counts"), calendar)
        cut_lineage(alerts).write.mode("overwrite").parquet(f"{base}/alerts")

    return _run(counts, checkpoint, handle, trigger=trigger)


def stream_release_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for releases that lift their community lastingly, kept current from the reply stream."""
    base = state_folder(spark, "stream_release_alerts", root)
    stream = file_stream(spark, tables.table_path(root, "comments"), REPLY_SCHEMA)
    maintain_release_alerts(spark, stream, release_calendar(tables.releases(spark, root)), base, f"{base}/checkpoint")
    return read_or_empty(spark, f"{base}/alerts", RELEASE_ALERTS)


def upsert_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of a reply stream into the current-state table ``target``."""

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_latest(target, batch, REPLY_ORDER)

    return _run(stream, checkpoint, handle, mode="append", trigger=trigger)


def stream_upsert_comments(spark: SparkSession, root: str) -> DataFrame:
    """The reply stream merged into a current-state table keyed by reply id."""
    base = state_folder(spark, "stream_upsert_comments", root)
    stream = file_stream(spark, tables.table_path(root, "comments"), REPLY_SCHEMA)
    upsert_stream(stream, f"{base}/table", f"{base}/checkpoint")
    return read_or_empty(spark, f"{base}/table", REPLY_SCHEMA)


LINE_SCHEMA = struct_of([("path", "string"), ("line_no", "bigint"), ("line", "string")])
QUARANTINE_SCHEMA = struct_of(
    [("path", "string"), ("line_no", "bigint"), ("line", "string"), ("reason", "string"), ("field", "string")]
)


def ingest_lines(
    spark: SparkSession, lines: DataFrame, base: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Route streamed archive lines: bad ones to ``base/quarantine``, good ones typed
    to ``base/typed/<source>``. Each micro-batch writes its own epoch partition,
    so a replayed epoch replaces its earlier output instead of adding to it."""

    def handle(batch: DataFrame, epoch: int) -> None:
        route_lines(batch.withColumn("epoch", F.lit(epoch)), base, partition=["epoch"])

    return _run(lines, checkpoint, handle, mode="append", trigger=trigger)


def stream_quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines ingested as a stream; the quarantine table after all input."""
    base = state_folder(spark, "stream_quarantine_lines", root)
    stream = file_stream(spark, tables.table_path(root, "archive_lines"), LINE_SCHEMA)
    ingest_lines(spark, stream, base, f"{base}/checkpoint")
    return read_or_empty(spark, f"{base}/quarantine", QUARANTINE_SCHEMA).select("path", "line_no", "reason", "field")
