"""Current-state merges, incremental rollups, extracts and streams: replays,
batch order and restarts leave the same tables as one batch run."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from impactlens.operators.latest import REPLY_ORDER, latest_versions
from impactlens.operators.rollup import monthly_rollup
from impactlens.plans import extract, storage
from impactlens.sources import tables
from impactlens.sources.store import read_latest
from impactlens.streaming import jobs as streaming
from impactlens.workspace import STATE_SETTING, run_folder
from tests.compare import as_multiset


def folder(spark, name):
    return run_folder(spark, f"test-{name}-{uuid.uuid4().hex[:6]}")


def test_upsert_is_order_and_replay_independent(spark, data_dir):
    replies = tables.replies(spark, f"{data_dir}/odd")
    one = folder(spark, "one")
    storage.upsert_latest(one, replies)
    split = folder(spark, "split")
    late, early = replies.where(F.col("year") >= 2019), replies.where(~(F.col("year") >= 2019) | F.col("year").isNull())
    for batch in (late, early, late):
        storage.upsert_latest(split, batch)
    a = read_latest(spark, one, replies.schema, REPLY_ORDER)
    b = read_latest(spark, split, replies.schema, REPLY_ORDER)
    assert as_multiset(a.collect()) == as_multiset(b.collect())
    assert a.count() == replies.where(F.col("id").isNotNull()).select("id").distinct().count()
    assert as_multiset(a.collect()) == as_multiset(latest_versions(replies, REPLY_ORDER).collect())


def test_rollup_refresh_survives_reruns(spark, data_dir):
    root = f"{data_dir}/odd"
    posts, replies = tables.posts(spark, root), tables.replies(spark, root)
    store = folder(spark, "refresh")
    halves = [
        (posts.where(F.col("month") <= 6), replies.where(F.col("month") <= 6)),
        (posts.where(~(F.col("month") <= 6) | F.col("month").isNull()), replies.where(~(F.col("month") <= 6) | F.col("month").isNull())),
    ]

    def named(batch, tables_of_batch):
        return [df.withColumn("batch_id", F.lit(batch)) for df in tables_of_batch]

    storage.apply_rollup_batches(spark, store, *named("b1", halves[0]))
    storage.apply_rollup_batches(spark, store, *named("b2", halves[1]))
    storage.apply_rollup_batches(spark, store, *named("b1", halves[0]))
    got = storage.read_rollup(spark, store)
    assert as_multiset(got.collect()) == as_multiset(monthly_rollup(posts, replies).select(*got.columns).collect())


def write_parts(df, path, parts):
    """Add ``parts`` new files holding ``df`` to the folder ``path``."""
    df.repartition(parts).write.mode("append").parquet(path)


def test_stream_monthly_counts_after_restart(spark, data_dir):
    replies = tables.replies(spark, f"{data_dir}/odd")
    base = folder(spark, "stream")
    incoming = f"{base}/incoming"
    first, rest = replies.where(F.col("year") < 2019), replies.where(~(F.col("year") < 2019) | F.col("year").isNull())
    write_parts(first, incoming, 3)
    first_stream = streaming.file_stream(spark, incoming, replies.schema, files_per_batch=2)
    streaming.maintain_monthly_replies(spark, first_stream, f"{base}/table", f"{base}/ckpt")
    write_parts(rest, incoming, 3)
    for _restart in range(2):
        stream = streaming.file_stream(spark, incoming, replies.schema, files_per_batch=2)
        streaming.maintain_monthly_replies(spark, stream, f"{base}/table", f"{base}/ckpt")
    got = streaming.read_monthly_replies(spark, f"{base}/table")
    want = (
        replies.where("subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL")
        .groupBy("subreddit", "year", "month").count()
    )
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_incremental_extract_equals_full_extract(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    posts, replies, releases = tables.posts(spark, root), tables.replies(spark, root), tables.releases(spark, root)
    base = folder(spark, "extract")
    for name, df in (("submissions", posts), ("comments", replies)):
        write_parts(df.where(F.col("month") <= 6), f"{base}/in/{name}", 2)
    sources = {s: f"{base}/in/{s}" for s in ("submissions", "comments")}

    def run():
        extract.extract_incremental(
            spark, sources, releases, f"{base}/out", f"{base}/ckpt", files_per_batch=1
        )

    run()
    for name, df in (("submissions", posts), ("comments", replies)):
        write_parts(df.where(~(F.col("month") <= 6) | F.col("month").isNull()), f"{base}/in/{name}", 2)
    run()
    run()
    full = folder(spark, "full")
    extract.extract(posts, replies, releases, full)
    got = extract.extracted_rows(spark, f"{base}/out")
    want = extract.extracted_rows(spark, full)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_extract_writes_every_column_unchanged(spark, data_dir):
    root = f"{data_dir}/odd"
    posts, replies, releases = tables.posts(spark, root), tables.replies(spark, root), tables.releases(spark, root)
    out = folder(spark, "extract-columns")
    extract.extract(posts, replies, releases, out)
    names = releases.select("subreddit").distinct()
    period = extract.period_filter(extract.DEFAULT_YEARS, extract.DEFAULT_FROM_YEAR, extract.DEFAULT_MONTHS)
    for source, df in (("submissions", posts), ("comments", replies)):
        stored = spark.read.schema(df.schema).json(f"{out}/{source}")
        assert as_multiset(stored.collect()) == as_multiset(extract.keep_rows(df, names, period).collect())
        first = spark.read.text(f"{out}/{source}").first()["value"]
        assert all(f'"{c}"' in first for c in df.columns)


def test_continuous_trigger_returns_a_running_query(spark, data_dir):
    replies = tables.replies(spark, f"{data_dir}/sf0.01")
    base = folder(spark, "continuous")
    write_parts(replies, f"{base}/incoming", 2)
    stream = streaming.file_stream(spark, f"{base}/incoming", replies.schema)
    query = streaming.maintain_monthly_replies(
        spark, stream, f"{base}/table", f"{base}/ckpt", trigger={"processingTime": "1 second"}
    )
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = streaming.read_monthly_replies(spark, f"{base}/table").agg(F.sum("n_rows")).first()[0]
    assert got == replies.where("subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL").count()


def files_of(df):
    return set(df.inputFiles())


def test_a_batch_leaves_stored_files_untouched(spark, data_dir):
    replies = tables.replies(spark, f"{data_dir}/odd")
    target = folder(spark, "append")
    storage.upsert_latest(target, replies)
    before = files_of(spark.read.parquet(target))
    storage.upsert_latest(target, replies.limit(1))
    after = files_of(spark.read.parquet(target))
    assert before < after and len(after - before) == 1


def test_a_lasting_state_folder_resumes_the_job(spark, data_dir):
    root = folder(spark, "resume")
    replies = tables.replies(spark, f"{data_dir}/odd")
    write_parts(replies.where("month <= 6"), f"{root}/comments.parquet", 1)
    spark.conf.set(STATE_SETTING, folder(spark, "state"))
    try:
        streaming.stream_upsert_comments(spark, root)
        write_parts(replies.where("month > 6"), f"{root}/comments.parquet", 1)
        current = streaming.stream_upsert_comments(spark, root)
        files = files_of(current)
        assert files_of(streaming.stream_upsert_comments(spark, root)) == files  # nothing new, nothing written
    finally:
        spark.conf.unset(STATE_SETTING)
    want = latest_versions(replies.where("month is not null"), REPLY_ORDER)
    assert as_multiset(current.collect()) == as_multiset(want.collect())


def test_a_merge_rewrites_only_touched_buckets_and_replays_change_nothing(spark, data_dir):
    replies = tables.replies(spark, f"{data_dir}/odd")
    target = folder(spark, "merge")
    storage.merge_latest(target, replies, REPLY_ORDER)
    stored = spark.read.parquet(target)
    before, rows = files_of(stored), as_multiset(stored.collect())
    assert stored.count() == stored.select("id").distinct().count()
    storage.merge_latest(target, replies.where("id is not null").limit(1), REPLY_ORDER)
    stored = spark.read.parquet(target)
    assert as_multiset(stored.collect()) == rows
    assert len({file.split("bucket=")[1].split("/")[0] for file in before - files_of(stored)}) == 1


def test_rollup_refresh_rewrites_only_touched_months(spark, data_dir):
    posts, replies = tables.posts(spark, f"{data_dir}/odd"), tables.replies(spark, f"{data_dir}/odd")
    store = folder(spark, "months")
    storage.apply_rollup_batches(spark, store, *(df.withColumn("batch_id", F.lit("all")) for df in (posts, replies)))
    before = files_of(storage.read_rollup(spark, store))
    late = [df.where("year = 2019 and month = 3").withColumn("batch_id", F.lit("late")) for df in (posts, replies)]
    storage.apply_rollup_batches(spark, store, *late)
    replaced = before - files_of(storage.read_rollup(spark, store))
    assert {tuple(file.split("/")[-3:-1]) for file in replaced} == {("year=2019", "month=3")}


def test_a_rerun_replaces_the_earlier_extract(spark, data_dir):
    root = folder(spark, "rerun")
    for name in ("submissions", "comments", "releases"):
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.conf.set(STATE_SETTING, folder(spark, "state"))
    try:
        first = as_multiset(extract.extract_subset(spark, root).collect())
        again = extract.extract_subset(spark, root)
        assert as_multiset(again.collect()) == first and first
        written = storage.convert_archive_partitioned(spark, root).agg(F.sum("rows")).first()[0]
        assert written == storage.convert_archive_partitioned(spark, root).agg(F.sum("rows")).first()[0]
    finally:
        spark.conf.unset(STATE_SETTING)
