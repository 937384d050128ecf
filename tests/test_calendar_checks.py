"""Calendars from payloads, calendar validation and the own-baseline test, by hand."""

from __future__ import annotations

import datetime
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from impactlens.operators import chi_square, rollup, totals
from impactlens.operators.calendar import release_calendar
from impactlens.plans import analysis, quality
from impactlens.sources import tables
from impactlens.streaming import jobs as streaming
from impactlens.workspace import run_folder
from tests.brute import chi2_test
from tests.compare import as_multiset
from tests.test_hand_case import POSTS, RELEASES


def previous(year, month, day):
    if day is None or not 1 <= day <= 10:
        return -1, -1
    if year is None or month is None:
        return None, None
    return (year - 1, 12) if month == 1 else (year, month - 1)


def payload_row(title_id, name, payload):
    aired = None
    if payload is not None:
        try:
            doc = json.loads(payload)
            aired = doc["data"]["aired"]["from"]
        except (ValueError, KeyError, TypeError):
            aired = None
    date = None
    if isinstance(aired, str):
        head = aired.split("T", 1)[0]
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", head)
        if m:
            try:
                date = datetime.date(*map(int, m.groups()))
            except ValueError:
                date = None
    y, mo, d = (date.year, date.month, date.day) if date else (None, None, None)
    return (title_id, name, aired, y, mo, d, *previous(y, mo, d))


def test_calendar_from_payloads_matches_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = [payload_row(r["title_id"], r["subreddit"], r["payload"]) for r in tables.title_payloads(spark, root).collect()]
    got = analysis.build_release_calendar(spark, root).collect()
    assert as_multiset(got) == as_multiset(want)


def test_validate_releases_matches_python(spark, data_dir):
    root = f"{data_dir}/odd"
    rel = [tuple(r) for r in tables.releases(spark, root).collect()]
    first = {}
    names = set()
    for df in (tables.posts(spark, root), tables.replies(spark, root)):
        for r in df.select("subreddit", "year", "month").collect():
            if r["subreddit"] is None:
                continue
            names.add(r["subreddit"])
            if r["year"] is not None and r["month"] is not None:
                idx = r["year"] * 12 + r["month"]
                first[r["subreddit"]] = min(first.get(r["subreddit"], idx), idx)
    loose = {n.strip().lower() for n in names}
    want = {}
    for row in set(rel):
        name, y, m, d = row
        issues = []
        if y is not None and m is not None and name in first and y * 12 + m < first[name]:
            issues.append("before_activity")
        if None not in (y, m, d):
            try:
                datetime.date(y, m, d)
            except ValueError:
                issues.append("impossible_date")
        if name not in names and name.strip().lower() in loose:
            issues.append("name_differs")
        if name not in names:
            issues.append("no_activity")
        if d is not None and d > 10:
            issues.append("no_previous_month")
        if None in (y, m, d):
            issues.append("null_date")
        if rel.count(row) > 1:
            issues.append("repeated")
        if issues:
            want[row] = issues
    got = {tuple(r[:4]): list(r["issues"]) for r in quality.validate_releases(spark, root).collect()}
    assert got == want


def test_own_baseline_chi2_on_hand_case(spark):
    releases = spark.createDataFrame(RELEASES, "subreddit string, year int, month int, day int")
    posts = spark.createDataFrame(POSTS, "id string, subreddit string, year int, month int, num_comments bigint")
    calendar = release_calendar(releases)
    post_rollup = rollup.source_rollup(posts, "submissions", "num_comments")
    table = totals.contingency_table(
        totals.previous_month_totals_own(post_rollup, calendar), totals.release_month_totals(post_rollup, calendar)
    ).withColumn("release", F.col("subreddit"))
    got = chi_square.chi2_independence(table, [], "period", "release", "observed").first()
    stat, dof, p = chi2_test([[4, 7], [15, 20]])
    assert got["dof"] == dof == 1
    assert got["statistic"] == pytest.approx(stat) and got["p_value"] == pytest.approx(p)


def test_stream_comparison_after_restart_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    posts = tables.posts(spark, root)
    base = run_folder(spark, f"test-stream-comparison-{uuid.uuid4().hex[:6]}")
    incoming = f"{base}/incoming"
    calendar = release_calendar(tables.releases(spark, root))
    posts.where(F.col("year") < 2020).repartition(3).write.mode("append").parquet(incoming)
    first_stream = streaming.file_stream(spark, incoming, posts.schema, files_per_batch=2)
    streaming.maintain_release_comparison(spark, first_stream, calendar, base, f"{base}/ckpt")
    posts.where(~(F.col("year") < 2020) | F.col("year").isNull()).repartition(3).write.mode("append").parquet(incoming)
    for _restart in range(2):
        stream = streaming.file_stream(spark, incoming, posts.schema, files_per_batch=2)
        streaming.maintain_release_comparison(spark, stream, calendar, base, f"{base}/ckpt")
    got = spark.read.parquet(f"{base}/result").select("subreddit", "release_total_comments", "previous_total_comments")
    want = analysis.release_comparison(spark, root).collect()
    assert len(want) > 5 and as_multiset(got.collect()) == as_multiset(want)
