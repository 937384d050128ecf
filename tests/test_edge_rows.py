"""Rows and totals at the edges of what a job may meet."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from impactlens.functions.activity import name_key
from impactlens.functions.dates import epoch_text_seconds, utc_day
from impactlens.operators.authors import approx_distinct_authors_monthly
from impactlens.operators.calendar import calendar_from_payloads
from impactlens.operators.chi_square import chi2_independence
from impactlens.operators.quality import post_rules
from impactlens.plans import activity

#: Lines made up for this test; only the first three are one complete object.
LINES = [
    '{"id":"a"}',
    ' {"id":"b","more":{"x":[1,"}"]}} \t',
    "{}",
    '{"id":"a"} junk',
    '{"id":"a"} {"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    "{'id':'a'}",
    '{"id":"a"}}',
    '{"id":"a"}]',
    '{"id":"a"}],[{"id":"b"}',
    "[1]",
    "5",
    '{"id":',
]


def test_payload_with_trailing_text_gives_no_date(spark):
    document = '{"data":{"aired":{"from":"2020-01-05"}}}'
    rows = [(1, "s", document), (2, "s", document + " x")]
    dates = calendar_from_payloads(spark.createDataFrame(rows, "title_id long, subreddit string, payload string"))
    assert {row.title_id: row.aired_from for row in dates.collect()} == {1: "2020-01-05", 2: None}


def test_epochs_outside_the_calendar_have_no_day(spark):
    texts = {"1601683200.0": datetime.date(2020, 10, 3), "1601683200000000": None, "1" * 30: None, "12\n": None, None: None}
    frame = spark.createDataFrame([(text,) for text in texts], "created_utc string")
    rows = frame.select("created_utc", utc_day(epoch_text_seconds(F.col("created_utc"))).alias("day")).collect()
    assert {row.created_utc: row.day for row in rows} == texts


def test_names_match_without_white_space_and_case(spark):
    frame = spark.createDataFrame([("Abc\t",), (" abc\n",), ("ΑΣ",), ("ας",)], "name string")
    assert [row[0] for row in frame.select(name_key(F.col("name"))).collect()] == ["abc", "abc", "ασ", "ασ"]


def test_estimates_of_small_groups_are_close(spark):
    rows = spark.range(300_000).select(
        F.lit("comments").alias("source"),
        F.concat(F.lit("s"), F.col("id") % 3000).alias("subreddit"),
        F.lit(2020).alias("year"),
        F.lit(1).alias("month"),
        F.concat(F.lit("author"), "id").alias("author"),
    )
    assert approx_distinct_authors_monthly(rows).where("abs(authors - 100) > 2").count() == 0


def test_chi_square_of_very_large_totals(spark):
    draw = random.Random(1)
    cells = {(r, c): 2 * 10**12 + draw.randrange(10**6) for r in range(2) for c in range(3)}
    total = sum(cells.values())
    want = 0.0
    for (r, c), seen in cells.items():
        row, column = sum(cells[r, k] for k in range(3)), cells[0, c] + cells[1, c]
        want += (seen * total - row * column) ** 2 / (total * row * column)
    frame = spark.createDataFrame([(str(r), str(c), n) for (r, c), n in cells.items()], "r string, c string, n long")
    assert chi2_independence(frame, [], "r", "c", "n").first().statistic == pytest.approx(want, rel=1e-3)


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    root, split = f"{data_dir}/sf0.01", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    whole = sorted(map(str, activity.sampled_release_comparison(spark, root).collect()))
    try:
        spark.conf.set(split, "20k")
        assert sorted(map(str, activity.sampled_release_comparison(spark, root).collect())) == whole
    finally:
        spark.conf.set(split, before)


def test_times_beyond_64_bits_count_as_wrongly_offset(spark):
    rows = [(28_800, "0"), (0, "9" * 30), (-(2**63), "1"), (None, "9" * 30), (1, "junk")]
    posts = spark.createDataFrame(rows, "created long, created_utc string")
    assert posts.where(post_rules()["created_offset"]).count() == 2
