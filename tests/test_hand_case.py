"""A hand-sized calendar and post table covering the calendar's edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from impactlens.operators import comparison, mann_whitney, rollup, totals
from impactlens.operators.calendar import release_calendar

RELEASES = [
    ("A", 2020, 10, 3), ("A", 2020, 10, 3),  # listed twice: removed once
    ("B", 2021, 1, 10),  # last day inside the cutoff; year rolls back
    ("C", 2021, 4, 11),  # first day past the cutoff
    ("D", 2021, 10, 7),  # nothing before the release
]
POSTS = [
    ("p01", "A", 2020, 3, 1), ("p02", "A", 2020, 9, 4), ("p03", "A", 2020, 9, None),
    ("p04", "A", 2020, 10, 10), ("p05", "A", 2020, 10, 0), ("p06", "A", 2020, 10, 5),
    ("p07", "B", 2020, 9, 100), ("p08", "B", 2020, 12, 7), ("p09", "B", 2021, 1, 20),
    ("p10", "C", 2021, 3, 3), ("p11", "C", 2021, 4, 9), ("p12", "D", 2021, 10, 6),
    ("p13", "a", 2020, 10, 50),  # differs only in case: matches nothing
    ("p14", "A", None, None, 8),  # no month: on neither side
]


@pytest.fixture()
def frames(spark):
    releases = spark.createDataFrame(RELEASES, "subreddit string, year int, month int, day int")
    posts = spark.createDataFrame(POSTS, "id string, subreddit string, year int, month int, num_comments bigint")
    return release_calendar(releases), rollup.source_rollup(posts, "submissions", "num_comments")


def by_release(df):
    return {r["subreddit"]: r["total"] for r in df.collect()}


def test_calendar_previous_months(frames):
    calendar, _ = frames
    got = {r["subreddit"]: (r["previous_year"], r["previous_month"]) for r in calendar.collect()}
    assert calendar.count() == 4
    assert got == {"A": (2020, 9), "B": (2020, 12), "C": (-1, -1), "D": (2021, 9)}


def test_comparison_counts_and_sums(frames):
    calendar, posts = frames
    counts = {r[0]: (r[1], r[2]) for r in comparison.release_comparison(posts, calendar, "count").collect()}
    sums = {r[0]: (r[1], r[2]) for r in comparison.release_comparison(posts, calendar, "sum").collect()}
    assert counts == {"A": (3, 1), "B": (1, 1)}
    assert sums == {"A": (15, 4), "B": (20, 7)}


def test_totals(frames):
    calendar, posts = frames
    assert by_release(totals.previous_month_totals_pooled(posts, calendar)) == {"A": 4, "B": 107, "C": None, "D": None}
    assert by_release(totals.previous_month_totals_own(posts, calendar)) == {"A": 4, "B": 7, "C": None, "D": None}
    assert by_release(totals.release_month_totals(posts, calendar)) == {"A": 15, "B": 20, "C": 9, "D": 6}


def test_monthly_sides_and_u_tests(frames):
    calendar, posts = frames
    activity = rollup.monthly_activity(posts, calendar)
    sides = {}
    for r in activity.orderBy("year", "month").collect():
        sides.setdefault((r["subreddit"], r["period"]), []).append(r["count"])
    assert sides == {
        ("A", "before"): [1, 2], ("A", "after"): [3],
        ("B", "before"): [1, 1], ("B", "after"): [1],
        ("C", "before"): [1], ("C", "after"): [1],
        ("D", "after"): [1],
    }
    keys = ["subreddit", "release_year", "release_month", "release_day", "source"]
    got = {r["subreddit"]: (r["u"], r["p_value"]) for r in mann_whitney.mann_whitney(activity, keys).collect()}
    assert got["A"] == (0.0, pytest.approx(1 / 3))
    assert got["B"] == (1.0, pytest.approx(1.0))
    assert got["C"] == (0.5, pytest.approx(1.0))
    assert got["D"] == (None, None)


def test_flagship_plan_has_no_python_or_cartesian_product(frames):
    calendar, posts = frames
    plan = comparison.release_comparison(posts, F.broadcast(calendar), "count")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filters(spark):
    from impactlens.operators import filters

    releases = release_calendar(spark.createDataFrame(RELEASES, "subreddit string, year int, month int, day int"))
    posts = spark.createDataFrame(POSTS, "id string, subreddit string, year int, month int, num_comments bigint")

    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(filters.filter_entity(posts, "a")) == ["p13"]
    assert ids(filters.filter_entities_in(posts, releases)) == sorted(set(ids(posts)) - {"p13"})
    assert filters.filter_entities_in(posts, releases).columns == posts.columns
    assert ids(filters.filter_years(posts, [2020], 2021)) == [p[0] for p in POSTS if p[2] is not None and p[0] != "p14"]
    assert ids(filters.filter_years(posts, [2021])) == ["p09", "p10", "p11", "p12"]
    assert ids(filters.filter_months(posts, [9, 12])) == ["p02", "p03", "p07", "p08"]
    assert ids(filters.filter_release_month(posts, "A", 2020, 10)) == ["p04", "p05", "p06"]
    assert ids(filters.filter_before_release(posts, releases)) == ["p01", "p02", "p03", "p07", "p08", "p10"]
    assert ids(filters.filter_from_release(posts, releases)) == ["p04", "p05", "p06", "p09", "p11", "p12"]
    assert ids(filters.join_release_month(posts, releases)) == ["p04", "p05", "p06", "p09", "p11", "p12"]
    assert ids(filters.join_previous_month(posts, releases)) == ["p02", "p03", "p08"]
