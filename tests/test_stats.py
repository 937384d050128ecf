"""Grouped Mann-Whitney U and chi-square operators against known cases and brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from impactlens.operators import chi_square, mann_whitney
from impactlens.plans import analysis
from tests.brute import chi2_test, mann_whitney_less

U_CASES = [
    ([1], [2], 0, "exact", 0.5),
    ([1, 2, 3], [4, 5, 6], 0, "exact", 0.05),
    ([4, 5, 6], [1, 2, 3], 9, "exact", 1.0),
    ([3, 9, 14, 20], [11, 25, 31, 40, 52], 2, "exact", 0.0317460317),
    ([1, 2, 2, 4], [2, 4, 5, 7], 2.5, "asymptotic", 0.0683291239),
    ([5, 5], [5, 5, 5], 3, "asymptotic", 1.0),
    (list(range(1, 16, 2)), list(range(4, 21, 2)), 21, "exact", 0.0835870012),
    (list(range(1, 18, 2)), list(range(4, 21, 2)), 28, "asymptotic", 0.1446574162),
]


def samples_frame(spark, cases):
    rows = []
    for g, (x, y, *_rest) in enumerate(cases):
        rows += [(g, "before", float(v)) for v in x] + [(g, "after", float(v)) for v in y]
    return spark.createDataFrame(rows, "g int, period string, count double")


def test_u_cases(spark):
    got = {
        r["g"]: r
        for r in mann_whitney.mann_whitney(samples_frame(spark, U_CASES), ["g"]).collect()
    }
    for g, (_x, _y, u, method, p) in enumerate(U_CASES):
        assert got[g]["u"] == u
        assert got[g]["method"] == method
        assert got[g]["p_value"] == pytest.approx(p, abs=1e-9)


def test_two_sided_doubles_smaller_tail(spark):
    df = samples_frame(spark, U_CASES)
    less = {r["g"]: r["p_value"] for r in mann_whitney.mann_whitney(df, ["g"]).collect()}
    greater = {r["g"]: r["p_value"] for r in mann_whitney.mann_whitney(df, ["g"], alternative="greater").collect()}
    both = {r["g"]: r["p_value"] for r in mann_whitney.mann_whitney(df, ["g"], alternative="two-sided").collect()}
    for g in less:
        assert both[g] == pytest.approx(min(1.0, 2 * min(less[g], greater[g])), abs=1e-12)


def test_exact_null_distribution_coefficients(spark):
    df = spark.createDataFrame([(3, 4)], "m int, n int").select(F.expr(mann_whitney._NULL_DISTRIBUTION).alias("c"))
    assert [int(v) for v in df.first()["c"]] == [1, 1, 2, 3, 4, 4, 5, 4, 4, 3, 2, 1, 1]


def test_empty_side_gives_nulls(spark):
    df = spark.createDataFrame([(1, "after", 3.0), (1, "after", 4.0)], "g int, period string, count double")
    row = mann_whitney.mann_whitney(df, ["g"]).first()
    assert (row["n1"], row["n2"], row["u"], row["p_value"], row["method"]) == (0, 2, None, None, None)


@pytest.mark.parametrize(
    "before, after, statistic, dof, p",
    [
        ([10, 10, 20], [20, 20, 20], 2.7777777778, 2, 0.2493522088),
        ([12, 5], [7, 16], 4.8122864707, 1, 0.0282575285),
        ([10, 10], [10, 11], 0.0, 1, 1.0),
        ([10, 20, 30, 40], [15, 15, 35, 20], 7.5993104934, 3, 0.0550609032),
    ],
)
def test_chi2_cases(spark, before, after, statistic, dof, p):
    rows = [("before", i, v) for i, v in enumerate(before)] + [("after", i, v) for i, v in enumerate(after)]
    df = spark.createDataFrame(rows, "period string, release int, observed bigint")
    got = chi_square.chi2_independence(df, [], "period", "release", "observed").first()
    assert got["statistic"] == pytest.approx(statistic, abs=1e-9)
    assert got["dof"] == dof
    assert got["p_value"] == pytest.approx(p, abs=1e-9)


def test_chi2_expected_margins(spark):
    rows = [("before", 0, 10), ("before", 1, 10), ("before", 2, 20), ("after", 0, 20), ("after", 1, 20), ("after", 2, 20)]
    df = spark.createDataFrame(rows, "period string, release int, observed bigint")
    cells = {(r["period"], r["release"]): r["expected"] for r in chi_square.chi2_expected(df, [], "period", "release", "observed").collect()}
    assert [cells[("before", i)] for i in range(3)] == pytest.approx([12, 12, 16])
    assert [cells[("after", i)] for i in range(3)] == pytest.approx([18, 18, 24])


def test_chi2_empty_table_is_one_null_row(spark):
    df = spark.createDataFrame([], "period string, release int, observed bigint")
    rows = chi_square.chi2_independence(df, [], "period", "release", "observed").collect()
    assert len(rows) == 1 and rows[0]["statistic"] is None and rows[0]["p_value"] is None


def _samples_by_group(activity_rows):
    groups = {}
    for r in activity_rows:
        key = (r["subreddit"], r["release_year"], r["release_month"], r["release_day"], r["source"])
        side = groups.setdefault(key, ([], []))
        (side[0] if r["period"] == "before" else side[1]).append(r["count"])
    return groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_u_tests_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    groups = _samples_by_group(analysis.monthly_activity(spark, root).collect())
    results = analysis.mann_whitney_monthly(spark, root).collect()
    assert results
    for r in results:
        x, y = groups.get((r["subreddit"], r["year"], r["month"], r["day"], r["source"]), ([], []))
        u, p, method = mann_whitney_less(x, y)
        assert (r["n1"], r["n2"]) == (len(x), len(y))
        assert r["u"] == u and r["method"] == method
        assert (r["p_value"] is None) == (p is None)
        if p is not None:
            assert r["p_value"] == pytest.approx(p, abs=1e-9)


def test_chi2_jobs_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cells = analysis.contingency_table(spark, root).collect()
    releases = sorted({(c["subreddit"], c["year"], c["month"], c["day"]) for c in cells})
    table = [
        [next(c["observed"] for c in cells if (c["subreddit"], c["year"], c["month"], c["day"]) == k and c["period"] == p) for k in releases]
        for p in ("before", "after")
    ]
    stat, dof, p = chi2_test(table)
    got = analysis.chi2_independence(spark, root).first()
    assert got["dof"] == dof
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, abs=1e-12)


@pytest.mark.parametrize(
    "job, measure",
    [
        (analysis.mann_whitney_monthly_comment_sum, "num_comments"),
        (analysis.mann_whitney_monthly_score_sum, "score"),
    ],
)
def test_monthly_sum_u_tests_match_brute_force(spark, data_dir, job, measure):
    from impactlens.sources import tables

    root = f"{data_dir}/sf0.01"
    sums = {}
    for r in tables.posts(spark, root).select("subreddit", "year", "month", measure).collect():
        if None in (r["subreddit"], r["year"], r["month"]) or r[measure] is None:
            continue
        key = (r["subreddit"], r["year"] * 12 + r["month"])
        sums[key] = sums.get(key, 0) + r[measure]
    releases = {tuple(r) for r in tables.releases(spark, root).collect() if r["year"] is not None and r["month"] is not None}
    results = {(r["subreddit"], r["year"], r["month"], r["day"]): r for r in job(spark, root).collect()}
    assert set(results) == releases
    exact = 0
    for name, year, month, day in releases:
        at = year * 12 + month
        x = [v for (s, i), v in sums.items() if s == name and i < at]
        y = [v for (s, i), v in sums.items() if s == name and i >= at]
        u, p, method = mann_whitney_less(x, y)
        got = results[(name, year, month, day)]
        assert (got["n1"], got["n2"], got["u"], got["method"]) == (len(x), len(y), u, method)
        assert (got["p_value"] is None) == (p is None)
        if p is not None:
            assert got["p_value"] == pytest.approx(p, abs=1e-9)
        exact += method == "exact"
    if measure == "score":
        assert exact > 0


@pytest.mark.parametrize(
    "cells, table",
    [
        ([("before", 0, 5), ("before", 1, 3), ("after", 0, 4)], [[5, 3], [4, 0]]),
        ([("before", 0, 10), ("before", 1, 7), ("before", 2, 2), ("after", 0, 3), ("after", 2, 9)], [[10, 7, 2], [3, 0, 9]]),
    ],
)
def test_chi2_counts_absent_cells_as_zero(spark, cells, table):
    df = spark.createDataFrame(cells, "period string, release int, observed bigint")
    got = chi_square.chi2_independence(df, [], "period", "release", "observed").first()
    stat, dof, p = chi2_test(table)
    assert got["dof"] == dof
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, abs=1e-12)


def test_keyed_chi2_keeps_tables_with_null_keys(spark):
    rows = [(None, "before", 0, 12), (None, "before", 1, 5), (None, "after", 0, 7), (None, "after", 1, 16),
            ("t", "before", 0, 10), ("t", "before", 1, 10), ("t", "after", 0, 10), ("t", "after", 1, 11)]
    df = spark.createDataFrame(rows, "k string, period string, release int, observed bigint")
    got = {r["k"]: r for r in chi_square.chi2_independence(df, ["k"], "period", "release", "observed").collect()}
    assert got[None]["statistic"] == pytest.approx(4.8122864707, abs=1e-9)
    assert got["t"]["statistic"] == pytest.approx(0.0) and got["t"]["p_value"] == pytest.approx(1.0)
