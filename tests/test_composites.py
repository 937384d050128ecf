"""Composite jobs against plain-Python versions of their parts."""

from __future__ import annotations

import json

import pytest

from impactlens.plans import analysis, storage
from impactlens.sources import tables
from impactlens.sources.schemas import SOURCES
from impactlens.streaming import jobs as streaming
from tests.brute import chi2_test, mann_whitney_less


def samples(spark, root):
    groups = {}
    for r in analysis.monthly_activity(spark, root).collect():
        key = (r["subreddit"], r["release_year"], r["release_month"], r["release_day"], r["source"])
        side = groups.setdefault(key, ([], []))
        (side[0] if r["period"] == "before" else side[1]).append(r["count"])
    return groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_sided_job(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    groups = samples(spark, root)
    for r in analysis.mann_whitney_two_sided(spark, root).collect():
        x, y = groups.get((r["subreddit"], r["year"], r["month"], r["day"], r["source"]), ([], []))
        u, p_less, method = mann_whitney_less(x, y)
        if p_less is None:
            assert r["p_value"] is None and r["u"] is None
            continue
        _, p_greater, _ = mann_whitney_less(y, x)
        assert (r["u"], r["method"]) == (u, method)
        assert r["p_value"] == pytest.approx(min(1.0, 2 * min(p_less, p_greater)), abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_impact_combines_the_tests(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = analysis.release_impact(spark, root).collect()
    u_tests = {(r["subreddit"], r["year"], r["month"], r["day"], r["source"]): r for r in analysis.mann_whitney_monthly(spark, root).collect()}
    chi = analysis.chi2_independence(spark, root).first()
    releases = {tuple(r) for r in tables.releases(spark, root).collect()}
    assert len(rows) == 2 * len(releases) + 1
    for r in rows:
        if r["test"] == "chi2":
            assert (r["statistic"], r["p_value"]) == (pytest.approx(chi["statistic"]), pytest.approx(chi["p_value"]))
            continue
        key = (r["subreddit"], r["year"], r["month"], r["day"], r["source"])
        want = u_tests.get(key)
        if want is None:
            assert (r["year"] is None or r["month"] is None) and r["statistic"] is None
        else:
            assert r["statistic"] == want["u"] and r["p_value"] == want["p_value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_impact_summary(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    groups = samples(spark, root)
    p = {(r["subreddit"], r["year"], r["month"], r["day"], r["source"]): r["p_value"] for r in analysis.mann_whitney_monthly(spark, root).collect()}
    for r in analysis.release_impact_summary(spark, root).collect():
        release = (r["subreddit"], r["year"], r["month"], r["day"])
        for prefix, source in (("post", "submissions"), ("reply", "comments")):
            x, y = groups.get(release + (source,), ([], []))
            assert (r[f"{prefix}_months_before"], r[f"{prefix}_months_after"]) == (len(x), len(y))
            assert r[f"{prefix}_mean_before"] == (pytest.approx(sum(x) / len(x)) if x else None)
            assert r[f"{prefix}_mean_after"] == (pytest.approx(sum(y) / len(y)) if y else None)
            assert r[f"{prefix}_p"] == p[release + (source,)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_own_baseline_chi2_job(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sums = {}
    for r in tables.posts(spark, root).select("subreddit", "year", "month", "num_comments").collect():
        if None not in (r["subreddit"], r["year"], r["month"]) and r["num_comments"] is not None:
            key = (r["subreddit"], r["year"], r["month"])
            sums[key] = sums.get(key, 0) + r["num_comments"]
    columns = []
    for name, y, m, d in {tuple(r) for r in tables.releases(spark, root).collect()}:
        if y is None or m is None or d is None or not 1 <= d <= 10:
            continue
        prev = (y - 1, 12) if m == 1 else (y, m - 1)
        before, after = sums.get((name, *prev)), sums.get((name, y, m))
        if before is not None and after is not None:
            columns.append((before, after))
    got = analysis.chi2_own_baseline(spark, root).first()
    if not columns:
        assert got["statistic"] is None and got["dof"] is None
        return
    stat, dof, pv = chi2_test([[c[0] for c in columns], [c[1] for c in columns]])
    assert got["dof"] == dof
    assert got["statistic"] == (None if stat is None else pytest.approx(stat, rel=1e-9))


def python_latest(rows, order):
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        rank = tuple((v is not None, v if v is not None else 0) for v in (r[c] for c in order))
        if r["id"] not in best or rank > best[r["id"]][0]:
            best[r["id"]] = (rank, r)
    return {i: v[0] for i, v in best.items()}


def test_dedupe_submissions_picks_latest_version(spark, data_dir):
    root = f"{data_dir}/odd"
    order = ["retrieved_on", "num_comments", "score"]
    want = python_latest(tables.posts(spark, root).collect(), order)
    got = storage.dedupe_submissions_latest(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        assert tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order) == want[r["id"]]


def test_stream_upsert_equals_batch_dedupe(spark, data_dir):
    root = f"{data_dir}/odd"
    streamed = streaming.stream_upsert_comments(spark, root).collect()
    batch = storage.dedupe_comments_latest(spark, root).collect()
    assert sorted(map(tuple, streamed), key=repr) == sorted(map(tuple, batch), key=repr)
