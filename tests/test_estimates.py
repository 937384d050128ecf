"""Approximate and sampled jobs stay within their stated error bounds."""

from __future__ import annotations

import math

from impactlens.plans import activity, analysis
from impactlens.sources import tables


def test_distinct_authors_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {}
    for source, df in (("submissions", tables.posts(spark, root)), ("comments", tables.replies(spark, root))):
        for r in df.select("subreddit", "year", "month", "author").collect():
            if None in (r["subreddit"], r["year"], r["month"], r["author"]) or r["author"] == "[deleted]":
                continue
            exact.setdefault((source, r["subreddit"], r["year"], r["month"]), set()).add(r["author"])
    got = {tuple(r[:4]): r["authors"] for r in activity.approx_distinct_authors_monthly(spark, root).collect()}
    assert set(got) == set(exact)
    within = 0
    for key, authors in exact.items():
        n, e = len(authors), got[key]
        assert abs(e - n) <= max(0.15 * n, 2 if n <= 100 else 0)
        if n <= 100:
            assert abs(e - n) <= 2
        within += abs(e - n) <= 0.05 * n
    assert within >= 0.99 * len(exact)


def test_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    values = {}
    for r in tables.posts(spark, root).select("subreddit", "num_comments").collect():
        if r["subreddit"] is not None and r["num_comments"] is not None:
            values.setdefault(r["subreddit"], []).append(r["num_comments"])
    rows = activity.approx_num_comments_quantiles(spark, root).collect()
    assert {r["subreddit"] for r in rows} == set(values)
    for r in rows:
        ordered = sorted(values[r["subreddit"]])
        n = len(ordered)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in ok)


def test_top_threads_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    counts = {}
    for r in tables.replies(spark, root).select("link_id").collect():
        if r["link_id"] is not None:
            counts[r["link_id"]] = counts.get(r["link_id"], 0) + 1
    total = sum(counts.values())
    rows = activity.approx_top_threads(spark, root).collect()
    assert len(rows) <= 100 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert counts[r["link_id"]] <= r["replies"] <= counts[r["link_id"]] + 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    listed = {r["link_id"] for r in rows}
    assert all(k in listed for k, c in counts.items() if c > hundredth + 0.001 * total)
    assert [r["replies"] for r in rows] == sorted((r["replies"] for r in rows), reverse=True)


def test_sampled_comparison_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    f = 0.1
    exact = {r["subreddit"]: r for r in analysis.release_comparison(spark, root).collect()}
    for r in activity.sampled_release_comparison(spark, root).collect():
        want = exact[r["subreddit"]]
        for col in ("release_total_comments", "previous_total_comments"):
            c = want[col]
            assert abs(r[col] - c) <= 4 * math.sqrt(c * (1 - f) / f) + 1 / f
    again = activity.sampled_release_comparison(spark, root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, activity.sampled_release_comparison(spark, root).collect()))
