"""Trend fits and change points against numpy least squares and exhaustive splits."""

from __future__ import annotations

import numpy as np
import pytest

from impactlens.plans import activity, analysis


def series(spark, root):
    out = {}
    for r in analysis.monthly_activity(spark, root).collect():
        key = (r["subreddit"], r["release_year"], r["release_month"], r["release_day"], r["source"])
        out.setdefault(key, []).append((r["year"] * 12 + r["month"], r["count"], r["period"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trend_counterfactual_matches_lstsq(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    points = series(spark, root)
    for r in activity.trend_counterfactual(spark, root).collect():
        key = (r["subreddit"], r["year"], r["month"], r["day"], r["source"])
        pts = points.get(key, [])
        before = [(t, c) for t, c, p in pts if p == "before"]
        rel = r["year"] * 12 + r["month"]
        observed = sum(c for t, c, _ in pts if t == rel)
        assert r["n_before"] == len(before) and r["observed"] == observed
        if len(before) < 3:
            assert r["a"] is None and r["predicted"] is None and r["excess"] is None
            continue
        t = np.array([p[0] for p in before], dtype=float)
        y = np.array([p[1] for p in before], dtype=float)
        b, a = np.polyfit(t, y, 1)
        assert r["b"] == pytest.approx(b, rel=1e-6, abs=1e-8)
        assert r["predicted"] == pytest.approx(a + b * rel, rel=1e-6, abs=1e-6)
        assert r["excess"] == pytest.approx(observed - (a + b * rel), rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_interrupted_time_series_matches_lstsq(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    points = series(spark, root)
    checked = 0
    for r in activity.interrupted_time_series(spark, root).collect():
        key = (r["subreddit"], r["year"], r["month"], r["day"], r["source"])
        rel = r["year"] * 12 + r["month"]
        pts = points.get(key, [])
        post = [1.0 if p == "after" else 0.0 for _, _, p in pts]
        assert (r["n_before"], r["n_after"]) == (post.count(0.0), post.count(1.0))
        if post.count(0.0) < 3 or post.count(1.0) < 3:
            assert r["level_change"] is None and r["slope_change"] is None
            continue
        s = np.array([t - rel for t, _, _ in pts], dtype=float)
        d = np.array(post)
        x = np.column_stack([np.ones_like(s), s, d, s * d])
        coef, *_ = np.linalg.lstsq(x, np.array([c for _, c, _ in pts], dtype=float), rcond=None)
        got = [r["b0"], r["b1"], r["level_change"], r["slope_change"]]
        assert got == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
        checked += 1
    assert checked


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changepoint_matches_exhaustive_search(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = {}
    for r in analysis.monthly_rollup(spark, root).collect():
        if r["source"] == "comments":
            counts.setdefault(r["subreddit"], {})[r["year"] * 12 + r["month"]] = r["n_rows"]
    want = {}
    for name, by_month in counts.items():
        lo, hi = min(by_month), max(by_month)
        y = [float(by_month.get(i, 0)) for i in range(lo, hi + 1)]
        if len(y) < 6:
            continue
        best = None
        for k in range(3, len(y) - 2):
            a, b = np.array(y[:k]), np.array(y[k:])
            sse = float(((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum())
            if best is None or sse < best[0] - 1e-6:
                best = (sse, k, a.mean(), b.mean())
        idx = lo + best[1]
        want[name] = ((idx - 1) // 12, idx - ((idx - 1) // 12) * 12, best[2], best[3], best[0])
    got = {r["subreddit"]: tuple(r[1:]) for r in activity.activity_changepoint(spark, root).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        assert got[name][:2] == w[:2]
        assert list(got[name][2:]) == pytest.approx(list(w[2:]), rel=1e-9, abs=1e-6)
