"""Properties of the tests and jobs: agreement with brute force on random
samples, the U symmetry law, p-values in [0, 1], and results that do not
depend on how the input is partitioned."""

from __future__ import annotations

import random

import pytest

from impactlens.operators import mann_whitney
from impactlens.plans import analysis, activity
from tests.brute import mann_whitney_less
from tests.compare import as_multiset


def random_groups(seed: int, groups: int = 150):
    rng = random.Random(seed)
    cases = []
    for _ in range(groups):
        n1, n2 = rng.randint(0, 7), rng.randint(0, 9)
        spread = rng.choice([3, 10, 1000])
        cases.append(([rng.randint(0, spread) for _ in range(n1)], [rng.randint(0, spread) for _ in range(n2)]))
    return cases


def test_u_tests_on_random_samples(spark):
    cases = random_groups(7)
    rows = []
    for g, (x, y) in enumerate(cases):
        rows += [(g, "before", float(v)) for v in x] + [(g, "after", float(v)) for v in y]
        rows += [(g + 10_000, "before", float(v)) for v in y] + [(g + 10_000, "after", float(v)) for v in x]
    df = spark.createDataFrame(rows, "g int, period string, count double")
    got = {r["g"]: r for r in mann_whitney.mann_whitney(df, ["g"]).collect()}
    for g, (x, y) in enumerate(cases):
        if not x and not y:
            continue
        u, p, method = mann_whitney_less(x, y)
        r = got[g]
        assert (r["u"], r["method"]) == (u, method)
        if p is None:
            assert r["p_value"] is None
            continue
        assert 0.0 <= r["p_value"] <= 1.0
        assert r["p_value"] == pytest.approx(p, abs=1e-9)
        assert r["u"] + got[g + 10_000]["u"] == len(x) * len(y)


@pytest.mark.parametrize(
    "job",
    [analysis.release_comparison, analysis.mann_whitney_monthly, analysis.previous_month_totals_pooled,
     activity.distinct_authors_before_after, activity.top_posts_release_month],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = f"{data_dir}/sf0.1"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(as_multiset(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1] and results[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sides_split_every_dated_row_once(spark, data_dir, folder):
    from impactlens.sources import tables

    root = f"{data_dir}/{folder}"
    rows = {}
    for source, df in (("submissions", tables.posts(spark, root)), ("comments", tables.replies(spark, root))):
        for r in df.where("subreddit IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL").groupBy("subreddit").count().collect():
            rows[(source, r["subreddit"])] = r["count"]
    covered = {}
    for r in analysis.monthly_activity(spark, root).collect():
        key = (r["subreddit"], r["release_year"], r["release_month"], r["release_day"], r["source"])
        covered[key] = covered.get(key, 0) + r["count"]
    assert covered
    for (name, _y, _m, _d, source), total in covered.items():
        assert total == rows[(source, name)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_expected_counts_keep_the_margins(spark, data_dir, folder):
    cells = analysis.chi2_expected(spark, f"{data_dir}/{folder}").collect()
    assert cells
    for side in ("period", "release"):
        groups = {}
        for c in cells:
            key = c["period"] if side == "period" else (c["subreddit"], c["year"], c["month"], c["day"])
            o, e = groups.get(key, (0, 0.0))
            groups[key] = (o + c["observed"], e + c["expected"])
        for o, e in groups.values():
            assert e == pytest.approx(o, rel=1e-9)
