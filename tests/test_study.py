"""The study's overall answers against plain Python over the same rows."""

from __future__ import annotations

import itertools
import json
import math
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from impactlens.operators import resampling
from impactlens.operators.discoveries import false_discoveries
from impactlens.operators.signed_rank import signed_rank_test
from impactlens.plans import analysis, extract, study
from impactlens.sources import tables
from impactlens.streaming import jobs as streaming
from impactlens.workspace import run_folder
from tests.compare import as_multiset, rows_match

FOLDERS = ["odd", "sf0.1"]
TABLES = {"submissions": tables.posts, "comments": tables.replies}


@pytest.fixture(scope="module")
def months(spark, data_dir):
    """Rows per (source, community, month number) of each folder, and its distinct dated releases."""
    found = {}
    for folder in FOLDERS:
        counts = Counter()
        for source, read in TABLES.items():
            rows = read(spark, f"{data_dir}/{folder}").groupBy("subreddit", "year", "month").count().collect()
            counts.update({(source, r.subreddit, r.year * 12 + r.month): r["count"] for r in rows if None not in tuple(r)})
        releases = [tuple(r) for r in tables.releases(spark, f"{data_dir}/{folder}").distinct().collect()]
        found[folder] = counts, releases
    return found


def dated(releases):
    return [r for r in releases if r[1] is not None and r[2] is not None]


def plain_signed_rank(changes):
    moved = [d for d in changes if d]
    sizes = sorted(map(abs, moved))
    rank = {s: statistics.mean(i for i, t in enumerate(sizes, 1) if t == s) for s in set(sizes)}
    w, middle = sum(rank[abs(d)] for d in moved if d > 0), len(moved) * (len(moved) + 1) / 4
    sums = [sum(chosen) for chosen in itertools.product(*((0, rank[abs(d)]) for d in moved))]
    return w, sum(abs(s - middle) >= abs(w - middle) for s in sums) / len(sums) if moved else None


def test_signed_rank_counts_all_sign_choices(spark):
    groups = {"a": [3, -1, 4, 1, -5, 9, 2, 6, 0, 5, 3, 0], "b": [0, 0], "c": [2], "d": [-1, -1, 1, 1, -1, 2]}
    rows = [(k, 10, 10 + d) for k, changes in groups.items() for d in changes] + [("a", None, 1)]
    got = {r.k: r for r in signed_rank_test(spark.createDataFrame(rows, "k string, x bigint, y bigint"), ["k"], "x", "y").collect()}
    for key, changes in groups.items():
        w, p = plain_signed_rank(changes)
        assert (got[key].pairs, got[key].w, got[key].p_value) == (len(changes), w, pytest.approx(p))
        assert (got[key].risen, got[key].fallen) == (sum(d > 0 for d in changes), sum(d < 0 for d in changes))


def test_signed_rank_of_large_groups_is_near_the_exact_value(spark, monkeypatch):
    rows = [(1, 0, d) for d in [*range(-20, 25), 3, 3, 3]]
    pairs = spark.createDataFrame(rows, "k int, x bigint, y bigint")
    exact = signed_rank_test(pairs, ["k"], "x", "y").first().p_value
    monkeypatch.setattr("impactlens.operators.signed_rank.EXACT_MAX_PAIRS", 10)
    assert signed_rank_test(pairs, ["k"], "x", "y").first().p_value == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize("folder", FOLDERS)
def test_overall_test_uses_all_compared_communities(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.source: r for r in study.overall_release_test(spark, root).collect()}
    for source, job in (("submissions", analysis.release_comparison), ("comments", analysis.reply_release_comparison)):
        changes = [r[1] - r[2] for r in job(spark, root).collect()]
        assert got[source].communities == len(changes) and got[source].risen == sum(d > 0 for d in changes)
        if len([d for d in changes if d]) <= 15:
            assert (got[source].w, got[source].p_value) == pytest.approx(plain_signed_rank(changes))


def plain_terms(text):
    run, found = "", set()
    for c in text.lower() + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            run += c
            continue
        while run and unicodedata.category(run[0])[0] == "M":
            run = run[1:]
        found.add(run)
        run = ""
    return found - {""}


@pytest.mark.parametrize("folder", FOLDERS)
def test_release_terms(spark, data_dir, months, folder):
    root = f"{data_dir}/{folder}"
    releases = dated(months[folder][1])
    names = {r[0] for r in releases}
    texts = defaultdict(list)
    for r in tables.replies(spark, root).select("subreddit", "year", "month", "body").collect():
        if None not in tuple(r) and r.subreddit in names and r.body not in ("[deleted]", "[removed]"):
            texts[r.subreddit, r.year * 12 + r.month].append(plain_terms(r.body))
    want = []
    for name, year, month, day in releases:
        at = year * 12 + month
        now, past = texts[name, at], [t for (n, m), ts in texts.items() if n == name and m < at for t in ts]
        if not now or not past:
            continue
        a, b = Counter(itertools.chain(*now)), Counter(itertools.chain(*past))
        scored = []
        for term in a:
            if a[term] * len(past) > b[term] * len(now):
                cells = [[a[term], len(now) - a[term]], [b[term], len(past) - b[term]]]
                total = len(now) + len(past)
                columns = [a[term] + b[term], total - a[term] - b[term]]
                g = 2 * sum(o * math.log(o * total / (sum(row) * c)) for row in cells for o, c in zip(row, columns) if o)
                scored.append((-round(g, 6), term.encode(), term))
        want += [(name, year, month, day, i, t, a[t], b[t], -g) for i, (g, _, t) in enumerate(sorted(scored)[:20], 1)]
    got = study.release_terms(spark, root).collect()
    ok, why = rows_match(got, want)
    assert want and ok, why


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_purge_clears_all_versions_once(spark, data_dir, folder):
    rows = {source: read(spark, f"{data_dir}/{folder}") for source, read in TABLES.items()}
    out = run_folder(spark, "test-purge")
    got = as_multiset(study.purge(rows["submissions"], rows["comments"], out).collect())
    want = []
    for source, text in (("submissions", "selftext"), ("comments", "body")):
        versions = defaultdict(list)
        before = rows[source].collect()
        for r in before:
            versions[r.id].append((r.author, r[text]))
        cleared = {}
        for key, items in versions.items():
            if key is not None:
                gone = [any(v[i] == "[deleted]" for v in items) for i in (0, 1)]
                cleared[key] = gone
                counts = [sum(v[i] not in (None, "[deleted]") for v in items) * gone[i] for i in (0, 1)]
                if any(counts):
                    want.append((source, key, *counts))
        expected = []
        for r in before:
            gone, new = cleared.get(r.id, [False, False]), r.asDict()
            for column, flag in (("author", gone[0]), (text, gone[1])):
                new[column] = "[deleted]" if flag and new[column] is not None else new[column]
            expected.append(tuple(new.values()))
        assert as_multiset(spark.read.parquet(f"{out}/{source}").collect()) == as_multiset(expected)
    assert want and got == as_multiset(want)
    again = study.purge(*(spark.read.parquet(f"{out}/{source}") for source in TABLES), run_folder(spark, "test-purge"))
    assert again.collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_control_group_comparison(spark, data_dir, months, folder):
    counts, releases = months[folder]
    names, want = {r[0] for r in releases}, []
    controls = Counter()
    for (source, name, at), n in counts.items():
        if name not in names:
            controls[source, at] += n
    for name, year, month, day in dated(releases):
        for source in TABLES if day is not None and 1 <= day <= 10 else ():
            at = year * 12 + month
            before, after = counts[source, name, at - 1], counts[source, name, at]
            other = controls[source, at - 1], controls[source, at]
            expected = before * other[1] / other[0] if other[0] else None
            want.append((name, year, month, day, source, before, after, *other, expected, after / expected if expected else None))
    ok, why = rows_match(study.control_group_comparison(spark, f"{data_dir}/{folder}").collect(), want)
    assert want and ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_curve(spark, data_dir, months, folder):
    counts, releases = months[folder]
    totals, levels = Counter(), defaultdict(list)
    for (source, _, at), n in counts.items():
        totals[source, at] += n
    for source in TABLES:
        for name, year, month, _ in dated(releases):
            at = year * 12 + month
            shares = {o: counts[source, name, at + o] / totals[source, at + o] for o in range(-12, 13) if totals[source, at + o]}
            early = [share for offset, share in shares.items() if offset < 0]
            if early and sum(early):
                for offset, share in shares.items():
                    levels[source, offset].append(share / statistics.mean(early))
    want = [(*key, len(v), statistics.mean(v), statistics.median(v)) for key, v in levels.items()]
    ok, why = rows_match(study.release_event_curve(spark, f"{data_dir}/{folder}").collect(), want)
    assert want and ok, why


def test_false_discoveries_over_many_ranges(spark):
    draw = np.random.default_rng(3)
    p = [*(draw.uniform(size=200) ** 3).round(2).tolist(), None, 0.0, 1.0]
    tests = spark.createDataFrame(list(enumerate(p)), "i int, p_value double")
    known = [v for v in p if v is not None]
    for row in false_discoveries(tests, level=0.1).collect():
        if row.p_value is None:
            assert row.q_value is None and row.discovery is None
        else:
            want = min(len(known) * v / sum(u <= v for u in known) for v in known if v >= row.p_value)
            assert row.q_value == pytest.approx(want) and row.discovery == (row.q_value <= 0.1)


def test_false_discoveries_of_releases(spark, data_dir):
    root = f"{data_dir}/odd"
    got = study.release_false_discoveries(spark, root).collect()
    tests = analysis.mann_whitney_monthly(spark, root)
    assert as_multiset(r[:6] for r in got) == as_multiset(tests.select("subreddit", "year", "month", "day", "source", "p_value").collect())
    assert all(r.p_value <= r.q_value <= 1 for r in got if r.p_value is not None)


def test_intervals_hold_the_right_share_of_all_resamples(spark):
    before, after = [3, 8, 1, 6, 2], [9, 4, 7, 12]

    def every_mean(v):
        blocks = [[v[(s + k) % len(v)] for k in range(3)] for s in range(len(v))]
        return [statistics.mean((a + b)[: len(v)]) for a in blocks for b in blocks]

    ratios = np.array([a / b for a in every_mean(after) for b in every_mean(before)])
    rows = [(i, before, after) for i in range(6)] + [(9, [], after), (10, None, after)]
    series = spark.createDataFrame(rows, "k bigint, b array<bigint>, a array<bigint>")
    intervals = series.select("k", resampling.ratio_interval(F.col("b"), F.col("a"), F.col("k")).alias("i"))
    got = {r.k: r.i for r in intervals.collect()}
    assert got[9] is None and got[10] is None
    for key in range(6):
        low, high = got[key]
        assert (ratios < low).mean() <= 0.04 and (ratios <= low).mean() >= 0.01
        assert (ratios > high).mean() <= 0.04 and (ratios >= high).mean() >= 0.01
    assert {r.k: r.i for r in intervals.repartition(7).collect()} == got


def test_effects_are_ratios_of_means(spark, data_dir, months):
    counts, releases = months["odd"]
    got = {tuple(r[:5]): r for r in study.release_effect_intervals(spark, f"{data_dir}/odd").collect()}
    assert len(got) == 2 * len(dated(releases))
    for (name, year, month, _, source), row in got.items():
        series = {at: n for (s, c, at), n in counts.items() if (s, c) == (source, name)}
        before, after = ([n for at, n in series.items() if (at < year * 12 + month) == early] for early in (True, False))
        assert (row.n_before, row.n_after) == (len(before), len(after))
        if before and after:
            assert row.effect == pytest.approx(statistics.mean(after) / statistics.mean(before)) and row.low <= row.high
        else:
            assert (row.effect, row.low, row.high) == (None, None, None)


def test_kinds_of_adaptation(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    counts, rows = Counter(), Counter()
    for r in tables.posts(spark, root).select("subreddit", "year", "month", "num_comments").collect():
        rows[tuple(r[:3])] += 1
        counts[tuple(r[:3])] += r.num_comments is not None
    payloads = {r.title_id: r.payload for r in tables.title_payloads(spark, root).collect()}
    want = defaultdict(list)
    for r in analysis.build_release_calendar(spark, root).collect():
        now, past = (r.subreddit, r.year, r.month), (r.subreddit, r.previous_year, r.previous_month)
        if r.year is None or r.previous_month == -1 or not rows[now] or not rows[past]:
            continue
        data = json.loads(payloads[r.title_id])["data"]
        names = {g.get("name") for g in data.get("genres") or [] if isinstance(g, dict)}
        for kind, values in (("type", {data.get("type")}), ("genre", names)):
            for value in values:
                if isinstance(value, str):
                    want[kind, value].append((counts[past], counts[now]))
    expected = []
    for key, pairs in want.items():
        a, b = sum(x for x, _ in pairs), sum(y for _, y in pairs)
        expected.append((*key, len(pairs), sum(y > x for x, y in pairs), a, b, b / a if a else None))
    ok, why = rows_match(study.adaptation_kind_comparison(spark, root).collect(), expected)
    assert expected and ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_panel_effect_equals_least_squares_with_all_constants(spark, data_dir, months, folder):
    counts, releases = months[folder]
    got = {r.source: r for r in study.release_panel_effect(spark, f"{data_dir}/{folder}").collect()}
    for source in TABLES:
        mine = {(name, at): n for (s, name, at), n in counts.items() if s == source}
        last = max(at for _, at in mine)
        names = sorted({name for name, _ in mine})
        first = {name: min(at for n, at in mine if n == name) for name in names}
        release = {name: min((y * 12 + m for n, y, m, _ in dated(releases) if n == name), default=10**9) for name in names}
        cells = [(i, at) for i, name in enumerate(names) for at in range(first[name], last + 1)]
        y = np.array([math.log(1 + mine.get((names[i], at), 0)) for i, at in cells])
        x = np.array([float(at >= release[names[i]]) for i, at in cells])
        start = min(first.values())
        constants = np.zeros((len(cells), len(names) + last - start + 1))
        for row, (i, at) in enumerate(cells):
            constants[row, [i, len(names) + at - start]] = 1
        free = [v - constants @ np.linalg.lstsq(constants, v)[0] for v in (y, x)]
        effect = free[0] @ free[1] / (free[1] @ free[1])
        scores = np.bincount([i for i, _ in cells], free[1] * (free[0] - effect * free[1]))
        error = math.sqrt((scores**2).sum()) / (free[1] @ free[1])
        row = got[source]
        assert (row.communities, row.cells) == (len(names), len(cells))
        assert (row.effect, row.std_error) == pytest.approx((effect, error), rel=1e-6)
        assert row.p_value == pytest.approx(math.erfc(abs(effect / error) / math.sqrt(2)), rel=1e-5)


def test_alerts_from_a_stream_with_late_rows(spark, data_dir, months):
    counts, releases = months["sf0.1"]
    want = []
    for name, year, month, day in dated(releases):
        at = year * 12 + month
        usual = [counts["comments", name, at + i] for i in range(-12, 0)]
        spread, total = statistics.pstdev(usual), 0.0
        for i in range(12 if spread else 0):
            total = max(0.0, total + (counts["comments", name, at + i] - statistics.mean(usual)) / spread - 0.5)
            if round(total, 6) > 5:
                want.append((name, year, month, day, (at + i - 1) // 12, (at + i - 1) % 12 + 1, total))
                break
    base = run_folder(spark, "test-alerts")
    replies = tables.replies(spark, f"{data_dir}/sf0.1")
    calendar = analysis.release_calendar(spark, f"{data_dir}/sf0.1")
    for late in (F.col("month") > 6, ~(F.col("month") > 6)):  # each year's second half comes first
        replies.where(late).repartition(2).write.mode("append").parquet(f"{base}/in")
        stream = streaming.file_stream(spark, f"{base}/in", replies.schema, files_per_batch=1)
        streaming.maintain_release_alerts(spark, stream, calendar, base, f"{base}/checkpoint")
    ok, why = rows_match(spark.read.parquet(f"{base}/alerts").collect(), want)
    assert want and ok, why
