"""Clusters and hard negatives against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from impactlens.llm import clusters, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, tree long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, with ties, copies, outliers and unusable ones."""
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 0.3, (5, 8))
    vectors = [(centres[i % 5] + draw.normal(0, 0.1, 8)).round(2).tolist() for i in range(300)]
    vectors[7:20] = [vectors[7]] * 13
    vectors[30], vectors[31] = [40.0] * 8, [-0.5, 1e30] + [0.0] * 6
    vectors[40:46] = [None, [], [0.1] * 7, [None] + [0.1] * 7, [float("nan")] * 8, [float("inf")] * 8]
    return [(i, v, None if i == 50 else i % 3, 1, 2) for i, v in enumerate(vectors)]


def whole(rows: list[tuple], scale: int) -> tuple[np.ndarray, np.ndarray]:
    good = [(i, v) for i, v, *_ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    limit = int((2**51 // 8) ** 0.5)
    x = np.array([v for _, v in good], dtype=np.float32).astype(np.float64)
    return np.array([i for i, _ in good]), np.clip(np.floor(x * scale), -limit, limit).astype(np.int64)


@pytest.mark.parametrize("scale", [64, 4000])
def test_clusters_match_plain_rounds(spark, rows, scale):
    ids, x = whole(rows, scale)
    digest = [hashlib.sha256(f"1:{i}".encode()).hexdigest() for i in ids]
    centroids = x[np.argsort(digest)[:6]]
    for step in range(4):
        nearest = ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if step < 3:
            centroids = np.array([x[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else centroids[k] for k in range(6)])
    away = ((x - centroids[nearest]) ** 2).sum(axis=1)
    got = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=6, dims=8, scale=scale).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == list(zip(ids.tolist(), nearest.tolist(), away.tolist(), strict=True))
    for row in got:
        assert (row.cluster_inertia, row.inertia) == (away[nearest == row.cluster].sum(), away.sum())
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster].tolist())).encode()).hexdigest()


def test_intervals_hold_the_distances(rows):
    _, x = whole(rows, 4000)
    cells = clusters.Cells.fit(len(x), x.sum(axis=0), (x.astype(float) ** 2).sum(axis=0), x.min(axis=0), x.max(axis=0))
    packed = cells.pack(x)
    assert packed.shape[1] == 8 * clusters.BITS // 8
    least, greatest = cells.intervals(cells.unpack(packed), x[:9])
    exact = clusters.squared_distances(x, x[:9])
    assert (least <= exact).all() and (exact <= greatest).all()


def test_few_and_no_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert {(r.cluster, r.distance) for r in clusters.cluster_vectors(vectors.where("vec_id in (1, 2)"), dims=8).collect()} == {(0, 0), (1, 0)}
    assert clusters.cluster_vectors(vectors.where("vec_id = 40"), dims=8).collect() == []
    assert hard_negatives.hard_negatives(vectors.where("vec_id = 40"), F.lit(True)).collect() == []


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    rows = [(i, v + [0.0] * (8 - len(v)), label) for i, v, label, *_ in rows if v and label is not None and None not in v and np.isfinite(v).all()]
    ids, x = whole(rows, 256)
    labels = np.array([label for *_, label in rows])
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = (x @ x[a]).tolist()
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize(("tree", "leaf"), [(20_000, 128), (40, 4)])
def test_hard_negatives_match_ranking_all_rows(spark, rows, monkeypatch, tree, leaf):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree)
    monkeypatch.setattr(hard_negatives, "ANCHORS", tree // 2)
    monkeypatch.setattr(hard_negatives.tiles, "__defaults__", (leaf,))
    vectors = spark.createDataFrame([*rows, (None, [0.1] * 8, 1, 1, 2)], SCHEMA).repartition(2)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, 5)


def test_tiles_cut_rows_into_full_leaves():
    x = np.random.default_rng(2).normal(size=(1000, 3))
    leaf = hard_negatives.tiles(x, 10)
    sizes = np.bincount(leaf)
    assert sizes.max() <= 10 and sizes.mean() > 6
    spread = np.mean([x[leaf == i].std(axis=0).mean() for i in range(len(sizes))])
    assert spread < 0.5 * x.std()
    assert hard_negatives.tiles(np.ones((50, 3)), 10).max() == 4
