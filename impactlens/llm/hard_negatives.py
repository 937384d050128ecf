"""Hard negatives for contrastive training, searched in packed R-trees.

For an anchor, its positives are the most similar rows of its own label. Hard negatives are rows of
other labels that score nearly as high as a positive, but not so high that they may be positives
with a wrong label.

Every run of rows is packed into a tree by sorting and tiling (STR): rows are cut into slabs along
one component after another, until a slab is a leaf. The bounding box of a leaf bounds each
component's part in the inner product, and so the score of all its rows. Anchors take the boxes
from a queue, the most promising first, and pass over boxes that lie outside their score windows or
strictly below the worst row that they would still keep. Rows and anchors meet in blocks of bounded
size; the best rows of all blocks are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.vectors import usable, whole_numbers
from impactlens.workspace import run_folder

#: Rows in a tree, rows in a leaf, and anchors that search a block of trees together.
TREE_ROWS, LEAF_ROWS, ANCHORS = 20_000, 128, 2_000
_LEAF_SCHEMA = "tree long, ids array<long>, labels array<long>, vectors binary"


def tiles(x: np.ndarray, size: int = LEAF_ROWS) -> np.ndarray:
    """The leaf of each row, when rows are sorted and cut along the components of most spread."""
    slab = np.zeros(len(x), dtype=np.int64)
    dims = np.argsort(-x.std(axis=0), kind="stable")
    for i, dim in enumerate(dims):
        rows = np.bincount(slab)
        leaves = -(-rows // size)
        if leaves.max() <= 1:
            break
        slices = np.ceil(leaves ** (1 / (len(dims) - i)) - 1e-9).astype(np.int64)
        height = -(-leaves // slices) * size
        order = np.lexsort((x[:, dim], slab))
        within = np.arange(len(x)) - (np.cumsum(rows) - rows)[slab[order]]
        cut = slab[order] * (slices.max() + 1) + within // height[slab[order]]
        slab[order] = np.unique(cut, return_inverse=True)[1]
    return slab


def pack_trees(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """Packs usable rows (vec_id, label, embedding) into trees: a row for each leaf."""

    def packed(tree: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        x = whole_numbers(table.column("embedding").combine_chunks(), dims, scale)
        leaf = tiles(x)
        order = np.argsort(leaf, kind="stable")
        ends = np.cumsum(np.bincount(leaf))
        cuts = pa.array(np.append(0, ends), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(table.column(name).to_numpy()[order], pa.int64())) for name in ("vec_id", "label")]
        vectors = [part.astype("<i4").tobytes() for part in np.split(x[order], ends[:-1])]
        names = ["tree", "ids", "labels", "vectors"]
        return pa.RecordBatch.from_arrays([pa.array([tree] * len(ends), pa.int64()), *lists, pa.array(vectors, pa.binary())], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, waiting = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(part.num_rows for part in waiting) >= TREE_ROWS:
                yield packed(tree, waiting)
                tree, waiting = tree + 1, []
        if waiting:
            yield packed(tree, waiting)

    return rows.select("vec_id", "label", "embedding").mapInArrow(pack, _LEAF_SCHEMA)


@dataclass
class Tree:
    """The leaves of a tree, with a bounding box for each."""

    ids: list[np.ndarray]
    labels: list[np.ndarray]
    vectors: list[np.ndarray]

    @staticmethod
    def read(leaves: pa.Table, dims: int) -> Tree:
        vectors = [np.frombuffer(v, dtype="<i4").reshape(-1, dims).astype(np.float64) for v in leaves.column("vectors").to_pylist()]
        ids, labels = ([np.asarray(row) for row in leaves.column(name).to_pylist()] for name in ("ids", "labels"))
        return Tree(ids, labels, vectors)

    def bounds(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each asked vector with the rows of each leaf."""
        low, high = (np.stack([edge(v, axis=0) for v in self.vectors]) for edge in (np.min, np.max))
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        return up @ low.T + down @ high.T, up @ high.T + down @ low.T


@dataclass
class Queries:
    """Anchors with their score windows (a column for each window) and how many rows each wants."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    best: int


def search(tree: Tree, asked: Queries) -> np.ndarray:
    """The best rows of a tree in each window: columns anchor's place, window, score and id.
    Higher scores come first, and of equal ones smaller ids."""
    least, greatest = tree.bounds(asked.vectors)
    queue = np.argsort(-greatest, axis=1, kind="stable")
    floor = asked.low.copy()  # what a row must reach: the window's lower end, later the worst kept score
    kept = np.zeros((0, 4), dtype=np.int64)
    taken, step = 0, 2
    while taken < queue.shape[1]:
        boxes = queue[:, taken : taken + step]
        reach, start = np.take_along_axis(greatest, boxes, 1), np.take_along_axis(least, boxes, 1)
        if (reach[:, :1] < floor).all():
            break
        opened = ((reach[:, :, None] >= floor[:, None, :]) & (start[:, :, None] <= asked.high[:, None, :])).any(axis=2)
        anchor, column = np.nonzero(opened)
        leaf = boxes[anchor, column]
        by_leaf = np.argsort(leaf, kind="stable")
        anchor, leaf = anchor[by_leaf], leaf[by_leaf]
        found = [kept]
        for part in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
            if len(part):
                found += _scored(tree, int(leaf[part[0]]), asked, anchor[part], floor)
        kept = _best(np.concatenate(found), asked.best)
        place = kept[:, 0] * floor.shape[1] + kept[:, 1]
        last = np.flatnonzero(np.append(place[1:] != place[:-1], True)) if len(place) else place
        full = last[np.bincount(place, minlength=floor.size)[place[last]] == asked.best]
        floor.ravel()[place[full]] = kept[full, 2]
        taken, step = taken + step, step * 2  # twice as many at a time keeps the steps few
    return kept


def _scored(tree: Tree, leaf: int, asked: Queries, anchors: np.ndarray, floor: np.ndarray) -> list[np.ndarray]:
    """The rows of a leaf that reach the floor of the anchors' windows."""
    scores = asked.vectors[anchors] @ tree.vectors[leaf].T
    fits = (asked.labels[anchors][:, None] == tree.labels[leaf][None, :]) == asked.same_label
    fits &= asked.ids[anchors][:, None] != tree.ids[leaf][None, :]
    found = []
    for window in range(floor.shape[1]):
        i, j = np.nonzero(fits & (scores >= floor[anchors, window][:, None]) & (scores <= asked.high[anchors, window][:, None]))
        found.append(np.stack([anchors[i], np.full(len(i), window), scores[i, j].astype(np.int64), tree.ids[leaf][j]], axis=1))
    return found


def _best(rows: np.ndarray, best: int) -> np.ndarray:
    """The first `best` rows of each anchor and window."""
    rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]
    place = np.arange(len(rows))
    return rows[place - np.maximum.accumulate(np.where(new, place, 0)) < best]


def _search_all(leaves: DataFrame, blocks: int, anchors: DataFrame, parts: int, dims: int, best: int, window: tuple[int, int] | None) -> DataFrame:
    """The best rows of every tree for each anchor (vec_id, label, vector, positives): anchor_id,
    positive_id, positive_score, found_id and score. Without a window these are the anchor's own
    label's rows; with one, in percent of each positive's score, those of other labels."""

    def found(trees: pa.Table, asked: pa.Table) -> pa.Table:
        results = [np.zeros((0, 5), dtype=np.int64)]
        if trees.num_rows and asked.num_rows:
            ids, labels = (asked.column(name).to_numpy() for name in ("vec_id", "label"))
            vectors = np.frombuffer(b"".join(asked.column("vector").to_pylist()), dtype="<i4").reshape(-1, dims).astype(np.float64)
            names, scores = np.zeros((len(ids), 1), dtype=np.int64), np.zeros((len(ids), 1), dtype=np.int64)
            low, high = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
            if window:
                lists = asked.column("positives").to_pylist()
                width = max(map(len, lists))
                names, scores = (np.array([[p[key] for p in row] + [0] * (width - len(row)) for row in lists]) for key in ("id", "score"))
                filled = np.arange(width) < np.array([len(row) for row in lists])[:, None]
                low = np.where(filled, -(-window[0] * scores // 100), np.inf)
                high = np.where(filled, window[1] * scores // 100, -np.inf)
            queries = Queries(ids, labels, vectors, low.astype(np.float64), high.astype(np.float64), window is None, best)
            trees = trees.sort_by("tree")
            number = trees.column("tree").to_numpy()
            for part in np.split(np.arange(len(number)), np.flatnonzero(np.diff(number)) + 1):
                rows = search(Tree.read(trees.slice(part[0], len(part)), dims), queries)
                at = rows[:, 0], rows[:, 1]
                results.append(np.stack([ids[at[0]], names[at], scores[at], rows[:, 3], rows[:, 2]], axis=1))
        columns = np.concatenate(results).T
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "found_id", "score"], map(pa.array, columns), strict=True)))

    numbers = [F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")) for n in (blocks, parts)]
    every = leaves.select("*", F.pmod(F.xxhash64("tree"), F.lit(blocks)).alias("block"), F.explode(numbers[1]).alias("part"))
    asked = anchors.select("*", F.explode(numbers[0]).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    schema = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    return every.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(found, schema)


def _ranked(found: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Scores are inner products of components floor(scale * x). An anchor's positives are the
    `positives` other rows of its label with the highest scores. The negatives of each are the
    `negatives` highest rows of other labels whose scores lie within `window`, in percent of the
    positive's. Of equal scores smaller ids come first. Rows with a null id or label, or with a
    vector that is null, empty or holds a null or non-finite component, take no part; shorter
    vectors count as filled up with zeros. Rows that share an anchor's id are never its positives or
    negatives, and of anchors with the same id the smallest row asks. Needs columns vec_id, label
    and embedding.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dims"), F.count_if(is_anchor).alias("anchors")).first()
    dims, blocks, parts = size["dims"] or 1, -(-size["rows"] // TREE_ROWS) or 1, -(-size["anchors"] // ANCHORS) or 1
    zeros = F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("embedding"))
    rows = rows.withColumn("embedding", F.concat(F.col("embedding").cast("array<double>"), zeros))
    pack_trees(rows, dims, scale).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    @F.arrow_udf("binary")
    def as_bytes(embedding: pa.Array) -> pa.Array:
        return pa.array([x.astype("<i4").tobytes() for x in whole_numbers(embedding, dims, scale)], pa.binary())

    one = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
    one.select("vec_id", "row.label", as_bytes(F.col("row.embedding")).alias("vector")).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    found = _search_all(leaves, blocks, anchors, parts, dims, positives, None)
    _ranked(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives")
    ).write.parquet(f"{folder}/positives")
    asked = anchors.join(spark.read.parquet(f"{folder}/positives"), "vec_id")
    found = _search_all(leaves, blocks, asked, parts, dims, negatives, window)
    return _ranked(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
