"""Clusters of vectors around centroids, assigned by a vector-approximation file.

The vectors lie in binary files, in rows of equal width. Beside them a table holds an approximation
of each: the cell of every component, in a few bits. For each round of centroids, lookup tables turn
cells into contributions to the distance, and their sums bound the distance to every centroid from
below and above. A vector is fetched from its file only where the intervals of several centroids
overlap, or where it changes its cluster and its cells don't tell it exactly. Rounds therefore read
little but the approximations, and sums per cluster only take in what moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.shared_files import attempt_file, open_input, open_output
from impactlens.llm.vectors import usable, whole_numbers
from impactlens.workspace import run_folder

#: Bits of a cell's number: 64 cells for each component.
BITS = 6
#: Rows between two wanted ones that are read along rather than skipped.
GAP = 32


@dataclass
class Cells:
    """The smallest and largest whole number in each cell of each component."""

    low: np.ndarray
    high: np.ndarray
    start: np.ndarray
    width: np.ndarray

    @staticmethod
    def fit(n: int, total: np.ndarray, squares: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> Cells:
        """Equal cells around the mean, over four standard deviations to either side. The outermost
        ones reach to the ends of the range."""
        mean = total / n
        count = 1 << BITS
        width = np.maximum(1, np.ceil(8 * np.sqrt(np.maximum(squares / n - mean**2, 0)) / count)).astype(np.int64)
        start = np.rint(mean).astype(np.int64) - width * (count // 2)
        low = start[:, None] + width[:, None] * np.arange(count)
        high = low + width[:, None] - 1
        low[:, 0], high[:, -1] = np.minimum(low[:, 0], least), np.maximum(high[:, -1], greatest)
        return Cells(low, high, start, width)

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, `BITS` bits a component."""
        cells = np.clip((vectors - self.start) // self.width, 0, (1 << BITS) - 1).astype(np.uint8)
        bits = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - BITS :]
        return np.packbits(bits.reshape(len(cells), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        dims = len(self.start)
        bits = np.unpackbits(packed, axis=1, count=dims * BITS).reshape(len(packed), dims, BITS)
        return np.packbits(bits, axis=2)[:, :, 0] >> (8 - BITS)

    def intervals(self, cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest squared distance of each vector to each centroid."""
        centre = centroids.T[:, None, :]
        low, high = self.low[:, :, None], self.high[:, :, None]
        nearest = np.maximum(np.maximum(low - centre, centre - high), 0) ** 2
        farthest = np.maximum(np.abs(low - centre), np.abs(high - centre)) ** 2
        least = np.zeros((len(cells), len(centroids)), dtype=np.int64)
        greatest = least.copy()
        for dim in range(cells.shape[1]):
            least += nearest[dim][cells[:, dim]]
            greatest += farthest[dim][cells[:, dim]]
        return least, greatest


def read_rows(uri: str, places: np.ndarray, dims: int) -> np.ndarray:
    """The vectors at ascending places of a file. Places that lie close together are read at once."""
    found = np.empty((len(places), dims), dtype=np.int32)
    edges = np.flatnonzero(np.diff(places) > GAP) + 1
    with open_input(uri) as file:
        for run in np.split(np.arange(len(places)), edges):
            first, last = int(places[run[0]]), int(places[run[-1]])
            data = file.read_at((last - first + 1) * dims * 4, first * dims * 4)
            found[run] = np.frombuffer(data, dtype="<i4").reshape(-1, dims)[places[run] - first]
    return found


class Batch:
    """Approximations of some vectors, which fetches the vectors themselves as they are needed."""

    def __init__(self, rows: pa.RecordBatch, cells: Cells) -> None:
        packed = np.frombuffer(b"".join(rows.column("cells").to_pylist()), dtype=np.uint8).reshape(rows.num_rows, -1)
        self.cells, self.of = cells, cells.unpack(packed)
        components = np.arange(self.of.shape[1])
        self.low = cells.low[components, self.of]
        self.exact = (self.low == cells.high[components, self.of]).all(axis=1)
        files = rows.column("file").dictionary_encode()
        self.names, self.file = files.dictionary.to_pylist(), files.indices.to_numpy()
        self.place = rows.column("place").to_numpy()

    def vectors(self, wanted: np.ndarray) -> np.ndarray:
        """The vectors of the rows numbered `wanted`: from their cells where these hold one number
        for each component, and from the files otherwise."""
        found = self.low[wanted]
        open_rows = np.flatnonzero(~self.exact[wanted])
        for number, name in enumerate(self.names):
            mine = open_rows[self.file[wanted[open_rows]] == number]
            mine = mine[np.argsort(self.place[wanted[mine]])]
            if len(mine):
                found[mine] = read_rows(name, self.place[wanted[mine]], found.shape[1])
        return found

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row; of equally near ones the first."""
        least, greatest = self.cells.intervals(self.of, centroids)
        cluster = least.argmin(axis=1)
        overlap = (least <= greatest.min(axis=1)[:, None]).sum(axis=1) > 1
        open_rows = np.flatnonzero(overlap & ~self.exact)
        cluster[open_rows] = squared_distances(self.vectors(open_rows), centroids).argmin(axis=1)
        return cluster


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    a, b = vectors.astype(np.float64), centroids.astype(np.float64)
    return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T)).astype(np.int64)


def _fit_cells(vectors: DataFrame, dims: int, scale: int) -> Cells | None:
    """Cells for all the vectors; null if there are none."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch.column("embedding"), dims, scale)
                yield pa.RecordBatch.from_pydict(
                    {
                        "dim": np.arange(dims),
                        "n": np.full(dims, len(x)),
                        "total": x.sum(axis=0).astype(np.float64),
                        "squares": (x.astype(np.float64) ** 2).sum(axis=0),
                        "least": x.min(axis=0),
                        "greatest": x.max(axis=0),
                    }
                )

    parts = vectors.select("embedding").mapInArrow(summed, "dim long, n long, total double, squares double, least long, greatest long")
    rows = parts.groupBy("dim").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.min("least").alias("least"), F.max("greatest").alias("greatest"),
    ).orderBy("dim").toPandas()  # a row for each component
    if rows.empty:
        return None
    return Cells.fit(int(rows["n"][0]), *(rows[name].to_numpy() for name in ("total", "squares", "least", "greatest")))


def write_approximations(vectors: DataFrame, cells: Cells, dims: int, scale: int, folder: str) -> DataFrame:
    """Writes all vectors to binary files and their approximations to a table, which it returns:
    vec_id, the vector's file and place there, and its cells."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output, uri, place = None, attempt_file(f"{folder}/vectors", 0, ".i4"), 0
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = whole_numbers(batch.column("embedding"), dims, scale)
                output = output or open_output(uri)
                output.write(x.astype("<i4").tobytes())
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id"),
                        "file": pa.array([uri] * len(x)),
                        "place": np.arange(place, place + len(x)),
                        "cells": pa.array([row.tobytes() for row in cells.pack(x)], pa.binary()),
                    }
                )
                place += len(x)
        finally:
            if output:
                output.close()

    schema = "vec_id long, file string, place long, cells binary"
    vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(write, schema).write.parquet(f"{folder}/cells")
    return vectors.sparkSession.read.parquet(f"{folder}/cells")


def _moves(stored: DataFrame, cells: Cells, before: np.ndarray | None, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By how many vectors, and by what sum of them, each cluster grows from the centroids `before`
    to those of `now`. Without any before, all vectors are new."""
    clusters, dims = now.shape

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown = np.zeros((clusters, dims + 1), dtype=np.int64)
        for rows in batches:
            if not rows.num_rows:
                continue
            batch = Batch(rows, cells)
            after = batch.nearest(now)
            old = np.full(len(after), -1) if before is None else batch.nearest(before)
            moved = np.flatnonzero(after != old)
            x = np.concatenate([batch.vectors(moved), np.ones((len(moved), 1), dtype=np.int64)], axis=1)
            np.add.at(grown, after[moved], x)
            if before is not None:
                np.subtract.at(grown, old[moved], x)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(grown.size), "change": grown.ravel()})

    parts = stored.select("file", "place", "cells").mapInArrow(changes, "cell long, change long")
    summed = parts.groupBy("cell").agg(F.sum("change").alias("change")).toPandas()  # clusters x components
    grown = np.zeros(clusters * (dims + 1), dtype=np.int64)
    grown[summed["cell"].to_numpy(dtype=np.int64)] = summed["change"].to_numpy(dtype=np.int64)
    grown = grown.reshape(clusters, dims + 1)
    return grown[:, -1], grown[:, :-1]


def _assigned(cells: Cells, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cluster and squared distance of each vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                batch = Batch(rows, cells)
                cluster = batch.nearest(centroids)
                away = batch.vectors(np.arange(rows.num_rows)) - centroids[cluster]
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": rows.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": (away**2).sum(axis=1)}
                )

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64) -> DataFrame:
    """Lloyd's clusters of the vectors with `dims` components, none null or non-finite.

    Components count as floor(scale * x), so that results are exact and don't depend on partitions.
    The first centroids are the vectors whose ids have the smallest hashes (fewer than `clusters`
    if there are fewer vectors); a cluster that loses all its vectors keeps its centroid. Returns a
    row for each such vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (its
    sum over the cluster and over all; null beyond 64 bits) and centroid_sha256. Repeated rows count
    each time, and null ids hash as empty text. Needs columns vec_id and embedding.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "clusters")
    rows = vectors.select("vec_id", "embedding").where(usable("embedding", dims))
    name = F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "embedding").limit(clusters).select("embedding").toArrow()
    cells = _fit_cells(rows, dims, scale)
    if cells is None:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = whole_numbers(first.column("embedding").combine_chunks(), dims, scale)
    stored = write_approximations(rows, cells, dims, scale, folder)
    before, counts, sums = None, 0, 0
    for _ in range(rounds):
        more, grown = _moves(stored, cells, before, centroids)
        counts, sums = counts + more, sums + grown
        before = centroids
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
    stored.mapInArrow(_assigned(cells, centroids), "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.try_sum("distance")).collect()))  # a number for each cluster
    every = None if None in inertia.values() or sum(inertia.values()) >= 2**63 else sum(inertia.values())
    named = [
        (i, inertia.get(i), every, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for i, row in enumerate(centroids.tolist())
    ]
    named = spark.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
