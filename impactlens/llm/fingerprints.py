"""Document fingerprints that tell which paragraphs of two versions differ.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is added to
one cell of each of three rows. Subtracting the tables of two versions cancels what
they share. Cells that then hold a single digest give it away; taking it out of its
other cells uncovers more, until all differing digests are known. If that gets stuck,
the stored tables were too small for the difference, and larger ones are built from the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.shingles import mix, piece_hashes
from impactlens.llm.tokens import text_slices

ROWS = 3
#: Cells in each row of the stored fingerprint.
CELLS = 16
#: A stored cell. Of the check's sum the lower half is kept, which adds up by itself.
STORED = np.dtype([("count", "<u4"), ("key", "<u8"), ("check", "<u4")])
#: Paragraphs longer than a few words are cut after about every eighth word, at places
#: that their letters decide, so that an edit changes the pieces it touches and no others.
WORDS_A_PIECE = 8


def paragraph_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all texts' paragraph pieces, and the text each belongs to. A piece that
    occurs again in its text gets a digest of its own, so repetitions count."""
    gap = b"\n\n"
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)
    text_starts = len(gap) + np.cumsum([0, *(len(text) + len(gap) for text in texts)])[:-1]
    ends = data == ord("\n")
    letters = data[:-2] * np.uint8(31) + data[1:-1] * np.uint8(7)
    ends[2:] |= (data[2:] == ord(" ")) & ((letters ^ (letters >> np.uint8(4))) % np.uint8(WORDS_A_PIECE) == 0)
    starts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
    lengths = np.diff(np.append(starts, len(data)))
    digests = piece_hashes(data, starts, lengths)
    filled = lengths > 1
    digests, owners = digests[filled], np.searchsorted(text_starts, starts[filled], side="right") - 1
    order = np.lexsort((digests, owners))
    digests, owners = digests[order], owners[order]
    new = np.ones(len(digests), dtype=bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    repeat = np.arange(len(digests)) - np.repeat(first, np.diff(np.append(first, len(digests))))
    return np.where(new, digests, mix(digests + repeat.astype(np.uint64))), owners


@dataclass
class Tables:
    """Tables of `cells` cells in each of three rows, for several texts or pairs."""

    cells: int
    count: np.ndarray
    key: np.ndarray
    check: np.ndarray
    #: The bits of the checks that are known.
    known: np.uint64 = np.uint64(2**64 - 1)

    @classmethod
    def empty(cls, n: int, cells: int) -> Tables:
        size = n * ROWS * cells
        return cls(cells, np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64))

    def add(self, digests: np.ndarray, owners: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, dtype=np.int64), digests.shape)
        keys, checks = digests * sign.astype(np.uint64), mix(~digests) * sign.astype(np.uint64)
        for row in range(ROWS):
            hashed = (digests >> np.uint64(20 * row)) % np.uint64(self.cells)
            at = (owners * ROWS + row) * self.cells + hashed.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.key, at, keys)
            np.add.at(self.check, at, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out all digests that can be recovered. Returns them, their owners and
        signs: 1 for the added version's own, -1 for the subtracted version's."""
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        # Every round but the last empties a cell for good, unless a check agreed by chance.
        for _ in range(ROWS * self.cells + 1):
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.key[at] * sign.astype(np.uint64)
            single = (self.check[at] ^ (mix(~digests) * sign.astype(np.uint64))) & self.known == 0
            if not single.any():
                break
            digests, sign, owners = digests[single], sign[single], at[single] // (ROWS * self.cells)
            order = np.lexsort((digests, owners))  # a digest may stand alone in several rows
            digests, sign, owners = digests[order], sign[order], owners[order]
            new = np.ones(len(digests), dtype=bool)
            new[1:] = (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])
            found.append((digests[new], owners[new], sign[new]))
            self.add(digests[new], owners[new], -sign[new])
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def left(self, n: int) -> np.ndarray:
        """Whether anything remains in each of the n tables."""
        return ((self.count != 0) | (self.key != 0)).reshape(n, -1).any(axis=1)


def differences(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, cells: int = CELLS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests in which n pairs of versions differ. `a` and `b` hold digests and the pair
    of each. Returns digests, pairs and signs (1: only in a, -1: only in b)."""
    found, open_pairs = [], np.arange(n)
    while True:
        tables, number = Tables.empty(len(open_pairs), cells), np.full(n, -1)
        number[open_pairs] = np.arange(len(open_pairs))
        for (digests, pairs), sign in ((a, 1), (b, -1)):
            held = number[pairs] >= 0
            tables.add(digests[held], number[pairs[held]], sign)
        digests, pairs, sign = tables.peel()
        stuck = tables.left(len(open_pairs))
        done = ~stuck[pairs]
        found.append((digests[done], open_pairs[pairs[done]], sign[done]))
        open_pairs = open_pairs[stuck]
        if not len(open_pairs):
            return tuple(map(np.concatenate, zip(*found, strict=True)))
        cells *= 4


def stored_differences(
    a: list[str], b: list[str], digests_of: Callable[[np.ndarray], tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests in which pairs of stored fingerprints differ, returned as by `differences`.

    For the pairs that differ in more than the fingerprints can tell, `digests_of` is given
    their numbers and returns the digests of both versions, numbered anew from 0.
    """
    left, right = (np.frombuffer(b"".join(map(base64.b64decode, side)), dtype=STORED) for side in (a, b))
    count = (left["count"] - right["count"]).view(np.int32).astype(np.int64)
    check = (left["check"] - right["check"]).astype(np.uint64)
    tables = Tables(CELLS, count, left["key"] - right["key"], check, np.uint64(2**32 - 1))
    digests, pairs, sign = tables.peel()
    stuck = tables.left(len(a))
    done, again = ~stuck[pairs], np.flatnonzero(stuck)
    found = digests[done], pairs[done], sign[done]
    if not len(again):
        return found
    digests, pairs, sign = differences(*digests_of(again), len(again), 4 * CELLS)
    return tuple(map(np.concatenate, zip(found, (digests, again[pairs], sign), strict=True)))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], prints_a: list[str], prints_b: list[str]) -> np.ndarray:
    """The share of paragraph pieces that the versions of each pair have in common, by their
    stored fingerprints and, where these are too small, by their digests."""
    n = len(prints_a)

    def digests_of(again: np.ndarray) -> tuple:
        number = np.full(n, -1)
        number[again] = np.arange(len(again))
        return tuple((digests[number[pairs] >= 0], number[pairs][number[pairs] >= 0]) for digests, pairs in (a, b))

    total = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    differing = np.bincount(stored_differences(prints_a, prints_b, digests_of)[1], minlength=n)
    return np.where(total == 0, 1.0, (total - differing) / np.maximum(total + differing, 1))


def fingerprint_strings(digests: np.ndarray, owners: np.ndarray, n: int) -> list[str]:
    """The stored fingerprint of each of n texts."""
    tables = Tables.empty(n, CELLS)
    tables.add(digests, owners, 1)
    cells = np.zeros(len(tables.count), dtype=STORED)
    cells["count"], cells["key"], cells["check"] = tables.count, tables.key, tables.check & np.uint64(2**32 - 1)
    size = ROWS * CELLS
    return [base64.b64encode(cells[i * size : (i + 1) * size].tobytes()).decode() for i in range(n)]


def version_differences(versions: DataFrame) -> DataFrame:
    """Tells which paragraph pieces differ between two versions of each text.

    `versions` needs doc_id, text, edited, and their stored fingerprints in fingerprint and
    edited_fingerprint. The texts are only looked at where more differs than the fingerprints
    can tell; null texts count as empty. Returns doc_id, removed and added: the digests, as
    `paragraph_digests` gives them, of pieces that only the text or only the edited one has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 1_000_000):

                def digests_of(again: np.ndarray, rows: pa.RecordBatch = rows) -> tuple:
                    sides = (rows.column(name).take(pa.array(again)).to_pylist() for name in ("text", "edited"))
                    return tuple(paragraph_digests([(text or "").encode() for text in side]) for side in sides)

                prints = (rows.column(name).to_pylist() for name in ("fingerprint", "edited_fingerprint"))
                digests, pairs, signs = stored_differences(*prints, digests_of)
                order = np.lexsort((digests, pairs))
                digests, pairs, signs = digests[order].view(np.int64), pairs[order], signs[order]
                columns = {"doc_id": rows.column("doc_id")}
                for name, sign in (("removed", 1), ("added", -1)):
                    ends = np.cumsum(np.bincount(pairs[signs == sign], minlength=rows.num_rows))
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    columns[name] = pa.ListArray.from_arrays(offsets, pa.array(digests[signs == sign]))
                yield pa.RecordBatch.from_pydict(columns)

    columns = versions.select("doc_id", "text", "edited", "fingerprint", "edited_fingerprint")
    return columns.mapInArrow(compare, "doc_id long, removed array<long>, added array<long>")


def _with_successors(docs: DataFrame) -> DataFrame:
    """Spreads the documents over ranges of ids, each followed by the next range's first
    document (the last by the very first), so that every task sees all successors."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (4 * tasks) for i in range(4 * tasks)]
    starts, first = docs.agg(F.percentile_approx("doc_id", shares, 100 * tasks), F.min("doc_id")).first()
    bounds = np.unique(np.array([*(starts or []), 0 if first is None else first], dtype=np.int64))

    @F.pandas_udf("array<long>")
    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids, side="right") - 1
        before = np.where(bounds[own] == ids, (own - 1) % len(bounds), -1)
        return pd.Series([[i, j] if j >= 0 else [i] for i, j in zip(own.tolist(), before.tolist(), strict=True)])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    with_id = rows.where("doc_id is not null").select("*", F.posexplode(ranges("doc_id")).alias("follows", "range"))
    # Documents without an id have no successor and may go anywhere.
    without = rows.where("doc_id is null").select("*", F.lit(0).alias("follows"), (-1 - F.pmod("text_hash", F.lit(tasks))).alias("range"))
    return with_id.unionByName(without).repartition("range").sortWithinPartitions("range", "follows", "doc_id", "text_hash")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it.

    The edited version has the last half of the text (rounded down) replaced by as many
    characters from the start of the next document in `doc_id` order; after the last comes
    the first. Null texts count as empty, rows of equal id are ordered by their text's
    hash, and documents without an id are followed by an empty text. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: how much the
    text shares with its edited version and with the next document, from 0 to 1.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    nothing = fingerprint_strings(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)[0]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for part in text_slices(batch, "text", 1_000_000):
                # The last row so far waits for its successor.
                columns = (part.column(name).to_pylist() for name in ("range", "follows", "doc_id", "text"))
                rows = rows[-1:] + [(*row[:3], row[3] or "") for row in zip(*columns, strict=True)]
                if len(rows) > 1:
                    yield from results(rows)
        if rows:
            yield from results([rows[-1], (None, 0, None, "")])

    def results(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        kept = [i for i, row in enumerate(rows[:-1]) if not row[1]]
        if not kept:
            return
        n, edited = len(rows), []
        following = ["" if row[2] is None or row[0] != after[0] else after[3] for row, after in zip(rows, rows[1:], strict=False)]
        for i in kept:
            text, half = rows[i][3], len(rows[i][3]) // 2
            edited.append((text[: len(text) - half] + following[i][:half]).encode())
        digests, owners = paragraph_digests([*(row[3].encode() for row in rows), *edited])
        number = np.full(n + len(kept) + 1, -1)  # from texts to results
        number[kept] = np.arange(len(kept))
        own = number[owners] >= 0
        text = digests[own], number[owners[own]]
        changed = digests[owners >= n], owners[owners >= n] - n
        after = np.full(n + len(kept) + 1, -1)
        after[[i + 1 for i in kept if following[i]]] = [number[i] for i in kept if following[i]]
        later = after[owners] >= 0
        prints = fingerprint_strings(digests, owners, n + len(kept))
        own_prints, edited_prints = [prints[i] for i in kept], prints[n:]
        next_prints = [prints[i + 1] if following[i] else nothing for i in kept]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([rows[i][2] for i in kept], pa.int64()),
                "n_chars": pa.array([len(rows[i][3]) for i in kept], pa.int64()),
                "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
                "fingerprint": own_prints,
                "edited_fingerprint": edited_prints,
                "near_edited": likeness(text, changed, own_prints, edited_prints),
                "near_next": likeness(text, (digests[later], after[owners[later]]), own_prints, next_prints),
            }
        )

    return _with_successors(docs).mapInArrow(compare, schema)
