"""Texts as weighted sets of word runs (shingles), hashed in bulk."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

#: Words in a shingle.
WORDS = 5
#: Texts are hashed in parts of about so many characters, as hashing takes some forty bytes for each.
PART = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Shingles:
    """Distinct shingles of `n` texts: the text of each, its hash and how often it occurs."""

    n: int
    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def piece_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that follow one another and cover `data`."""
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    factors = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(factors[place] * (data.astype(np.uint64) + np.uint64(1)), starts))


def word_shingles(texts: list[str | None], words: int = WORDS) -> Shingles:
    """Shingles of all texts, in lower case and split at white space. A text with fewer
    words than a shingle has none."""
    part = np.cumsum([len(text or "") for text in texts]) // PART
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    found = [_shingles_of_part(texts[start:end], words) for start, end in pairwise(edges)]
    owners = [some.owners + start for some, start in zip(found, edges, strict=False)]
    return Shingles(len(texts), *map(np.concatenate, (owners, [some.hashes for some in found], [some.counts for some in found])))


def _shingles_of_part(texts: list[str | None], words: int) -> Shingles:
    parts = [(text or "").lower().split() for text in texts]
    sizes = np.array([len(part) for part in parts], dtype=np.int64)
    whole = " ".join([" ".join(part) for part in parts if part]).encode()
    nothing = np.zeros(0, dtype=np.int64)
    if sizes.max(initial=0) < words:
        return Shingles(len(texts), nothing, nothing.astype(np.uint64), nothing)
    data = np.frombuffer(whole + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == ord(" ")) + 1
    starts = np.concatenate([[0], ends[:-1]])
    word = piece_hashes(data, starts, ends - starts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    run = word[: len(word) - words + 1].copy()
    for i in range(1, words):
        run = mix(run + word[i : len(word) - words + 1 + i])
    within = owner[: len(run)] == owner[words - 1 :]
    owner, run = owner[: len(run)][within], run[within]
    # One integer holds text and hash, so that a plain sort brings equal shingles together.
    bits = np.uint64(max(1, int(len(texts)).bit_length()))
    packed = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (run >> bits))
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]]))
    packed, counts = packed[first], np.diff(np.append(first, len(packed)))
    hashes = (packed << bits) >> np.uint64(16) << np.uint64(16)  # as many bits for any number of texts
    return Shingles(len(texts), (packed >> (np.uint64(64) - bits)).astype(np.int64), hashes, counts)


def pair_similarities(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts' shingles; 0 where one has none."""
    both = word_shingles([*a, *b])
    pairs = both.owners % len(a)
    order = np.lexsort((both.hashes, pairs))
    pairs, hashes, counts = pairs[order], both.hashes[order], both.counts[order]
    same = np.flatnonzero((pairs[1:] == pairs[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(pairs[same], np.minimum(counts[same], counts[same + 1]), minlength=len(a))
    return shared / np.maximum(np.bincount(pairs, counts, minlength=len(a)) - shared, 1)


def shared_similarities(texts: list[str | None], rows: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Weighted Jaccard similarities of the texts marked in `rows` to all the others."""
    sets = word_shingles(texts)
    sizes = np.bincount(sets.owners, sets.counts, minlength=sets.n)
    # A shingle that occurs n times counts as n elements, so that common ones add up to minima.
    owners = np.repeat(sets.owners, sets.counts)
    time = np.arange(len(owners)) - np.repeat(np.cumsum(sets.counts) - sets.counts, sets.counts)
    elements = mix(np.repeat(sets.hashes, sets.counts) + time.astype(np.uint64))
    _, element, times = np.unique(elements, return_inverse=True, return_counts=True)
    wide = times[element] > 1
    _, element = np.unique(element[wide], return_inverse=True)
    owners = owners[wide]
    order = np.argsort(element, kind="stable")
    element, owners = element[order], owners[order]
    shared = np.zeros((int(rows.sum()), int((~rows).sum())), dtype=np.float32)
    for start in range(0, int(element.max(initial=-1)) + 1, columns):
        part = slice(*np.searchsorted(element, [start, start + columns]))
        held = np.zeros((sets.n, columns), dtype=np.float32)
        held[owners[part], element[part] - start] = 1
        shared += held[rows] @ held[~rows].T
    return shared / np.maximum(sizes[rows][:, None] + sizes[~rows][None, :] - shared, 1)
