"""Quality rules for texts, above all how much a text repeats itself.

Repetition is read from a suffix array over the words of each text. Neighbours in the array share
the longest prefixes, so the lengths that they have in common (the intervals of the longest common
prefix) give every maximal run of words that the text holds twice or more. The union of these runs
is the repeated part. Arrays of many texts are built at once, with equal words of different texts
told apart, so that runs never join texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from impactlens.llm.shingles import piece_hashes
from impactlens.llm.tokens import text_slices

#: Words in the shortest repeated run that counts.
RUN = 5
SYMBOLS = "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
MEASURES = StructType([*(StructField(name, LongType()) for name in _COUNTS), StructField("repeats", ArrayType(_SPAN))])


@dataclass(frozen=True)
class Limits:
    """What a text of good quality keeps to."""

    min_words: int = 10
    #: Share of the words that lie in repeated runs.
    most_repeated: float = 0.2
    #: Words in the longest repeated run.
    longest_repeat: int = 50
    #: Symbols for each character of a word. Running text has next to none, tables and markup many.
    most_symbols: float = 0.03


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first equals the one before it."""
    return np.logical_and.reduce([column[1:] == column[:-1] for column in columns])


def repeat_lengths(owners: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word the length of the longest run from it on that its text holds elsewhere too.

    `owners` numbers the text of each word, and texts follow one another. Suffixes are sorted by
    their first word, then by 2, 4, 8 words and so on; only those still tied are sorted again.
    """
    n = len(words)
    order = np.lexsort((words, owners))
    place = np.arange(n)
    first = np.ones(n + 1, dtype=bool)
    first[1:n] = ~_same_as_before(owners[order], words[order])
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(first[:n], place, 0))
    ranks, width = [rank.astype(np.int32)], 1
    text = np.append(owners, -1)
    while True:
        tied = np.flatnonzero(~(first[:-1] & first[1:]))
        if not len(tied):
            break
        suffix = order[tied]
        after = np.where(text[suffix + width] == text[suffix], rank[suffix + width], -1)
        key = rank[suffix] * (n + 1) + after + 1
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffix[by_key], key[by_key]
        first[tied] = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        ranks.append(rank.astype(np.int32))
        width *= 2
    # Neighbours' common prefix, from the widest ranks in which they agree down to single words.
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) if n else place
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][a + common] == ranks[level][b + common]).astype(np.int64) << level
    longest = np.zeros(n, dtype=np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return np.diff(total[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier one."""
    breaks = data == ord("\n")
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(breaks[:-1]) + 1)
    sizes = np.diff(np.append(starts, len(data)))
    filled = np.zeros(len(starts), dtype=bool)
    filled[np.searchsorted(starts, word_starts, side="right") - 1] = True
    lengths = (sizes - breaks[starts + sizes - 1])[filled]
    line = piece_hashes(data[np.repeat(filled, sizes) & ~breaks], np.cumsum(lengths) - lengths, lengths)
    owner = np.searchsorted(offsets, starts[filled], side="right") - 1
    order = np.lexsort((line, owner))
    again = _same_as_before(owner[order], line[order])
    return np.bincount(owner[order][1:][again], minlength=len(offsets) - 1)


def measure(texts: pa.Array) -> pa.StructArray:
    """The measures of each text, see `text_measures`."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    outside = np.concatenate([[True], ~inside, [True]])
    starts = np.flatnonzero(inside & (outside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (outside[2:] | edge[1:])) + 1
    characters = (data & 0xC0) != 0x80
    owners = np.searchsorted(offsets, starts, side="right") - 1
    n_words = np.bincount(owners, minlength=len(texts))
    counts = {
        "n_words": n_words,
        "word_chars": _per_text(inside & characters, offsets),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)), offsets),
    }
    none = np.zeros(len(texts), dtype=np.int64)
    if not len(starts):
        counts |= {"n_dup_lines": none, "n_repeat_words": none, "longest_repeat": none}
        return _as_structs(counts, none, none[:0], none[:0])
    lengths = ends - starts
    longest = repeat_lengths(owners, piece_hashes(data[inside], np.cumsum(lengths) - lengths, lengths))
    longest[longest < RUN] = 0
    place = np.arange(len(starts))
    repeated = np.maximum.accumulate(np.where(longest > 0, place + longest, 0)) > place
    top = none.copy()
    np.maximum.at(top, owners, longest)
    counts |= {
        "n_dup_lines": _repeated_lines(data, offsets, starts),
        "n_repeat_words": np.bincount(owners[repeated], minlength=len(texts)),
        "longest_repeat": top,
    }
    # Repeated words in a row form a span, from the first one's start to the last one's end.
    joined = np.concatenate([[False], repeated[1:] & repeated[:-1] & _same_as_before(owners), [False]])
    span_starts, span_ends = starts[repeated & ~joined[:-1]], ends[repeated & ~joined[1:]]
    before = np.concatenate([[0], np.cumsum(characters)])
    span_owners = owners[repeated & ~joined[:-1]]
    base = before[offsets[span_owners]]
    return _as_structs(counts, np.bincount(span_owners, minlength=len(texts)), before[span_starts] - base, before[span_ends] - base)


def _as_structs(counts: dict[str, np.ndarray], spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    pairs = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(spans)]), pa.int32()), pairs)
    return pa.StructArray.from_arrays([*(pa.array(counts[name], pa.int64()) for name in _COUNTS), lists], [*_COUNTS, "repeats"])


def text_measures(text: Column) -> Column:
    """A struct with measures of a whole text; a null text counts as empty.

    Words are separated by ASCII white space and compared as written. n_words; word_chars: code
    points in words; n_symbols: characters of `SYMBOLS`; n_dup_lines: lines with a word that equal
    an earlier line; n_repeat_words: words in runs of `RUN` or more that occur twice or more;
    longest_repeat: words in the longest such run; repeats: the runs' union as spans of code points.
    """

    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [measure(part.column("text")) for part in text_slices(rows, "text", 1_000_000)]
        return pa.concat_arrays(parts) if parts else measure(texts)

    return measured(text)


def _good(measures: str, limits: Limits) -> tuple[Column, Column]:
    """Whether measures fail the rules on length and repeated words, and whether they pass all."""
    of = F.col(measures)
    failed = (of["n_words"] < limits.min_words) | (of["n_repeat_words"] > limits.most_repeated * of["n_words"])
    passed = (of["longest_repeat"] <= limits.longest_repeat) & (of["n_symbols"] <= limits.most_symbols * of["word_chars"])
    return failed, ~failed & passed


def text_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measures of every row's text and the verdict: doc_id, those of `text_measures`,
    base_failed (too short or too repetitive) and kept (within all limits). Needs columns doc_id
    and text; every row gives one, ids may repeat or be null."""
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("measures"))
    failed, kept = _good("measures", limits)
    return measured.select("doc_id", "measures.*", failed.alias("base_failed"), kept.alias("kept"))


def drop_low_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Keeps rows whose text is within all limits, with the columns of `docs`."""
    columns = [F.col(f"`{name}`") for name in docs.columns]
    measured = docs.select(F.struct(*columns).alias("row"), text_measures(F.col("text")).alias("measures"))
    return measured.where(_good("measures", limits)[1]).select("row.*")
