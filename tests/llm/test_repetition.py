"""Quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from impactlens.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    """Random texts of few different words, lines and marks, so that much repeats."""
    draw = random.Random(8)
    texts: list[str | None] = [None, "", "\n\n", "a", "a b c d e\n" * 3, "x" * 3000, "é#漢 " * 50, "  b \x0b\x1c", "end\n"]
    for size in range(60):
        texts.append("".join(draw.choice(["a", "b", "ü|", "🙂"]) + draw.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(size * 3)))
    return texts


def test_measures_match_plain_counts():
    texts = made_up_texts()
    got = repetition.measure(pa.array(texts)).to_pylist()
    assert [tuple(row[name] for name in COUNTS) for row in got] == [plain_measures(text) for text in texts]
    # The same texts one by one and from the middle of an array.
    assert [repetition.measure(pa.array([text], pa.string()))[0].as_py() for text in texts] == got
    assert repetition.measure(pa.array(texts).slice(5, 20)).to_pylist() == got[5:25]


def test_spans_cover_the_repeated_words():
    for text, row in zip(texts := made_up_texts(), repetition.measure(pa.array(texts)).to_pylist(), strict=True):
        inside = sum(len(WORD.findall((text or "")[span["start"] : span["end"]])) for span in row["repeats"])
        assert inside == row["n_repeat_words"]
        assert all(a["end"] < b["start"] for a, b in zip(row["repeats"], row["repeats"][1:]))


def test_longest_repeats_match_comparing_all_suffixes():
    draw = np.random.default_rng(1)
    words = draw.integers(0, 3, 120).astype(np.uint64)
    owners = np.sort(draw.integers(0, 4, 120))

    def common(i: int, j: int) -> int:
        n = 0
        while max(i, j) + n < 120 and owners[i + n] == owners[i] and owners[j + n] == owners[i] and words[i + n] == words[j + n]:
            n += 1
        return n

    want = [max((common(i, j) for j in range(120) if j != i and owners[j] == owners[i]), default=0) for i in range(120)]
    assert repetition.repeat_lengths(owners, words).tolist() == want


def test_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(400))
    texts = {
        1: prose,
        2: prose[:40],
        3: " ".join(f"word{i % 7}" for i in range(100)),
        4: f"{prose} {prose[:550]} {prose.upper()}",
        5: prose.replace(" ", " | "),
        6: None,
        7: f"{prose} {prose[:60]}",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, prose, "x")], "doc_id long, text string, kept string")
    got = {row.doc_id: (row.base_failed, row.kept) for row in repetition.text_quality(docs).collect()}
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, False), 6: (True, False), 7: (False, True)}
    kept = repetition.drop_low_quality(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 1, 7]


def test_odd_and_missing_rows(odd_docs, no_docs):
    rows = repetition.text_quality(odd_docs).collect()
    assert sorted(map(str, ((r.doc_id, *(r[name] for name in COUNTS)) for r in rows))) == sorted(
        map(str, ((r.doc_id, *plain_measures(r.text)) for r in odd_docs.collect()))
    )
    assert repetition.text_quality(no_docs).collect() == [] == repetition.drop_low_quality(no_docs).collect()
