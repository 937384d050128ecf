"""Near duplicates, benchmark passages and fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from impactlens.llm import decontamination, fingerprints, near_duplicates, shingles
from impactlens.llm.shingles import pair_similarities, shared_similarities, word_shingles


def runs(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def similarity(a: str | None, b: str | None) -> float:
    a, b = runs(a), runs(b)
    return (a & b).total() / max(1, (a | b).total())


@pytest.fixture(scope="module")
def versions() -> list[str | None]:
    """Made-up texts: one with many edited versions, some short, and unrelated ones."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts: list[str | None] = [None, None, "", "", "too short", "too short", "Too  short"]
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts + [" ".join(f"v{draw.randrange(50)}" for _ in range(draw.randrange(5, 80))) for _ in range(20)]


def test_similarities_match_plain_counts(versions):
    texts = versions[4:40]
    want = [similarity(texts[0], text) for text in texts]
    assert np.allclose(pair_similarities([texts[0]] * len(texts), texts), want)
    asks = np.arange(len(texts)) % 3 == 0
    table = shared_similarities(texts, asks, columns=16)
    rows, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    assert np.allclose(table, [[similarity(texts[i], texts[j]) for j in others] for i in rows])


def test_shingles_do_not_depend_on_the_parts_they_are_hashed_in(versions, monkeypatch):
    whole = word_shingles(versions)
    monkeypatch.setattr(shingles, "PART", 50)
    parts = word_shingles(versions)
    assert whole.n == parts.n and whole.counts.sum() > 0
    for name in ("owners", "hashes", "counts"):
        assert (getattr(whole, name) == getattr(parts, name)).all()


def test_signatures_agree_as_often_as_texts_are_alike():
    a = " ".join(f"w{i * i % 173}" for i in range(200))
    b = a.replace("w4 ", "x4 ").replace("w16 ", "x ") + " w1" * 30
    darts = near_duplicates.dart_signatures(word_shingles([a, b]), 4096)
    assert abs((darts[0] == darts[1]).mean() - similarity(a, b)) < 0.04


@pytest.mark.parametrize("crowded", [4, 1000])
def test_classes_are_the_components_of_alike_texts(spark, versions, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    parent = list(range(len(versions)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(versions):
        for j in range(i):
            if a is not None and (a == versions[j] or similarity(a, versions[j]) >= 0.8):
                parent[root(i)] = root(j)
    groups: dict[int, list[int]] = {}
    for i in range(len(versions)):
        groups.setdefault(root(i), []).append(i)
    want = {i: min(group) for group in groups.values() for i in group}
    docs = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string").repartition(5)
    assert {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(docs).collect()} == want
    kept = sorted(row.doc_id for row in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == sorted(set(want.values()))


def test_repeated_rows_leave_one(spark, odd_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [row.text for row in kept.collect()]
    assert sorted(map(str, texts)) == sorted(map(str, {row.text for row in odd_docs.collect()}))


def test_unrelated_texts_without_ids_or_with_equal_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    ids = [None, None, 5, 5, 6, None]
    rows = [*zip(ids, texts, strict=True), (None, texts[0] + " more"), (4, texts[4] + " more"), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(row.doc_id, row.text.removesuffix(" more")) for row in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (4, texts[4]), (None, texts[5])}
    classes = near_duplicates.duplicate_classes(docs).collect()
    assert len({row.class_key for row in classes}) == 6
    assert {row.class_id for row in classes if row.text_key and row.doc_id is None} == {None, 4}


def test_passages_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(3)
    item = [f"b{draw.randrange(10**6)}" for _ in range(60)]
    prose = [f"p{draw.randrange(10**6)}" for _ in range(300)]
    edited = [*item[:2], "changed", *item[3:]]
    texts = {
        1: " ".join(prose[:50] + item + prose[50:]),
        2: " ".join(prose),
        3: " ".join(edited).upper() + "!",
        4: " ".join(prose[:9] + item[:20] + prose[9:]),
        5: None,
        6: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "b c"), (9, None)], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.contaminated_documents(docs, items).collect()}
    assert set(found) == {1, 3}
    assert (found[1].item_id, found[1].start, found[1].words, found[1].similarity) == (7, 50, 60, 1.0)
    assert found[3].similarity == pytest.approx(similarity(" ".join(edited), " ".join(item)))
    assert sorted(row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()) == [2, 4, 5, 6]


def test_texts_shorter_than_the_item_are_found(spark):
    item = [f"b{i * i}" for i in range(38)]
    texts = {1: item[:-1], 2: item[1:], 3: item[2:-2], 4: item[:20], 5: item, 6: ["new", *item[:-2]]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.contaminated_documents(docs, items).collect()}
    assert set(found) == {1, 2, 3, 5, 6}
    for i, row in found.items():
        assert (row.start, row.words) == (0, len(texts[i]))
        assert row.similarity == pytest.approx(similarity(" ".join(texts[i]), " ".join(item)))
    assert [row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()] == [4]


def test_passages_equal_those_of_trying_every_window(spark):
    draw = random.Random(5)
    # Made-up questions that share their first words, some asked twice, without an id or with another's.
    asked = [[*"which of the following statements is true about".split(), *(f"q{draw.randrange(300)}" for _ in range(size))] for size in (12, 12, 12, 20, 31)]
    asked += [asked[0], [*asked[1][:-1], "other"], ["again"] * 20]
    items = [(None if i == 3 else i % 6, " ".join(words)) for i, words in enumerate(asked)]
    texts = [" ".join(asked[3]), None, "", "again " * 50]
    for _ in range(30):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        for item in draw.sample(asked, 2):
            edited = [word if draw.random() > 0.02 else "edit" for word in item]
            at = draw.randrange(len(words))
            words[at:at] = edited
        texts.append(" ".join(words))
    expected = {}
    for doc, text in enumerate(texts):
        words = (text or "").split()
        for item, question in items:
            size = len(question.split())
            for start in range(max(1, len(words) - size + 1)):
                alike = similarity(" ".join(words[start : start + size]), question)
                if alike >= 0.8:
                    expected[doc, item] = max(expected.get((doc, item), (0, 0)), (alike, -start))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert len(expected) > 30
    assert {(row.doc_id, row.item_id): (row.similarity, -row.start) for row in found.collect()} == expected


def test_items_too_long_for_fingerprints_are_found(spark):
    item = " ".join(f"b{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, "some words before " + item), (2, item[: len(item) // 2])], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(row.doc_id, row.start, row.similarity) for row in found.collect()] == [(1, 3, 1.0)]


def test_differences_recovers_all_digests():
    draw = np.random.default_rng(2)
    shared = draw.integers(0, 2**63, 500).astype(np.uint64)
    mine, theirs = draw.integers(0, 2**63, 300).astype(np.uint64), draw.integers(0, 2**63, 3).astype(np.uint64)
    zeros = np.zeros(2000, dtype=np.int64)
    a, b = np.concatenate([shared, mine]), np.concatenate([shared, theirs])
    digests, _, sign = fingerprints.differences((a, zeros[: len(a)]), (b, zeros[: len(b)]), 1)
    assert set(digests[sign == 1]) == set(mine) and set(digests[sign == -1]) == set(theirs)


def test_stored_fingerprints_tell_which_pieces_differ(spark):
    text = "\n".join(f"line {i} of the text" for i in range(200))
    pairs = [(text, text.replace("line 7 ", "row 7 ")), (text, text), (text, text.replace("line", "row")), (None, "new"), (text, None)]
    digests = [[set(fingerprints.paragraph_digests([(t or "").encode()])[0].view(np.int64).tolist()) for t in pair] for pair in pairs]
    prints = [[fingerprints.fingerprint_strings(*fingerprints.paragraph_digests([(t or "").encode()]), 1)[0] for t in pair] for pair in pairs]
    asked = []
    fingerprints.stored_differences(*zip(*prints[:2], strict=True), asked.append)
    assert not asked  # small differences need no texts
    rows = [(i, *pair, *stored) for i, (pair, stored) in enumerate(zip(pairs, prints, strict=True))]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string")
    found = {row.doc_id: (row.removed, row.added) for row in fingerprints.version_differences(versions).collect()}
    assert len(found[0][0]) == len(found[0][1]) > 0
    for i, (old, new) in enumerate(digests):
        assert (sorted(found[i][0]), sorted(found[i][1])) == (sorted(old - new), sorted(new - old))


def test_fingerprints_of_edited_versions(odd_docs, data_dir, spark):
    rows = [row for row in fingerprints.fingerprint_edits(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    got = {row.doc_id: row for row in fingerprints.fingerprint_edits(docs).collect()}
    for i, key in enumerate(sorted(got)):
        half, after = len(texts[i]) // 2, texts[(i + 1) % len(texts)]
        edited = texts[i][: len(texts[i]) - half] + after[:half]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_next <= 1 and 0 <= got[key].near_edited <= 1
    assert np.mean([row.near_edited for row in got.values()]) > 0.25 > 0.05 > np.mean([row.near_next for row in got.values()])
