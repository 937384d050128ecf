"""Encoding, record files and packing against the tokenizer's own results."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from impactlens.llm import packing, token_records
from impactlens.llm.tokens import WordEncoder
from tests.llm.conftest import ODD_TEXTS


def expected_ids(tokenizer: str, text: str | None, end: int) -> list[int]:
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("cached", [0, 1000])
def test_ids_are_the_tokenizers_own(tokenizer, cached):
    encoder = WordEncoder(tokenizer, cached)
    for _ in range(2):
        ids, offsets = encoder.encode(ODD_TEXTS, 1)
        for text, start, end in zip(ODD_TEXTS, offsets[:-1], offsets[1:], strict=True):
            assert ids[start:end].tolist() == expected_ids(tokenizer, text, 1)


def test_frequent_words_outlast_a_full_cache(tokenizer):
    encoder = WordEncoder(tokenizer, 8)
    encoder.encode(["the cat and the dog", "the dog and the cat"])
    encoder.encode([f"the cat and the dog {' '.join('x' * n for n in range(1, 40))}"])
    ids, _ = encoder.encode(["the end"], 1)
    assert ids.tolist() == expected_ids(tokenizer, "the end", 1)
    assert {"the", "cat", "and", "dog"} <= encoder.codes.keys()
    assert "x" * 39 not in encoder.codes


def test_repeated_text_between_blanks_keeps_its_place(tokenizer):
    # Made-up texts with every kind of blank, and joined words that recur in other texts.
    texts = ["it's,fine it's,fine", " a\x0bb\x0cc\rd ", "it's,fine\u00a0a\u2003b", "", "A\r\n\r\nit's,fine 12", "Σa\x85b Σa"]
    ids, offsets = WordEncoder(tokenizer).encode(texts)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == expected_ids(tokenizer, text, 1)[:-1]


def test_records_round_trip(spark, odd_docs, tokenizer, tmp_path):
    manifest = token_records.write_token_records(odd_docs, str(tmp_path), tokenizer, 2)
    rows = token_records.read_token_records(manifest).collect()
    want = sorted((row.doc_id is not None, row.doc_id or 0, crc(expected_ids(tokenizer, row.text, 2))) for row in odd_docs.collect())
    assert sorted((row.doc_id is not None, row.doc_id or 0, row.ids_crc32) for row in rows) == want
    rows.sort(key=lambda row: row.start)
    assert [row.doc_id or 0 for row in rows] == sorted(row.doc_id or 0 for row in rows)
    assert [row.start for row in rows] == np.cumsum([0] + [row.n_tokens for row in rows])[:-1].tolist()


def test_single_records_are_found_by_the_index_and_damage_is_noticed(spark, odd_docs, tokenizer, tmp_path):
    file = max(token_records.write_token_records(odd_docs, str(tmp_path), tokenizer, 2).collect(), key=lambda row: row.records)
    key, ids = token_records.read_record(file.path, file.records - 1)
    texts = [row.text for row in odd_docs.collect() if row.doc_id == key]
    assert ids.tolist() in [expected_ids(tokenizer, text, 2) for text in texts]
    local = file.path.removeprefix("file://")
    with open(local, "r+b") as data:
        data.seek(20)
        data.write(b"\xff\xff")
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_record(file.path, 0)


def test_packing_places_every_id_once(odd_docs, tokenizer):
    rows = packing.pack_documents(odd_docs, tokenizer, capacity=64).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == np.cumsum([0] + [length for _, length in pieces])[:-1].tolist()
        assert sum(length for _, length in pieces) <= 64
    total = sum(len(expected_ids(tokenizer, row.text, 1)) for row in odd_docs.collect())
    assert sum(row.length for row in rows) == total
    assert len(sequences) <= total / 64 * 1.05 + 1


def test_packing_balances_costs_and_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 2049, 3000)
    sequence, _ = packing.pack(lengths, 2048)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 2048 and used.sum() / len(used) > 0.95 * 2048


def test_empty_tables(no_docs, tokenizer):
    assert token_records.record_round_trip(no_docs, tokenizer).collect() == []
    assert packing.pack_documents(no_docs, tokenizer).collect() == []
