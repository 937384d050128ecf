"""Encoding of whole texts with a word-level BPE tokenizer file.

The `tokenizers` library spends most of its time on words it has met before. A
tokenizer whose pre-tokenizer cuts a text into words, and whose vocabulary marks
the last piece of each word with a suffix, encodes every word on its own; so
`WordEncoder` sends each new word through the library once and keeps its ids.
The ids are those of `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import functools
import itertools
import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Words kept by one encoder; beyond this many it drops those it met least. Each takes about 350
#: bytes, and Python workers, which serve later stages too, don't give them back.
CACHED_WORDS = 100_000

#: Stands between runs of text that are cut into words together.
_BREAK = "\n"


class _Codes(dict):
    """Numbers words in the order in which they are first asked for, and lists new ones."""

    def __init__(self, words: list[str]) -> None:
        super().__init__(zip(words, range(len(words)), strict=True))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        code = self[word] = len(self)
        return code


def _ranges(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ranges of `values` in a row, and where each starts there. Range i ends where
    i + 1 starts, so there is one start more than ranges, both in `starts` and in the result."""
    lengths = np.diff(starts)[chosen]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts[chosen] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class WordEncoder:
    """Encodes lists of texts to one flat id array and its text offsets."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer

        spec = Path(path).read_text(encoding="utf-8")
        self.tokenizer = Tokenizer.from_str(spec)
        layout = json.loads(spec)
        self.pattern = _word_pattern(layout)
        vocabulary = self.tokenizer.get_vocab()
        suffix = layout["model"].get("end_of_word_suffix")
        if self.pattern is None or not suffix:
            raise ValueError(f"{path}: not a tokenizer that encodes word by word")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.vocabulary_size = len(self.ends_word)
        self.special = [token["content"] for token in layout["added_tokens"]]
        # New words come normalised and cut already, which leaves only their encoding.
        steps = layout["pre_tokenizer"].get("pretokenizers", [])
        steps = [{"type": "WhitespaceSplit"}, *(step for step in steps if step["type"] != "Split")]
        plain = layout | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
        self.word_tokenizer = Tokenizer.from_str(json.dumps(plain))
        self.cached_words = cached_words
        self.codes = _Codes([_BREAK])  # a word without ids
        self.uses = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(2, dtype=np.int64)

    def _forget(self) -> None:
        """Keeps the words met most often, which are the likeliest to come again. Old uses
        count half, so that words of earlier texts give way in time."""
        kept = np.append(0, 1 + np.argsort(-self.uses[1:], kind="stable")[: self.cached_words // 2])
        words = list(self.codes)
        self.codes = _Codes([words[code] for code in kept.tolist()])
        self.uses = self.uses[kept] // 2
        self.ids, self.starts = _ranges(self.ids, self.starts, kept)

    def _normal(self, text: str) -> str:
        # Lower-casing in Python differs from the library's only for the final sigma.
        if unicodedata.is_normalized("NFC", text) and "Σ" not in text:
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def _learn(self) -> None:
        """Adds the ids of words that have a number but no ids yet."""
        new, self.codes.new = self.codes.new, []
        if not new:
            return
        lines = [" ".join(new[i : i + 2000]) for i in range(0, len(new), 2000)]
        ids = np.concatenate(
            [np.asarray(e.ids, dtype=np.uint32) for e in self.word_tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        )
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(new):
            raise ValueError("the tokenizer does not end each word with a word-end piece")
        self.starts = np.concatenate([self.starts, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (one offset more
        than texts). `end_id` is put after every text; a null text counts as empty."""
        if len(self.codes) > self.cached_words:
            self._forget()
        plain = [""] * len(texts)
        whole: dict[int, np.ndarray] = {}
        for i, text in enumerate(texts):
            if not text:
                continue
            if any(token in text for token in self.special):
                whole[i] = np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                continue
            plain[i] = self._normal(text)
        # No word spans a blank, so what stands between blanks is cut into words once, however often it occurs.
        runs = pc.ascii_split_whitespace(pa.array(plain, pa.string()))
        distinct = runs.flatten().dictionary_encode()
        lines = pa.ListArray.from_arrays([0, len(distinct.dictionary)], distinct.dictionary)
        words = self.pattern.findall(pc.binary_join(lines, _BREAK)[0].as_py())
        codes = np.fromiter(map(self.codes.__getitem__, words), dtype=np.int64, count=len(words))
        self._learn()
        uses = np.bincount(codes, minlength=len(self.codes))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        ids, bounds = _ranges(self.ids, self.starts, codes)
        breaks = np.concatenate([[0], bounds[np.flatnonzero(codes == 0)], bounds[-1:]])
        flat, bounds = _ranges(ids, breaks, distinct.indices.to_numpy())
        offsets = bounds[runs.offsets.to_numpy()]
        if not whole and end_id is None:
            return flat, offsets
        pieces, tail = [], np.zeros(0 if end_id is None else 1, dtype=np.uint32) + np.uint32(end_id or 0)
        for i in range(len(texts)):
            pieces += [whole.get(i, flat[offsets[i] : offsets[i + 1]]), tail]
        sizes = np.array([len(piece) for piece in pieces], dtype=np.int64).reshape(-1, 2).sum(axis=1)
        return np.concatenate([*pieces, tail[:0]]), np.concatenate([[0], np.cumsum(sizes)])


def _word_pattern(layout: dict) -> regex.Pattern | None:
    """The pattern with which the pre-tokenizer picks out words, and breaks between runs."""
    steps = layout["pre_tokenizer"]
    for step in steps.get("pretokenizers", [steps]):
        if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]:
            return regex.compile(f"(?:{step['pattern']['Regex']})|{_BREAK}")
    return None


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process, so tasks share its words."""
    return WordEncoder(path)


def text_slices(batch: pa.RecordBatch, column: str, max_chars: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about `max_chars` of text, one row at
    least, which bounds the memory that working on a run takes."""
    lengths = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths) // max_chars
    edges = np.flatnonzero(np.diff(run)) + 1
    for start, end in itertools.pairwise([0, *edges.tolist(), batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)
