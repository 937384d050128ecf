from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Made-up texts with nulls, repetitions, odd characters and long runs.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three four five six seven",
    "one two three four five six seven",
    "ΑΣ Σ déjà \u0301vu İstanbul 'll it's 123 4,5!? <|endoftext|> 漢字 🙂",
    "word " * 3000,
    "x" * 20000,
    "a\x1cb\x85c\u2028d",
]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with null and repeated ids and columns named like those of the results."""
    rows = [(i if i % 4 else None, text, "x", "y", 7) for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "x", "y", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, shard string, slot long")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
