"""All stages of corpus preparation in a row."""

from __future__ import annotations

import shutil

import pytest

import corpus_pipeline
from impactlens.llm import language


def test_stages_keep_clean_documents_of_odd_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = packed.collect()
    assert 0.5 * docs.count() < len({row.doc_id for row in rows}) < docs.count()
    filled = {}
    for row in rows:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert max(filled.values()) <= 2048


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_each_stage_takes_an_empty_table(spark, data_dir, tmp_path, stage):
    shutil.copy(f"{data_dir}/odd/benchmark.parquet", tmp_path)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    done = corpus_pipeline.STAGES[stage][1](spark, docs, str(tmp_path))
    assert done.collect() == []
    assert stage == len(corpus_pipeline.STAGES) - 1 or done.columns == docs.columns


def test_columns_of_the_input_stay_as_they_are(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(i, text, "en", "a.org", "mine", 7) for i in range(30)] + [(99, "", "en", "a.org", "mine", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string, probability int")
    kept = language.drop_unknown_languages(docs)
    assert kept.columns == docs.columns
    assert {tuple(row)[2:] for row in kept.collect()} == {("en", "a.org", "mine", 7)} and kept.count() == 30


def test_pages_by_text_markup_and_address(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    german, english = (" ".join(r.text for r in docs.where(f"lang = '{lang}' and length(text) > 300").limit(3).collect()) for lang in ("de", "en"))
    rows = [
        (1, "http://a.de/x", f"<html lang='de'><script>var the = 1</script><p>{german}</p></html>"),
        (2, "http://a.org/en/x", f"<html><b>{english}</b></html>"),
        (3, "http://a.org/de/x", f'<html class="x" lang="EN-us"><p>{german}</p></html>'),
        (4, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {row.page_id: tuple(row)[1:4] for row in language.page_languages(pages, docs).collect()}
    assert got == {1: ("de", "de", "de"), 2: (None, "en", "en"), 3: ("en", "de", "de"), 4: (None, None, None)}


def test_rare_declared_languages_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES", 2)
    docs = spark.createDataFrame([(f"text number {i}", lang) for i, lang in enumerate(["en"] * 5 + ["de"] * 4 + ["xx"])], "text string, lang string")
    assert language.fit_text_model(docs).languages == ["de", "en"]
