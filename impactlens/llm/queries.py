"""Jobs over the stored corpus tables: functions of the session and the tables' folder.

Tokenizer files are looked up in the folder that the environment names in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from impactlens.llm import (
    clusters,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    packing,
    personal_data,
    repetition,
    sharding,
    token_records,
    url_rules,
    warc,
)
from impactlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24

#: Hosts and paths that are always blocked or allowed.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data_digest(read_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from web archives that share equal payloads."""
    return warc.archive_round_trip(read_table(spark, root, "pages")).drop("url")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_layout(read_table(spark, root, "documents"), SHARDS)


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(read_table(spark, root, "documents"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with what its markup and address say."""
    return language.page_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how much they share."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents")).select("doc_id", "class_id")


def write_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens as read back from binary record files."""
    return token_records.record_round_trip(read_table(spark, root, "documents"), tokenizer_path())


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by fixed rules for hosts and by words of spam."""
    prefixes = url_rules.listed(spark, "prefix", URL_RULES)
    words = url_rules.listed(spark, "word", [("block", word) for word in url_rules.SPAM_WORDS])
    rules = url_rules.prefix_rules(prefixes).unionByName(url_rules.word_rules(words))
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with how tight the clusters are."""
    return clusters.cluster_vectors(read_table(spark, root, "embeddings"))


def judge_text_quality(spark: SparkSession, root: str) -> DataFrame:
    """How long, marked up and repetitive every document is, and whether it is good enough to keep."""
    return repetition.text_quality(read_table(spark, root, "documents"))
