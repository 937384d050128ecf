"""Prepares the documents for language-model training in stages.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns their pieces in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impactlens.llm import decontamination, language, near_duplicates, packing, personal_data
from impactlens.llm.queries import tokenizer_path
from impactlens.sources.tables import read_table
from impactlens.workspace import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language, empty ones among them."""
    return language.drop_unknown_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets; all documents stay."""
    return personal_data.redact_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents. Each stage's result is stored in the shared folder
    and read again, so a lost executor costs one stage at most."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
