"""Readers for the stored tables a job works on.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Activity tables are read under their fixed schemas, never inferred ones;
Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impactlens.sources.schemas import POST_SCHEMA, REPLY_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table (``submissions``) under the fixed 39-column schema."""
    return spark.read.schema(POST_SCHEMA).parquet(table_path(root, "submissions"))


def replies(spark: SparkSession, root: str) -> DataFrame:
    """The reply table (``comments``) under the fixed 23-column schema."""
    return spark.read.schema(REPLY_SCHEMA).parquet(table_path(root, "comments"))


def releases(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept release table: subreddit, year, month, day."""
    return read_table(spark, root, "releases").select("subreddit", "year", "month", "day")


def title_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_payloads")


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw archive lines: path, line_no, line."""
    return read_table(spark, root, "archive_lines").select("path", "line_no", "line")


def stream_input(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> tuple[str, dict[str, str]]:
    """Where a file stream over the table at ``path`` should look, and its options.

    A file stream needs a folder. A table stored as a folder is streamed as
    is; a table stored as one file is streamed from its folder, restricted to
    that file's name.
    """
    files = spark.read.schema(schema).format(fmt).load(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].endswith(target):
        folder, _, name = target.rpartition("/")
        return folder or ".", {"pathGlobFilter": name}
    return target, {}
