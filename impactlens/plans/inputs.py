"""Inputs shared by the jobs: tables of a data folder and the derived rollups.

A job that reads the monthly rollup from several branches (tests, totals,
margins) asks for it ``shared``: the rollup is then computed once, with one
scan of each raw table, and materialised in the shared checkpoint folder, so
every branch reads the small table instead of rescanning the archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators.calendar import release_calendar
from impactlens.operators.rollup import SOURCE_POSTS, SOURCE_REPLIES, source_rollup
from impactlens.sources import tables
from impactlens.workspace import cut_lineage


def calendar(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated release calendar.

    No hint is attached: Catalyst broadcasts it while its size estimate (from
    the table's file statistics, re-checked at runtime by adaptive execution)
    stays under ``spark.sql.autoBroadcastJoinThreshold``, and plans a shuffle
    join beyond it. Jobs therefore run as a single Spark job.
    """
    return release_calendar(tables.releases(spark, root))


def post_rollup(spark: SparkSession, root: str) -> DataFrame:
    return source_rollup(tables.posts(spark, root), SOURCE_POSTS, "num_comments")


def reply_rollup(spark: SparkSession, root: str) -> DataFrame:
    return source_rollup(tables.replies(spark, root), SOURCE_REPLIES)


def rollup(spark: SparkSession, root: str, shared: bool = False) -> DataFrame:
    """Both sources' monthly rollup; materialised once when ``shared``."""
    both = post_rollup(spark, root).unionByName(reply_rollup(spark, root))
    return cut_lineage(both) if shared else both


def posts_of(rollup_table: DataFrame) -> DataFrame:
    return rollup_table.where(F.col("source") == SOURCE_POSTS)

