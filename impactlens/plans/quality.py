"""Data-quality jobs: rule counts with quarantine tables, duplicates, lateness,
referential checks and name mismatches between the calendar and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.operators import quality
from impactlens.operators.rollup import SOURCE_POSTS, SOURCE_REPLIES
from impactlens.sources import tables
from impactlens.workspace import run_folder


def _validate(spark: SparkSession, df: DataFrame, rules: dict, job: str) -> DataFrame:
    """Write breaking rows with their rule names, then count per rule from that table."""
    out = run_folder(spark, job)
    quality.flag_rules(df, rules).write.mode("overwrite").parquet(out)
    flagged = spark.read.parquet(out)
    return quality.rule_counts(flagged, rules)


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the post table breaking each rule; breaking rows are quarantined."""
    return _validate(spark, tables.posts(spark, root), quality.post_rules(), "validate_submissions")


def validate_comments(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the reply table breaking each rule; breaking rows are quarantined."""
    return _validate(spark, tables.replies(spark, root), quality.reply_rules(), "validate_comments")


def validate_releases(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows with problems against themselves and against activity."""
    return quality.validate_releases(
        tables.releases(spark, root), tables.posts(spark, root), tables.replies(spark, root)
    )


def duplicate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, recrawled versions and rows without an id, per table."""
    return quality.duplicate_versions(tables.posts(spark, root), SOURCE_POSTS).unionByName(
        quality.duplicate_versions(tables.replies(spark, root), SOURCE_REPLIES)
    )


def late_rows_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows retrieved more than 30 days after creation, per source and month."""
    return quality.late_rows_by_month(tables.posts(spark, root), SOURCE_POSTS).unionByName(
        quality.late_rows_by_month(tables.replies(spark, root), SOURCE_REPLIES)
    )


def orphan_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies whose post or parent reply is missing."""
    return quality.orphan_replies(tables.replies(spark, root), tables.posts(spark, root))


def reply_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported comment counts of each post against the replies present."""
    return quality.reply_count_reconciliation(tables.posts(spark, root), tables.replies(spark, root))


def entity_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Calendar names that match activity only after trimming and lower-casing."""
    names = (
        tables.releases(spark, root)
        .select(F.lit("releases").alias("source"), F.col("subreddit").alias("calendar_name"))
        .unionByName(
            tables.title_payloads(spark, root).select(
                F.lit("title_payloads").alias("source"), F.col("subreddit").alias("calendar_name")
            )
        )
    )
    return quality.entity_name_mismatches(names, tables.posts(spark, root), tables.replies(spark, root))
