"""Keyed tables kept current.

``merge_partitions`` merges changed rows into a table in place and rewrites only the partitions that
they touch. Spark stages the new files and swaps them in at the end; if it is stopped during the swap
itself, the partition's files lie in the table's ``.spark-staging`` folder. ``append_changes`` only adds
files, for batches that must not wait for a merge; readers then pick the current row of each key. Either
way a batch that is applied again leaves the same current rows. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from impactlens.operators.latest import latest_versions
from impactlens.workspace import cut_lineage

_MISSING = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with the columns of ``schema``; empty if never written."""
    try:
        return spark.read.parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])
    except AnalysisException as err:
        if err.getCondition() in _MISSING:
            return spark.createDataFrame([], schema)
        raise


def append_changes(changes: DataFrame, path: str) -> None:
    """Add changed rows to the keyed table at ``path``."""
    changes.write.mode("append").parquet(path)


def merge_partitions(
    changes: DataFrame, path: str, by: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Replace the partitions of the table at ``path`` that hold a changed row by ``merge(stored, changes)``.

    ``by`` names the partition columns, which must not be null. Their values in one batch of changes go
    through the driver, so that Spark lists and reads only the touched folders.
    """
    spark = changes.sparkSession
    staged = cut_lineage(changes)  # a micro-batch may be evaluated only once
    touched = [row[0] for row in staged.select(F.concat_ws("/", *by)).distinct().collect()]
    if touched:
        stored = read_or_empty(spark, path, staged.schema).where(F.concat_ws("/", *by).isin(touched))
        replace_partitions(merge(stored, staged).select(*staged.columns), path, by)


def replace_partitions(rows: DataFrame, path: str, by: list[str]) -> None:
    """Write rows partitioned by ``by``, replacing the partitions that they fall into and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replacing(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which changed rows replace the stored ones of the same keys."""
    return lambda stored, changes: stored.join(changes, keys, "left_anti").unionByName(changes)


def read_latest(spark: SparkSession, path: str, schema: StructType, order: list[str]) -> DataFrame:
    """The version of each ``id`` that is greatest by ``order``."""
    return latest_versions(read_or_empty(spark, path, schema), order)
