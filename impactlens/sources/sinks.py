"""Writers for extracts and columnar copies.

gzip output cannot be split on read, so writers never coalesce to one file:
every task writes its own part file and the folder is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_gzip(df: DataFrame, path: str) -> None:
    """All columns as gzip JSON Lines, replacing whatever is at ``path``.

    Null values are written as ``null`` rather than left out, so every line
    carries every column.
    """
    df.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", "false").json(path)


def write_partitioned(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet") -> None:
    """A columnar folder partitioned by ``columns``, replacing earlier output.

    Rows with null partition values go to Spark's default (null) partition.
    """
    df.write.mode("overwrite").partitionBy(*columns).format(fmt).save(path)
