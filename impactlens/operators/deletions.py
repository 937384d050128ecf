"""Deletions honoured in every stored version of a post or reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETED = "[deleted]"


def deletions(rows: DataFrame, text: str) -> DataFrame:
    """Items (rows of one non-null id) of which a version shows a deletion: id, author_deleted, text_deleted,
    and authors_cleared and texts_cleared, the rows that still hold what was deleted."""

    def seen(column: str):
        return F.coalesce(F.bool_or(F.col(column) == DELETED), F.lit(False)), F.count_if(F.col(column) != DELETED)

    (author, authors), (body, texts) = seen("author"), seen(text)
    items = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        author.alias("author_deleted"), body.alias("text_deleted"), authors.alias("authors"), texts.alias("texts")
    )
    return items.where("author_deleted or text_deleted").select(
        "id",
        "author_deleted",
        "text_deleted",
        F.when(F.col("author_deleted"), F.col("authors")).otherwise(0).alias("authors_cleared"),
        F.when(F.col("text_deleted"), F.col("texts")).otherwise(0).alias("texts_cleared"),
    )


def clear_deleted(rows: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """All rows, with the non-null authors and texts of ``deletions``' items replaced by the mark of a deletion.
    Items without anything to clear, and rows without an id, are not joined."""
    stale = items.where("authors_cleared > 0 or texts_cleared > 0").select(
        F.col("id").alias("_id"), "author_deleted", "text_deleted"
    )
    named = rows.where(F.col("id").isNotNull()).join(stale, F.col("id") == F.col("_id"), "left")

    def cleared(column: str, deleted: str):
        return F.when(F.col(deleted) & F.col(column).isNotNull(), F.lit(DELETED)).otherwise(F.col(column)).alias(column)

    changed = {"author": cleared("author", "author_deleted"), text: cleared(text, "text_deleted")}
    columns = [changed.get(name, F.col(f"`{name}`")) for name in rows.columns]
    return named.select(*columns).unionByName(rows.where(F.col("id").isNull()))
