"""Kinds of adaptation, read from fetched title documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import NO_MONTH
from impactlens.sources.archive import is_json_object

TYPE, GENRE = "type", "genre"


def _text(value: Column) -> Column:
    """A variant's text; null for numbers, lists and anything else that isn't text."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def title_kinds(payloads: DataFrame) -> DataFrame:
    """title_id, kind ('type' or 'genre') and value, each once for a title."""
    doc = F.when(is_json_object(F.col("payload")), F.try_parse_json("payload"))
    kind = _text(F.try_variant_get(doc, "$.data.type", "variant"))
    genres = F.coalesce(F.try_variant_get(doc, "$.data.genres", "array<variant>"), F.array().cast("array<variant>"))
    names = F.transform(genres, lambda genre: _text(F.try_variant_get(genre, "$.name", "variant")))

    def as_kind(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), value.alias("value"))

    found = F.concat(F.array(as_kind(TYPE, kind)), F.transform(F.array_distinct(names), lambda name: as_kind(GENRE, name)))
    return payloads.select("title_id", F.inline(found)).where(F.col("value").isNotNull())


def compare_kinds(post_rollup: DataFrame, titles: DataFrame, kinds: DataFrame) -> DataFrame:
    """The release comparison of each title, summed up by kind of title.

    ``titles`` are calendar rows with a title_id. A title takes part if its community has posts in the release
    month and in the month before; titles that share both count each. ``post_rollup`` is read twice.
    """
    result = titles.where(F.col("year").isNotNull() & (F.col("previous_month") != NO_MONTH))
    result = result.select("title_id", "subreddit", "year", "month", "previous_year", "previous_month")
    for side, year, month in (("after", "year", "month"), ("before", "previous_year", "previous_month")):
        counts = post_rollup.select("subreddit", F.col("year").alias(year), F.col("month").alias(month), F.col("n_measured").alias(side))
        result = result.join(counts, ["subreddit", year, month])
    return (
        kinds.join(result.select("title_id", "before", "after"), "title_id")
        .groupBy("kind", "value")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count_if(F.col("after") > F.col("before")).alias("risen"),
            F.sum("before").alias("previous_total_comments"),
            F.sum("after").alias("release_total_comments"),
        )
        .withColumn("ratio", F.try_divide(F.col("release_total_comments").cast("double"), F.col("previous_total_comments").cast("double")))
    )
