"""Terms that set a community's release month apart from all earlier months.

Texts are read once: each counts once for every term that it holds, per community and month. Releases then
add up months, so a community's second release costs no second reading of its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions.activity import placed
from impactlens.functions.dates import month_index
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases
from impactlens.operators.keys import join_on_keys

#: Bodies that stand for a text that is gone.
GONE = ["[deleted]", "[removed]"]
#: A run of Unicode letters, marks and decimal digits, without marks at its start.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def monthly_terms(replies: DataFrame, calendar: DataFrame) -> DataFrame:
    """How many texts hold each term, per community of the calendar and month: subreddit, month_no, term and
    texts. Rows with a null term count all texts of the month."""
    last = dated_releases(calendar).groupBy("subreddit").agg(F.max(month_index("year", "month")).alias("last"))
    texts = replies.where(placed("body") & ~F.col("body").isin(GONE))
    texts = texts.select("subreddit", month_index("year", "month").alias("month_no"), "body").join(last, "subreddit")
    # The null term stands for the text itself.
    held = F.explode(F.concat(F.array(F.lit(None).cast("string")), terms_of(F.col("body"))))
    kept = texts.where(F.col("month_no") <= F.col("last")).select("subreddit", "month_no", held.alias("term"))
    return kept.groupBy("subreddit", "month_no", "term").agg(F.count(F.lit(1)).alias("texts"))


def log_likelihood(a: Column, rest_a: Column, b: Column, rest_b: Column) -> Column:
    """Twice the log-likelihood ratio of a 2 x 2 table against independent rows and columns."""
    total = (a + rest_a + b + rest_b).cast("double")

    def part(cell: Column, row: Column, column: Column) -> Column:
        return F.when(cell > 0, cell * F.log(cell * total / (row.cast("double") * column))).otherwise(0.0)

    rows, columns = (a + rest_a, b + rest_b), (a + b, rest_a + rest_b)
    return 2 * (
        part(a, rows[0], columns[0]) + part(rest_a, rows[0], columns[1]) + part(b, rows[1], columns[0]) + part(rest_b, rows[1], columns[1])
    )


def release_terms(monthly: DataFrame, calendar: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` terms that are more frequent in the release month than before it, per dated release.

    ``monthly`` comes from ``monthly_terms`` and is read twice. Scores are rounded to six decimals, and equal
    ones are ranked by term. A release without texts in its month or before it has no terms.
    """
    releases = dated_releases(calendar).select(*RELEASE_KEYS).withColumn("release_no", month_index("year", "month"))
    counted = (
        monthly.join(releases, "subreddit")
        .where(F.col("month_no") <= F.col("release_no"))
        .groupBy(*RELEASE_KEYS, "term")
        .agg(
            F.sum(F.when(F.col("month_no") == F.col("release_no"), F.col("texts")).otherwise(0)).alias("release_texts"),
            F.sum(F.when(F.col("month_no") < F.col("release_no"), F.col("texts")).otherwise(0)).alias("earlier_texts"),
        )
    )
    every = counted.where("term is null and release_texts > 0 and earlier_texts > 0")
    every = every.select(*RELEASE_KEYS, F.col("release_texts").alias("release_all"), F.col("earlier_texts").alias("earlier_all"))
    held = join_on_keys(counted.where("term is not null and release_texts > 0"), every, RELEASE_KEYS)
    a, b = F.col("release_texts"), F.col("earlier_texts")
    more = held.where(a.cast("decimal(19)") * F.col("earlier_all") > b.cast("decimal(19)") * F.col("release_all"))
    scored = more.withColumn("score", F.round(log_likelihood(a, F.col("release_all") - a, b, F.col("earlier_all") - b), 6))
    order = Window.partitionBy(*RELEASE_KEYS).orderBy(F.desc("score"), "term")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(*RELEASE_KEYS, "rank", "term", "release_texts", "earlier_texts", "score")
