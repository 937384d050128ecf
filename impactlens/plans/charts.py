"""Bar charts of the release comparison, drawn as SVG text by Spark itself.

Each community's chart is one row built with string functions and written
as its own file under ``<out>/per_community/subreddit=<name>/``. The overview
chart gathers one bar pair per compared community, a list bounded by the
release calendar, and is written under ``<out>/overview/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_WIDTH = 40
CHART_HEIGHT = 200
BEFORE_COLOUR = "#8da0cb"
AFTER_COLOUR = "#fc8d62"


def _bar(x: Column, value: Column, top: Column, colour: str, label: Column) -> Column:
    height = F.when(top > 0, value * F.lit(CHART_HEIGHT) / top).otherwise(F.lit(0))
    return F.format_string(
        '<rect x="%d" y="%.1f" width="%d" height="%.1f" fill="%s"><title>%s: %d</title></rect>',
        x.cast("int"),
        (F.lit(CHART_HEIGHT + 20) - height).cast("double"),
        F.lit(BAR_WIDTH),
        height.cast("double"),
        F.lit(colour),
        label,
        value.cast("bigint"),
    )


def _svg(width: Column, body: Column, title: Column) -> Column:
    return F.format_string(
        '<svg xmlns="http://www.w3.org/2000/svg" width="%d" height="%d"><text x="4" y="14">%s</text>%s</svg>',
        width.cast("int"),
        F.lit(CHART_HEIGHT + 60),
        title,
        body,
    )


def _escaped(name: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(name, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def per_community_charts(comparison: DataFrame) -> DataFrame:
    """(subreddit, svg): a before/after bar pair for every compared community."""
    top = F.greatest("previous_total_comments", "release_total_comments")
    name = _escaped(F.col("subreddit"))
    bars = F.concat(
        _bar(F.lit(20), F.col("previous_total_comments"), top, BEFORE_COLOUR, F.lit("Before Release")),
        _bar(F.lit(20 + BAR_WIDTH + 10), F.col("release_total_comments"), top, AFTER_COLOUR, F.lit("After Release")),
    )
    return comparison.select("subreddit", _svg(F.lit(2 * BAR_WIDTH + 60), bars, name).alias("svg"))


def overview_chart(comparison: DataFrame) -> DataFrame:
    """One row: all compared communities' bar pairs side by side, in name order."""
    ranked = comparison.select(
        "subreddit",
        "previous_total_comments",
        "release_total_comments",
    )
    pairs = ranked.agg(
        F.sort_array(
            F.collect_list(F.struct("subreddit", "previous_total_comments", "release_total_comments"))
        ).alias("pairs"),
        F.max(F.greatest("previous_total_comments", "release_total_comments")).alias("top"),
    )
    placed = pairs.select(F.posexplode("pairs").alias("i", "p"), "top").select(
        "i", "top", F.col("p.*")
    )
    x = F.lit(20) + F.col("i") * F.lit(2 * BAR_WIDTH + 20)
    bar_pair = F.concat(
        _bar(x, F.col("previous_total_comments"), F.col("top"), BEFORE_COLOUR, _escaped(F.col("subreddit"))),
        _bar(x + BAR_WIDTH, F.col("release_total_comments"), F.col("top"), AFTER_COLOUR, _escaped(F.col("subreddit"))),
    )
    drawn = placed.groupBy().agg(
        F.concat_ws("", F.sort_array(F.collect_list(F.struct("i", bar_pair.alias("svg")))).getField("svg")).alias("body"),
        F.count(F.lit(1)).alias("n"),
    )
    width = F.lit(40) + F.col("n") * F.lit(2 * BAR_WIDTH + 20)
    return drawn.select(_svg(width, F.col("body"), F.lit("Before and after release")).alias("svg"))


def draw_comparison_charts(comparison: DataFrame, out: str) -> None:
    """Write the overview chart and one chart per community under ``out``."""
    per_community_charts(comparison).write.mode("overwrite").partitionBy("subreddit").text(f"{out}/per_community")
    overview_chart(comparison).coalesce(1).write.mode("overwrite").text(f"{out}/overview")
