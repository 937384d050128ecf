"""The effect of releases in a panel of communities and months, net of both.

The model is ln(1 + rows) = community constant + month constant + effect x released, over every month from a
community's first one on. Least squares leave the effect unchanged when both variables are first freed of the
constants. Community constants are means, which leaves one equation for each month. These equations depend on
the communities only through sums per month, so Spark adds those up and a system as large as the number of
months is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import month_index
from impactlens.functions.pvalues import normal_cdf
from impactlens.operators.calendar import dated_releases
from impactlens.workspace import cut_lineage


def panel_cells(rollup: DataFrame, calendar: DataFrame) -> DataFrame:
    """source, subreddit, month_no, y and x (released or not) of every community and month."""
    months = rollup.select("source", "subreddit", month_index("year", "month").alias("month_no"), "n_rows")
    last = months.groupBy("source").agg(F.max("month_no").alias("last"))
    first = months.groupBy("source", "subreddit").agg(F.min("month_no").alias("first")).join(last, "source")
    releases = dated_releases(calendar).groupBy("subreddit").agg(F.min(month_index("year", "month")).alias("release_no"))
    grid = first.join(releases, "subreddit", "left").select("source", "subreddit", "release_no", F.explode(F.sequence("first", "last")).alias("month_no"))
    cells = grid.join(months, ["source", "subreddit", "month_no"], "left")
    released = F.when(F.col("month_no") >= F.col("release_no"), 1.0).otherwise(0.0)
    return cells.select("source", "subreddit", "month_no", F.log1p(F.coalesce("n_rows", F.lit(0)).cast("double")).alias("y"), released.alias("x"))


def _month_constants(cells: DataFrame) -> DataFrame:
    """source, month_no, and the month constants of y and x once community means are taken out."""
    means = cells.groupBy("source", "subreddit").agg(
        F.avg("y").alias("mean_y"), F.avg("x").alias("mean_x"), F.count(F.lit(1)).alias("months"), F.min("month_no").alias("first")
    )
    starts = means.groupBy("source", "first").agg(F.sum(1 / F.col("months")).alias("weight")).toPandas()  # months x sources
    free = cells.join(means, ["source", "subreddit"]).groupBy("source", "month_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("y") - F.col("mean_y")).alias("y"), F.sum(F.col("x") - F.col("mean_x")).alias("x")
    )
    rows = []
    for source, months in free.toPandas().sort_values("month_no").groupby("source"):
        number = months["month_no"].to_numpy()
        mine = starts[starts["source"] == source]
        # Two months share the communities that began by the earlier one.
        begun = np.array([mine.loc[mine["first"] <= month, "weight"].sum() for month in number])
        system = np.diag(months["n"].to_numpy(dtype=float)) - np.minimum.outer(begun, begun)
        constants = np.linalg.lstsq(system, months[["y", "x"]].to_numpy(), rcond=1e-12)[0]
        rows += [(source, int(month), float(y), float(x)) for month, (y, x) in zip(number, constants, strict=True)]
    return cells.sparkSession.createDataFrame(rows, "source string, month_no int, month_y double, month_x double")


def panel_effect(cells: DataFrame) -> DataFrame:
    """source, communities, cells, effect, std_error (clustered by community) and p_value (two-sided).

    The last three are null where the constants alone tell what is released.
    """
    cells = cut_lineage(cells)
    rest = cells.join(F.broadcast(_month_constants(cells)), ["source", "month_no"])  # a row for each month
    rest = rest.select("source", "subreddit", *((F.col(v) - F.col(f"month_{v}")).alias(v) for v in ("y", "x")))
    means = rest.groupBy("source", "subreddit").agg(F.avg("y").alias("mean_y"), F.avg("x").alias("mean_x"))
    free = rest.join(means, ["source", "subreddit"]).select(
        "source", "subreddit", (F.col("y") - F.col("mean_y")).alias("y"), (F.col("x") - F.col("mean_x")).alias("x")
    )
    sums = free.groupBy("source", "subreddit").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx")
    )
    sums = cut_lineage(sums)
    told = sums.groupBy("source").agg(F.sum("xy").alias("all_xy"), F.sum("xx").alias("all_xx"), F.sum("cells").alias("all_cells"))
    told = told.withColumn("effect", F.when(F.col("all_xx") > 1e-9, F.col("all_xy") / F.col("all_xx")))
    # A community's sum of x times the residual y - effect * x.
    score = F.col("xy") - F.col("effect") * F.col("xx")
    tested = sums.join(told, "source").groupBy("source").agg(
        F.count(F.lit(1)).alias("communities"), F.max("all_cells").alias("cells"), F.max("effect").alias("effect"),
        (F.sqrt(F.sum(score * score)) / F.max("all_xx")).alias("std_error"),
    )
    return tested.withColumn("p_value", 2 * normal_cdf(-F.abs(F.try_divide(F.col("effect"), F.col("std_error")))))
