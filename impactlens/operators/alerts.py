"""Cumulative-sum alerts: releases that lift a community lastingly above its usual level (Page, 1954)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.dates import month_index
from impactlens.operators.calendar import RELEASE_KEYS, dated_releases

MONTHS = 12
SLACK, THRESHOLD = 0.5, 5.0


def release_alerts(monthly: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per release with an alert: its columns, alert_year, alert_month and score.

    ``monthly`` holds n_rows per subreddit, year and month. Each month from the release on adds how many
    standard deviations it lies above the mean of the ``MONTHS`` months before, less ``SLACK``; the sum never
    falls below 0. The first month with a sum above ``THRESHOLD`` raises the alert. Releases after months that
    are all alike have no usual spread and are left out.
    """
    months = monthly.select("subreddit", month_index("year", "month").alias("month_no"), "n_rows")
    releases = dated_releases(calendar).select(*RELEASE_KEYS, month_index("year", "month").alias("release_no"))
    offset = F.col("month_no") - F.col("release_no")
    near = releases.join(months, "subreddit").where(offset.between(-MONTHS, MONTHS - 1)).groupBy(*RELEASE_KEYS, "release_no")
    counts = near.agg(F.map_from_entries(F.collect_list(F.struct(offset.alias("offset"), "n_rows"))).alias("counts"))

    def series(first: int, last: int):
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0)))

    def total(values, f):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + f(x))

    usual = counts.withColumns({"before": series(-MONTHS, -1), "after": series(0, MONTHS - 1)})
    usual = usual.withColumn("mean", total("before", lambda x: x) / MONTHS)
    usual = usual.withColumn("spread", F.sqrt(total("before", lambda x: (x - F.col("mean")) * (x - F.col("mean"))) / MONTHS))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("at"), F.lit(0).alias("i"))

    def step(state, count):
        # Once above the threshold the sum stays as it was then.
        moved = F.greatest(F.lit(0.0), state["sum"] + (count - F.col("mean")) / F.col("spread") - SLACK)
        value = F.when(state["at"] >= 0, state["sum"]).otherwise(moved)
        at = F.when(state["at"] >= 0, state["at"]).when(F.round(moved, 6) > THRESHOLD, state["i"]).otherwise(-1)
        return F.struct(value.alias("sum"), at.alias("at"), (state["i"] + 1).alias("i"))

    summed = usual.where("array_min(before) < array_max(before)").withColumn("state", F.aggregate("after", start, step))
    month = F.col("release_no") + F.col("state.at") - 1
    return summed.where("state.at >= 0").select(
        *RELEASE_KEYS, F.floor(month / 12).cast("int").alias("alert_year"), (month % 12 + 1).cast("int").alias("alert_month"), F.col("state.sum").alias("score")
    )
