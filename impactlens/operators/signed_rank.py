"""Wilcoxon's signed-rank test per group, on pairs of values before and after.

Equal differences are collapsed first, so ranks come from a running count over the distinct sizes of
a group's differences. Up to ``EXACT_MAX_PAIRS`` pairs the p-value is exact, ties included: ranks are
doubled, which makes shared ranks whole numbers, and the number of sign choices for every possible sum
is built up rank by rank. Larger groups get the normal approximation, corrected for ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions.pvalues import normal_cdf

EXACT_MAX_PAIRS = 50

# Entry s counts the sign choices whose positive doubled ranks add up to s. There are at most 2^50.
_SIGN_CHOICES = """
aggregate(
  ranks,
  transform(sequence(0, total), s -> if(s = 0, 1L, 0L)),
  (c, r) -> transform(c, (n, s) -> n + if(s >= r, c[s - r], 0L))
)
"""


def signed_rank_test(pairs: DataFrame, keys: list[str], before: str, after: str) -> DataFrame:
    """keys, pairs, risen, fallen, w and the two-sided p_value of each group.

    ``w`` is the sum of the ranks of risen pairs. Pairs without a change are counted in ``pairs`` but not
    ranked; a group without any change has w = 0 and a null p-value. Pairs with a null value are left out.
    """
    change = pairs.select(*keys, (F.col(after) - F.col(before)).alias("d")).where(F.col("d").isNotNull())
    sizes = change.groupBy(*keys, F.abs("d").alias("size")).agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col("d") > 0).alias("up")
    )
    ranked = F.when(F.col("size") > 0, F.col("t")).otherwise(0)
    smaller = Window.partitionBy(*keys).orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns(
        {
            "below": F.coalesce(F.sum(ranked).over(smaller), F.lit(0)),
            "n": F.sum(ranked).over(Window.partitionBy(*keys)),
        }
    ).withColumn("rank2", 2 * F.col("below") + F.col("t") + 1)  # twice the mean rank of the tied pairs
    moved, t = F.col("size") > 0, F.col("t").cast("double")
    few = moved & (F.col("n") <= EXACT_MAX_PAIRS)
    rank2 = F.array_repeat(F.col("rank2").cast("int"), F.when(few, F.col("t")).otherwise(0).cast("int"))
    tests = sizes.groupBy(*keys).agg(
        F.sum("t").alias("pairs"),
        F.sum(F.when(moved, F.col("up")).otherwise(0)).alias("risen"),
        F.sum(F.when(moved, F.col("t") - F.col("up")).otherwise(0)).alias("fallen"),
        F.max("n").alias("n"),
        F.sum(F.when(moved, F.col("up") * F.col("rank2")).otherwise(0)).alias("w2"),
        F.sum(F.when(moved, t * t * t - t).otherwise(0.0)).alias("ties"),
        F.flatten(F.collect_list(rank2)).alias("ranks"),
    )
    n = F.col("n").cast("double")
    total = F.aggregate("ranks", F.lit(0), lambda a, b: a + b)
    tests = tests.withColumn("total", total).withColumn("choices", F.expr(_SIGN_CHOICES))
    away = F.abs(2 * F.col("w2") - F.col("total"))
    extreme = F.transform("choices", lambda c, s: F.when(F.abs(2 * s - F.col("total")) >= away, c).otherwise(F.lit(0).cast("bigint")))
    exact = F.aggregate(extreme, F.lit(0).cast("bigint"), lambda a, b: a + b) / F.pow(F.lit(2.0), n)
    variance = n * (n + 1) * (2 * n + 1) / 24 - F.col("ties") / 48
    z = F.abs(F.col("w2") / 2 - n * (n + 1) / 4) / F.sqrt(variance)
    p_value = F.when(F.col("n") == 0, F.lit(None)).when(F.col("n") <= EXACT_MAX_PAIRS, exact).otherwise(2 * normal_cdf(-z))
    return tests.select(*keys, "pairs", "risen", "fallen", (F.col("w2") / 2).alias("w"), p_value.cast("double").alias("p_value"))
