"""Grouped Mann-Whitney U test.

For every group (for example a release and a source) the test compares the
'before' values x with the 'after' values y. U is the statistic of x: the
number of pairs with x > y plus half the pairs with x = y.

The plan never pairs values. Equal values are collapsed to one row with their
counts on each side, a running sum over the group's values gives how many y
lie below each value, and one more aggregation yields U, the sample sizes and
the tie term. Small tie-free samples get the exact p-value from the null
distribution of U, computed once per distinct pair of sample sizes; all
others get the normal approximation with continuity correction.

Costs: the window runs over one group's distinct values (for monthly series,
at most the number of months), and building the null distribution for sizes
m <= 8 and n takes about (m n)^2 array steps once per distinct (m, n), which
is instant for monthly series and grows quadratically for long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions.pvalues import normal_cdf
from impactlens.operators.keys import join_on_keys

EXACT_MAX_SIZE = 8
LESS = "less"
GREATER = "greater"
TWO_SIDED = "two-sided"

# Coefficients of prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i): entry u is the
# number of ways the smaller sample of size m reaches U = u against size n.
# Each step multiplies by (1 - q^(n+i)) and divides by (1 - q^i), the latter
# being a running sum with stride i.
_NULL_DISTRIBUTION = """
aggregate(
  sequence(1, m),
  transform(sequence(0, m * n), k -> if(k = 0, cast(1 as decimal(38,0)), cast(0 as decimal(38,0)))),
  (c, i) -> transform(sequence(0, m * n), u ->
    aggregate(sequence(0, u div i), cast(0 as decimal(38,0)),
      (s, j) -> s + c[u - j * i]
                  - if(u - j * i - n - i >= 0, c[u - j * i - n - i], cast(0 as decimal(38,0)))))
)
"""


def u_statistics(
    df: DataFrame, keys: list[str], side: str = "period", value: str = "count", before: str = "before"
) -> DataFrame:
    """keys, n1, n2, u, tie_term per group; rows with a null value are ignored."""
    is_x = F.col(side) == F.lit(before)
    tied = (
        df.where(F.col(value).isNotNull() & F.col(side).isNotNull())
        .groupBy(*keys, value)
        .agg(
            F.count(F.when(is_x, 1)).alias("cx"),
            F.count(F.when(~is_x, 1)).alias("cy"),
        )
    )
    below = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tied.withColumn("y_below", F.coalesce(F.sum("cy").over(below), F.lit(0)))
    t = (F.col("cx") + F.col("cy")).cast("double")
    return ranked.groupBy(*keys).agg(
        F.sum("cx").cast("bigint").alias("n1"),
        F.sum("cy").cast("bigint").alias("n2"),
        F.sum(F.col("cx") * (F.col("y_below") + F.col("cy") / 2.0)).cast("double").alias("u"),
        F.sum(t * t * t - t).alias("tie_term"),
    )


def _exact_tails(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Exact P(U <= u) and P(U >= u) for groups on the exact path."""
    sizes = (
        stats.where(F.col("method") == "exact")
        .select(F.least("n1", "n2").alias("m"), F.greatest("n1", "n2").alias("n"))
        .distinct()
        .withColumn("freq", F.expr(_NULL_DISTRIBUTION))
        .withColumn("total", F.aggregate("freq", F.lit(0).cast("decimal(38,0)"), lambda a, b: a + b))
    )
    exact = stats.where(F.col("method") == "exact").join(
        sizes,
        (F.least("n1", "n2") == sizes.m) & (F.greatest("n1", "n2") == sizes.n),
    )

    def cdf(at):
        head = F.slice("freq", F.lit(1), at.cast("int") + 1)
        acc = F.aggregate(head, F.lit(0).cast("decimal(38,0)"), lambda a, b: a + b)
        return acc.cast("double") / F.col("total").cast("double")

    u = F.col("u")
    mirrored = F.col("n1") * F.col("n2") - u
    return exact.select(
        *keys, cdf(u).alias("exact_less"), cdf(mirrored).alias("exact_greater")
    )


def mann_whitney(
    df: DataFrame,
    keys: list[str],
    side: str = "period",
    value: str = "count",
    before: str = "before",
    alternative: str = LESS,
) -> DataFrame:
    """keys, n1, n2, u, p_value, method per group present in ``df``.

    ``alternative="less"`` tests that x (the ``before`` side) tends to be
    smaller; ``"greater"`` the opposite; ``"two-sided"`` doubles the smaller of
    the two one-sided p-values, capped at 1. A group with an empty side gets
    null u, p_value and method.
    """
    if alternative not in (LESS, GREATER, TWO_SIDED):
        raise ValueError(f"unknown alternative {alternative!r}")
    stats = u_statistics(df, keys, side, value, before)
    n1, n2 = F.col("n1"), F.col("n2")
    empty = (n1 == 0) | (n2 == 0)
    method = (
        F.when(empty, F.lit(None))
        .when((F.col("tie_term") == 0) & (F.least(n1, n2) <= EXACT_MAX_SIZE), F.lit("exact"))
        .otherwise(F.lit("asymptotic"))
    )
    stats = stats.withColumn("method", method)
    joined = join_on_keys(stats, _exact_tails(stats, keys), keys, "left")

    nn = (n1 + n2).cast("double")
    var = n1 * n2 / 12.0 * (nn + 1 - F.try_divide(F.col("tie_term"), nn * (nn - 1)))
    mean = n1 * n2 / 2.0
    sd = F.sqrt(var)
    asym_less = F.when(var <= 0, F.lit(1.0)).otherwise(normal_cdf(F.try_divide(F.col("u") - mean + 0.5, sd)))
    asym_greater = F.when(var <= 0, F.lit(1.0)).otherwise(normal_cdf(F.try_divide(mean - F.col("u") + 0.5, sd)))
    exact = F.col("method") == "exact"
    p_less = F.when(exact, F.col("exact_less")).otherwise(asym_less)
    p_greater = F.when(exact, F.col("exact_greater")).otherwise(asym_greater)
    if alternative == LESS:
        p = p_less
    elif alternative == GREATER:
        p = p_greater
    else:
        p = F.least(F.lit(1.0), 2.0 * F.least(p_less, p_greater))
    return joined.select(
        *keys,
        "n1",
        "n2",
        F.when(~empty, F.col("u")).alias("u"),
        F.when(~empty, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))).alias("p_value"),
        "method",
    )
