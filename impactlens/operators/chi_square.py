"""Pearson chi-square test of independence on long contingency tables.

The table is given as rows (keys..., row, column, observed); absent cells
count as 0. Margins come from grouped sums joined back to the present cells,
and the statistic never needs the absent cells spelled out:

- without correction, an absent cell has O = 0 and adds its E, and all absent
  cells together what the present ones' E leave of N;
- with Yates' correction (one degree of freedom, a 2 x 2 table) every cell
  has the same |O - E|, and sum 1 / E = N * (sum 1 / R) * (sum 1 / C) over
  the row totals R and column totals C.

So no row x column grid is built, and a table of any width stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions.pvalues import chi2_upper_tail
from impactlens.operators.keys import join_on_keys

_TABLE = "_table"


def _cells(df: DataFrame, keys: list[str], row: str, col: str, observed: str) -> tuple[DataFrame, list[str]]:
    """Present cells with their margins, expected counts and the table's dof."""
    keys = list(keys) or [_TABLE]
    if keys == [_TABLE]:
        df = df.withColumn(_TABLE, F.lit(0))
    cells = df.groupBy(*keys, row, col).agg(F.sum(observed).cast("double").alias("o"))
    row_tot = cells.groupBy(*keys, row).agg(F.sum("o").alias("row_total"))
    col_tot = cells.groupBy(*keys, col).agg(F.sum("o").alias("col_total"))
    inv_rows = row_tot.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.try_divide(F.lit(1.0), F.col("row_total"))).alias("inv_rows"),
        F.min("row_total").alias("min_row"),
    )
    inv_cols = col_tot.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cols"),
        F.sum(F.try_divide(F.lit(1.0), F.col("col_total"))).alias("inv_cols"),
        F.min("col_total").alias("min_col"),
        F.sum("col_total").alias("grand_total"),
    )
    full = join_on_keys(cells, row_tot, [*keys, row])
    full = join_on_keys(full, col_tot, [*keys, col])
    full = join_on_keys(join_on_keys(full, inv_rows, keys), inv_cols, keys)
    expected = F.try_divide(F.col("row_total") * F.col("col_total"), F.col("grand_total"))
    dof = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int")
    return full.withColumns({"expected": expected, "dof": dof}), keys


def chi2_expected(df: DataFrame, keys: list[str], row: str, col: str, observed: str) -> DataFrame:
    """Every present cell with its observed and expected count (null when the total is 0)."""
    cells, _ = _cells(df, keys, row, col, observed)
    return cells.select(*keys, row, col, F.col("o").alias("observed"), "expected")


def chi2_independence(df: DataFrame, keys: list[str], row: str, col: str, observed: str) -> DataFrame:
    """statistic, dof, p_value per table; one row for keyless input, even if empty.

    With one degree of freedom the Yates correction applies: |O - E| becomes
    max(|O - E| - 0.5, 0). With none, the statistic is 0 and p is 1. A zero
    row or column total leaves statistic and p_value null.
    """
    cells, group = _cells(df, keys, row, col, observed)
    aggs = [
        F.sum(F.try_divide((F.col("o") - F.col("expected")) ** 2, F.col("expected"))).alias("_present"),
        F.sum("expected").alias("_expected"),
        F.count(F.lit(1)).alias("_cells"),
        F.max(F.col("n_rows") * F.col("n_cols")).alias("_grid"),
        F.max(F.abs(F.col("o") - F.col("expected"))).alias("_diff"),
        F.max("grand_total").alias("_n"),
        F.max("inv_rows").alias("_inv_rows"),
        F.max("inv_cols").alias("_inv_cols"),
        F.max("dof").alias("dof"),
        F.min(F.least("min_row", "min_col")).alias("_min_margin"),
    ]
    summary = cells.groupBy(*keys).agg(*aggs) if keys else cells.agg(*aggs)
    n = F.col("_n")
    absent = F.when(F.col("_cells") < F.col("_grid"), F.greatest(n - F.col("_expected"), F.lit(0.0))).otherwise(0.0)
    pearson = F.col("_present") + absent
    corrected = F.greatest(F.col("_diff") - 0.5, F.lit(0.0))
    yates = corrected * corrected * n * F.col("_inv_rows") * F.col("_inv_cols")
    raw = F.when(F.col("dof") == 1, yates).otherwise(pearson)
    ok = (F.col("_min_margin") > 0) & F.col("dof").isNotNull()
    statistic = F.when(ok & (F.col("dof") == 0), F.lit(0.0)).when(ok, raw)
    p_value = F.when(ok & (F.col("dof") == 0), F.lit(1.0)).when(ok, chi2_upper_tail(raw, F.col("dof")))
    out = summary.select(*keys, statistic.alias("statistic"), "dof", p_value.alias("p_value"))
    return out
