"""Control of the false discovery rate over any number of tests (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.workspace import cut_lineage


def false_discoveries(tests: DataFrame, p_value: str = "p_value", level: float = 0.05) -> DataFrame:
    """Adds ``q_value`` and ``discovery`` (q_value at most ``level``) to tests; all form one family.

    Equal p-values are counted first. The distinct ones are dealt to tasks by range, so the number of tests
    with smaller p-values is what earlier ranges hold plus a running count within the range; the smallest
    ratio from a p-value upwards comes about in the same way. No task sees all tests. Null p-values take no
    part and give nulls.
    """
    values = tests.where(F.col(p_value).isNotNull()).groupBy(F.col(p_value).alias("_p")).agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(values.repartitionByRange("_p").withColumn("part", F.spark_partition_id()))  # ranges must not change
    parts = placed.groupBy("part").agg(F.sum("n").alias("held"))  # a row for each task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy()).alias("m"))
    upto = Window.partitionBy("part").orderBy("_p")
    ratio = F.col("m") * F.col("_p") / (F.col("before") + F.sum("n").over(upto))
    ratios = placed.join(parts, "part").withColumn("ratio", ratio)
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    least = ratios.groupBy("part").agg(F.min("ratio").alias("least")).select("part", F.min("least").over(later).alias("beyond"))
    from_here = Window.partitionBy("part").orderBy(F.desc("_p"))
    adjusted = ratios.join(least, "part").select("_p", F.least(F.min("ratio").over(from_here), "beyond").alias("q_value"))
    joined = tests.join(adjusted, tests[p_value] == adjusted["_p"], "left").drop("_p")
    return joined.withColumn("discovery", F.col("q_value") <= level)
