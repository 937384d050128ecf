"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every node in links (a, b): node and component, its smallest node.

    Alternating star contraction: every node's larger neighbours are linked to its smallest
    one, then its smaller neighbours are, until only stars remain, after about as many steps
    as the logarithm of the longest path. Each step is written to `folder`.
    """
    spark, before, step = links.sparkSession, None, 0
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        links = _linked_to_smallest(both, larger=True)
        links = _linked_to_smallest(links, larger=False)
        path = f"{folder}/step-{step}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20)"))).first()
        if now == before:
            return links
        before, step = now, step + 1


def _linked_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them and the node itself."""
    smallest = links.groupBy("node").agg(F.min("component").alias("smallest"))
    near = links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))
    if larger:
        near = near.where("component > node").select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    else:
        own = smallest.select("node", F.col("smallest").alias("component"))
        near = near.select(F.col("component").alias("node"), F.col("smallest").alias("component")).unionByName(own)
    return near.where("node != component").distinct()
