"""Assignment of records to shards by weighted rendezvous hashing.

Every shard draws a number from the hash of a record's key and the shard's own
number; the shard with the best draw takes the record. Adding a shard only moves
records into it, and removing one only moves its own records out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.workspace import run_folder


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of each key, drawn in proportion to the
    weights. A shard of weight 0 gets nothing. All null keys share one shard."""
    if not any(weight > 0 for weight in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            # A uniform draw in (0, 1) from the upper 53 bits of the hash.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_slots(rows: DataFrame, shard: str, key: Sequence[str], rows_per_task: int = 20_000) -> DataFrame:
    """Adds `slot`: gapless numbers from 0 within each shard.

    A shard's rows are numbered in hashed buckets of about `rows_per_task` rows, and
    each bucket starts where those before it end, so no task holds a whole shard.
    The numbering depends on the rows alone, up to the order of rows with equal `key`.
    `rows` is evaluated several times: pass a stored table. Its column names must
    not include `slot_bucket` and `slot_start`, and `slot` is replaced.
    """
    shards = rows.agg(F.count("*").alias("n"), F.countDistinct(shard).alias("shards")).first()
    buckets = max(1, round(shards["n"] / max(1, shards["shards"]) / rows_per_task))
    rows = rows.withColumn("slot_bucket", F.pmod(F.xxhash64(F.lit(1), *key), F.lit(buckets)).cast("int"))
    place = Window.partitionBy(shard).orderBy("slot_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(shard, "slot_bucket")
        .agg(F.count("*").alias("n"))
        .select(shard, "slot_bucket", F.coalesce(F.sum("n").over(place), F.lit(0)).alias("slot_start"))
    )
    within = Window.partitionBy(shard, "slot_bucket").orderBy(*key)
    return (
        rows.join(starts, [shard, "slot_bucket"])
        .withColumn("slot", F.col("slot_start") + F.row_number().over(within) - 1)
        .drop("slot_bucket", "slot_start")
    )


def shard_layout(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Places all documents in equally weighted shards by `doc_id`.

    Returns doc_id, size (bytes of the text and 8 for its id), text_crc32, law
    (`key`: only the id and the number of shards decide), shard, slot and grown_shard,
    the shard with one shard more. A null text counts as empty, rows without an id
    share a shard, and equal rows get slots of their own. Other columns are ignored.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    folder = f"{run_folder(docs.sparkSession, 'shards')}/rows"
    docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    ).write.parquet(folder)
    placed = number_slots(docs.sparkSession.read.parquet(folder), "shard", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
