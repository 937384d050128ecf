"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is the weighted set of its runs of five words, each weighing as often as it
occurs. Hashing throws darts at the plane of each run, weight across and rank up. A text
keeps the darts that fall within its weights; of those the earliest (lowest in rank) for
each coordinate form its signature. Two signatures agree in a coordinate with the
probability of the texts' weighted Jaccard similarity. Only as many darts are thrown as
the coordinates need, so the cost of long texts is little more than reading them.

Texts that agree in all coordinates of some band are compared. Within a bucket all are first
compared with one leader, which joins large groups of copies at a cost linear in their size;
then all pairs that still lie in different groups are, so that no link found by the bands
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from impactlens.llm.components import connected_components
from impactlens.llm.keys import text_key
from impactlens.llm.shingles import Shingles, mix, pair_similarities, shared_similarities, word_shingles
from impactlens.llm.tokens import text_slices
from impactlens.workspace import checked_broadcast, run_folder

#: 32 bands of 6 coordinates miss a pair of similarity 0.8 once in 17,000 times.
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
#: Beyond these estimates from the signatures a pair's exact similarity is not in doubt:
#: they lie about four standard deviations from the threshold.
DOUBT = 0.12
#: Buckets of more texts are compared in blocks of about `BLOCK` texts, others pair by pair.
CROWDED = 32
BLOCK = 256


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def dart_signatures(texts: Shingles, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of `coordinates` darts for each text; rows of texts without shingles are 0.

    A dart is its rank (upper 32 bits, as a float's bits) and its hash (lower 32 bits).
    """
    none = np.uint64(2**64 - 1)
    signature = np.full(texts.n * coordinates, none)
    total = np.bincount(texts.owners, texts.counts, minlength=texts.n)
    # So many darts hit every coordinate in 19 of 20 texts; the others throw twice as many.
    darts = np.full(texts.n, coordinates * (np.log(coordinates) + 3))
    todo = total > 0
    while todo.any():
        # Weights are split into regions 0-1, 1-2, 2-4, 4-8 and so on.
        held = todo[texts.owners]
        owners, hashes, counts = texts.owners[held], texts.hashes[held], texts.counts[held]
        region, width = 0, 1
        while len(owners):
            _throw(signature, owners, hashes, counts, region, width, (darts / np.maximum(total, 1))[owners], coordinates)
            start = 1 if region == 0 else 2 * width
            more = counts > start
            owners, hashes, counts = owners[more], hashes[more], counts[more]
            region, width = region + 1, start
        darts *= 2
        todo &= (signature.reshape(texts.n, coordinates) == none).any(axis=1)
    signature = signature.reshape(texts.n, coordinates)
    signature[total == 0] = 0
    return signature


def _throw(signature, owners, hashes, counts, region, width, highest, coordinates) -> None:
    """Throws darts at one region of weights up to the highest rank of each text."""
    seeds = mix(hashes + mix(np.full(1, region, dtype=np.uint64)))
    floor = 0 if region == 0 else width
    rank = np.zeros(len(seeds))
    while len(seeds):
        seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log(_uniform(seeds)) / width
        low = rank < highest
        if not low.all():
            seeds, rank, highest, owners, counts = (x[low] for x in (seeds, rank, highest, owners, counts))
        dart = mix(seeds ^ np.uint64(0xA0761D6478BD642F))
        value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
        at = owners * coordinates + ((dart & np.uint64(0xFFFFF)) % np.uint64(coordinates)).astype(np.int64)
        if region:
            hit = floor + _uniform(mix(dart)) * width < counts
            at, value = at[hit], value[hit]
        np.minimum.at(signature, at, value)


def _signature_table(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, bands and sketch (a byte of each coordinate) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", 1_000_000):
                darts = dart_signatures(word_shingles(rows.column("text").to_pylist()))
                filled = darts.any(axis=1)
                bands = mix(darts.reshape(-1, BANDS, ROWS))
                for row in range(1, ROWS):
                    bands[:, :, row] = mix(bands[:, :, row] + bands[:, :, row - 1])
                bands = (bands[:, :, -1] + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows.column("doc_id"),
                        "text_key": rows.column("text_key"),
                        "bands": pa.array([b if f else [] for b, f in zip(bands, filled, strict=True)], pa.list_(pa.int64())),
                        "sketch": pa.array([s.tobytes() for s in darts.astype(np.uint8)], pa.binary()),
                    }
                )

    return docs.select("doc_id", "text", text_key("text").alias("text_key")).mapInArrow(
        sign, "doc_id long, text_key binary, bands array<long>, sketch binary"
    )


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity by two sketches, corrected for bytes that agree by chance."""
    left = np.frombuffer(b"".join(a), dtype=np.uint8).reshape(len(a), -1)
    right = np.frombuffer(b"".join(b), dtype=np.uint8).reshape(len(b), -1)
    return pd.Series(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


# Spark would otherwise compute a filtered estimate twice, with two Python workers for each task.
_estimate = _estimate.asNondeterministic()


@F.arrow_udf(DoubleType())
def _exact(a: pa.Array, b: pa.Array) -> pa.Array:
    # Whole batches of texts as Python strings would take several times the memory.
    parts = [pair_similarities(a.slice(i, 100).to_pylist(), b.slice(i, 100).to_pylist()) for i in range(0, len(a), 100)]
    return pa.array(np.concatenate([np.zeros(0), *parts]))


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Of distinct pairs (a, b) of text keys those with a similarity of `threshold` or more."""
    spark = pairs.sparkSession
    (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .select("a", "b", _estimate("sketch_a", "sketch_b").alias("estimate"))
        .where(F.col("estimate") >= threshold - DOUBT)
        .write.parquet(f"{folder}/likely")
    )
    likely = spark.read.parquet(f"{folder}/likely")
    sure = F.col("estimate") >= threshold + DOUBT
    doubted = likely.where(~sure).select("a", "b")
    keys = doubted.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    keys.write.parquet(f"{folder}/doubted")
    texts = _texts_of(docs, spark.read.parquet(f"{folder}/doubted"), folder)
    checked = (
        doubted.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .where(_exact("text_a", "text_b") >= threshold)
        .select("a", "b")
    )
    checked.write.parquet(f"{folder}/checked")
    return likely.where(sure).select("a", "b").unionByName(spark.read.parquet(f"{folder}/checked"))


def _texts_of(docs: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """The text of each of the keys: text_key and text. Few keys go to the texts, so that these
    need not move."""
    texts = docs.select(text_key("text").alias("text_key"), "text").join(checked_broadcast(keys), "text_key", "left_semi")
    texts.dropDuplicates(["text_key"]).write.parquet(f"{folder}/texts")
    return docs.sparkSession.read.parquet(f"{folder}/texts")


def _links_in_blocks(crowded: DataFrame, docs: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Links of the texts outside a crowded bucket's largest group to all others in it.

    Both sides are dealt into blocks of about `BLOCK` texts, and each task takes one block of
    either side, whose exact similarities are products of two matrices. Of a text's links to the
    same group only one is returned.
    """
    crowded.select("text_key").distinct().write.parquet(f"{folder}/keys")
    texts = _texts_of(docs, docs.sparkSession.read.parquet(f"{folder}/keys"), folder)
    place = F.xxhash64("text_key")
    few, every = (F.ceil(F.col(side) / BLOCK).cast("int") for side in ("few", "every"))
    dealt = crowded.where("grp != largest").select(
        "bucket", "text_key", "grp", F.lit(True).alias("asks"), F.pmod(place, few).alias("row"), F.explode(F.sequence(F.lit(0), every - 1)).alias("col")
    ).unionByName(
        crowded.select(
            "bucket", "text_key", "grp", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), few - 1)).alias("row"), F.pmod(place, every).alias("col")
        )
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        alike = shared_similarities(block["text"].tolist(), block["asks"].to_numpy())
        asks, asked = block[block["asks"]], block[~block["asks"]]
        group, names = pd.factorize(pd.concat([asks["grp"], asked["grp"]]))
        mine, theirs = group[: len(asks)], group[len(asks) :]
        i, j = np.nonzero((alike >= threshold) & (mine[:, None] != theirs[None, :]))
        _, first = np.unique(i * len(names) + theirs[j], return_index=True)
        return pd.DataFrame({"a": asks["text_key"].to_numpy()[i[first]], "b": asked["text_key"].to_numpy()[j[first]]})

    dealt.join(texts, "text_key").groupBy("bucket", "row", "col").applyInPandas(compare, "a binary, b binary").write.parquet(f"{folder}/links")
    return docs.sparkSession.read.parquet(f"{folder}/links")


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near duplicates of every row: doc_id, text_key, class_key and class_id.

    Texts whose runs of five words have a weighted Jaccard similarity of `threshold` or more
    are linked, and so are equal texts; linked texts form a class. class_key, a text key, tells
    classes apart. class_id, the smallest doc_id, only labels them: it is null for a class
    without ids, and classes share it where unrelated texts repeat an id. Letter case and white
    space do not count in runs. Texts under five words match only equal ones, and a null text
    none: such a row is a class of its own, without a key. Needs columns doc_id and text.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    _signature_table(docs).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    sketches = signed.where(F.size("bands") > 0).groupBy("text_key").agg(F.first("sketch").alias("sketch"))

    # Buckets of different texts; copies count once, and go before the bands are spread out.
    distinct = signed.where(F.size("bands") > 0).groupBy("text_key").agg(F.first("bands").alias("bands"))
    banded = distinct.select("text_key", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    banded.join(shared, "bucket").write.parquet(f"{folder}/shared")
    # The text that copies derive from meets more of them than they meet of each other, so the
    # member with the largest buckets leads.
    members = spark.read.parquet(f"{folder}/shared")
    reach = members.join(members.groupBy("text_key").agg(F.sum("texts").alias("reach")), "text_key")
    leaders = reach.groupBy("bucket").agg(F.max(F.struct("reach", "text_key"))["text_key"].alias("leader"))
    members.join(leaders, "bucket").select("bucket", "text_key", "leader").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    pairs = buckets.where("text_key != leader").select(F.col("leader").alias("a"), F.col("text_key").alias("b")).distinct()
    links = _links(pairs, sketches, docs, threshold, f"{folder}/leaders")
    groups = connected_components(links, f"{folder}/groups")

    # What leaders did not join: texts outside a bucket's largest group, against all others in it.
    grouped = buckets.join(groups.toDF("text_key", "grp"), "text_key", "left").select(
        "bucket", "text_key", F.coalesce("grp", "text_key").alias("grp")
    )
    sizes = grouped.groupBy("bucket", "grp").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "grp")).alias("largest"), F.sum("n").alias("every"), F.count("*").alias("groups"))
    largest = largest.where("groups > 1").selectExpr("bucket", "largest.grp largest", "every", "every - largest.n few")
    grouped.join(largest, "bucket").write.parquet(f"{folder}/open")
    still = spark.read.parquet(f"{folder}/open")
    small = still.where(F.col("every") <= CROWDED)
    pairs = (
        small.where("grp != largest").alias("few").join(small.alias("every"), "bucket")
        .where("few.grp != every.grp")
        .select(F.least("few.text_key", "every.text_key").alias("a"), F.greatest("few.text_key", "every.text_key").alias("b"))
        .distinct()
    )
    more = _links(pairs, sketches, docs, threshold, f"{folder}/rest")
    crowded = _links_in_blocks(still.where(F.col("every") > CROWDED), docs, threshold, f"{folder}/crowded")
    groups = connected_components(links.unionByName(more).unionByName(crowded), f"{folder}/classes")

    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("first")).where("text_key is not null")
    named = texts.join(groups.toDF("text_key", "grp"), "text_key", "left").withColumn("grp", F.coalesce("grp", "text_key"))
    names = named.groupBy("grp").agg(F.min("first").alias("class_id"))
    classes = named.join(names, "grp").select("text_key", F.col("grp").alias("class_key"), "class_id")
    return (
        signed.select("doc_id", "text_key")
        .join(classes, "text_key", "left")
        .select("doc_id", "text_key", "class_key", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keeps one row of each class of near duplicates, the one with the smallest doc_id
    (one without an id only where no row has any). Rows with a null text all stay. Returns the
    columns of `docs`."""
    folder = run_folder(docs.sparkSession, "deduplicated")
    classes = duplicate_classes(docs, threshold).where("text_key is not null")
    # One text stands for a class: of the rows with its smallest id, the smallest digest.
    classes.groupBy("class_key").agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("class_id")), F.col("text_key"))).alias("_kept_key"),
        F.min("class_id").alias("_kept_id"),
    ).select("_kept_key", "_kept_id").write.parquet(f"{folder}/kept")
    kept = docs.sparkSession.read.parquet(f"{folder}/kept")
    keyed = docs.withColumn("_text_key", text_key("text"))
    # Rows may repeat as a whole, so the last step drops copies within the same text.
    same = (keyed["_text_key"] == kept["_kept_key"]) & keyed["doc_id"].eqNullSafe(kept["_kept_id"])
    first = keyed.join(kept, same, "left_semi").dropDuplicates(["_text_key"])
    return first.unionByName(keyed.where("text is null")).drop("_text_key")
