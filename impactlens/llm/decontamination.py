"""Finds passages of evaluation sets in training documents.

Every item is compared with stretches of a document as long as the item itself, or with the
whole document where that is shorter. Both get a SimHash of their five-word runs, and
fingerprints within `RADIUS` bits are found by an index over blocks of bits: of one block more
than the radius, at least one must agree. Short blocks agree by chance in most pairs, so the index
also holds each item's rarest runs, of which an alike stretch has at least one. The exact weighted
similarity of the runs then decides.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.keys import text_key
from impactlens.workspace import checked_broadcast, run_folder

#: Words in a run (shingle).
WORDS = 5
#: Benchmarks of up to so many different runs are broadcast: 12 bytes each, under 200 MB as a hash table.
BROADCAST_RUNS = 2_000_000
#: Fingerprints have four fields of 15 bits. While bits are counted, a field holds the count
#: of one bit, so only windows of up to 16,383 runs get one. Longer ones all have the fingerprint 0.
FIELD, FIELDS = 15, 4
BITS = FIELD * FIELDS
FIELD_MASK = sum(1 << (FIELD * field) for field in range(FIELDS))
#: Two texts of similarity 0.8 differ in nine bits on average and in more than 19 about once
#: in 5,000 times. 20 blocks of three bits guarantee all fingerprints within this radius.
BLOCKS = 20
RADIUS = BLOCKS - 1
WIDTH = BITS // BLOCKS


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _run_hashes(words: str) -> Column:
    """A hash of every run of `WORDS` words."""
    starts = F.when(F.size(words) >= WORDS, F.sequence(F.lit(0), F.size(words) - WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(F.col(words), i + F.lit(k)) for k in range(WORDS))))


def _counts(runs: Column, bit: int) -> Column:
    """How many hashes have each field's `bit` set, counted in the fields side by side."""
    zero = F.lit(0).cast("long")
    return F.aggregate(runs, zero, lambda total, run: total + F.shiftrightunsigned(run, bit).bitwiseAND(F.lit(FIELD_MASK)))


def _simhash(runs: Column, words: Column) -> Column:
    """SimHash of an array of hashes: each bit is what most of them have there. It is 0 for
    items of too many `words`, and for all that is compared with them."""
    bias = F.lit((1 << (FIELD - 1)) - 1) - F.floor(F.size(runs) / 2)  # lifts majorities into the field's top bit
    fingerprint = F.lit(0).cast("long")
    for bit in range(FIELD):
        top = (_counts(runs, bit) + bias * F.lit(FIELD_MASK)).bitwiseAND(F.lit(FIELD_MASK << (FIELD - 1)))
        fingerprint = fingerprint.bitwiseOR(F.shiftrightunsigned(top, FIELD - 1 - bit))
    return F.when(words - WORDS + 1 < 1 << (FIELD - 1), fingerprint).otherwise(0)


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of run hashes; a run weighs as often as it occurs."""
    shared = F.array_intersect(a, b)
    counted = F.aggregate(
        shared,
        F.lit(0),
        lambda total, run: total + F.least(*(F.size(F.filter(side, lambda other: other == run)) for side in (a, b))),
    )
    repeats = (F.size(F.array_distinct(a)) < F.size(a)) & (F.size(F.array_distinct(b)) < F.size(b))
    common = F.when(repeats, counted).otherwise(F.size(shared))
    return common / (F.size(a) + F.size(b) - common)


def _block(fingerprint: Column, block: int) -> Column:
    return F.shiftrightunsigned(fingerprint, WIDTH * block).bitwiseAND(F.lit((1 << WIDTH) - 1))


def _rarest_runs(items: DataFrame, threshold: float) -> DataFrame:
    """Of each item so many of its runs, rarest in the benchmark first, that a text without
    any of them is less than `threshold` similar: words, run and item_key."""
    runs = items.dropDuplicates(["item_key"]).select("item_key", "words", F.explode("item_runs").alias("run"))
    common = runs.groupBy("words", "run").agg(F.count("*").alias("times"))
    place = F.row_number().over(Window.partitionBy("item_key").orderBy("times", "run"))
    missing = F.floor((1 - threshold) * (F.col("words") - WORDS + 1) + 1e-6)
    ranked = runs.join(common, ["words", "run"]).withColumn("place", place)
    return ranked.where(F.col("place") <= missing + 1).select("words", "run", "item_key").distinct()


def _near_items(windows: DataFrame, items: DataFrame, rarest: DataFrame) -> DataFrame:
    """Joins windows with the items of which they hold one of the `rarest` runs and whose
    fingerprints (`print` and `item_print`) lie within `RADIUS` bits; each such pair comes out once."""
    window = ["text_key", "words", "start"]
    met = windows.select(*window, F.explode("runs").alias("run")).join(rarest, ["words", "run"]).select(*window, "item_key").distinct()

    def indexed(rows: DataFrame, fingerprint: str) -> DataFrame:
        blocks = F.array(*(_block(F.col(fingerprint), i) for i in range(BLOCKS)))
        return rows.select("*", F.posexplode(blocks).alias("block", "value"))

    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    first = F.coalesce(*(F.when(_block(apart, i) == 0, i) for i in range(BLOCKS)))
    return (
        indexed(windows.join(met, window), "print")
        .join(indexed(items, "item_print").drop("words"), ["item_key", "block", "value"])
        .where((F.col("block") == first) & (F.bit_count(apart) <= RADIUS))
        .drop("item_key", "block", "value")
    )


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages of texts that are `threshold` or more similar to a benchmark item.

    Returns text_key, item_id, start (the passage's first word), words and similarity: the
    most similar passage for each text and item. `docs` needs text, and `benchmark`
    item_id and text. Null texts and items under five words match nothing.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "decontamination")
    (
        benchmark.select("item_id", words_of(F.col("text")).alias("in_order"))
        .select("item_id", F.size("in_order").alias("words"), _run_hashes("in_order").alias("item_runs"))
        .where(F.col("words") >= WORDS)  # a filter by runs would split the text again for each of them
        .withColumn("item_key", F.xxhash64("item_runs"))  # ids may be null or repeat
        .withColumn("item_print", _simhash(F.col("item_runs"), F.col("words")))
        .write.parquet(f"{folder}/items")
    )
    items = spark.read.parquet(f"{folder}/items")
    _rarest_runs(items, threshold).write.parquet(f"{folder}/rarest")

    # A passage as similar as asked for shares most runs with the item. So only windows around
    # runs that occur in items of the window's size can qualify, and only those get a fingerprint.
    sized = items.select(F.explode("item_runs").alias("run"), "words").distinct()
    runs = docs.where("text is not null").select(text_key("text").alias("text_key"), words_of(F.col("text")).alias("in_order"))
    runs = runs.select("text_key", F.posexplode(_run_hashes("in_order")).alias("at", "run"))
    runs.join(checked_broadcast(sized, BROADCAST_RUNS), "run").select("text_key", "at", "words").distinct().write.parquet(f"{folder}/shared")
    # A shared run counts in every window that holds it: up from the first such start, down after its own place.
    length = F.col("words") - WORDS + 1
    up = F.struct(F.greatest(F.lit(0), F.col("at") - length + 1).alias("start"), F.lit(1).alias("change"))
    down = F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("change"))
    in_order = Window.partitionBy("text_key", "words").orderBy("start")
    (
        spark.read.parquet(f"{folder}/shared")
        .select("text_key", "words", F.inline(F.array(up, down)))
        .groupBy("text_key", "words", "start")
        .agg(F.sum("change").alias("change"))
        .withColumn("shared", F.sum("change").over(in_order))
        .withColumn("last", F.lead("start").over(in_order) - 1)
        .where(F.col("shared") >= F.lit(threshold) * length)
        .select("text_key", "words", F.explode(F.sequence("start", "last")).alias("start"))
        .write.parquet(f"{folder}/windows")
    )
    windows = spark.read.parquet(f"{folder}/windows")

    keys = windows.select("text_key").distinct()
    keys.write.parquet(f"{folder}/keys")
    texts = (
        docs.select(text_key("text").alias("text_key"), "text")
        .join(spark.read.parquet(f"{folder}/keys"), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", words_of(F.col("text")).alias("in_order"))
        .select("text_key", _run_hashes("in_order").alias("runs"))
    )
    printed = (
        windows.join(texts, "text_key")
        .where((F.col("start") == 0) | (F.col("start") + length <= F.size("runs")))  # a shorter text is one window
        .select("text_key", "words", "start", F.slice("runs", F.col("start") + 1, length).alias("runs"))
        .withColumn("print", _simhash(F.col("runs"), F.col("words")))
    )
    printed.write.parquet(f"{folder}/prints")  # stored, so that the join's blocks don't compute them anew
    printed = spark.read.parquet(f"{folder}/prints")
    near = _near_items(printed, items, spark.read.parquet(f"{folder}/rarest"))
    found = near.withColumn("similarity", _similarity("runs", "item_runs")).where(F.col("similarity") >= threshold)
    held = (F.size("runs") + WORDS - 1).alias("words")  # fewer than the item's where the text is shorter
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), held)).alias("best")
    return (
        found.groupBy("text_key", "item_id")
        .agg(best)
        .select("text_key", "item_id", (-F.col("best.before")).alias("start"), "best.words", "best.similarity")
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The passages of `contaminated_passages` for every row: doc_id, item_id, start, words,
    similarity. Clean documents give no rows; rows with equal texts give equal results."""
    folder = run_folder(docs.sparkSession, "contaminated")
    contaminated_passages(docs, benchmark, threshold).write.parquet(folder)
    passages = docs.sparkSession.read.parquet(folder)
    return docs.select("doc_id", text_key("text").alias("text_key")).join(passages, "text_key").drop("text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keeps the documents that hold no benchmark passage, null texts among them."""
    folder = run_folder(docs.sparkSession, "contaminated")
    contaminated_passages(docs, benchmark, threshold).select("text_key").distinct().write.parquet(folder)
    return (
        docs.withColumn("_text_key", text_key("text"))
        .join(docs.sparkSession.read.parquet(folder).toDF("_text_key"), "_text_key", "left_anti")
        .drop("_text_key")
    )
