"""Language identification that weighs a text against what its source declares.

A naive Bayes model over runs of three bytes says how likely a text is in each language.
Bayes' rule combines this with the language that the markup declares, with the one that the
address suggests, and with the languages usual on the host. The latter are counted over the
whole corpus; hosts with few documents lean on their domain, and domains on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from impactlens.workspace import cut_lineage, run_folder

#: Labelled rows from which the text model is fitted; of larger tables a hashed share is taken.
TRAINING_ROWS = 20_000
#: Languages that the model tells apart; of more declared ones it takes the most frequent.
LANGUAGES = 200
SLOTS = 1 << 16
#: Neighbouring runs overlap and repeat each other, so each counts for a part of its evidence.
RUN_WEIGHT = 0.2
#: How often a declared or suggested language is the text's own.
DECLARED_TRUST, SUGGESTED_TRUST = 0.9, 0.7
#: Documents' worth of weight that a domain has in its hosts' priors, and the corpus in domains'.
PRIOR_WEIGHT = 10.0
#: Least mean log-likelihood of a run. Texts have about -6.5, texts full of codes and marks -12,
#: and -13 means that most runs occur in no language.
NOISE = -13.0


@dataclass
class TextModel:
    languages: list[str]
    scores: np.ndarray  # log-likelihood of each slot, a row for each language


def _slots(data: np.ndarray) -> np.ndarray:
    """The slot of each run of three bytes."""
    wide = data.astype(np.uint32)
    runs = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def _buffers(texts: pa.Array, most: int = 1_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts with about `most` bytes: the first text's number, bytes and offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def fit_text_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """Fits the model on `text` and `lang`. From more than `rows` rows it takes about as many,
    chosen by a hash of the text. Rows without a language or text are left out, and so are those in
    languages beyond the `LANGUAGES` most frequent."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    labelled = labelled.where(F.col("lang").isin([row["lang"] for row in frequent]))
    share = rows / max(rows, sum(row["count"] for row in frequent))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, data, offsets in _buffers(batch.column("text")):
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    if end - start > 2:
                        counts = seen.setdefault(langs[first + i], np.zeros(SLOTS, dtype=np.int64))
                        counts += np.bincount(_slots(data[start:end]), minlength=SLOTS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "slot": used, "n": counts[used]})

    counted = sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most `SLOTS` rows for each language
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(languages), SLOTS), 0.1)
    number = {lang: i for i, lang in enumerate(languages)}
    row = np.array([number[lang] for lang in table.column("lang").to_pylist()], dtype=np.int64)
    counts[row, table.column("slot").to_numpy()] += table.column("n").to_numpy()
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def text_evidence(text: Column, model: TextModel) -> Column:
    """The mean log-likelihood of a text's runs in each language and, last, their number.
    Null and very short texts have no runs."""
    scores = model.scores

    def mean(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return (total[starts + runs] - total[starts]) / np.maximum(runs, 1)

    @F.arrow_udf(ArrayType(DoubleType()))
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, offsets in _buffers(texts):
            runs = np.maximum(np.diff(offsets) - 2, 0)
            if len(data) < 3:
                rows.append(np.zeros((len(runs), len(scores) + 1)))
                continue
            slots = _slots(data)
            starts = np.minimum(offsets[:-1], len(slots))
            means = [mean(one[slots], starts, runs) for one in scores]
            rows.append(np.stack([*means, runs], axis=1))
        table = np.concatenate(rows) if rows else np.zeros((0, len(scores) + 1))
        return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())

    # Spark would otherwise score texts twice where rows are filtered by their scores.
    return score.asNondeterministic()(text)


def _host_priors(best: DataFrame, languages: list[str]) -> DataFrame:
    """Of rows with `_host` and `_best` (a language's number) each host's prior by language."""
    counts = best.groupBy("_host").agg(*(F.count_if(F.col("_best") == i).alias(f"n{i}") for i in range(len(languages))))
    counts = cut_lineage(counts.withColumn("_domain", F.regexp_extract("_host", r"[^.]*\.(.+)$", 1)))  # texts are scored once

    def smoothed(rows: DataFrame, own: str, over: str) -> DataFrame:
        total = reduce(add, (F.col(f"{own}{i}") for i in range(len(languages))))
        return rows.withColumns(
            {f"{own}p{i}": (F.col(f"{own}{i}") + PRIOR_WEIGHT * F.col(f"{over}{i}")) / (total + PRIOR_WEIGHT) for i in range(len(languages))}
        )

    every = counts.agg(*(F.sum(f"n{i}").alias(f"g{i}") for i in range(len(languages)))).first()
    whole = sum(every[f"g{i}"] or 0 for i in range(len(languages))) + len(languages)
    domains = counts.groupBy("_domain").agg(*(F.sum(f"n{i}").alias(f"d{i}") for i in range(len(languages))))
    domains = domains.withColumns({f"gp{i}": F.lit(((every[f"g{i}"] or 0) + 1) / whole) for i in range(len(languages))})
    hosts = smoothed(counts.join(smoothed(domains, "d", "gp"), "_domain"), "n", "dp")
    return hosts.select("_host", F.array(*(F.col(f"np{i}") for i in range(len(languages)))).alias("_prior"))


def identify_languages(records: DataFrame, model: TextModel, declared: str, host: str, suggested: str | None = None) -> DataFrame:
    """Adds `language` and its `probability` to rows with `text`.

    `declared`, `host` and `suggested` name columns: the language that the markup declares, the
    host, and a language from the address; each may be null. `language` is null for texts that
    are empty, are no text in any known language, or where no language reaches a half.
    """
    languages = model.languages
    if not languages:
        return records.withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    records = records.withColumns({"_seen": text_evidence(F.col("text"), model), "_host": F.coalesce(host, F.lit(""))})
    number = F.lit(len(languages))
    runs, means = F.get("_seen", number), F.slice("_seen", 1, len(languages))
    best = records.where(runs > 0).select("_host", (F.array_position(means, F.array_max(means)) - 1).alias("_best"))
    folder = run_folder(records.sparkSession, "languages")
    _host_priors(best, languages).write.parquet(folder)  # its size tells Spark how to join it
    priors = records.sparkSession.read.parquet(folder)

    def told(column: str | None, trust: float, language: str) -> Column:
        """The log-probability that a text in `language` comes with what the column says."""
        if column is None:
            return F.lit(0.0)
        other = np.log((1 - trust) / max(1, len(languages) - 1))
        known = F.col(column).isin(languages)
        return F.when(known & (F.col(column) == language), float(np.log(trust))).when(known, float(other)).otherwise(0.0)

    weights = [
        F.get("_seen", F.lit(i)) * runs * RUN_WEIGHT
        + told(declared, DECLARED_TRUST, language)
        + told(suggested, SUGGESTED_TRUST, language)
        + F.log(F.coalesce(F.get("_prior", F.lit(i)), F.lit(1.0 / len(languages))))
        for i, language in enumerate(languages)
    ]
    weighed = records.join(priors, "_host", "left").withColumn("_weights", F.array(*weights))
    top = F.array_max("_weights")
    total = F.aggregate("_weights", F.lit(0.0), lambda total, weight: total + F.exp(weight - top))
    found = (F.length("text") > 0) & ((runs == 0) | (F.array_max(means) > NOISE)) & (1 / total >= 0.5)
    language = F.get(F.array(*map(F.lit, languages)), (F.array_position("_weights", top) - 1).cast("int"))
    return weighed.withColumns({"language": F.when(found, language), "probability": F.when(F.length("text") > 0, 1 / total)}).drop(
        "_seen", "_host", "_prior", "_weights"
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document: doc_id, declared, language, probability. The model is
    fitted on the declared languages, and `source` takes the host's place."""
    found = identify_languages(docs.select("doc_id", "text", "lang", "source"), fit_text_model(docs), "lang", "source")
    return found.select("doc_id", F.col("lang").alias("declared"), "language", "probability")


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every web page: page_id, declared, suggested, language, probability.

    The markup's `lang` declares a language; a country suffix or the first part of the path
    suggests one. The model is fitted on the documents. Tags do not count as text.
    """
    html, url = F.coalesce("html", F.lit("")), F.lower(F.coalesce("url", F.lit("")))
    marked = F.lower(F.regexp_extract(html, r"<html[^>]*\slang=[\"']?([A-Za-z]{2})", 1))
    read = pages.select(
        "page_id",
        F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.nullif(marked, F.lit("")).alias("declared"),
        F.regexp_extract(url, r"://([^/?#:]+)", 1).alias("host"),
        F.nullif(F.regexp_extract(url, r"://[^/?#]*?\.([a-z]{2})(?![^/?#:])", 1), F.lit("")).alias("by_host"),
        F.nullif(F.regexp_extract(url, r"://[^/?#]*/([a-z]{2})/", 1), F.lit("")).alias("by_path"),
    ).withColumn("suggested", F.coalesce("by_host", "by_path"))
    found = identify_languages(read, fit_text_model(docs), "declared", "host", "suggested")
    return found.select("page_id", "declared", "suggested", "language", "probability")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """Keeps documents in a known language, with their own columns."""
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("_own")
    found = identify_languages(docs.select("text", "lang", "source", own), fit_text_model(docs), "lang", "source")
    return found.where("language is not null").select("_own.*")
