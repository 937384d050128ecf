"""Finds personal data by weak supervision.

Strict patterns give spans that always count. Looser patterns propose more. Three labelers
vote on every span or abstain: its pattern and checks, lists of known prefixes and endings,
and its surroundings. Expectation-maximisation estimates how reliable each labeler is and how
likely each span is personal data. A naive Bayes classifier learns this from simple features
of the spans and decides on the proposed ones.

All work is done by DataFrame functions. The labelers and features have few values, so the
model is fitted on a table of a few hundred counts, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.workspace import run_folder

#: Kinds with a strict pattern; secrets (keys, tokens and passwords) are only proposed.
KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

#: Possessive quantifiers and lookbehinds keep long texts from slow or deep backtracking.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Written-out addresses, version 6 addresses, numbers with a wrong check digit, national numbers,
#: and long words that mix letters with digits.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{14,19}+|[0-9]{4}(?:[\x20.-][0-9]{4}){3})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z])",
    SECRET: r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]{0,64}+[0-9])(?=[0-9_-]{0,64}+[A-Za-z])[0-9A-Za-z_-]{20,512}+(?![0-9A-Za-z_-])",
}

#: Top-level domains, private and loopback networks, card issuers' first digits, country codes, and
#: digests or prefixes by which services mark their keys.
KNOWN = {
    "email": r"\.(?:com|de|edu|es|eu|fr|gov|info|net|org|uk)$",
    "ip": r"^(?:10\.|127\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.|fe80:|2001:)",
    "card": r"^[3-6]",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    SECRET: r"^(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64}|AKIA[0-9A-Z]{16}|gh[oprsu]_.*|sk[_-].*|xox[abp]-.*)$",
}

#: What stands before a secret's value, as in `api_key: "` or `password=`.
NAMED = r"(?i)(?:token|secret|key|passw(?:or)?d|pwd)[\x22']?\s{0,3}[:=]\s{0,3}[\x22']?$"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string,strict:boolean>"

#: Texts are cut into pieces of so many characters and lists of spans into blocks of so many
#: entries, so that the time for a text grows in proportion to its length and its spans.
PIECE, BLOCK = 1024, 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once, also where lambdas in `body` use it."""
    return F.transform(F.array(value), body)[0]


def _scan(items: Column, start: Column, made: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Passes a running number through `items`: `step` takes it and an item, and gives the
    next number and what the item becomes, of type `made`."""

    def run(state: Column, item: Column) -> Column:
        number, result = step(state["at"], item)
        return F.struct(number.alias("at"), F.array_append(state["out"], result).alias("out"))

    def run_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{made}>").alias("out"))
        done = F.aggregate(block, begin, run)
        return _let(done, lambda done: F.struct(done["at"].alias("at"), F.array_append(state["out"], done["out"]).alias("out")))

    def in_blocks(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        numbers = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
        return F.transform(numbers, lambda block: F.slice(items, block * BLOCK + 1, F.lit(BLOCK)))

    begin = F.struct(start.alias("at"), F.array().cast(f"array<array<{made}>>").alias("out"))
    return F.aggregate(_let(items, in_blocks), begin, run_block, lambda state: F.flatten(state["out"]))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), 0)


def _part(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from `start` up to `end` of a text in pieces."""
    first, last = ((place / PIECE).cast("int") for place in (start, end))
    return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PIECE + 1, end - start)


def _matches(text: Column, pattern: str) -> Column:
    """Start and text of all matches. What lies between them gives their places."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    steps = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def place(at: Column, step: Column) -> tuple[Column, Column]:
        start = at + step["gap"]
        return start + F.length(step["match"]), F.struct(start.alias("start"), step["match"].alias("found"))

    return _scan(F.filter(steps, lambda step: step["match"].isNotNull()), F.lit(0), "struct<start:int,found:string>", place)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value - F.when(value > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(14, 19), passes_luhn(_digits(found))).otherwise(False)
    return F.length(_digits(found)).between(10, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """All matches that pass their kind's checks (loose ones have none), by kind."""

    def of_kind(kind: str) -> Column:
        matches = _matches(text, patterns[kind])
        kept = F.filter(matches, lambda match: _valid(kind, match["found"])) if strict else matches
        return F.transform(
            kept,
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit((*KINDS, SECRET).index(kind)).alias("rank"),
                (match["start"] + F.length(match["found"])).alias("end"),
                F.lit(kind).alias("kind"),
                match["found"].alias("found"),
                F.lit(strict).alias("strict"),
            ),
        )

    return F.concat(*map(of_kind, patterns))


def _without_covered(spans: Column) -> Column:
    """Strict spans, and loose ones that overlap none of them, by start and kind."""

    def after_strict(end: Column, span: Column) -> tuple[Column, Column]:
        kept = F.when(span["strict"] | (end <= span["start"]), span)
        return F.when(span["strict"], F.greatest(end, span["end"])).otherwise(end), kept

    def before_strict(start: Column, span: Column) -> tuple[Column, Column]:
        kept = F.when(span["strict"] | (start >= span["end"]), span)
        return F.when(span["strict"], span["start"]).otherwise(start), kept

    onwards = F.array_compact(_scan(F.array_sort(spans), F.lit(0), SPAN, after_strict))
    return F.reverse(F.array_compact(_scan(F.reverse(onwards), F.lit(2**31 - 1), SPAN, before_strict)))


def _candidates(text: Column) -> Column:
    """Strict spans and the loose ones apart from them, each with the characters around it."""

    def with_surroundings(spans: Column, pieces: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span.alias("span"),
                _part(pieces, F.greatest(span["start"] - 24, F.lit(0)), span["start"]).alias("before"),
                _part(pieces, span["end"], span["end"] + 1).alias("after"),
            ),
        )

    none = F.array().cast(f"array<struct<span:{SPAN},before:string,after:string>>")
    spans = _without_covered(F.concat(_spans(text, STRICT, True), _spans(text, LOOSE, False)))
    placed = _let(spans, lambda spans: F.when(F.size(spans) > 0, _let(_pieces(text), lambda pieces: with_surroundings(spans, pieces))))
    return F.coalesce(F.when(text.rlike(r"[0-9@]|[\(\[]at[\)\]]|:[0-9A-Fa-f]{1,4}:"), placed), none)


def _features(candidate: Column) -> dict[str, Column]:
    """What the classifier sees: the characters beside the span, and its length."""

    def kind_of(char: Column) -> Column:
        return F.when(char.rlike(r"^\s?$"), "space").when(char.rlike(r"^[\p{L}\p{N}_]"), "word").otherwise("mark")

    span, before = candidate["span"], candidate["before"]
    return {
        "before": F.when((span["kind"] == SECRET) & before.rlike(NAMED), "name").otherwise(kind_of(F.substring(before, -1, 1))),
        "after": kind_of(candidate["after"]),
        "size": F.floor(F.length(span["found"]) / 8).cast("string"),
    }


def _votes(span: Column, features: dict[str, Column]) -> dict[str, Column]:
    """1 for personal data, 0 against it, null where a labeler abstains."""
    known = reduce(add, (F.when(span["kind"] == kind, span["found"].rlike(KNOWN[kind]).cast("int")).otherwise(0) for kind in KNOWN))
    glued = (features["before"] == "word") | (features["after"] == "word")
    return {
        # A card number that only the loose pattern finds has a wrong check digit.
        "by_pattern": F.when(span["strict"], 1).when(span["kind"] == "card", 0),
        "by_list": known,
        "by_context": F.when(span["kind"] == SECRET, (features["before"] == "name").cast("int")).when(glued, 0).when(features["before"] == "space", 1),
    }


def fit_span_classifier(docs: DataFrame, rounds: int = 10) -> list[str]:
    """The combinations of kind and features that the classifier takes for personal data,
    as `kind:before:after:size`. Without any spans there are none."""
    spans = docs.select(F.explode(_candidates(F.coalesce("text", F.lit("")))).alias("candidate"))
    features = _features(F.col("candidate"))
    votes = _votes(F.col("candidate.span"), features)
    folder = f"{run_folder(docs.sparkSession, 'personal-data')}/votes"
    spans.select(F.col("candidate.span.kind").alias("kind"), *(column.alias(name) for name, column in (votes | features).items())).groupBy(
        "kind", *votes, *features
    ).agg(F.count("*").alias("n")).write.parquet(folder)
    table = docs.sparkSession.read.parquet(folder)

    # Starts from the mean vote, then alternates between reliabilities and probabilities.
    cast = reduce(add, (F.col(vote).isNotNull().cast("int") for vote in votes))
    table = table.withColumn("p", (reduce(add, (F.coalesce(vote, F.lit(0)) for vote in votes)) + 0.5) / (cast + 1))
    kind = Window.partitionBy("kind")

    def share(part: Column, whole: Column) -> Column:
        return (F.sum(part).over(kind) + 1) / (F.sum(whole).over(kind) + 2)

    for _ in range(rounds):
        yes, no = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        rates = {"prior": share(yes, F.col("n"))}
        for vote in votes:
            said, counted = F.col(vote) == 1, F.col(vote).isNotNull()
            rates[f"{vote}_yes"] = share(F.when(said, yes).otherwise(0), F.when(counted, yes).otherwise(0))
            rates[f"{vote}_no"] = share(F.when(said, no).otherwise(0), F.when(counted, no).otherwise(0))
        table = table.withColumns(rates)
        odds = F.log(F.col("prior") / (1 - F.col("prior")))
        for vote in votes:
            yes_rate, no_rate = F.col(f"{vote}_yes"), F.col(f"{vote}_no")
            odds += F.when(F.col(vote) == 1, F.log(yes_rate / no_rate)).when(F.col(vote) == 0, F.log((1 - yes_rate) / (1 - no_rate))).otherwise(0)
        table = table.withColumn("p", 1 / (1 + F.exp(-odds))).drop(*rates)

    yes, no = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
    total = {"yes": F.sum(yes).over(kind) + 1, "no": F.sum(no).over(kind) + 1}
    score = F.log(total["yes"] / total["no"])
    for name in features:
        same = Window.partitionBy("kind", name)
        score += F.log((F.sum(yes).over(same) + 1) / total["yes"]) - F.log((F.sum(no).over(same) + 1) / total["no"])
    taken = table.withColumn("score", score).where("score > 0").select(F.concat_ws(":", "kind", *features).alias("key")).distinct()
    return sorted(row["key"] for row in taken.collect())


def _found_spans(docs: DataFrame) -> Column:
    """The spans of each text that count as personal data."""
    taken = fit_span_classifier(docs)

    def accepted(candidate: Column) -> Column:
        return candidate["span"]["strict"] | F.concat_ws(":", candidate["span"]["kind"], *_features(candidate).values()).isin(taken)

    return F.transform(
        F.filter(_candidates(F.coalesce("text", F.lit(""))), accepted),
        lambda candidate: F.struct(*(candidate["span"][name].alias(name) for name in ("kind", "start", "end", "found", "strict"))),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds `personal_data`: the spans of each text by start and kind, as kind, start and end
    (code points, end exclusive), the text found, and whether a strict pattern found it.

    A null or empty text has none. A column of that name is replaced; `docs` needs text.
    """
    return docs.withColumn("personal_data", _found_spans(docs))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replaces every span by its kind in brackets, as in `[EMAIL]`, and returns the columns
    of `docs`. Overlapping spans become one mark. `n_chars`, where present, is updated."""

    def redacted(spans: Column, pieces: Column) -> Column:
        def mark(at: Column, span: Column) -> tuple[Column, Column]:
            marked = F.concat(_part(pieces, at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, marked).otherwise("")

        end = F.array_max(F.transform(spans, lambda span: span["end"]))
        rest = _part(pieces, end, F.length("text"))
        return F.array_join(F.array_append(_scan(spans, F.lit(0), "string", mark), rest), "")

    def redacted_if_any(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _let(_pieces(F.col("text")), lambda pieces: redacted(spans, pieces))).otherwise(F.col("text"))

    name = "redacted_" + "_".join(docs.columns)  # no column of `docs` is called so
    done = docs.withColumn(name, _let(_found_spans(docs), redacted_if_any))
    if "n_chars" in docs.columns:
        length = F.when(F.col(name) != F.col("text"), F.length(name).cast("long"))
        done = done.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return done.withColumn("text", F.col(name)).select(*docs.columns)


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """A row for each document: doc_id, the number of strict spans of each kind, a SHA-256 of
    the strict spans (`kind:start:end`, comma-joined), all spans written in that form, and the number
    of secrets among them."""
    found = find_personal_data(docs.select("doc_id", "text"))
    strict = F.filter("personal_data", lambda span: span["strict"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    secrets = F.size(F.filter("personal_data", lambda span: span["kind"] == SECRET)).cast("long").alias("n_secret")
    digest = F.sha2(written(strict), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, KINDS), digest, written(F.col("personal_data")).alias("spans"), secrets)
