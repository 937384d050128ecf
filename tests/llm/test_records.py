"""Personal data, web archives, shards, URL rules and languages."""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from impactlens.llm import language, personal_data, sharding, url_rules, warc

#: Personal data made up for these tests.
TEXTS = [
    "a@b.c%x@d.e f@g",
    "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4",
    "4111 1111 1111 1111 x 4111-1111-1111-1112",
    "+1 (068) 555-7713, +49 30 123456",
    "é😀 x@y.zz 10.0.0.1",
    None,
    "",
    "9" * 30000,
    "a" * 50000 + "@b",
    "+1" + "2 " * 20000,
]

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) < 256 for part in match[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((kind, match.start(), match.end()))
    return sorted(found, key=lambda span: (span[1], list(PLAIN).index(span[0])))


def test_strict_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, text, "z") for i, text in enumerate(TEXTS)], "doc_id long, text string, personal_data string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(span.kind, span.start, span.end) for span in row.personal_data if span.strict] == strict_spans(row.text)


def test_texts_of_many_spans_and_own_column_of_spans(spark):
    """Addresses made up for this test, over several blocks of spans and pieces of text."""
    text = "é a@b.cd, 10.0.0.1; " * 700
    docs = spark.createDataFrame([(text, 7), ("clean", 8)], "text string, personal_data long")
    rows = personal_data.redact_personal_data(docs).collect()
    assert sorted(map(tuple, rows)) == [("clean", 8), ("é [EMAIL], [IP]; " * 700, 7)]
    found = personal_data.find_personal_data(docs).where("text != 'clean'").first().personal_data
    assert [(span.kind, span.start, span.end) for span in found if span.strict] == strict_spans(text)
    assert all(text[span.start : span.end] == span.found for span in found)


def test_redaction_keeps_other_text(spark):
    docs = spark.createDataFrame([(1, "to x@y.zz, 10.0.0.1!", 20), (2, "clean", 5), (3, None, None)], "doc_id long, text string, n_chars long")
    rows = {row.doc_id: (row.text, row.n_chars) for row in personal_data.redact_personal_data(docs).collect()}
    assert rows == {1: ("to [EMAIL], [IP]!", 17), 2: ("clean", 5), 3: (None, None)}


def _page(i: int) -> bytes:
    row = {"page_id": i, "url": f"http://example.org/{i}", "payload": b"<p>" * i, "payload_bytes": 3 * i, "record_type": "response", "refers_to": None}
    return warc._encode(row | {"digest": hashlib.sha1(row["payload"]).hexdigest()}, "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("plain", [False, True])
def test_salvage_goes_on_after_damage(plain):
    """Deliberately corrupted archives: foreign bytes, a cut-off record and a changed payload."""
    records = [zlib.decompress(_page(i), 31) if plain else _page(i) for i in range(1, 12)]
    changed = records[8][:-8] + b"!" + records[8][-7:]
    data = b"".join([*records[:3], b"foreign bytes", *records[3:5], records[5][:60], *records[6:8], changed, *records[9:]])
    items = list(warc.salvage(pa.BufferReader(data)))
    kept = [item.headers["warc-record-id"] for item in items if isinstance(item, warc.Record)]
    assert kept == [f"<urn:page:{i}>" for i in (1, 2, 3, 4, 5, 7, 8, 10, 11)]
    assert [item.offset for item in items][1:] == [item.end for item in items][:-1] and items[-1].end == len(data)


def test_archives_round_trip(spark):
    big, small = "é" * 600, "s" * 10
    pages = [(1, "u", big), (5, "u", big), (5, "u", big), (2, None, small), (3, "a b\n", small), (4, "u", None), (None, "u", big)]
    rows = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = sorted((row.page_id or 0, row.payload_bytes, row.record_type, row.refers_to) for row in rows)
    assert got == [
        (0, 1200, "revisit", 5), (1, 1200, "revisit", 5), (2, 10, "response", None), (3, 10, "response", None),
        (4, 0, "response", None), (5, 1200, "response", None), (5, 1200, "response", None),
    ]


def test_shards_move_only_into_a_new_one_and_slots_have_no_gaps(spark, odd_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).unionByName(odd_docs.select("doc_id", "text"))
    rows = sharding.shard_layout(docs, 7).collect()
    assert len(rows) == docs.count()
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {7}
    for shard in range(7):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots))) and 330 < len(slots) < 530


def test_slots_are_gapless_over_many_buckets(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 3).alias("shard"))
    numbered = sharding.number_slots(rows, "shard", ["id"], rows_per_task=50).collect()
    for shard in range(3):
        assert sorted(row.slot for row in numbered if row.shard == shard) == list(range(sum(i % 3 == shard for i in range(2000))))


def test_weights_share_out_keys(spark):
    shard = sharding.shard_of(F.col("id"), [1.0, 3.0, 0.0])
    counts = {row["shard"]: row["count"] for row in spark.range(8000).groupBy(shard.alias("shard")).count().collect()}
    assert set(counts) == {0, 1} and 0.7 < counts[1] / 8000 < 0.8


def _url_rules(spark, prefixes, words):
    prefixes = spark.createDataFrame(prefixes, "verdict string, prefix string")
    words = spark.createDataFrame(words, "verdict string, word string")
    return url_rules.prefix_rules(prefixes).unionByName(url_rules.word_rules(words))


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = _url_rules(spark, [("block", "net/"), ("allow", "example.net/en/")], [("block", "casino")])
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://casino-x.org/#net/": ("casino-x.org", "/", None, "block"),
        "http://x.org/Casino/": ("x.org", "/Casino/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(url, "own") for url in [*cases, *cases]], "url string, rule string")
    rows = url_rules.judge_urls(urls, rules).collect()
    assert len(rows) == 2 * len(cases)
    assert all((row.host, row.path, row.rule, row.verdict) == cases[row.url] for row in rows)
    assert url_rules.judge_urls(urls.limit(0), rules).collect() == []
    assert {row.verdict for row in url_rules.judge_urls(urls, rules.limit(0), "block").collect()} == {"block"}


def test_long_rule_lists_match_as_if_every_rule_were_tried(spark, data_dir):
    """Rules made up for this test: 50,000 that fit nothing, among some that do."""
    urls = spark.read.parquet(f"{data_dir}/odd/pages.parquet").select("url")
    hosts = ["com/", "net/", "example.org/", "example.com/de/", "org/fr/", "example.net/en/a+b\\E/"]
    listed = [("allow" if i % 2 else "block", host) for i, host in enumerate(hosts)]
    rules = _url_rules(spark, [*listed, *(("block", f"host{i}.example.com/x/") for i in range(50_000))], [("block", "page")])

    def expected(url):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = [
            (len(rule), verdict == "block", rule, verdict)
            for verdict, rule in listed
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        if fitting:
            return max(fitting)[2:]
        return None, "block" if re.search(r"(?i)(?<![A-Za-z0-9])page(?![A-Za-z0-9])", host + path) else "allow"

    rows = url_rules.judge_urls(urls, rules).collect()
    assert len(rows) == urls.count() and len({row.rule for row in rows}) > 2
    assert all((row.rule, row.verdict) == expected(row.url) for row in rows)


def test_languages_of_held_out_documents(spark, data_dir, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and length(text) > 100").withColumns({"nothing": F.lit(None).cast("string"), "language": F.lit(1)})
    rows = language.identify_languages(held_out, model, "nothing", "source").collect()
    assert sum(row.language == row.lang for row in rows) > 0.98 * len(rows)
    assert language.document_languages(no_docs).collect() == []


def test_declared_language_decides_on_short_texts(spark, data_dir):
    model = language.fit_text_model(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    rows = [(1, "en", "de"), (2, "en", "fr"), (3, "", "de"), (4, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    found = language.identify_languages(docs, model, "lang", "source").collect()
    assert {row.doc_id: row.language for row in found} == {1: "de", 2: "fr", 3: None, 4: None}


def test_secrets_are_proposed_and_judged_by_their_names(spark):
    # Credentials made up for this test.
    secrets = [f"{'0123456789abcdef' * 3}"[i : i + 32] for i in range(12)]
    texts = [f'set api_key = "{secret}" here' for secret in secrets] + [f"see page{'x1' * 12}{i} there" for i in range(12)] + ["plain words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: (row.n_secret, row.spans) for row in personal_data.personal_data_digest(docs).collect()}
    assert all(rows[i] == (1, "secret:15:47") for i in range(12))
    assert all(rows[i] == (0, "") for i in range(12, 26))
    assert personal_data.redact_personal_data(docs).where("doc_id = 3").first().text == 'set api_key = "[SECRET]" here'
