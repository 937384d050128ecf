"""URL filtering by a list of pattern rules.

Each rule is filed under one word that every URL it fits must contain: of its
literal words, the one that is rarest among the URLs. A URL's words fetch the few
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.workspace import run_folder

#: Words of host names and paths that mark advertising of bets, pills and the like.
SPAM_WORDS = (
    "ads", "bets", "betting", "casino", "escort", "jackpot", "lottery", "pills", "poker", "porn", "roulette", "slots", "viagra", "xxx",
)


def _quoted(text: Column) -> Column:
    """A regular expression for exactly this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def prefix_rules(table: DataFrame) -> DataFrame:
    """Rules from verdict (allow or block) and prefix, as in `example.net/en/`.

    Each fits a host, its subdomains and the paths that start with the rule's. Longer prefixes
    outrank shorter ones; on equal rank, `block` wins. Rows with a null are left out.
    """
    # The last word may go on in the URL unless something closes it.
    words = F.regexp_extract_all(F.lower("prefix"), F.lit("[a-z0-9]+(?=[^a-z0-9])"), 0)
    return table.where("verdict is not null and prefix is not null").select(
        "verdict",
        F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(F.col("prefix"))).alias("pattern"),
        words.alias("words"),
        F.length("prefix").alias("rank"),
        F.col("prefix").alias("rule"),
    )


def word_rules(table: DataFrame) -> DataFrame:
    """Rules from verdict and word. Each fits URLs with this word of letters and digits in host
    or path, in upper or lower case; they are not reported and rank below prefixes."""
    pattern = F.concat(F.lit("(?i)(?<![a-z0-9])"), _quoted(F.col("word")), F.lit("(?![a-z0-9])"))
    return table.where("verdict is not null and word is not null").select(
        "verdict", pattern.alias("pattern"), F.array(F.lower("word")).alias("words"), F.lit(0).alias("rank"), F.lit(None).cast("string").alias("rule")
    )


def listed(spark: SparkSession, name: str, entries: Sequence[tuple[str, str]]) -> DataFrame:
    """A short list of verdicts and prefixes or words as a table; long ones belong in files."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(entry).alias(name)) for verdict, entry in entries]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without a `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Files each rule under the one of its words that is rarest in `words`.

    Both tables are written, so Spark knows their size and sends them to every task only
    where they are small.
    """
    folder = run_folder(rules.sparkSession, "url-rules")
    # Equal rules need only be tried once, and their content names them.
    rules.distinct().withColumn("rule_id", F.sha2(F.concat_ws("\n", "verdict", "pattern"), 256)).write.parquet(f"{folder}/rules")
    table = rules.sparkSession.read.parquet(f"{folder}/rules")
    if table.where(F.size("words") == 0).limit(1).count():
        raise ValueError("a URL rule has no whole word to file it under")
    filed = table.select("rule_id", F.explode("words").alias("word"))
    counts = words.join(filed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"]
    index = filed.join(counts, "word", "left").groupBy("rule_id").agg(rarest.alias("word")).join(table.drop("words"), "rule_id")
    index.select("word", "pattern", "rank", F.col("rule").alias("rule_name"), F.col("verdict").alias("rule_verdict")).write.parquet(f"{folder}/index")
    return rules.sparkSession.read.parquet(f"{folder}/index")


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to rows with a `url`.

    `rules` come from `prefix_rules` and `word_rules`; any number of them will do. URLs that no
    rule fits, null and malformed ones among them, get the verdict `otherwise`. Columns of `urls`
    named like an added one are replaced.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    # Each host and path is judged once, however many rows have it.
    in_url = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    words = urls.select("host", "path").distinct().select("host", "path", F.explode(in_url).alias("word"))
    best = F.max(F.struct("rank", F.col("rule_verdict") == "block", "rule_name", "rule_verdict"))
    judged = (
        words.join(_index(rules, words), "word")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
    )
    return (
        urls.join(judged, ["host", "path"], "left")
        .withColumn("rule", F.col("best.rule_name"))
        .withColumn("verdict", F.coalesce("best.rule_verdict", F.lit(otherwise)))
        .drop("best")
    )
