"""Data-quality checks of the activity tables and the release calendar.

Each rule is a column expression, so a check is one pass over the table; the
rows that break any rule are kept with the names of the rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions.activity import activity_month_index, created_seconds, name_key
from impactlens.functions.dates import epoch_text_seconds, month_index, utc_day
from impactlens.operators.calendar import RELEASE_KEYS

CREATED_OFFSET_SECONDS = 28_800
LATE_SECONDS = 2_592_000


def _valid_created() -> Column:
    return F.col("created_utc").isNotNull() & F.col("created_utc").rlike(r"^[0-9]+(\.0)?\z")


def _month_mismatch() -> Column:
    """created_utc is valid and its UTC month differs from the row's (year, month).

    A valid time outside the calendar differs from any month.
    """
    day = utc_day(created_seconds())
    return (
        _valid_created()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.coalesce((F.year(day) != F.col("year")) | (F.month(day) != F.col("month")), F.lit(True))
    )


def post_rules() -> dict[str, Column]:
    """Rules of the post table, in report order."""
    return {
        "null_id": F.col("id").isNull(),
        "null_subreddit": F.col("subreddit").isNull(),
        "null_year_month": F.col("year").isNull() | F.col("month").isNull(),
        "month_out_of_range": F.col("month").isNotNull() & ~F.col("month").between(1, 12),
        "bad_created_utc": ~F.coalesce(_valid_created(), F.lit(False)),
        "month_mismatch": _month_mismatch(),
        "negative_num_comments": F.col("num_comments") < 0,
        "name_mismatch": F.col("id").isNotNull()
        & F.col("name").isNotNull()
        & (F.col("name") != F.concat(F.lit("t3_"), F.col("id"))),
        "created_offset": F.col("created").isNotNull()
        & _valid_created()
        # Valid times beyond 64 bits are never at the expected distance.
        & F.coalesce(F.try_subtract("created", created_seconds()) != CREATED_OFFSET_SECONDS, F.lit(True)),
    }


def reply_rules() -> dict[str, Column]:
    """Rules of the reply table, in report order."""
    parent = F.col("parent_id")
    return {
        "null_id": F.col("id").isNull(),
        "null_subreddit": F.col("subreddit").isNull(),
        "null_year_month": F.col("year").isNull() | F.col("month").isNull(),
        "bad_created_utc": ~F.coalesce(_valid_created(), F.lit(False)),
        "month_mismatch": _month_mismatch(),
        "name_mismatch": F.col("id").isNotNull()
        & F.col("name").isNotNull()
        & (F.col("name") != F.concat(F.lit("t1_"), F.col("id"))),
        "bad_link_id": F.col("link_id").isNull() | ~F.col("link_id").startswith("t3_"),
        "bad_parent_id": parent.isNull() | ~(parent.startswith("t1_") | parent.startswith("t3_")),
        "bad_controversiality": F.col("controversiality").isNotNull()
        & ~F.col("controversiality").isin(0, 1),
    }


def flag_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking at least one rule, with ``rules``: the names they break."""
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    )
    return df.withColumn("rules", names).where(F.size("rules") > 0)


def rule_counts(flagged: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule (all present) with the number of rows breaking it."""
    counts = flagged.agg(
        *[F.count(F.when(F.array_contains("rules", name), 1)).alias(name) for name in rules]
    )
    pairs = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations")) for name in rules]
    )
    return counts.select(F.inline(pairs))


def validate_releases(releases: DataFrame, posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Every distinct calendar row with problems, and the sorted list of them."""
    rows = releases.groupBy(*RELEASE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    activity = (
        posts.select("subreddit", "year", "month")
        .unionByName(replies.select("subreddit", "year", "month"))
        .where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.min(activity_month_index()).alias("first_index"))
    )
    exact = activity.select(F.col("subreddit").alias("a_name"), "first_index")
    exact_hit = rows.join(exact, rows.subreddit == exact.a_name, "left")
    loose = activity.select(name_key(F.col("subreddit")).alias("a_key")).distinct()
    full = exact_hit.join(loose, name_key(exact_hit.subreddit) == loose.a_key, "left")
    real_date = F.try_to_date(
        F.concat_ws("-", F.col("year"), F.col("month"), F.col("day")), "yyyy-M-d"
    )
    all_present = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    no_exact = F.col("a_name").isNull()
    checks = {
        "before_activity": F.col("first_index").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & (month_index("year", "month") < F.col("first_index")),
        "impossible_date": all_present & real_date.isNull(),
        "name_differs": no_exact & F.col("a_key").isNotNull(),
        "no_activity": no_exact,
        "no_previous_month": F.col("day") > 10,
        "null_date": ~all_present,
        "repeated": F.col("copies") > 1,
    }
    issues = F.array_compact(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in sorted(checks.items())])
    )
    distinct_keys = full.groupBy(*RELEASE_KEYS).agg(F.first(issues).alias("issues"))
    return distinct_keys.where(F.size("issues") > 0)


def duplicate_versions(df: DataFrame, source: str) -> DataFrame:
    """rows, null_id_rows, distinct_ids, repeated_rows, multi_version_ids of one table."""
    # Equal rows have equal digests, which are far smaller to shuffle than rows with their texts.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))
    whole = df.groupBy("id", digest.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    per_id = whole.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    summary = per_id.agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_id_rows"),
        F.count(F.when(F.col("id").isNotNull(), 1)).alias("distinct_ids"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("versions") >= 2), 1)).alias("multi_version_ids"),
    )
    return summary.select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_id_rows"), F.lit(0)).cast("bigint").alias("null_id_rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.col("multi_version_ids").cast("bigint").alias("multi_version_ids"),
    )


def late_rows_by_month(df: DataFrame, source: str) -> DataFrame:
    """Per creation month: rows, rows retrieved over 30 days late, largest delay."""
    created = epoch_text_seconds(F.col("created_utc"))
    counted = df.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("retrieved_on").isNotNull()
    ).withColumn("delay", F.col("retrieved_on") - created).where(F.col("delay").isNotNull())
    return counted.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > LATE_SECONDS, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay"),
    ).select(F.lit(source).alias("source"), "year", "month", "rows", "late_rows", "max_delay")


def orphan_replies(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (id, link_id, parent_id) of replies whose post or parent is missing."""
    combos = replies.where(F.col("id").isNotNull()).select("id", "link_id", "parent_id").distinct()
    # References are looked up whole, prefix included, so those of either kind spread over all tasks.
    known = (
        posts.select(F.concat(F.lit("t3_"), "id").alias("known"))
        .unionByName(replies.select(F.concat(F.lit("t1_"), "id").alias("known")))
        .where("known is not null")
        .distinct()
    )
    joined = combos.join(known.toDF("known_link"), F.col("link_id") == F.col("known_link"), "left").join(
        known.toDF("known_parent"), F.col("parent_id") == F.col("known_parent"), "left"
    )
    missing_post = F.col("known_link").isNull() | ~F.col("link_id").startswith("t3_")
    missing_parent = F.col("parent_id").isNull() | (F.col("known_parent").isNull() & F.col("parent_id").rlike("^t[13]_"))
    flagged = joined.select(
        "id", "link_id", "parent_id", missing_post.alias("missing_post"), missing_parent.alias("missing_parent")
    )
    return flagged.where(F.col("missing_post") | F.col("missing_parent"))


def reply_count_reconciliation(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Per post id: largest reported num_comments, replies present, and the gap."""
    reported = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("num_comments").alias("num_comments_max")
    )
    present = (
        replies.where(F.col("id").isNotNull() & F.col("link_id").isNotNull())
        .select("link_id", "id")
        .distinct()
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("replies_present"))
    )
    joined = reported.join(present, F.concat(F.lit("t3_"), reported.id) == present.link_id, "left")
    replies_present = F.coalesce(F.col("replies_present"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        "num_comments_max",
        replies_present.alias("replies_present"),
        (F.col("num_comments_max") - replies_present).alias("gap"),
    )


def entity_name_mismatches(calendar_names: DataFrame, posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Calendar names that equal an activity name only after trimming and lower-casing.

    ``calendar_names`` has columns (source, calendar_name).
    """
    activity = (
        posts.select("subreddit")
        .unionByName(replies.select("subreddit"))
        .where(F.col("subreddit").isNotNull())
        .groupBy(F.col("subreddit").alias("activity_name"))
        .agg(F.count(F.lit(1)).alias("activity_rows"))
    )
    names = calendar_names.where(F.col("calendar_name").isNotNull()).distinct()
    joined = names.join(
        activity, name_key(names.calendar_name) == name_key(activity.activity_name)
    )
    return joined.where(F.col("calendar_name") != F.col("activity_name")).select(
        "source", "calendar_name", "activity_name", F.col("activity_rows").cast("bigint")
    )
