"""Fixed schemas of the activity archives.

Both archives are read under a declared schema, never an inferred one. The
field lists below are the archive's own field names and types, in its order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "boolean": BooleanType(),
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
}

# The 37 fields of a post line, in archive order; year and month come from the folder names.
POST_LINE_FIELDS = [
    ("archived", "boolean"), ("author", "string"), ("author_flair_css_class", "string"),
    ("author_flair_text", "string"), ("created", "bigint"), ("created_utc", "string"),
    ("distinguished", "string"), ("domain", "string"), ("downs", "bigint"), ("edited", "boolean"),
    ("from", "string"), ("from_id", "string"), ("from_kind", "string"), ("gilded", "bigint"),
    ("hide_score", "boolean"), ("id", "string"), ("is_self", "boolean"),
    ("link_flair_css_class", "string"), ("link_flair_text", "string"), ("media", "string"),
    ("name", "string"), ("num_comments", "bigint"), ("over_18", "boolean"), ("permalink", "string"),
    ("quarantine", "boolean"), ("retrieved_on", "bigint"), ("saved", "boolean"), ("score", "bigint"),
    ("secure_media", "string"), ("selftext", "string"), ("stickied", "boolean"),
    ("subreddit", "string"), ("subreddit_id", "string"), ("thumbnail", "string"),
    ("title", "string"), ("ups", "bigint"), ("url", "string"),
]

# The 21 fields of a reply line, in archive order; year and month come from the folder names.
REPLY_LINE_FIELDS = [
    ("archived", "boolean"), ("author", "string"), ("author_flair_css_class", "string"),
    ("author_flair_text", "string"), ("body", "string"), ("controversiality", "bigint"),
    ("created_utc", "string"), ("distinguished", "string"), ("downs", "bigint"),
    ("edited", "string"), ("gilded", "bigint"), ("id", "string"), ("link_id", "string"),
    ("name", "string"), ("parent_id", "string"), ("retrieved_on", "bigint"), ("score", "bigint"),
    ("score_hidden", "boolean"), ("subreddit", "string"), ("subreddit_id", "string"),
    ("ups", "bigint"),
]

PARTITION_FIELDS = [("year", "int"), ("month", "int")]


def struct_of(fields: list[tuple[str, str]]) -> StructType:
    """A nullable StructType from (name, type-name) pairs."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


POST_LINE_SCHEMA = struct_of(POST_LINE_FIELDS)
REPLY_LINE_SCHEMA = struct_of(REPLY_LINE_FIELDS)
POST_SCHEMA = struct_of(POST_LINE_FIELDS + PARTITION_FIELDS)
REPLY_SCHEMA = struct_of(REPLY_LINE_FIELDS + PARTITION_FIELDS)
RELEASE_SCHEMA = struct_of([("subreddit", "string"), ("year", "int"), ("month", "int"), ("day", "int")])

POST_COLUMNS = [name for name, _ in POST_LINE_FIELDS + PARTITION_FIELDS]
REPLY_COLUMNS = [name for name, _ in REPLY_LINE_FIELDS + PARTITION_FIELDS]

# Archive sources by the first segment of a file path.
SOURCES = {"submissions": POST_LINE_FIELDS, "comments": REPLY_LINE_FIELDS}
