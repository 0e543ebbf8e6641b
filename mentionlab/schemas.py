"""Table schemas shared by every job.

The raw comment schema is fixed and never inferred: monthly archives drift in
type (numbers and booleans appear where text is expected), and a declared
schema absorbs that drift into string columns instead of failing or guessing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 23 archive fields in their declared order, with their declared types.
RAW_COMMENT_FIELDS = [
    ("archived", BooleanType()),
    ("author", StringType()),
    ("author_flair_css_class", StringType()),
    ("author_flair_text", StringType()),
    ("body", StringType()),
    ("controversiality", LongType()),
    ("created_utc", StringType()),
    ("distinguished", StringType()),
    ("downs", LongType()),
    ("edited", StringType()),
    ("gilded", LongType()),
    ("id", StringType()),
    ("link_id", StringType()),
    ("name", StringType()),
    ("parent_id", StringType()),
    ("permalink", StringType()),
    ("retrieved_on", LongType()),
    ("score", LongType()),
    ("score_hidden", BooleanType()),
    ("stickied", BooleanType()),
    ("subreddit", StringType()),
    ("subreddit_id", StringType()),
    ("ups", LongType()),
]

RAW_COMMENT_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_COMMENT_FIELDS])
RAW_COMMENT_COLUMNS = [n for n, _ in RAW_COMMENT_FIELDS]

CATALOG_SCHEMA = StructType(
    [StructField("brand", StringType(), True), StructField("product", StringType(), True)]
)

# The five-part grouping key of every influence result.
KEY = ["year", "month", "author", "brand", "product"]

MENTION_COLUMNS = ["year", "month", "author", "text", "score", "brand", "product"]
AUTHOR_SCORE_COLUMNS = ["year", "month", "author", "brand", "product", "score"]
TOP_COMMENT_COLUMNS = [
    "year", "month", "author", "brand", "product", "score", "text", "sentiment_result",
]
MASTER_COLUMNS = [
    "year", "month", "author", "maxScore", "score", "body", "sentiment", "brand", "product",
]
