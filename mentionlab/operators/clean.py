"""Cleaning raw comments down to those that can count toward influence.

Every filter is a plain column predicate, so Catalyst pushes the comparisons
into the Parquet scan and prunes the raw table to the six columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.functions.time import (
    MAX_EPOCH_SECOND,
    MIN_EPOCH_SECOND,
    epoch_to_time,
    to_local_time,
    year_month,
)

TOMBSTONE = "[deleted]"
COMMENT_COLUMNS = ["author", "body", "created_utc", "distinguished", "score", "subreddit"]


def project_comments(raw: DataFrame) -> DataFrame:
    """Keep the six raw columns the analysis uses."""
    return raw.select(*COMMENT_COLUMNS)


def filter_nonempty(df: DataFrame) -> DataFrame:
    """Drop rows whose body is null or empty; white-space-only bodies stay."""
    return df.where(F.col("body").isNotNull() & (F.col("body") != ""))


def filter_live_authors(df: DataFrame, tombstone: str = TOMBSTONE) -> DataFrame:
    """Drop rows with no author or with the removed-account marker
    (case-sensitive, untrimmed)."""
    return df.where(F.col("author").isNotNull() & (F.col("author") != F.lit(tombstone)))


def filter_min_score(df: DataFrame, above: int = 1) -> DataFrame:
    """Keep rows whose score is non-null and strictly above ``above``."""
    return df.where(F.col("score") > F.lit(above))


def add_times(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``created_time`` (UTC) and the ``year`` and ``month`` of the local
    time in ``tz``; all three are null for an invalid ``created_utc``."""
    created = epoch_to_time("created_utc")
    year, month = year_month(to_local_time(created, tz))
    return df.withColumns({"created_time": created, "year": year, "month": month})


def clean_comments(raw: DataFrame, tz: str = "UTC", above: int = 1,
                   tombstone: str = TOMBSTONE, extra_columns=()) -> DataFrame:
    """Project, date and filter raw comments.

    One row per raw row (repeats included) with a non-empty body, a live
    author and a score above ``above``.  A bad ``created_utc`` keeps the row
    with null time columns.  ``extra_columns`` carries further raw columns.
    """
    return (
        raw.select(*COMMENT_COLUMNS, *extra_columns)
        .transform(filter_nonempty)
        .transform(filter_live_authors, tombstone)
        .transform(filter_min_score, above)
        .transform(add_times, tz)
    )


def validation_reason(tombstone: str = TOMBSTONE, above: int = 1):
    """The first rule a raw row breaks, or null when it is valid.

    Rules in order: null_author, deleted_author, empty_body, bad_time,
    low_score."""
    ts = F.col("created_utc")
    n = F.when(ts.rlike(r"^\s*[+-]?[0-9]+\s*$"),
               F.regexp_replace(ts, r"^\s+|\s+$", "").try_cast("long"))
    bad_time = n.isNull() | (n < MIN_EPOCH_SECOND) | (n > MAX_EPOCH_SECOND)
    return (
        F.when(F.col("author").isNull(), "null_author")
        .when(F.col("author") == F.lit(tombstone), "deleted_author")
        .when(F.col("body").isNull() | (F.col("body") == ""), "empty_body")
        .when(bad_time, "bad_time")
        .when(F.col("score").isNull() | (F.col("score") <= F.lit(above)), "low_score")
    )


def validate_comments(raw: DataFrame, tombstone: str = TOMBSTONE,
                      above: int = 1) -> DataFrame:
    """Every raw row with ``id``, ``retrieved_on`` and ``reason`` (null when
    the row passes every rule the ETL needs)."""
    return raw.select("id", "retrieved_on",
                      validation_reason(tombstone, above).alias("reason"))


def split_valid(raw: DataFrame, tombstone: str = TOMBSTONE,
                above: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into the valid rows and a quarantine with a reason."""
    tagged = raw.withColumn("reason", validation_reason(tombstone, above))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def write_validated(raw: DataFrame, valid_path: str, quarantine_path: str,
                    tombstone: str = TOMBSTONE, above: int = 1) -> None:
    """Write the valid raw rows (23 columns) and the quarantined rows (23
    columns plus ``reason``) to two Parquet tables, replacing what is there.

    Each table is one filtered scan of ``raw``; no copy of it is made."""
    valid, quarantine = split_valid(raw, tombstone, above)
    valid.write.mode("overwrite").parquet(valid_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
