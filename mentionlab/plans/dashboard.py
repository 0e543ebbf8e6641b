"""The report read path over stored result tables.

Once ``influencer_etl`` has written the author scores, top comments and
master tables (partitioned by year and month), a dashboard slice reads one
month's partition: the year and month predicates prune partitions and the
brand and product predicates are pushed into the Parquet reader, so a report
costs a few files, not a pass over the raw comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.operators import reports as R
from mentionlab.plans.core import PROFILE_PREFIX
from mentionlab.plans.etl import MASTER, SCORES, read_result, table_dir
from mentionlab.schemas import AUTHOR_SCORE_COLUMNS, MASTER_COLUMNS


def stored_scores(spark: SparkSession, target: str) -> DataFrame:
    return read_result(spark, table_dir(target, SCORES), AUTHOR_SCORE_COLUMNS)


def stored_master(spark: SparkSession, target: str) -> DataFrame:
    return read_result(spark, table_dir(target, MASTER), MASTER_COLUMNS)


def score_distribution(spark: SparkSession, target: str, brand: str, product: str,
                       year: int, month: int) -> DataFrame:
    """Every author of the slice with the total, highest first."""
    return R.score_distribution(stored_scores(spark, target), brand, product, year, month)


def top_authors(spark: SparkSession, target: str, brand: str, product: str, year: int,
                month: int, n: int = 10, prefix: str = PROFILE_PREFIX) -> DataFrame:
    """The slice's leaderboard with profile links."""
    return R.top_authors(stored_scores(spark, target), brand, product, year, month, n, prefix)


def comment_report(spark: SparkSession, target: str, brand: str, product: str, year: int,
                   month: int, n: int = 10) -> DataFrame:
    """The slice's best comments with sentiment, ordered by author total."""
    return R.comment_report(stored_master(spark, target), brand, product, year, month, n)


def brand_options(spark: SparkSession, target: str) -> DataFrame:
    """Brands that have stored author scores, for the picker."""
    return stored_scores(spark, target).select("brand").distinct().orderBy("brand")
