"""Runnable jobs over a tables folder: cleaning, matching, scores, reports.

Each ``*_job(spark, tables_dir)`` reads the input tables it needs from the
folder and returns the result DataFrame with the default parameters; the
operators they call take DataFrames and parameters for any other use.
The ``*_SQL`` constants state the same results in plain SQL over the tables
(as views named after them) and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.functions.text import community_slug, profile_link
from mentionlab.functions.time import epoch_to_time, to_local_time, year_month
from mentionlab.operators import clean as C
from mentionlab.operators import influence as I
from mentionlab.operators import mentions as M
from mentionlab.operators import reports as R
from mentionlab.plans.tables import read_catalog, read_comments
from mentionlab.session import checkpoint_root, scratch_path

# The comment site's user-profile address; an author name is appended as is.
PROFILE_PREFIX = "https://www.reddit.com/user/"


# ---------------------------------------------------------------- SQL checks

CATALOG_SQL = r"""
SELECT DISTINCT brand, product FROM (
  SELECT regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(product, '^\s+|\s+$', '', 'g') AS product
  FROM brand_product) t
WHERE brand IS NOT NULL AND brand <> '' AND product IS NOT NULL AND product <> ''
"""

_EPOCH_SQL = r"""(CASE WHEN regexp_full_match(created_utc, '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS BIGINT) END)"""

EPOCH_TO_TIME_SQL = rf"""
SELECT id, created_utc,
       CASE WHEN n BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(n * 1000000) END AS created_time
FROM (SELECT id, created_utc, {_EPOCH_SQL} AS n FROM comments) t
"""

CLEAN_COMMENTS_SQL = rf"""
SELECT author, body, created_utc, distinguished, score, subreddit, created_time,
       CAST(year(created_time) AS INTEGER) AS year,
       CAST(month(created_time) AS INTEGER) AS month
FROM (
  SELECT *, CASE WHEN n BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(n * 1000000) END AS created_time
  FROM (SELECT author, body, created_utc, distinguished, score, subreddit,
               {_EPOCH_SQL} AS n FROM comments) r
) t
WHERE body IS NOT NULL AND length(body) > 0
  AND author IS NOT NULL AND author <> '[deleted]'
  AND score > 1
"""

MENTION_JOIN_SQL = rf"""
SELECT c.*, p.brand, p.product
FROM ({CLEAN_COMMENTS_SQL}) c JOIN ({CATALOG_SQL}) p
  ON contains(c.body, p.brand) AND contains(c.body, p.product)
"""

FILTER_COMMUNITIES_SQL = rf"""
SELECT * FROM ({MENTION_JOIN_SQL}) j
WHERE subreddit IN ('gadgets', 'technology')
   OR subreddit = lower(replace(brand, ' ', ''))
   OR subreddit = lower(replace(product, ' ', ''))
"""

FIND_MENTIONS_SQL = rf"""
SELECT year, month, author, body AS text, score, brand, product
FROM ({FILTER_COMMUNITIES_SQL}) f
"""



def with_columns(sql: str, *columns: str) -> str:
    """A statement built on the cleaned comments that carries further columns of theirs."""
    extra = ", ".join(columns)
    return sql.replace("SELECT author, body,", f"SELECT {extra}, author, body,")


AUTHOR_SCORES_SQL = rf"""
SELECT year, month, author, brand, product, CAST(sum(score) AS BIGINT) AS score
FROM ({FIND_MENTIONS_SQL}) m
GROUP BY year, month, author, brand, product
"""

BEST_COMMENTS_SQL = rf"""
SELECT year, month, author, brand, product, score, text FROM (
  SELECT *, max(score) OVER (PARTITION BY year, month, author, brand, product) AS top
  FROM ({FIND_MENTIONS_SQL}) m) t
WHERE score = top
"""

COMMUNITY_SLUG_SQL = rf"""
SELECT brand, product, lower(replace(brand, ' ', '')) AS brand_slug,
       lower(replace(product, ' ', '')) AS product_slug
FROM ({CATALOG_SQL}) p
"""

DISTINCT_BRANDS_SQL = rf"SELECT DISTINCT brand FROM ({CATALOG_SQL}) p ORDER BY brand"
DISTINCT_PRODUCTS_SQL = rf"SELECT DISTINCT product FROM ({CATALOG_SQL}) p ORDER BY product"

FILTER_SLICE_SQL = rf"""
SELECT * FROM ({AUTHOR_SCORES_SQL}) s
WHERE brand = 'Norvik' AND product = 'Pulse' AND year = 2018 AND month = 6
"""

SCORE_DISTRIBUTION_SQL = rf"""
SELECT author, score FROM ({FILTER_SLICE_SQL}) s ORDER BY score DESC, author
"""

TOP_AUTHORS_SQL = rf"""
SELECT author, '{PROFILE_PREFIX}' || author AS link, score
FROM ({FILTER_SLICE_SQL}) s ORDER BY score DESC, author LIMIT 10
"""

PROFILE_LINK_SQL = rf"""
SELECT DISTINCT author, '{PROFILE_PREFIX}' || author AS link
FROM comments WHERE author IS NOT NULL
"""

LEADERBOARDS_ALL_SLICES_SQL = rf"""
SELECT year, month, brand, product, CAST(rank AS INTEGER) AS rank, author, score FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, brand, product
                               ORDER BY score DESC, author) AS rank
  FROM ({AUTHOR_SCORES_SQL}) s WHERE year IS NOT NULL AND month IS NOT NULL) t
WHERE rank <= 10
"""

VALIDATE_COMMENTS_SQL = rf"""
SELECT id, retrieved_on,
  CASE WHEN author IS NULL THEN 'null_author'
       WHEN author = '[deleted]' THEN 'deleted_author'
       WHEN body IS NULL OR length(body) = 0 THEN 'empty_body'
       WHEN n IS NULL OR n < -62135596800 OR n > 253402300799 THEN 'bad_time'
       WHEN score IS NULL OR score <= 1 THEN 'low_score' END AS reason
FROM (SELECT *, {_EPOCH_SQL} AS n FROM comments) t
"""


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return C.clean_comments(read_comments(spark, tables_dir), tz=tz)


def mentions_from_tables(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                         above: int = 1) -> DataFrame:
    """``find_mentions`` over the folder's comments and catalog."""
    return M.find_mentions(
        C.clean_comments(read_comments(spark, tables_dir), tz=tz, above=above),
        read_catalog(spark, tables_dir),
    )


def project_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six analysed columns of every raw comment."""
    return C.project_comments(read_comments(spark, tables_dir))


def filter_nonempty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments with a non-empty body: id and body."""
    return C.filter_nonempty(read_comments(spark, tables_dir)).select("id", "body")


def filter_live_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments by live accounts: id and author."""
    return C.filter_live_authors(read_comments(spark, tables_dir)).select("id", "author")


def filter_min_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments scoring above 1: id and score."""
    return C.filter_min_score(read_comments(spark, tables_dir)).select("id", "score")


def epoch_to_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's creation time parsed from its epoch-seconds text."""
    return read_comments(spark, tables_dir).select(
        "id", "created_utc", epoch_to_time("created_utc").alias("created_time")
    )


def to_local_time_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each comment's creation time on the wall clock of ``tz``."""
    return read_comments(spark, tables_dir).select(
        "id", to_local_time(epoch_to_time("created_utc"), tz).alias("local_time")
    )


def year_month_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each comment's reporting year and month in ``tz``."""
    year, month = year_month(to_local_time(epoch_to_time("created_utc"), tz))
    return read_comments(spark, tables_dir).select(
        "id", year.alias("year"), month.alias("month")
    )


def clean_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments projected, dated and filtered to those that can count."""
    return _clean(spark, tables_dir)


def validate_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw rows into a valid table and a quarantine table with
    reasons, then list every row with its reason (null when valid)."""
    valid, quarantine = scratch_path(spark, "valid"), scratch_path(spark, "quarantine")
    C.write_validated(read_comments(spark, tables_dir), valid, quarantine)
    kept = spark.read.parquet(valid).select("id", "retrieved_on", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(quarantine).select("id", "retrieved_on", "reason")
    return kept.unionByName(held)


def catalog_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked pairs, trimmed, without blank or repeated pairs."""
    return read_catalog(spark, tables_dir)


def community_slug_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog pair with the community names of its brand and product."""
    return read_catalog(spark, tables_dir).select(
        "brand", "product",
        community_slug("brand").alias("brand_slug"),
        community_slug("product").alias("product_slug"),
    )


def mention_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean comment paired with every catalog pair it mentions."""
    return M.mention_join(_clean(spark, tables_dir), read_catalog(spark, tables_dir))


def filter_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched comments posted where their pair counts."""
    return M.filter_communities(mention_join_job(spark, tables_dir))


def project_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community-filtered matches reduced to the seven mention columns."""
    return M.project_mentions(filter_communities_job(spark, tables_dir))


def find_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mention table: clean comments matched to pairs in allowed communities."""
    return mentions_from_tables(spark, tables_dir)


def author_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author totals per month, brand and product."""
    return I.author_scores(mentions_from_tables(spark, tables_dir))


def best_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's highest-scoring mentions per month, brand and product.
    The mentions feed both the maximum and the rows joined to it, so they
    are checkpointed once rather than matched twice."""
    checkpoint_root(spark)
    return I.best_comments(mentions_from_tables(spark, tables_dir).checkpoint())


def distinct_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's brands for a report picker."""
    return R.distinct_brands(read_catalog(spark, tables_dir))


def distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's products for a report picker."""
    return R.distinct_products(read_catalog(spark, tables_dir))


def filter_slice_job(spark: SparkSession, tables_dir: str, brand: str = "Norvik",
                     product: str = "Pulse", year: int = 2018, month: int = 6) -> DataFrame:
    """Author totals of one brand, product, year and month."""
    return R.filter_slice(author_scores_job(spark, tables_dir), brand, product, year, month)


def score_distribution_job(spark: SparkSession, tables_dir: str, brand: str = "Norvik",
                           product: str = "Pulse", year: int = 2018,
                           month: int = 6) -> DataFrame:
    """All authors of one slice, highest total first."""
    return R.score_distribution(author_scores_job(spark, tables_dir), brand, product, year, month)


def top_authors_job(spark: SparkSession, tables_dir: str, brand: str = "Norvik",
                    product: str = "Pulse", year: int = 2018, month: int = 6, n: int = 10,
                    prefix: str = PROFILE_PREFIX) -> DataFrame:
    """The flagship leaderboard: top ``n`` authors of a slice with profile links."""
    return R.top_authors(author_scores_job(spark, tables_dir), brand, product, year, month,
                         n=n, prefix=prefix)


def profile_link_job(spark: SparkSession, tables_dir: str,
                     prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Each distinct author with a profile address."""
    return (
        read_comments(spark, tables_dir)
        .where(F.col("author").isNotNull())
        .select("author").distinct()
        .select("author", profile_link("author", prefix).alias("link"))
    )


def leaderboards_all_slices_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` authors of every brand, product and month."""
    return R.leaderboards_all_slices(author_scores_job(spark, tables_dir), n=n)
