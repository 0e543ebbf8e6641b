"""Runnable summary, audit and re-crawl jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.operators import analytics as A
from mentionlab.operators import clean as C
from mentionlab.operators import influence as I
from mentionlab.operators import mentions as M
from mentionlab.operators import recrawl as RC
from mentionlab.operators import reports as R
from mentionlab.plans import core
from mentionlab.plans.core import (
    AUTHOR_SCORES_SQL,
    CATALOG_SQL,
    CLEAN_COMMENTS_SQL,
    FIND_MENTIONS_SQL,
    MENTION_JOIN_SQL,
    SCORE_DISTRIBUTION_SQL,
    VALIDATE_COMMENTS_SQL,
    _EPOCH_SQL,
    mentions_from_tables,
)
from mentionlab.plans.tables import read_catalog, read_comments
from mentionlab.schemas import RAW_COMMENT_COLUMNS
from mentionlab.session import scratch_path

# ---------------------------------------------------------------- SQL checks

_DATED_SCORES = f"(SELECT * FROM ({AUTHOR_SCORES_SQL}) a WHERE year IS NOT NULL AND month IS NOT NULL)"

MONTHLY_BRAND_SUMMARY_SQL = rf"""
SELECT year, month, brand, product, count(*) AS mentions, count(DISTINCT author) AS authors,
       CAST(sum(score) AS BIGINT) AS total_score, max(score) AS top_score
FROM ({FIND_MENTIONS_SQL}) m WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month, brand, product
"""

AUTHOR_RANK_CHANGE_SQL = rf"""
WITH r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month, brand, product
                              ORDER BY score DESC) AS INTEGER) AS rank
  FROM {_DATED_SCORES} s)
SELECT r.year, r.month, r.brand, r.product, r.author, r.score, r.rank, p.rank AS prev_rank,
       CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r p
  ON p.brand = r.brand AND p.product = r.product AND p.author = r.author
 AND p.year * 12 + p.month = r.year * 12 + r.month - 1
"""

NEW_INFLUENCERS_SQL = rf"""
SELECT brand, product, author, year AS first_year, month AS first_month, score AS first_score
FROM (SELECT *, row_number() OVER (PARTITION BY brand, product, author
                                   ORDER BY year, month) AS rn FROM {_DATED_SCORES} s) t
WHERE rn = 1
"""

AUTHOR_BRAND_BREADTH_SQL = rf"""
SELECT author, count(DISTINCT brand) AS brands,
       count(DISTINCT brand || chr(0) || product) AS pairs,
       CAST(sum(score) AS BIGINT) AS total_score
FROM ({AUTHOR_SCORES_SQL}) a GROUP BY author
"""

AUTHOR_LIFETIME_SCORES_SQL = rf"""
SELECT author, brand, product, CAST(sum(score) AS BIGINT) AS total_score,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL
                           THEN year * 100 + month END) AS months
FROM ({AUTHOR_SCORES_SQL}) a GROUP BY author, brand, product
"""

COMMUNITY_MENTION_SHARE_SQL = rf"""
SELECT brand, product, subreddit, count(*) AS matches, CAST(sum(score) AS BIGINT) AS score,
       coalesce(subreddit IN ('gadgets', 'technology')
                OR subreddit = lower(replace(brand, ' ', ''))
                OR subreddit = lower(replace(product, ' ', '')), false) AS kept
FROM ({MENTION_JOIN_SQL}) j GROUP BY brand, product, subreddit
"""

UNMENTIONED_PAIRS_SQL = rf"""
SELECT brand, product FROM ({CATALOG_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({FIND_MENTIONS_SQL}) m
                  WHERE m.brand = c.brand AND m.product = c.product)
"""

BRAND_COOCCURRENCE_SQL = rf"""
WITH c AS (SELECT row_number() OVER () AS rid, * FROM ({CLEAN_COMMENTS_SQL}) x),
m AS (SELECT DISTINCT c.rid, c.score, p.brand FROM c JOIN ({CATALOG_SQL}) p
        ON contains(c.body, p.brand) AND contains(c.body, p.product))
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS comments,
       CAST(sum(a.score) AS BIGINT) AS score
FROM m a JOIN m b ON a.rid = b.rid AND a.brand < b.brand
GROUP BY a.brand, b.brand
"""

LATE_ROWS_BY_MONTH_SQL = rf"""
SELECT CAST(year(ct) AS INTEGER) AS year, CAST(month(ct) AS INTEGER) AS month,
       count(*) AS rows, count(*) FILTER (WHERE delay > 2592000) AS late_rows,
       CAST(floor(max(delay) / 86400) AS BIGINT) AS max_delay_days
FROM (SELECT make_timestamp(n * 1000000) AS ct, retrieved_on - n AS delay
      FROM (SELECT retrieved_on, {_EPOCH_SQL} AS n FROM comments) r
      WHERE n BETWEEN -62135596800 AND 253402300799 AND retrieved_on IS NOT NULL) t
GROUP BY 1, 2
"""

MONTHS_TO_RERUN_SQL = rf"""
SELECT CAST(year(ct) AS INTEGER) AS year, CAST(month(ct) AS INTEGER) AS month,
       count(*) AS new_rows
FROM (SELECT make_timestamp(n * 1000000) AS ct
      FROM (SELECT retrieved_on, {_EPOCH_SQL} AS n FROM comments) r
      WHERE n BETWEEN -62135596800 AND 253402300799 AND retrieved_on > 1543622400) t
GROUP BY 1, 2
"""

RAW_QUALITY_REPORT_SQL = rf"""
WITH v AS ({VALIDATE_COMMENTS_SQL}),
t AS (SELECT c.id, CASE WHEN n BETWEEN -62135596800 AND 253402300799
                        THEN make_timestamp(n * 1000000) END AS ct
      FROM (SELECT id, {_EPOCH_SQL} AS n FROM comments) c),
rep AS (SELECT id FROM comments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
j AS (SELECT v.id, v.reason, CAST(year(t.ct) AS INTEGER) AS year,
             CAST(month(t.ct) AS INTEGER) AS month
      FROM (SELECT row_number() OVER () AS rid, * FROM v) v
      JOIN (SELECT row_number() OVER () AS rid, * FROM t) t ON v.rid = t.rid)
SELECT year, month, reason, count(*) AS rows,
       count(DISTINCT CASE WHEN id IN (SELECT id FROM rep) THEN id END) AS repeated_ids
FROM j GROUP BY year, month, reason
"""

SCORE_HISTOGRAM_SQL = rf"""
SELECT CAST(length(bin(score)) - 1 AS INTEGER) AS bucket,
       CAST(1 AS BIGINT) << (length(bin(score)) - 1) AS low,
       count(*) AS authors, CAST(sum(score) AS BIGINT) AS score
FROM ({SCORE_DISTRIBUTION_SQL}) d WHERE score > 0 GROUP BY 1, 2
"""

BOT_SHARE_SQL = rf"""
SELECT year, month, brand, product, count(*) AS authors, CAST(sum(score) AS BIGINT) AS total,
       max(score) AS top_score, CAST(max(score) AS DOUBLE) / sum(score) AS top_share
FROM {_DATED_SCORES} s GROUP BY year, month, brand, product
"""

THREAD_INFLUENCE_SQL = rf"""
WITH c AS (
  SELECT *, CASE WHEN n BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(n * 1000000) END AS ct
  FROM (SELECT author, body, score, subreddit, link_id, {_EPOCH_SQL} AS n FROM comments) r
  WHERE body IS NOT NULL AND length(body) > 0 AND author IS NOT NULL
    AND author <> '[deleted]' AND score > 1)
SELECT c.link_id, p.brand, p.product, count(*) AS mentions, count(DISTINCT c.author) AS authors,
       CAST(sum(c.score) AS BIGINT) AS score
FROM c JOIN ({CATALOG_SQL}) p ON contains(c.body, p.brand) AND contains(c.body, p.product)
WHERE c.subreddit IN ('gadgets', 'technology')
   OR c.subreddit = lower(replace(p.brand, ' ', ''))
   OR c.subreddit = lower(replace(p.product, ' ', ''))
GROUP BY c.link_id, p.brand, p.product
"""

PAIR_SCORE_TREND_SQL = rf"""
WITH m AS (
  SELECT year, month, brand, product, CAST(sum(score) AS BIGINT) AS total_score
  FROM ({FIND_MENTIONS_SQL}) f WHERE year IS NOT NULL AND month IS NOT NULL
  GROUP BY year, month, brand, product)
SELECT m.year, m.month, m.brand, m.product, m.total_score, p.total_score AS prev_total_score,
       m.total_score - p.total_score AS score_change
FROM m LEFT JOIN m p ON p.brand = m.brand AND p.product = m.product
 AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COMMENT_COLUMNS)
RECRAWL_UPSERT_SQL = rf"""
SELECT {", ".join(RAW_COMMENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
                               {_LATEST_ORDER}) AS rn
  FROM comments WHERE id IS NOT NULL) t
WHERE rn = 1
"""

CURRENT_AUTHOR_SCORES_SQL = AUTHOR_SCORES_SQL.replace("FROM comments", f"FROM ({RECRAWL_UPSERT_SQL}) cur")


# ---------------------------------------------------------------- jobs

def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.author_scores(mentions_from_tables(spark, tables_dir))


def monthly_brand_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, authors and score per month and pair."""
    return A.monthly_brand_summary(mentions_from_tables(spark, tables_dir))


def pair_score_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each pair's total mention score."""
    return A.pair_score_trend(mentions_from_tables(spark, tables_dir))


def author_rank_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month rank change of every author per pair."""
    return A.author_rank_change(_scores(spark, tables_dir))


def new_influencers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's first month for each pair."""
    return A.new_influencers(_scores(spark, tables_dir))


def author_brand_breadth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many brands and pairs each author influences."""
    return A.author_brand_breadth(_scores(spark, tables_dir))


def author_lifetime_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's total per pair over the whole span, with active months."""
    return A.author_lifetime_scores(_scores(spark, tables_dir))


def community_mention_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where matched comments were posted, per pair."""
    return A.community_mention_share(core.mention_join_job(spark, tables_dir))


def unmentioned_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog pairs no kept mention matches."""
    return A.unmentioned_pairs(read_catalog(spark, tables_dir),
                               mentions_from_tables(spark, tables_dir))


def brand_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two different brands are matched in one comment row."""
    clean = C.clean_comments(read_comments(spark, tables_dir)).withColumn(
        "_row_id", F.monotonically_increasing_id())
    matched = M.mention_join(clean, read_catalog(spark, tables_dir))
    return A.brand_cooccurrence(matched)


def late_rows_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving rows per UTC creation month."""
    return A.late_rows_by_month(read_comments(spark, tables_dir))


def months_to_rerun_job(spark: SparkSession, tables_dir: str, since: int = 1543622400,
                        tz: str = "UTC") -> DataFrame:
    """Reporting months touched by rows retrieved after ``since``."""
    return A.months_to_rerun(read_comments(spark, tables_dir), since, tz)


def raw_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-data problems per creation month."""
    return A.raw_quality_report(read_comments(spark, tables_dir))


def score_histogram_job(spark: SparkSession, tables_dir: str, brand: str = "Norvik",
                        product: str = "Pulse", year: int = 2018, month: int = 6) -> DataFrame:
    """Bucketed author totals of one slice."""
    return A.score_histogram(
        R.score_distribution(_scores(spark, tables_dir), brand, product, year, month))


def bot_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each slice's score earned by its largest author."""
    return A.bot_share(_scores(spark, tables_dir))


def thread_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, authors and score per thread and pair."""
    clean = C.clean_comments(read_comments(spark, tables_dir), extra_columns=["link_id"])
    mentions = M.find_mentions(clean, read_catalog(spark, tables_dir),
                               extra_columns=["link_id"])
    return A.thread_influence(mentions)


def recrawl_upsert_job(spark: SparkSession, tables_dir: str,
                       table_path: str | None = None) -> DataFrame:
    """Upsert the comments into a current table (one row per id, latest
    crawl winning) and read it back."""
    path = table_path or scratch_path(spark, "current-comments")
    RC.upsert_current(spark, read_comments(spark, tables_dir), path)
    return RC.read_current(spark, path)


# All that cleaning, matching and scoring need of a comment.
SCORED_COLUMNS = ("id", "author", "body", "created_utc", "distinguished", "score", "subreddit")


def current_author_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author totals over the current comment versions."""
    current = RC.latest_versions(read_comments(spark, tables_dir), SCORED_COLUMNS)
    mentions = M.find_mentions(C.clean_comments(current), read_catalog(spark, tables_dir))
    return I.author_scores(mentions)
