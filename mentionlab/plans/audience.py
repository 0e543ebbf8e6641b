"""Runnable audience jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.operators import audience as A
from mentionlab.operators import clean as C
from mentionlab.operators import mentions as M
from mentionlab.operators import recrawl as RC
from mentionlab.plans.core import FILTER_COMMUNITIES_SQL, author_scores_job, mentions_from_tables
from mentionlab.plans.tables import read_catalog, read_comments, read_model
from mentionlab.session import checkpoint_root

MENTION_BURSTS_SQL = rf"""
WITH m AS (SELECT brand, product, CAST(created_time AS DATE) AS day, author
           FROM ({FILTER_COMMUNITIES_SQL}) f WHERE created_time IS NOT NULL),
daily AS (SELECT brand, product, day, count(*) AS mentions, count(DISTINCT author) AS authors
          FROM m GROUP BY brand, product, day),
past AS (
  SELECT d.brand, d.product, d.day, d.mentions, d.authors,
         coalesce(sum(p.mentions), 0) AS s, coalesce(sum(p.mentions * p.mentions), 0) AS q
  FROM daily d LEFT JOIN daily p
    ON p.brand = d.brand AND p.product = d.product AND p.day BETWEEN d.day - 28 AND d.day - 1
  WHERE d.day >= (SELECT min(day) FROM daily) + 28
  GROUP BY d.brand, d.product, d.day, d.mentions, d.authors)
SELECT brand, product, day, mentions, authors, CAST(s AS DOUBLE) / 28 AS usual
FROM past
WHERE 28 * mentions > s AND (28 * mentions - s) * (28 * mentions - s) > 9 * (28 * q - s * s)
"""


def mention_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a pair was mentioned far more than in the four weeks before."""
    clean = C.clean_comments(read_comments(spark, tables_dir))
    return A.mention_bursts(M.find_mentions(clean, read_catalog(spark, tables_dir),
                                            extra_columns=["created_time"]))


def distinctive_terms_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The terms that set each pair's mentions apart from those of the others."""
    return A.distinctive_terms(mentions_from_tables(spark, tables_dir), n)


REPLY_COLUMNS = ("id", "author", "body", "created_utc", "distinguished", "score", "subreddit",
                 "parent_id")


def audience_reaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approving and disapproving replies to each author's mentions of a pair."""
    checkpoint_root(spark)
    current = RC.latest_versions(read_comments(spark, tables_dir), REPLY_COLUMNS).checkpoint()
    mentions = M.find_mentions(C.clean_comments(current, extra_columns=["id"]),
                               read_catalog(spark, tables_dir), extra_columns=["id"])
    return A.audience_reaction(mentions, current, read_model(spark, tables_dir))


def forecast_author_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's expected score for a pair in the coming month."""
    return A.forecast_author_scores(author_scores_job(spark, tables_dir))
