"""Runnable reply-graph jobs over a tables folder.

All of them start from the current comment versions (one row per id, the
latest crawl winning), so a re-crawled comment is one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.operators import replies as G
from mentionlab.operators.recrawl import latest_versions
from mentionlab.plans.analytics import RECRAWL_UPSERT_SQL
from mentionlab.plans.tables import read_comments
from mentionlab.session import checkpoint_root

REPLIES_RECEIVED_SQL = rf"""
WITH cur AS ({RECRAWL_UPSERT_SQL}),
p AS (SELECT c.author AS child_author, par.author AS parent_author
      FROM cur c JOIN cur par ON c.parent_id = 't1_' || par.id
      WHERE c.id IS NULL OR c.id <> par.id)
SELECT parent_author AS author, count(*) AS replies,
       count(DISTINCT CASE WHEN child_author IS NOT NULL AND child_author <> '[deleted]'
                            AND child_author <> parent_author THEN child_author END) AS repliers
FROM p WHERE parent_author IS NOT NULL AND parent_author <> '[deleted]'
GROUP BY parent_author
"""

REPLY_DEPTH_SQL = rf"""
WITH RECURSIVE cur AS ({RECRAWL_UPSERT_SQL}),
d(id, depth) AS (
  SELECT id, 0 FROM cur WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, d.depth + 1 FROM cur c JOIN d ON c.parent_id = 't1_' || d.id
  WHERE c.id <> d.id AND NOT starts_with(c.parent_id, 't3_'))
SELECT cur.id, cur.link_id, CAST(d.depth AS INTEGER) AS depth
FROM cur LEFT JOIN d ON cur.id = d.id
"""


# All that a reply graph needs of a comment.
REPLY_COLUMNS = ("id", "link_id", "parent_id", "author")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current versions, checkpointed: every graph job reads them twice
    (as replies and as the comments replied to)."""
    checkpoint_root(spark)
    return latest_versions(read_comments(spark, tables_dir), REPLY_COLUMNS).checkpoint()


def replies_received_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies and distinct repliers per author."""
    return G.replies_received(_current(spark, tables_dir))


def reply_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every comment in its reply tree."""
    return G.reply_depth(_current(spark, tables_dir))


def author_reply_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by influence in the weighted reply graph."""
    return G.author_reply_rank(_current(spark, tables_dir))


def author_reply_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors grouped into communities connected by replies."""
    return G.author_reply_components(_current(spark, tables_dir))
