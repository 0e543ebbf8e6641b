"""Runnable streaming jobs: the folder's comments table read as a stream.

Each job runs its query until all present rows are processed, then returns
the stored result read back.  Outputs and checkpoints go to new folders under
the session's checkpoint root unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.plans.core import FILTER_COMMUNITIES_SQL, with_columns
from mentionlab.plans.tables import read_catalog, table_path
from mentionlab.schemas import AUTHOR_SCORE_COLUMNS, MENTION_COLUMNS
from mentionlab.session import scratch_path
from mentionlab.streaming import comments as SC

LEADERBOARD_COLUMNS = ["year", "month", "brand", "product", "rank", "author", "score"]

_AT = r"""(CASE WHEN regexp_full_match(created_utc, '\s*[+-]?[0-9]+\s*')
      THEN TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS BIGINT) END)"""

STREAM_REPLY_ALERTS_SQL = rf"""
WITH c AS (SELECT *, {_AT} AS made FROM comments
           WHERE id IS NOT NULL AND retrieved_on - {_AT} BETWEEN 0 AND 2592000),
m AS ({with_columns(FILTER_COMMUNITIES_SQL, "id", "made").replace("FROM comments", "FROM c")})
SELECT DISTINCT m.brand, m.product, m.id AS mention_id, m.author, r.id AS reply_id, r.author AS replier,
       r.made - m.made AS delay
FROM m JOIN c r ON r.parent_id = 't1_' || m.id
WHERE r.author <> '[deleted]' AND r.author <> m.author AND r.made - m.made BETWEEN 0 AND 86400
"""


def _ints(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(c).cast("int") if c in ("year", "month", "rank") else F.col(c)
                       for c in columns])


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.read_comment_stream(spark, table_path(tables_dir, "comments"))


def stream_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept mentions appended by a streaming query over the comments."""
    target = scratch_path(spark, "stream-mentions")
    SC.stream_mentions(_stream(spark, tables_dir), read_catalog(spark, tables_dir), target,
                       scratch_path(spark, "stream-mentions-ckpt"))
    return spark.read.parquet(target).select(*MENTION_COLUMNS)


def stream_author_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author totals kept up to date by a streaming aggregation."""
    target = scratch_path(spark, "stream-scores")
    SC.stream_author_scores(_stream(spark, tables_dir), read_catalog(spark, tables_dir), target,
                            scratch_path(spark, "stream-scores-ckpt"))
    return _ints(spark.read.parquet(target), AUTHOR_SCORE_COLUMNS)


def stream_leaderboards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten authors of every slice, maintained as comments stream in."""
    boards = scratch_path(spark, "stream-leaderboards")
    SC.stream_author_scores(_stream(spark, tables_dir), read_catalog(spark, tables_dir),
                            scratch_path(spark, "stream-scores"),
                            scratch_path(spark, "stream-scores-ckpt"), leaderboards=boards)
    # Slice columns are partition folders; read them back as declared, never
    # inferred from the folder names.
    schema = "author string, score bigint, rank int, year int, month int, brand string, product string"
    return _ints(spark.read.schema(schema).parquet(boards), LEADERBOARD_COLUMNS)


def stream_quality_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw-data problem counts per month and reason."""
    target = scratch_path(spark, "stream-quality")
    SC.stream_quality_counts(_stream(spark, tables_dir), target,
                             scratch_path(spark, "stream-quality-ckpt"))
    return _ints(spark.read.parquet(target), ["year", "month", "reason", "rows"])


def stream_monthly_scores_watermark_job(spark: SparkSession, tables_dir: str,
                                        lateness: str = "10 days") -> DataFrame:
    """Monthly author totals closed by an event-time watermark."""
    target = scratch_path(spark, "stream-closed-months")
    SC.stream_monthly_scores_watermark(_stream(spark, tables_dir),
                                       read_catalog(spark, tables_dir), target,
                                       scratch_path(spark, "stream-closed-ckpt"), lateness)
    return spark.read.parquet(target)


def stream_reply_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to a mention within a day of it, reported as comments stream in."""
    target = scratch_path(spark, "stream-alerts")
    SC.stream_reply_alerts(_stream(spark, tables_dir), read_catalog(spark, tables_dir), target,
                           scratch_path(spark, "stream-alerts-ckpt"))
    return spark.read.parquet(target)
