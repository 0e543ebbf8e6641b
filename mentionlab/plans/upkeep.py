"""Keeping the stored tables right after a new crawl, a deletion or a changed catalog.

Each job brings the three result tables in line first and replaces the comment
table they come from last.  So a job that was stopped finds the same work to
do when it is started again, and running a finished job again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.operators import clean as C
from mentionlab.operators import influence as I
from mentionlab.operators import mentions as M
from mentionlab.operators import recrawl as RC
from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.plans import etl as E
from mentionlab.schemas import (
    AUTHOR_SCORE_COLUMNS,
    MASTER_COLUMNS,
    RAW_COMMENT_COLUMNS,
    TOP_COMMENT_COLUMNS,
)
from mentionlab.session import checkpoint_root, held
from mentionlab.sources.replace import finish_replace, replace_table

PAIR = ["brand", "product"]


def refresh_months(clean: DataFrame, months: DataFrame, catalog: DataFrame, weights: DataFrame,
                   target: str, general: Sequence[str] = M.GENERAL_COMMUNITIES) -> None:
    """Recompute the reporting ``months`` (``year``, ``month``; null for undated
    comments) of the stored result tables from ``clean`` comments.

    The partitions of other months stay as they are."""
    checkpoint_root(clean.sparkSession)
    months = months.select("year", "month").distinct().checkpoint()
    # One row for each calendar month at most.
    due = {(row.year, row.month) for row in months.collect()}
    wanted = F.broadcast(months.toDF("_year", "_month"))
    rows = clean.join(wanted, F.col("year").eqNullSafe(F.col("_year"))
                      & F.col("month").eqNullSafe(F.col("_month")), "left_semi")
    scores, top = (held(table, "result") for table in E.results_of(rows, catalog, weights, general))
    master = held(I.master_join(top, scores), "result")
    for name, table in ((E.SCORES, scores), (E.TOP, top), (E.MASTER, master)):
        E.replace_months(table, E.table_dir(target, name), due)


def refresh_after_crawl(spark: SparkSession, crawl: DataFrame, current_path: str, catalog: DataFrame,
                        weights: DataFrame, target: str, tz: str = "UTC") -> DataFrame:
    """Take a new crawl into the stored current comments and the result tables.

    A newer version of a comment replaces the older one everywhere.  Only the
    months in which a comment that counts was added, changed or removed are
    recomputed.  Returns the stored master table."""
    checkpoint_root(spark)
    RC.finish_upsert(spark, current_path)
    stored = RC.read_current(spark, current_path)
    crawl = held(RC.latest_versions(crawl), "crawl")
    # Sent to the stored comments, which then need no shuffle, unless there are too many.
    ids = broadcast_if_small(crawl.select("id"))
    before = held(stored.join(ids, "id", "left_semi").select(*RAW_COMMENT_COLUMNS), "before")
    after = held(RC.latest_versions(before.unionByName(crawl)), "after")

    def counted(comments: DataFrame) -> DataFrame:
        return C.clean_comments(comments, tz=tz, extra_columns=["id"])

    # An id has one row on each side: a row that occurs once was added, changed or removed.
    both = counted(before).unionByName(counted(after))
    changed = both.groupBy(*both.columns).count().where("count = 1")
    untouched = stored.join(ids, "id", "left_anti")
    refresh_months(counted(untouched.unionByName(after)).drop("id"), changed, catalog, weights, target)
    RC.upsert_current(spark, after, current_path, settled=True)
    return E.read_result(spark, E.table_dir(target, E.MASTER), MASTER_COLUMNS)


def purge_deleted_comments(spark: SparkSession, raw_path: str, catalog: DataFrame, weights: DataFrame,
                           target: str, tz: str = "UTC") -> DataFrame:
    """Erase names and texts that users have deleted from the stored raw table
    and from the result tables; return the raw table.

    See ``recrawl.erase_deleted`` for what is erased."""
    checkpoint_root(spark)
    finish_replace(spark, raw_path)
    raw = spark.read.parquet(raw_path).select(*RAW_COMMENT_COLUMNS)
    deleted = broadcast_if_small(held(RC.deleted_ids(raw), "deleted"))
    purged = RC.erase_deleted(raw, deleted)
    named = raw.join(deleted, "id").where(
        F.col("author_deleted") | (F.col("body_deleted") & (F.col("body") != C.TOMBSTONE)))
    refresh_months(C.clean_comments(purged, tz=tz), C.clean_comments(named, tz=tz), catalog, weights, target)
    replace_table(purged, raw_path)
    return spark.read.parquet(raw_path).select(*RAW_COMMENT_COLUMNS)


def catalog_backfill(spark: SparkSession, raw: DataFrame, earlier: DataFrame, catalog: DataFrame,
                     weights: DataFrame, target: str, tz: str = "UTC") -> DataFrame:
    """Apply a changed catalog to the stored result tables; return the master table.

    The whole history of pairs that the ``earlier`` catalog lacks is added,
    and pairs that ``catalog`` no longer holds are removed.  Rows of all other
    pairs are kept as stored, not computed again."""
    checkpoint_root(spark)
    tables = ((E.SCORES, AUTHOR_SCORE_COLUMNS), (E.TOP, TOP_COMMENT_COLUMNS), (E.MASTER, MASTER_COLUMNS))
    for name, _ in tables:
        finish_replace(spark, E.table_dir(target, name), E.PARTITIONS)
    earlier, catalog = earlier.select(*PAIR).distinct(), catalog.select(*PAIR).distinct()
    added, dropped = catalog.subtract(earlier).checkpoint(), earlier.subtract(catalog)
    if not (added.isEmpty() and dropped.isEmpty()):
        scores, top = (table.checkpoint() for table in
                       E.results_of(C.clean_comments(raw, tz=tz), added, weights))
        unchanged = broadcast_if_small(catalog.intersect(earlier).checkpoint())
        for (name, columns), new in zip(tables, (scores, top, I.master_join(top, scores))):
            path = E.table_dir(target, name)
            kept = E.read_result(spark, path, columns).join(unchanged, PAIR, "left_semi")
            replace_table(kept.select(*columns).unionByName(new.select(*columns)), path, E.PARTITIONS)
    return E.read_result(spark, E.table_dir(target, E.MASTER), MASTER_COLUMNS)
