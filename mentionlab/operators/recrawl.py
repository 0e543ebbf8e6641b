"""Current comment versions: merging re-crawls and repeated rows.

Archives overlap and re-crawl comments, so one id can arrive several times
with a later ``retrieved_on``.  The current table holds one row per id, the
latest crawl winning.  It is stored partitioned by a hash bucket of the id,
so an upsert rewrites only the buckets its new rows touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.operators.clean import TOMBSTONE
from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.schemas import RAW_COMMENT_COLUMNS
from mentionlab.session import held
from mentionlab.sources.replace import finish_replace, replace_table, write_partitions

_OLDEST = -(2 ** 63)
# How many buckets the table has, and the bucket of a row.
BUCKET_COLUMNS = ["id_buckets", "id_bucket"]


def latest_versions(raw: DataFrame,
                    columns: Sequence[str] = RAW_COMMENT_COLUMNS) -> DataFrame:
    """One row per non-null id with the given columns: the row with the greatest ``retrieved_on``
    (null is older than any value).  Rows tied there are compared on these
    columns, so the choice is deterministic.  The reduction is a partial
    aggregate, so repeated ids collapse before the shuffle."""
    newest = F.max(F.struct(
        F.coalesce(F.col("retrieved_on"), F.lit(_OLDEST)).alias("_r"),
        F.struct(*columns).alias("_row"),
    ))
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("id").agg(newest.alias("_m"))
        .select(*[F.col("_m._row")[c].alias(c) for c in columns])
    )


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _with_buckets(comments: DataFrame, buckets: int) -> DataFrame:
    return comments.withColumns({"id_buckets": F.lit(buckets), "id_bucket": _bucket(buckets)})


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current table with the fixed 23 columns."""
    return spark.read.parquet(table_path).select(*RAW_COMMENT_COLUMNS)


def finish_upsert(spark: SparkSession, table_path: str) -> None:
    """Complete an upsert that was stopped while it replaced stored rows."""
    finish_replace(spark, table_path, BUCKET_COLUMNS, only_given=True)


def upsert_current(spark: SparkSession, new_rows: DataFrame, table_path: str,
                   buckets: int = 64, settled: bool = False) -> None:
    """Merge ``new_rows`` into the current table at ``table_path``.

    Only the id buckets that receive rows are read, merged and replaced, by
    way of a complete copy, so a stop loses no rows.  A new table has none to
    lose and is written in place; if that is stopped, the same rows have to be
    merged again.  A stored table keeps the number of buckets it was made with.
    Applying the same rows again leaves the table as it is, and merging in
    several steps gives the same table as merging the union once.

    ``settled`` rows have been merged with the stored versions of their ids: one
    stored row for each id.  They are not compared with the table again.
    """
    finish_upsert(spark, table_path)
    incoming = new_rows.select(*RAW_COMMENT_COLUMNS)
    if not settled:
        incoming = latest_versions(incoming)
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException as error:
        # The latter is a folder without files, as a stopped first write leaves it.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        write_partitions(_with_buckets(incoming, buckets), table_path, BUCKET_COLUMNS)
        return
    if not settled:
        incoming = held(incoming, "incoming")
    buckets = stored.select("id_buckets").first()[0]
    touched = [r[0] for r in incoming.select(_bucket(buckets).alias("b")).distinct().collect()]
    old = stored.where(F.col("id_bucket").isin(touched)).select(*RAW_COMMENT_COLUMNS)
    if settled:
        ids = broadcast_if_small(incoming.select("id"))
        merged = incoming.unionByName(old.join(ids, "id", "left_anti"))
    else:
        merged = latest_versions(old.unionByName(incoming))
    replace_table(_with_buckets(merged, buckets), table_path, BUCKET_COLUMNS, only_given=True)


def deleted_ids(raw: DataFrame) -> DataFrame:
    """Ids whose newest row shows that the user deleted the account or the text:
    ``id``, ``author_deleted``, ``body_deleted``.  Of rows tied as the newest,
    one is enough."""
    crawled = F.coalesce(F.col("retrieved_on"), F.lit(_OLDEST))

    def newest(column: str):
        gone = F.coalesce(F.col(column) == TOMBSTONE, F.lit(False))
        return F.max(F.struct(crawled.alias("crawled"), gone.alias("gone")))["gone"]

    return (
        raw.where(F.col("id").isNotNull()).groupBy("id")
        .agg(newest("author").alias("author_deleted"), newest("body").alias("body_deleted"))
        .where("author_deleted or body_deleted")
    )


def erase_deleted(raw: DataFrame, deleted: DataFrame) -> DataFrame:
    """``raw`` with the names and badges, or the texts, of ``deleted_ids`` erased
    in every version of the comment.  All other values and rows stay."""
    def erased(column: str, flag: str, value: str | None):
        return F.when(F.col(flag), F.lit(value)).otherwise(F.col(column))

    known = raw.where(F.col("id").isNotNull()).join(deleted, "id", "left").withColumns({
        "author": erased("author", "author_deleted", TOMBSTONE),
        "author_flair_css_class": erased("author_flair_css_class", "author_deleted", None),
        "author_flair_text": erased("author_flair_text", "author_deleted", None),
        "body": erased("body", "body_deleted", TOMBSTONE),
    })
    return known.select(*raw.columns).unionByName(raw.where(F.col("id").isNull()))
