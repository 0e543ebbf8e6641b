"""The batch jobs that build and maintain the stored result tables.

``influencer_etl`` rebuilds everything: author scores and top comments
(both partitioned by year and month) and the master table joining them.
``rerun_month`` replaces one reporting month in all three tables after its
archive was replaced or late rows arrived.  Every write replaces whole
partitions, so a rerun after a stop gives the same tables as one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.operators import clean as C
from mentionlab.operators import influence as I
from mentionlab.operators import mentions as M
from mentionlab.operators import sentiment as S
from mentionlab.plans.core import author_scores_job
from mentionlab.plans.tables import read_catalog, read_comments, read_model, table_path
from mentionlab.schemas import AUTHOR_SCORE_COLUMNS, MASTER_COLUMNS, TOP_COMMENT_COLUMNS
from mentionlab.session import checkpoint_root, held, scratch_path
from mentionlab.sources.archives import archive_ingest
from mentionlab.sources.jdbc import jdbc_append, jdbc_scan
from mentionlab.sources.parquet import parquet_append, parquet_scan
from mentionlab.sources.tables import create_table_as

# The raw comments as stored: what a Parquet round trip must give back.
RAW_COMMENTS_SQL = "SELECT * FROM comments"

SCORES = "author_scores"
TOP = "top_comments"
MASTER = "master"
PARTITIONS = ["year", "month"]
# The folder that Spark gives rows without a partition value.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


def table_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def read_result(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A stored result table in its declared column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int") if c in PARTITIONS else F.col(c) for c in columns])


def _write(df: DataFrame, path: str, dynamic: bool) -> None:
    # One file for each month, or more where a month is large.
    (df.hint("rebalance", *PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(*PARTITIONS)
     .parquet(path))


def results_of(clean: DataFrame, catalog: DataFrame, weights: DataFrame,
               general: Sequence[str] = M.GENERAL_COMMUNITIES) -> tuple[DataFrame, DataFrame]:
    """Author scores and top comments of clean comments."""
    # Both result tables read the mentions: store them once in the shared
    # folder, so neither side rescans and a lost executor costs nothing.
    mentions = held(M.find_mentions(clean, catalog, general), "mentions")
    scores = I.author_scores(mentions).select(*AUTHOR_SCORE_COLUMNS)
    top = S.best_comment_sentiment(I.best_comments(mentions), weights).select(*TOP_COMMENT_COLUMNS)
    return scores, top


def influencer_etl(spark: SparkSession, raw: DataFrame, catalog: DataFrame, weights: DataFrame,
                   target: str, tz: str = "UTC", above: int = 1,
                   general: Sequence[str] = M.GENERAL_COMMUNITIES,
                   jdbc: dict | None = None) -> DataFrame:
    """Build and store author scores, top comments and the master table
    under ``target``; return the stored master table.

    Each table is replaced as a whole (static overwrite), so rerunning never
    doubles rows.  ``jdbc`` (``url``, ``properties``, ``scores_table``,
    ``comments_table``) also exports both result tables."""
    checkpoint_root(spark)
    scores, top = results_of(C.clean_comments(raw, tz=tz, above=above), catalog, weights, general)
    _write(scores, table_dir(target, SCORES), dynamic=False)
    _write(top, table_dir(target, TOP), dynamic=False)
    stored_scores = read_result(spark, table_dir(target, SCORES), AUTHOR_SCORE_COLUMNS)
    stored_top = read_result(spark, table_dir(target, TOP), TOP_COMMENT_COLUMNS)
    _write(I.master_join(stored_top, stored_scores), table_dir(target, MASTER), dynamic=False)
    if jdbc:
        export_results(stored_scores, stored_top, jdbc["url"], jdbc["scores_table"],
                       jdbc["comments_table"], mode="overwrite",
                       properties=jdbc.get("properties"))
    return read_result(spark, table_dir(target, MASTER), MASTER_COLUMNS)


def _month_filter(year: int, month: int):
    return (F.col("year") == year) & (F.col("month") == month)


def _replace_month(df: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one month of a stored table, with no rows if it has none now;
    the files of all other months stay as they are."""
    (df.drop(*PARTITIONS).coalesce(1) if df.isEmpty() else df.drop(*PARTITIONS)).write.mode(
        "overwrite").parquet(f"{path}/year={year}/month={month}")


def replace_months(df: DataFrame, path: str, months: set[tuple[int | None, int | None]]) -> None:
    """Replace the given months of a stored table by ``df``, which has rows of
    these months only; a month without rows is emptied.

    ``df`` is read more than once, so it should be stored."""
    _write(df, path, dynamic=True)
    filled = {(row.year, row.month) for row in df.select(*PARTITIONS).distinct().collect()}
    for year, month in months - filled:
        folder = "/".join(f"{name}={UNDATED if value is None else value}"
                          for name, value in zip(PARTITIONS, (year, month)))
        df.limit(0).drop(*PARTITIONS).coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder}")


def rerun_month(spark: SparkSession, raw: DataFrame, catalog: DataFrame, weights: DataFrame,
                target: str, year: int, month: int, tz: str = "UTC", above: int = 1,
                general: Sequence[str] = M.GENERAL_COMMUNITIES) -> DataFrame:
    """Recompute one reporting month of the stored tables from all raw rows.

    Only that month's partition of each table is replaced; it has no rows if
    the month now has no mentions.  A row belongs to the month it was written
    in, whichever archive holds it, so all archives are read.  Returns the new
    master rows of the month."""
    checkpoint_root(spark)
    clean = C.clean_comments(raw, tz=tz, above=above).where(_month_filter(year, month))
    scores, top = (rows.checkpoint() for rows in results_of(clean, catalog, weights, general))
    paths = {n: table_dir(target, n) for n in (SCORES, TOP, MASTER)}
    for name, rows in ((SCORES, scores), (TOP, top), (MASTER, I.master_join(top, scores))):
        _replace_month(rows, paths[name], year, month)
    return read_result(spark, paths[MASTER], MASTER_COLUMNS).where(_month_filter(year, month))


def build_master_table(spark: SparkSession, scores_path: str, top_path: str, name: str,
                       path: str) -> DataFrame:
    """Join stored top comments to stored author scores and save the result
    as a new named table; an existing name raises an error."""
    scores = read_result(spark, scores_path, AUTHOR_SCORE_COLUMNS)
    top = read_result(spark, top_path, TOP_COMMENT_COLUMNS)
    return create_table_as(I.master_join(top, scores), name, path).select(*MASTER_COLUMNS)


EXPORT_COLUMNS = ["target", "year", "month", "author", "brand", "product", "score", "text",
                  "sentiment_result"]


def export_results(scores: DataFrame, top: DataFrame, url: str, scores_table: str,
                   comments_table: str, mode: str = "overwrite",
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Write both result tables to a database and read them back, tagged by
    target (``scores`` or ``comments``)."""
    jdbc_append(scores.select(*AUTHOR_SCORE_COLUMNS), url, scores_table, mode, properties)
    jdbc_append(top.select(*TOP_COMMENT_COLUMNS), url, comments_table, mode, properties)
    spark = scores.sparkSession
    back_scores = jdbc_scan(spark, url, scores_table, properties).select(
        F.lit("scores").alias("target"), *[F.col(c) for c in AUTHOR_SCORE_COLUMNS[:5]],
        F.col("score").cast("long"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("sentiment_result"))
    back_top = jdbc_scan(spark, url, comments_table, properties).select(
        F.lit("comments").alias("target"), *[F.col(c) for c in AUTHOR_SCORE_COLUMNS[:5]],
        F.col("score").cast("long"), F.col("text").cast("string"),
        F.col("sentiment_result").cast("string"))
    out = back_scores.unionByName(back_top)
    return out.select("target", F.col("year").cast("int"), F.col("month").cast("int"),
                      *[F.col(c).cast("string") for c in ("author", "brand", "product")],
                      "score", "text", "sentiment_result")


def convert_to_parquet(spark: SparkSession, root: str, target: str,
                       months: Sequence[tuple[int, int]] | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Convert monthly archives under ``root`` into a raw Parquet table at
    ``target``, partitioned by ``archive_month``; return it read back.

    ``overwrite`` (default) replaces exactly the converted months, so a rerun
    after a stop never duplicates a month; ``append`` adds rows."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    raw = archive_ingest(spark, root, months, with_month=True)
    (raw.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_month").parquet(target))
    return parquet_scan(spark, target)


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, tables_dir: str):
    return read_comments(spark, tables_dir), read_catalog(spark, tables_dir), \
        read_model(spark, tables_dir)


def influencer_etl_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The whole batch job over the folder's tables; returns the master table."""
    raw, catalog, model = _inputs(spark, tables_dir)
    return influencer_etl(spark, raw, catalog, model, target or scratch_path(spark, "results"))


def rerun_month_job(spark: SparkSession, tables_dir: str, year: int = 2018, month: int = 6,
                    target: str | None = None) -> DataFrame:
    """Build the stored tables, then recompute one month of them in place."""
    raw, catalog, model = _inputs(spark, tables_dir)
    target = target or scratch_path(spark, "results")
    influencer_etl(spark, raw, catalog, model, target)
    return rerun_month(spark, raw, catalog, model, target, year, month)


def build_master_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the result tables, then save their join as a new named table."""
    raw, catalog, model = _inputs(spark, tables_dir)
    target = scratch_path(spark, "results")
    influencer_etl(spark, raw, catalog, model, target)
    name = f"master_{uuid.uuid4().hex[:10]}"
    return build_master_table(spark, table_dir(target, SCORES), table_dir(target, TOP), name,
                              table_dir(target, name))


def create_table_as_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the author scores as a new named table and read it back by name."""
    name = f"author_scores_{uuid.uuid4().hex[:10]}"
    return create_table_as(author_scores_job(spark, tables_dir), name,
                           scratch_path(spark, name)).select(*AUTHOR_SCORE_COLUMNS)


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw comment Parquet table read with the fixed schema."""
    return parquet_scan(spark, table_path(tables_dir, "comments"))


def parquet_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the comments to a new Parquet folder and read the folder back."""
    path = scratch_path(spark, "raw-append")
    parquet_append(read_comments(spark, tables_dir), path, mode="append")
    return parquet_scan(spark, path)
