"""Structured Streaming jobs over arriving comment rows.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off: file sinks commit each micro-batch exactly once,
and upserting sinks write absolute totals keyed by their group, so replaying
a micro-batch after a failure rewrites the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionlab.functions.time import epoch_seconds
from mentionlab.operators import clean as C
from mentionlab.operators import mentions as M
from mentionlab.operators import reports as R
from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.operators.threads import DAY, discussion_sessions
from mentionlab.schemas import AUTHOR_SCORE_COLUMNS, KEY, RAW_COMMENT_COLUMNS, RAW_COMMENT_SCHEMA
from mentionlab.sources.json_lines import parse_json_lines
from mentionlab.sources.replace import finish_replace, replace_table

SLICE = ["year", "month", "brand", "product"]


def _as_stream_path(spark: SparkSession, path: str, fmt: str) -> tuple[str, str | None]:
    """A file source streams a folder; a single-file table is streamed
    through a glob naming just that file, based at its parent folder."""
    try:
        files = spark.read.format(fmt).schema(RAW_COMMENT_SCHEMA).load(path).inputFiles()
    except Exception:
        return path, None
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].endswith(clean):
        parent, name = clean.rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]", parent
    return path, None


def read_comment_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Comment files under ``path`` as a stream with the fixed raw schema."""
    reader = spark.readStream
    path, base = _as_stream_path(spark, path, fmt)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        return parse_json_lines(reader.format("text").option("lineSep", "\n").load(path))
    return reader.schema(RAW_COMMENT_SCHEMA).format(fmt).load(path).select(*RAW_COMMENT_COLUMNS)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return query


def ingest_comments(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append arriving comment rows to a raw Parquet table, each file once.

    Runs until every file present at start is processed (``availableNow``)."""
    return _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start(target))


def stream_mentions(stream: DataFrame, catalog: DataFrame, target: str, checkpoint: str,
                    tz: str = "UTC", above: int = 1,
                    general: Sequence[str] = M.GENERAL_COMMUNITIES) -> StreamingQuery:
    """Match arriving comments to the static catalog and append the kept
    mentions to a Parquet table (exactly once per row)."""
    mentions = M.find_mentions(C.clean_comments(stream, tz=tz, above=above), catalog, general)
    return _run(mentions.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start(target))


def reply_alerts(comments: DataFrame, catalog: DataFrame, hours: int = 24, late_days: int = 30) -> DataFrame:
    """Replies by others to a mention, written at most ``hours`` after it.

    Comments count if they were retrieved 0 to ``late_days`` after they were
    written.  On a stream both sides wait for each other: a mention and a reply
    are kept until the newest comment is so much younger that no partner can
    arrive any more.  Rows: the pair, ``mention_id`` and its ``author``,
    ``reply_id``, ``replier`` and ``delay`` in seconds, each once."""
    at = epoch_seconds("created_utc")
    known = (comments.where(F.col("id").isNotNull() & (F.col("retrieved_on") - at).between(0, late_days * 86_400))
             .withColumn("at", at))
    # A row exactly at the watermark would be dropped.
    late = f"{late_days * 86_400 + 1} seconds"
    clean = C.clean_comments(known, extra_columns=["id", "at"])
    mentions = (M.find_mentions(clean, catalog, extra_columns=["id", "at"])
                .select("brand", "product", F.col("id").alias("mention_id"), "author", F.concat(F.lit("t1_"), "id").alias("answered"),
                        F.col("at").alias("said"), F.timestamp_seconds("at").alias("said_time")).withWatermark("said_time", late))
    replies = (known.where(F.col("parent_id").startswith("t1_") & (F.col("author") != C.TOMBSTONE))
               .select("parent_id", F.col("id").alias("reply_id"), F.col("author").alias("replier"),
                       F.col("at").alias("replied"), F.timestamp_seconds("at").alias("reply_time")).withWatermark("reply_time", late))
    near = (F.col("reply_time") >= F.col("said_time")) & (
        F.col("reply_time") <= F.col("said_time") + F.expr(f"INTERVAL {hours} HOURS"))
    found = mentions.join(replies, (F.col("answered") == F.col("parent_id")) & near & (F.col("replier") != F.col("author")))
    columns = ["brand", "product", "mention_id", "author", "reply_id", "replier", "delay"]
    return (found.withColumn("delay", F.col("replied") - F.col("said")).select(*columns, "reply_time")
            .dropDuplicates([*columns, "reply_time"]).select(*columns))


def stream_reply_alerts(stream: DataFrame, catalog: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append each reply alert to a Parquet table once both its comments have arrived."""
    return _run(reply_alerts(stream, catalog).writeStream.format("parquet").option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start(target))


def stream_discussion_sessions(stream: DataFrame, catalog: DataFrame, target: str, mentions: str,
                               checkpoint: str, gap: int = DAY, buckets: int = 64) -> StreamingQuery:
    """Keep the sessions of each thread and pair up to date at ``target``.

    Arriving mentions are stored in the folder ``mentions``, and the sessions of
    the threads they belong to are formed anew, since a late mention can join
    two of them.  Both tables are split by thread, so other parts are not read.
    A batch that is repeated after a stop replaces its own mentions."""
    key = ["link_id", "brand", "product"]
    found = M.find_mentions(C.clean_comments(stream, extra_columns=["id", "link_id"]), catalog,
                            extra_columns=["id", "link_id", "created_utc"]).where("link_id is not null")
    rows = found.select(*key, "id", "author", "created_utc",
                        F.pmod(F.xxhash64("link_id"), F.lit(buckets)).cast("int").alias("thread_bucket"))

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("thread_bucket").parquet(f"{mentions}/batch={number}")
        new = spark.read.schema(batch.schema).option("basePath", mentions).parquet(f"{mentions}/batch={number}")
        touched = [row[0] for row in new.select("thread_bucket").distinct().collect()]
        if not touched:
            return
        stored = spark.read.schema(batch.schema).parquet(mentions).where(F.col("thread_bucket").isin(touched))
        sessions = discussion_sessions(stored.join(new.select(*key).distinct(), key, "left_semi"), gap)
        bucket = F.pmod(F.xxhash64("link_id"), F.lit(buckets)).cast("int")
        upsert_by_key(sessions.withColumn("thread_bucket", bucket), target, key, ["thread_bucket"])

    return _run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def _eq(a: DataFrame, b: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return cond


def _read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def upsert_by_key(updates: DataFrame, path: str, key: Sequence[str],
                  partition_by: Sequence[str] = ()) -> None:
    """Replace the rows of ``path`` whose key appears in ``updates``.

    With ``partition_by``, only the partitions the updates touch are read and
    rewritten.  They are replaced by way of a complete copy, so a stop loses no
    rows, and the next call completes what a stopped one left."""
    spark = updates.sparkSession
    finish_replace(spark, path, partition_by, only_given=bool(partition_by))
    columns = updates.columns
    existing = _read_existing(spark, path)
    merged = updates
    if existing is not None:
        existing = existing.select(*[F.col(c).cast(updates.schema[c].dataType) for c in columns])
        if partition_by:
            touched = updates.select(*partition_by).distinct().collect()
            cond = None
            for row in touched:
                term = None
                for c in partition_by:
                    t = F.col(c).eqNullSafe(F.lit(row[c]))
                    term = t if term is None else term & t
                cond = term if cond is None else cond | term
            existing = existing.where(cond) if cond is not None else existing.limit(0)
        keys = updates.select(*key)
        kept = existing.join(keys, _eq(existing, keys, key), "left_anti")
        merged = kept.unionByName(updates)
    replace_table(merged, path, partition_by, only_given=bool(partition_by))


def _foreach_upsert(stream_agg: DataFrame, checkpoint: str,
                    handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return _run(stream_agg.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(handler).trigger(availableNow=True).start())


def stream_author_scores(stream: DataFrame, catalog: DataFrame, target: str, checkpoint: str,
                         leaderboards: str | None = None, n: int = 10) -> StreamingQuery:
    """Keep author totals per K up to date as comments arrive.

    The running sums live in the streaming state (checkpointed); every
    micro-batch upserts the changed totals into ``target``, partitioned by
    year and month.  No row is dropped for lateness.  With ``leaderboards``
    the top ``n`` of every touched slice is recomputed and replaced too."""
    mentions = M.find_mentions(C.clean_comments(stream), catalog)
    totals = mentions.groupBy(*KEY).agg(F.sum("score").alias("score")).select(*AUTHOR_SCORE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_by_key(batch, target, KEY, ["year", "month"])
        if leaderboards is not None:
            touched = batch.select(*SLICE).distinct().where(
                F.col("year").isNotNull() & F.col("month").isNotNull()).persist()
            months = [(r["year"], r["month"]) for r in
                      touched.select("year", "month").distinct().collect()]
            if months:
                in_months = None
                for y, m in months:
                    term = (F.col("year") == y) & (F.col("month") == m)
                    in_months = term if in_months is None else in_months | term
                # Only the touched months' partitions are read, only the
                # touched slices are kept, and only those slices are replaced.
                stored = (batch.sparkSession.read.parquet(target).where(in_months)
                          .select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c)
                                    for c in AUTHOR_SCORE_COLUMNS])
                          .join(broadcast_if_small(touched), SLICE, "left_semi"))
                boards = R.leaderboards_all_slices(stored, n).checkpoint()
                (boards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*SLICE).parquet(leaderboards))
            touched.unpersist()
        batch.unpersist()

    return _foreach_upsert(totals, checkpoint, handle)


def stream_quality_counts(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running counts of raw rows per UTC creation month and validation
    reason, upserted into a small table after every micro-batch."""
    created = epoch_seconds("created_utc")
    ts = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), created)
    counts = (stream.select(F.year(ts).alias("year"), F.month(ts).alias("month"),
                            C.validation_reason().alias("reason"))
              .groupBy("year", "month", "reason").agg(F.count(F.lit(1)).alias("rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, target, ["year", "month", "reason"])

    return _foreach_upsert(counts, checkpoint, handle)


def stream_monthly_scores_watermark(stream: DataFrame, catalog: DataFrame, target: str,
                                    checkpoint: str, lateness: str = "10 days") -> StreamingQuery:
    """Close each month's author totals once the event-time watermark (the
    latest creation time seen minus ``lateness``) passes the month's end,
    appending each closed total once; rows arriving later are dropped."""
    secs = epoch_seconds("created_utc")
    rows = (C.clean_comments(stream).withColumn("event_time", F.timestamp_seconds(secs))
            .where(F.col("year").isNotNull()))
    mentions = M.find_mentions(rows, catalog, extra_columns=["event_time"])
    next_month = F.make_timestamp(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    # A session that lasts to the end of the month: all rows of a key share one, and it closes with the month.
    rest = F.make_interval(secs=F.unix_seconds(next_month) - F.unix_seconds("event_time"))
    closed = (mentions.withWatermark("event_time", lateness)
              .groupBy(*KEY, F.session_window("event_time", rest))
              .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("rows"))
              .select(*KEY, "score", "rows"))
    return _run(closed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start(target))


__all__ = [
    "ingest_comments",
    "read_comment_stream",
    "stream_author_scores",
    "stream_mentions",
    "stream_monthly_scores_watermark",
    "stream_quality_counts",
    "upsert_by_key",
]
