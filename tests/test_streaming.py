"""Streaming jobs end equal to their batch counterparts, across restarts."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentionlab.plans import analytics, core, streams
from mentionlab.plans.tables import read_catalog, read_comments
from mentionlab.schemas import RAW_COMMENT_COLUMNS, RAW_COMMENT_SCHEMA
from mentionlab.session import scratch_path
from mentionlab.sources import replace
from mentionlab.sources.catalog import normalize_catalog
from mentionlab.streaming import comments as SC
from tests.oracle import assert_same_bag, rows_of


def _landing(spark, tables, parts=3):
    """Split the comments into several Parquet files of one landing folder."""
    raw = read_comments(spark, tables).withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    folders = []
    for p in range(parts):
        path = scratch_path(spark, f"landing-{p}")
        raw.where(F.col("_part") == p).drop("_part").write.parquet(path)
        folders.append(path)
    return folders


def test_stream_mentions_equal_batch(spark, sf001):
    assert_same_bag(streams.stream_mentions_job(spark, sf001), sf001, core.FIND_MENTIONS_SQL)


def test_stream_scores_and_boards_equal_batch(spark, sf001):
    assert_same_bag(streams.stream_author_scores_job(spark, sf001), sf001, core.AUTHOR_SCORES_SQL)
    assert_same_bag(streams.stream_leaderboards_job(spark, sf001), sf001,
                    core.LEADERBOARDS_ALL_SLICES_SQL)


def test_stream_quality_counts(spark, odd):
    sql = f"SELECT year, month, reason, rows FROM ({analytics.RAW_QUALITY_REPORT_SQL}) q"
    assert_same_bag(streams.stream_quality_counts_job(spark, odd), odd, sql)


def test_restart_after_stop_counts_each_row_once(spark, odd):
    folders = _landing(spark, odd)
    landing = scratch_path(spark, "landing")
    catalog = read_catalog(spark, odd)
    target, ckpt = scratch_path(spark, "scores"), scratch_path(spark, "ckpt")
    boards = scratch_path(spark, "boards")
    # Files arrive in three steps; the query stops after each and restarts.
    for i, folder in enumerate(folders):
        spark.read.parquet(folder).write.mode("append").parquet(landing)
        SC.stream_author_scores(SC.read_comment_stream(spark, landing), catalog, target, ckpt,
                                leaderboards=boards)
        # Running the same step again after a stop changes nothing.
        if i == 1:
            SC.stream_author_scores(SC.read_comment_stream(spark, landing), catalog, target,
                                    ckpt, leaderboards=boards)
    got = spark.read.parquet(target).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "author", "brand", "product", "score")
    assert_same_bag(got, odd, core.AUTHOR_SCORES_SQL)


def test_closed_months_never_exceed_totals(spark, sf001):
    closed = {tuple(r[:5]): r[5] for r in rows_of(
        streams.stream_monthly_scores_watermark_job(spark, sf001).select(
            "year", "month", "author", "brand", "product", "score"))}
    totals = {tuple(r[:5]): r[5] for r in rows_of(core.author_scores_job(spark, sf001))}
    assert closed
    for k, v in closed.items():
        assert 0 < v <= totals[k]


def _closed_months(spark, arrivals):
    """Closed totals after the rows (author, time, score) of each arrival were streamed."""
    landing, target, ckpt = (scratch_path(spark, n) for n in ("wm-landing", "wm-out", "wm-ckpt"))
    catalog = normalize_catalog(spark.createDataFrame([("Norvik", "Pulse")], "brand string, product string"))
    for rows in arrivals:
        raw = [{"author": author, "score": score, "subreddit": "gadgets", "body": "Norvik Pulse is great.",
                "created_utc": str(calendar.timegm(when.timetuple()))} for author, when, score in rows]
        spark.createDataFrame([tuple(r.get(c) for c in RAW_COMMENT_COLUMNS) for r in raw], RAW_COMMENT_SCHEMA).coalesce(
            1).write.mode("append").parquet(landing)
        SC.stream_monthly_scores_watermark(SC.read_comment_stream(spark, landing), catalog, target, ckpt, lateness="10 days")
    return {(r["year"], r["month"], r["author"]): (r["score"], r["rows"]) for r in spark.read.parquet(target).collect()}


def test_late_rows_count_until_their_month_closes(spark):
    # Made-up comments; the one of 5 March arrives when the watermark is at 15 March.
    assert _closed_months(spark, [
        [("ann", dt.datetime(2018, 3, 2), 5), ("ann", dt.datetime(2018, 3, 25), 7)],
        [("ann", dt.datetime(2018, 3, 5), 9)],
        [("bob", dt.datetime(2018, 4, 20), 3)],
    ]) == {(2018, 3, "ann"): (21, 3)}


def test_months_close_once_and_late_rows_are_dropped(spark):
    def row(i, author, when, score):
        r = dict.fromkeys(RAW_COMMENT_COLUMNS)
        r.update(id=f"w{i}", author=author, score=score, subreddit="gadgets",
                 body="Norvik Pulse is great.", created_utc=str(calendar.timegm(when.timetuple())))
        return tuple(r[c] for c in RAW_COMMENT_COLUMNS)

    # Made-up comments arriving in three steps.
    arrivals = [
        [row(1, "ann", dt.datetime(2018, 1, 10), 5), row(2, "ann", dt.datetime(2018, 1, 20), 7),
         row(3, "bob", dt.datetime(2018, 2, 15), 3)],
        [row(4, "cy", dt.datetime(2018, 3, 20), 4)],
        [row(5, "ann", dt.datetime(2018, 1, 25), 100), row(6, "cy", dt.datetime(2018, 3, 25), 6)],
    ]
    catalog = normalize_catalog(spark.createDataFrame([("Norvik", "Pulse")], "brand string, product string"))
    landing, target, ckpt = (scratch_path(spark, n) for n in ("wm-landing", "wm-out", "wm-ckpt"))
    for rows in arrivals:
        spark.createDataFrame(rows, RAW_COMMENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SC.stream_monthly_scores_watermark(SC.read_comment_stream(spark, landing), catalog,
                                           target, ckpt, lateness="10 days")
    got = {(r["year"], r["month"], r["author"]): (r["score"], r["rows"])
           for r in spark.read.parquet(target).collect()}
    assert got == {(2018, 1, "ann"): (12, 2), (2018, 2, "bob"): (3, 1)}


def test_stream_mentions_restart_without_loss_or_duplicates(spark, odd):
    folders = _landing(spark, odd, parts=2)
    landing = scratch_path(spark, "landing-mentions")
    catalog = read_catalog(spark, odd)
    target, ckpt = scratch_path(spark, "mentions-out"), scratch_path(spark, "mentions-ckpt")
    for folder in folders:
        spark.read.parquet(folder).write.mode("append").parquet(landing)
        SC.stream_mentions(SC.read_comment_stream(spark, landing), catalog, target, ckpt)
    # A further run with nothing new adds nothing.
    SC.stream_mentions(SC.read_comment_stream(spark, landing), catalog, target, ckpt)
    got = spark.read.parquet(target).select("year", "month", "author", "text", "score", "brand", "product")
    assert_same_bag(got, odd, core.FIND_MENTIONS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reply_alerts_equal_batch_across_restarts(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = read_comments(spark, tables)
    catalog = read_catalog(spark, tables)
    cuts = raw.approxQuantile("retrieved_on", [0.3, 0.6], 0.01)
    landing, target, ckpt = (scratch_path(spark, n) for n in ("alerts-landing", "alerts-out", "alerts-ckpt"))
    at = F.coalesce("retrieved_on", F.lit(0))
    # Comments arrive in the order in which they were retrieved; the query stops after each step.
    for low, high in zip([-1, *cuts], [*cuts, 1e12]):
        raw.where((at > low) & (at <= high)).coalesce(2).write.mode("append").parquet(landing)
        SC.stream_reply_alerts(SC.read_comment_stream(spark, landing), catalog, target, ckpt)
    assert assert_same_bag(spark.read.parquet(target), tables, streams.STREAM_REPLY_ALERTS_SQL) > 0


def test_stop_while_totals_are_replaced_loses_none(spark, monkeypatch):
    path, key = scratch_path(spark, "totals"), ["month", "author"]
    rows = [(m, a, 1) for m in (1, 2) for a in ("ann", "bob")]
    SC.upsert_by_key(spark.createDataFrame(rows, "month int, author string, score int"), path, key, ["month"])
    change = spark.createDataFrame([(1, "ann", 5), (3, "cy", 2)], "month int, author string, score int")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    # The copy is complete, but the job stops before it replaces the table.
    calls = []
    finish = replace.finish_replace
    monkeypatch.setattr(replace, "finish_replace", lambda *a, **k: finish(*a, **k) if not calls and not calls.append(1) else stop())
    with pytest.raises(RuntimeError, match="stopped"):
        SC.upsert_by_key(change, path, key, ["month"])
    monkeypatch.undo()
    later = spark.createDataFrame([(2, "bob", 7)], "month int, author string, score int")
    SC.upsert_by_key(later, path, key, ["month"])
    found = sorted(rows_of(spark.read.parquet(path).select("month", "author", "score")))
    assert found == [(1, "ann", 5), (1, "bob", 1), (2, "ann", 1), (2, "bob", 7), (3, "cy", 2)]
