"""The current-comment upsert: stepwise merges equal one merge of the union."""

from pyspark.sql import functions as F

from mentionlab.operators.recrawl import latest_versions, read_current, upsert_current
from mentionlab.plans.tables import read_comments
from mentionlab.session import scratch_path
from tests.oracle import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_stepwise_upsert_equals_single_merge(spark, odd):
    raw = read_comments(spark, odd)
    first = raw.where(F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(2)) == 0)
    second = raw.where(F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(2)) != 0)
    path = scratch_path(spark, "upsert-test")
    upsert_current(spark, first, path, buckets=8)
    upsert_current(spark, second, path, buckets=8)
    once = _sorted(latest_versions(raw))
    assert _sorted(read_current(spark, path)) == once
    upsert_current(spark, second, path, buckets=8)
    assert _sorted(read_current(spark, path)) == once


def test_latest_crawl_wins(spark):
    cols = ["id", "retrieved_on", "score", "author"]
    rows = [("a", 10, 5, "x"), ("a", 20, 7, "[deleted]"), ("a", None, 99, "y"),
            ("b", None, 1, "z"), (None, 5, 3, "w")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, score long, author string")
    for c in read_comments.__globals__["RAW_COMMENT_COLUMNS"]:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast("string" if c not in (
                "archived", "controversiality", "downs", "gilded", "score_hidden", "stickied", "ups")
                else ("boolean" if c in ("archived", "score_hidden", "stickied") else "long")))
    got = {r["id"]: (r["retrieved_on"], r["score"], r["author"]) for r in latest_versions(df).collect()}
    assert got == {"a": (20, 7, "[deleted]"), "b": (None, 1, "z")}


def test_a_stopped_first_merge_can_be_repeated(spark, odd):
    raw = read_comments(spark, odd)
    path = scratch_path(spark, "upsert-stopped")
    # What Spark leaves of a write that was stopped before its end.
    spark.range(1).write.parquet(f"{path}/_temporary/0")
    for _ in range(2):
        upsert_current(spark, raw, path, buckets=8)
        assert _sorted(read_current(spark, path)) == _sorted(latest_versions(raw))
