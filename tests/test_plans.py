"""Physical plans have the shape that keeps the jobs cheap at scale."""

import io
import re
from contextlib import redirect_stdout

from mentionlab.plans import core, text


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_mention_match_broadcasts_catalog_and_prunes_scan(spark, sf001):
    p = plan(core.find_mentions_job(spark, sf001))
    assert "BroadcastNestedLoopJoin" in p and "BuildRight" in p
    assert "CartesianProduct" not in p
    comments_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", p) if "body" in s][0]
    assert len(comments_scan.split(",")) <= 6
    pushed = [line for line in p.splitlines() if "PushedFilters" in line and "body" in line][0]
    for f in ("IsNotNull(body)", "IsNotNull(author)", "GreaterThan(score,1)", "In(subreddit"):
        assert f in pushed, f


def test_slice_filter_reaches_catalog_side(spark, sf001):
    p = plan(core.top_authors_job(spark, sf001))
    assert "TakeOrderedAndProject" in p
    catalog_filters = [line for line in p.splitlines() if "Condition" in line and "= Norvik)" in line]
    assert catalog_filters


def test_best_rows_avoid_one_task_per_key(spark, sf001):
    p = plan(core.best_comments_job(spark, sf001))
    assert "Window" not in p
    assert "partial_max(score" in p
    assert "Join" in p
    p = plan(core.leaderboards_all_slices_job(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_text_pipeline_shuffles_once(spark, sf001):
    p = plan(text.sentence_sentiment_job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", p, flags=re.M)) == 1
    assert "BroadcastHashJoin" in p


def test_hot_key_is_split_across_tasks(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from mentionlab.operators.influence import best_comments

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # One made-up author holds a third of the rows, all tied at the top score.
        ids = spark.range(150000)
        hot = F.col("id") % 3 == 0
        rows = ids.select(
            F.lit(2018).alias("year"), F.lit(6).alias("month"),
            F.when(hot, F.lit("hot")).otherwise(
                F.concat(F.lit("a"), (F.col("id") % 2000).cast("string"))).alias("author"),
            F.lit("Norvik").alias("brand"), F.lit("Pulse").alias("product"),
            F.sha2(F.col("id").cast("string"), 512).alias("text"),
            F.when(hot, F.lit(2)).otherwise(F.col("id") % 11).cast("long").alias("score"))
        out = best_comments(rows)
        got = sorted(out.collect())
        key = ["year", "month", "author", "brand", "product"]
        w = Window.partitionBy(*key).orderBy(F.col("score").desc())
        want = sorted(rows.withColumn("r", F.rank().over(w)).where("r = 1")
                      .select(*key, "score", "text").collect())
        assert got == want
        assert sum(1 for r in got if r["author"] == "hot") == 50000
        buf = io.StringIO()
        with redirect_stdout(buf):
            out.explain()
        assert "SortMergeJoin(skew=true)" in buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
