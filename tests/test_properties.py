"""Laws the influence results obey whatever the data and the session."""

from pyspark.sql import functions as F

from mentionlab.plans import core, text
from tests.oracle import rows_of


def _bag(df):
    return sorted(rows_of(df), key=repr)


def test_independent_of_partitions_and_session_zone(spark, odd):
    base = _bag(core.author_scores_job(spark, odd))
    times = _bag(core.epoch_to_time_job(spark, odd))
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _bag(core.author_scores_job(spark, odd)) == base
        assert _bag(core.epoch_to_time_job(spark, odd)) == times
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert _bag(core.author_scores_job(spark, odd)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


def test_session_zone_does_not_shift_times(spark, odd):
    utc = _bag(core.clean_comments_job(spark, odd))
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _bag(core.clean_comments_job(spark, odd)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_totals_and_best_scores(spark, sf001):
    mentions = core.find_mentions_job(spark, sf001)
    scores = core.author_scores_job(spark, sf001)
    assert scores.agg(F.sum("score")).first()[0] == mentions.agg(F.sum("score")).first()[0]
    assert scores.where(F.col("score") < 2).count() == 0
    master = text.master_join_job(spark, sf001)
    assert master.where((F.col("maxScore") > F.col("score")) | (F.col("maxScore") < 2)).count() == 0
    assert master.where(F.col("year").isNull() | F.col("month").isNull()).count() == 0


def test_top_is_prefix_of_distribution(spark, sf001):
    dist = [(r["author"], r["score"]) for r in core.score_distribution_job(spark, sf001).collect()]
    top = [(r["author"], r["score"]) for r in core.top_authors_job(spark, sf001).collect()]
    assert top == dist[:10]
    assert len(dist) > 10
