"""Summaries over mentions and author totals for dashboards and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.functions.text import community_slug
from mentionlab.functions.time import epoch_seconds, epoch_to_time, to_local_time, year_month
from mentionlab.operators.clean import validation_reason
from mentionlab.operators.mentions import GENERAL_COMMUNITIES
from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.session import checkpoint_root

SLICE = ["year", "month", "brand", "product"]
LATE_AFTER_SECONDS = 30 * 86400


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def monthly_brand_summary(mentions: DataFrame) -> DataFrame:
    """Per month and pair: mention rows, distinct authors, total and top score."""
    return _dated(mentions).groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("author").alias("authors"),
        F.sum("score").alias("total_score"),
        F.max("score").alias("top_score"),
    )


def slice_ranks(scores: DataFrame) -> DataFrame:
    """Author totals with ``rank`` = 1 + the number of authors of the slice
    with a strictly higher total.

    Ranks come from a histogram of the distinct totals of each slice (a
    partial aggregate, then a window over far fewer rows), joined back on
    (slice, total) -- broadcast when the histogram is small -- so a slice
    holding most authors never lands in one sort.  ``scores`` is read twice;
    pass a materialized table."""
    dated = _dated(scores)
    per_score = dated.groupBy(*SLICE, "score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*SLICE).orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = per_score.select(
        *SLICE, "score",
        (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int").alias("rank"),
    )
    return dated.join(broadcast_if_small(ranks), [*SLICE, "score"], "inner")


def author_rank_change(scores: DataFrame) -> DataFrame:
    """Each author's rank per slice and its change from the month before.

    The previous month's rank is the author's preceding row for the same
    pair (a window over at most one row per month) when that row is the
    calendar month immediately before."""
    checkpoint_root(scores.sparkSession)
    ranked = slice_ranks(_dated(scores).checkpoint()).withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1)
    history = Window.partitionBy("brand", "product", "author").orderBy("_m")
    prev_m, prev_rank = F.lag("_m").over(history), F.lag("rank").over(history)
    return (
        ranked.withColumn("prev_rank", F.when(prev_m == F.col("_m") - 1, prev_rank))
        .select("year", "month", "brand", "product", "author", "score", "rank", "prev_rank",
                (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))
    )


def new_influencers(scores: DataFrame) -> DataFrame:
    """The first month each author appears for a pair, with that month's total."""
    first = F.min(F.struct("year", "month", "score"))
    return (
        _dated(scores).groupBy("brand", "product", "author").agg(first.alias("_f"))
        .select("brand", "product", "author",
                F.col("_f.year").alias("first_year"), F.col("_f.month").alias("first_month"),
                F.col("_f.score").alias("first_score"))
    )


def author_brand_breadth(scores: DataFrame) -> DataFrame:
    """Per author: distinct brands, distinct pairs and total score."""
    per_pair = scores.groupBy("author", "brand", "product").agg(F.sum("score").alias("_s"))
    return per_pair.groupBy("author").agg(
        F.count_distinct("brand").alias("brands"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_s").alias("total_score"),
    )


def author_lifetime_scores(scores: DataFrame) -> DataFrame:
    """Per author and pair: total score over all months and active months."""
    return scores.groupBy("author", "brand", "product").agg(
        F.sum("score").alias("total_score"),
        F.count_distinct("year", "month").alias("months"),
    )


def community_mention_share(joined: DataFrame,
                            general: Sequence[str] = GENERAL_COMMUNITIES) -> DataFrame:
    """Matches and score per pair and community, with whether the community
    filter keeps that community for that pair."""
    sub = F.col("subreddit")
    kept = (sub.isin(*general) | (sub == community_slug("brand"))
            | (sub == community_slug("product")))
    return (
        joined.groupBy("brand", "product", "subreddit")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("score").alias("score"))
        .withColumn("kept", F.coalesce(kept, F.lit(False)))
    )


def unmentioned_pairs(catalog: DataFrame, mentions: DataFrame) -> DataFrame:
    """Catalog pairs with no kept mention."""
    seen = mentions.select("brand", "product").distinct()
    return catalog.select("brand", "product").join(seen, ["brand", "product"], "left_anti")


def brand_cooccurrence(matched: DataFrame) -> DataFrame:
    """Pairs of different brands matched in the same comment row.

    ``matched`` has one row per comment row (``_row_id``) and matched pair.
    Each row's brand set is built (bounded by the catalog's brands), and every
    unordered pair of its brands counts the row once."""
    per_row = matched.groupBy("_row_id").agg(
        F.array_sort(F.collect_set("brand")).alias("_b"), F.any_value("score").alias("_s"))
    pairs = F.flatten(F.transform(
        F.col("_b"),
        lambda a: F.transform(F.filter(F.col("_b"), lambda b: b > a),
                              lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b")))))
    return (
        per_row.where(F.size("_b") > 1)
        .select(F.explode(pairs).alias("_p"), "_s")
        .groupBy(F.col("_p.brand_a").alias("brand_a"), F.col("_p.brand_b").alias("brand_b"))
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("_s").alias("score"))
    )


def late_rows_by_month(raw: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC creation month: rows, rows retrieved more than ``late_after``
    seconds after creation, and the largest delay in whole days."""
    n = epoch_seconds("created_utc")
    created = epoch_to_time("created_utc")
    rows = raw.select(
        F.year(created).alias("year"), F.month(created).alias("month"),
        (F.col("retrieved_on") - n).alias("_delay"),
    ).where(F.col("_delay").isNotNull())
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after).alias("late_rows"),
        F.floor(F.max("_delay") / 86400).cast("long").alias("max_delay_days"),
    )


def months_to_rerun(raw: DataFrame, since: int = 1543622400, tz: str = "UTC") -> DataFrame:
    """Reporting months that received rows retrieved after ``since``."""
    year, month = year_month(to_local_time(epoch_to_time("created_utc"), tz))
    return (
        raw.where(F.col("retrieved_on") > F.lit(since))
        .select(year.alias("year"), month.alias("month"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("new_rows"))
    )


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Rows per UTC creation month and validation reason, with the number of
    distinct ids in the group that occur more than once in the table."""
    created = epoch_to_time("created_utc")
    tagged = raw.select(
        "id", F.year(created).alias("year"), F.month(created).alias("month"),
        validation_reason().alias("reason"))
    repeated = (
        raw.where(F.col("id").isNotNull()).groupBy("id").count()
        .where(F.col("count") > 1).select("id", F.lit(True).alias("_rep"))
    )
    flagged = tagged.where(F.col("id").isNotNull()).join(repeated, "id", "left").unionByName(
        tagged.where(F.col("id").isNull()).withColumn("_rep", F.lit(None).cast("boolean")))
    return (
        flagged
        .groupBy("year", "month", "reason")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct(F.when(F.col("_rep"), F.col("id"))).alias("repeated_ids"))
    )


def score_histogram(distribution: DataFrame) -> DataFrame:
    """Author totals bucketed by ``floor(log2(score))``, computed exactly from
    the bit length of the total."""
    bucket = (F.length(F.bin(F.col("score"))) - 1).cast("int")
    return (
        distribution.where(F.col("score") > 0)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("authors"), F.sum("score").alias("score"))
        .select("bucket", F.expr("shiftleft(CAST(1 AS BIGINT), bucket)").alias("low"),
                "authors", "score")
    )


def bot_share(scores: DataFrame) -> DataFrame:
    """Per slice: authors, total, the largest author total and its share."""
    return (
        _dated(scores).groupBy(*SLICE)
        .agg(F.count(F.lit(1)).alias("authors"), F.sum("score").alias("total"),
             F.max("score").alias("top_score"))
        .withColumn("top_share", F.try_divide(F.col("top_score"), F.col("total")).cast("double"))
    )


def thread_influence(mentions_with_thread: DataFrame) -> DataFrame:
    """Per thread and pair: mention rows, distinct authors and total score."""
    return mentions_with_thread.groupBy("link_id", "brand", "product").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("author").alias("authors"),
        F.sum("score").alias("score"),
    )


def pair_score_trend(mentions: DataFrame) -> DataFrame:
    """Per pair and month: total mention score, the total of the calendar
    month before (null when the pair had no mention then) and the change.
    The previous month comes from a window over each pair's months."""
    monthly = _dated(mentions).groupBy(*SLICE).agg(F.sum("score").alias("total_score"))
    idx = F.col("year") * 12 + F.col("month")
    history = Window.partitionBy("brand", "product").orderBy("_m")
    with_idx = monthly.withColumn("_m", idx)
    prev = F.when(F.lag("_m").over(history) == F.col("_m") - 1, F.lag("total_score").over(history))
    return (
        with_idx.withColumn("prev_total_score", prev)
        .select(*SLICE, "total_score", "prev_total_score",
                (F.col("total_score") - F.col("prev_total_score")).alias("score_change"))
    )


def author_sentiment_profile(top_comments: DataFrame) -> DataFrame:
    """Per author: how many best-comment labels are positive, negative and
    neutral across all months and pairs, the pairs involved and the
    positive share."""
    return (
        top_comments.groupBy("author")
        .agg(F.count_if(F.col("sentiment_result") == "positive").alias("positive"),
             F.count_if(F.col("sentiment_result") == "negative").alias("negative"),
             F.count_if(F.col("sentiment_result") == "neutral").alias("neutral"),
             F.count_distinct("brand", "product").alias("pairs"),
             F.count(F.lit(1)).alias("labels"))
        .withColumn("positive_share", (F.col("positive") / F.col("labels")).cast("double"))
    )
