"""What the audience of tracked products does: bursts of talk, distinctive
terms, replies to mentions, and where author scores are heading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.operators import sentiment as S
from mentionlab.operators.clean import filter_live_authors
from mentionlab.session import checkpoint_root

PAIR = ["brand", "product"]


def mention_bursts(mentions: DataFrame, days: int = 28, deviations: int = 3) -> DataFrame:
    """Days on which a pair is mentioned far more than on the ``days`` before.

    ``mentions`` carry ``created_time``; rows without one are left out.  A day
    counts when its mentions exceed the mean of the days before by more than
    ``deviations`` population standard deviations.  Days without mentions
    count 0, and the calendar starts on the first day of any pair.  Columns:
    pair, ``day``, ``mentions``, ``authors``, ``usual`` (the mean).
    """
    checkpoint_root(mentions.sparkSession)
    daily = (
        mentions.where(F.col("created_time").isNotNull())
        .groupBy(*PAIR, F.to_date("created_time").alias("day"), "author").count()
        .groupBy(*PAIR, "day")
        .agg(F.sum("count").alias("mentions"), F.count("author").alias("authors"))
        .checkpoint()
    )
    first = daily.agg(F.min("day").alias("first"))
    before = Window.partitionBy(*PAIR).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    exact = F.col("mentions").cast("decimal(18,0)")
    # With the sum s and the sum of squares q of n days, the test
    # c > s/n + k * sqrt(q/n - (s/n)^2) is, in whole numbers,
    # n*c - s > 0 and (n*c - s)^2 > k^2 * (n*q - s^2).
    excess = (days * F.col("mentions") - F.col("_sum")).cast("decimal(18,0)")
    spread = days * F.col("_squares") - F.col("_sum").cast("decimal(18,0)") * F.col("_sum")
    return (
        daily.crossJoin(F.broadcast(first))
        .withColumns({
            "_sum": F.coalesce(F.sum("mentions").over(before), F.lit(0)),
            "_squares": F.coalesce(F.sum((exact * exact).cast("decimal(28,0)")).over(before),
                                   F.lit(0).cast("decimal(38,0)")),
        })
        .where((F.date_diff("day", "first") >= days) & (excess > 0)
               & (excess * excess > deviations ** 2 * spread))
        .select(*PAIR, "day", "mentions", "authors", (F.col("_sum") / days).alias("usual"))
    )


def _without_genitive(term):
    return F.regexp_replace(term, r"'s\z", "")


def distinctive_terms(mentions: DataFrame, n: int = 20,
                      abbreviations: Sequence[str] = S.DEFAULT_ABBREVIATIONS) -> DataFrame:
    """The ``n`` terms that set each pair's mention texts apart from those of
    all other pairs, by log-likelihood ratio.

    Each distinct text of a pair counts once.  Terms of the pair's own names
    are left out, and so are terms no more frequent with the pair than with
    the others.  Columns: pair, ``rank``, ``term``, ``texts``, ``other_texts``,
    ``score``; equal scores (to six decimals) rank by term.
    """
    checkpoint_root(mentions.sparkSession)
    # A text that matches several pairs is split into terms once.
    texts = (
        mentions.groupBy(F.sha2("text", 256).alias("text_id"))
        .agg(F.any_value("text").alias("text"), F.collect_set(F.struct(*PAIR)).alias("pairs"))
        .checkpoint()
    )
    tokens = S.token_table(S.sentence_table(texts, abbreviations, keep=["pairs"]), keep=["pairs"])
    counts = (
        tokens.where("term != ''").groupBy("text_id", "term").agg(F.any_value("pairs").alias("pairs"))
        .select("term", F.explode("pairs").alias("pair"))
        .groupBy("pair", "term").agg(F.count(F.lit(1)).alias("texts"))
        .withColumn("other_texts", F.sum("texts").over(Window.partitionBy("term")) - F.col("texts"))
    )
    # One row for each catalog pair.
    sizes = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("_own"))
    sizes = sizes.crossJoin(sizes.agg(F.sum("_own").alias("_all"))).withColumn(
        "_other", F.col("_all") - F.col("_own"))
    names = F.split(F.concat_ws(" ", "pair.brand", "pair.product"), r"[ \t\n\x0B\f\r]+")
    own_names = F.transform(names, lambda name: _without_genitive(S.term_of(name)))
    a, b = F.col("texts"), F.col("other_texts")
    share = (a + b) / F.col("_all")
    score = 2 * (a * F.log(a / (F.col("_own") * share))
                 + F.when(b > 0, b * F.log(b / (F.col("_other") * share))).otherwise(0.0))
    order = Window.partitionBy("pair").orderBy(F.round("score", 6).desc(), "term")
    return (
        counts.join(sizes, "pair")
        .where((a * F.col("_other") > b * F.col("_own"))
               & ~F.array_contains(own_names, _without_genitive(F.col("term"))))
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        .select("pair.brand", "pair.product", "rank", "term", "texts", "other_texts", "score")
    )


def audience_reaction(mentions: DataFrame, comments: DataFrame, weights: DataFrame) -> DataFrame:
    """How others answer each author's mentions of a pair.

    ``mentions`` carry the comment ``id``; ``comments`` hold one row for each
    id with ``author``, ``body`` and ``parent_id``.  Each direct reply by
    another live account is positive, negative or neutral by the majority of
    its sentences (neutral on a tie or without text), and counts once for each
    pair of the mention.  Columns: author, pair, ``replies``, ``positive``,
    ``negative``, ``neutral``.
    """
    checkpoint_root(mentions.sparkSession)
    parents = mentions.select(F.concat(F.lit("t1_"), "id").alias("parent_id"), "author", *PAIR)
    replies = filter_live_authors(comments.where(F.col("parent_id").startswith("t1_"))).select(
        "parent_id", F.col("author").alias("_by"), F.coalesce("body", F.lit("")).alias("text"))
    answered = (
        parents.join(replies, "parent_id").where(F.col("_by") != F.col("author"))
        .groupBy("author", *PAIR, F.sha2("text", 256).alias("text_id"))
        .agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    texts = answered.groupBy("text_id").agg(F.any_value("text").alias("text"))
    labels = S.predict_majority(texts, weights).select("text_id", "prediction")

    def replies_with(label: str):
        return F.sum(F.when(F.col("prediction") == label, F.col("_n")).otherwise(0))

    return (
        answered.drop("text").join(labels, "text_id").groupBy("author", *PAIR)
        .agg(F.sum("_n").alias("replies"), replies_with(S.POSITIVE).alias("positive"),
             replies_with(S.NEGATIVE).alias("negative"), replies_with(S.NEUTRAL).alias("neutral"))
    )


def forecast_author_scores(
        scores: DataFrame, decays: Sequence[float] = (0.0, 0.3, 0.5, 0.7, 0.85, 0.95)) -> DataFrame:
    """Each author's expected score for a pair in the month after the last one.

    The forecast is a weighted mean of the author's monthly scores since the
    first one, where a month weighs ``decay`` times the month after it and a
    month without mentions counts 0.  The decay is the one of ``decays`` that
    would have forecast the last month with the smallest squared error over
    all authors known by then.  Columns: ``year`` and ``month`` (forecast),
    author, pair, ``forecast``, ``last_score`` (0 without mentions in the last
    month) and ``active_months``.  Scores without a month are left out.
    """
    checkpoint_root(scores.sparkSession)
    series = ["author", *PAIR]
    dated = scores.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        *series, (F.col("year") * 12 + F.col("month") - 1).alias("_m"), "score").checkpoint()
    last = dated.agg(F.max("_m")).first()[0]
    if last is None:
        last = 0

    def forecast(decay: float, upto: int):
        age = upto - F.col("_m")
        past = age >= 0
        total = F.sum(F.when(past, F.col("score") * F.pow(F.lit(float(decay)), age)))
        months = upto - F.min("_m") + 1
        weight = (1 - F.pow(F.lit(float(decay)), months)) / (1 - decay)
        return total / weight

    known = F.coalesce(F.sum(F.when(F.col("_m") == last, F.col("score"))), F.lit(0))
    tried = dated.groupBy(*series).agg(
        known.alias("_last"), F.min("_m").alias("_first"),
        *[forecast(d, last - 1).alias(f"_f{i}") for i, d in enumerate(decays)],
    ).where(F.col("_first") < last)
    errors = tried.agg(*[F.sum(F.pow(F.col(f"_f{i}") - F.col("_last"), 2)) for i in range(len(decays))]).first()
    best = min(range(len(decays)), key=lambda i: (errors[i] or 0.0, i))
    return dated.groupBy(*series).agg(
        forecast(decays[best], last).alias("forecast"), known.alias("last_score"),
        F.count_distinct("_m").alias("active_months"),
    ).select(F.lit((last + 1) // 12).alias("year"), F.lit((last + 1) % 12 + 1).alias("month"),
             *series, "forecast", "last_score", "active_months")
