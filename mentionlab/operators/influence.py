"""Influence measures over the mention table.

K = (year, month, author, brand, product).  A null year and month (a comment
with an unreadable creation time) form their own group, as in SQL GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.schemas import KEY


def author_scores(mentions: DataFrame) -> DataFrame:
    """Sum of mention scores per K: the influence measure.

    A hash aggregate with map-side partial sums, so a hot author or pair is
    reduced before the shuffle."""
    return (
        mentions.groupBy(*KEY)
        .agg(F.sum("score").alias("score"))
        .select(*KEY, "score")
    )


def best_comments(mentions: DataFrame) -> DataFrame:
    """Every mention whose score equals the highest score of its K; ties all
    survive, repeats included.

    The maximum per K is a partial aggregate (hot keys collapse map-side),
    then mentions are joined back on (K, score).  A key holding a large share
    of the rows is split across tasks by adaptive skew-join handling, or the
    small maximum side is broadcast, so no single task receives every row of
    a hot key.  Year and month compare null-safely: rows with an unreadable
    time form their own group."""
    top = mentions.groupBy(*KEY).agg(F.max("score").alias("_top"))
    m, t = mentions.alias("m"), top.alias("t")
    cond = [F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}")) for c in KEY]
    cond.append(F.col("m.score") == F.col("t._top"))
    return m.join(t, cond, "inner").select(*[F.col(f"m.{c}") for c in KEY], "m.score", "m.text")


def master_join(top_comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Top comments joined to author totals on K (nulls never equal).

    ``maxScore`` is the comment's own score, ``score`` the author total.
    Rows repeat per K on tied comments or labels, so never sum ``score``
    over the result."""
    top = top_comments.select(
        *KEY,
        F.col("score").alias("maxScore"),
        F.col("text").alias("body"),
        F.col("sentiment_result").alias("sentiment"),
    )
    return top.join(scores.select(*KEY, "score"), KEY, "inner").select(
        "year", "month", "author", "maxScore", "score", "body", "sentiment", "brand", "product"
    )
