"""Report queries over the result tables: the dashboard's slices,
leaderboards and summaries.

Slices are selected with column predicates on literal values; no value is
ever spliced into query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.functions.text import profile_link

SLICE = ["year", "month", "brand", "product"]
DEFAULT_SLICE = {"brand": "Norvik", "product": "Pulse", "year": 2018, "month": 6}


def distinct_brands(catalog: DataFrame) -> DataFrame:
    """Each catalog brand once, ascending in code-point order."""
    return catalog.select("brand").distinct().orderBy("brand")


def distinct_products(catalog: DataFrame) -> DataFrame:
    """Each catalog product once across all brands, ascending."""
    return catalog.select("product").distinct().orderBy("product")


def filter_slice(df: DataFrame, brand: str, product: str, year: int, month: int) -> DataFrame:
    """Rows exactly equal to one brand, product, year and month."""
    return df.where(
        (F.col("brand") == F.lit(brand))
        & (F.col("product") == F.lit(product))
        & (F.col("year") == F.lit(year))
        & (F.col("month") == F.lit(month))
    )


def score_distribution(scores: DataFrame, brand: str, product: str, year: int,
                       month: int) -> DataFrame:
    """Every author of the slice with the total, highest first, ties by
    author in binary order."""
    return (
        filter_slice(scores, brand, product, year, month)
        .select("author", "score")
        .orderBy(F.col("score").desc(), F.col("author").asc())
    )


def top_authors(scores: DataFrame, brand: str, product: str, year: int, month: int,
                n: int = 10, prefix: str = "https://www.reddit.com/user/") -> DataFrame:
    """The first ``n`` authors of the score distribution with a profile link.
    Planned as a single top-k (``TakeOrderedAndProject``), not a full sort."""
    return (
        score_distribution(scores, brand, product, year, month)
        .limit(n)
        .select("author", profile_link("author", prefix).alias("link"), "score")
    )


def comment_report(master: DataFrame, brand: str, product: str, year: int, month: int,
                   n: int = 10) -> DataFrame:
    """The first ``n`` master rows of a slice ordered by author total, showing
    each comment's own score.  ``n`` counts rows, not authors."""
    return (
        filter_slice(master, brand, product, year, month)
        .orderBy(F.col("score").desc(), "author", "body", "sentiment")
        .limit(n)
        .select("author", F.col("maxScore").alias("score"),
                F.col("body").alias("comment"), "sentiment")
    )


def leaderboards_all_slices(scores: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` authors of every (year, month, brand, product) at once.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so even a slice holding a third of all authors sends only ``n``
    rows per task to its reducer."""
    w = Window.partitionBy(*SLICE).orderBy(F.col("score").desc(), F.col("author").asc())
    return (
        scores.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*SLICE, "rank", "author", "score")
    )
