"""Matching clean comments to catalog pairs.

A comment mentions a pair when its body contains the brand and the product as
case-sensitive substrings, in any order.  There is no equality to join on, so
the match is a nested-loop join with the catalog broadcast to every task: the
comment side is never shuffled.  The catalog is collected once, bounded, to
prove that it is small enough to broadcast.

A catalog over the bound is matched by way of short runs of characters that a
text shares with the names of few pairs; see ``anchors``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.functions.text import community_slug
from mentionlab.operators.anchors import match_anchored
from mentionlab.schemas import MENTION_COLUMNS

# Communities where every tracked pair counts, besides each pair's own slugs.
GENERAL_COMMUNITIES = ("gadgets", "technology")

# Largest catalog that every comment is compared with as a whole.  Each pair is
# two short names, so this keeps the broadcast well under a megabyte.
MAX_BROADCAST_PAIRS = 20_000


def with_slugs(catalog: DataFrame) -> DataFrame:
    """Add the community name each brand and product would have."""
    return catalog.withColumns(
        {"brand_slug": community_slug("brand"), "product_slug": community_slug("product")}
    )


def _match(comments: DataFrame, pairs: DataFrame,
           general: Sequence[str] | None) -> DataFrame:
    body = F.col("body")
    cond = body.contains(F.col("brand")) & body.contains(F.col("product"))
    if general is not None:
        sub = F.col("subreddit")
        in_community = (
            sub.isin(*general) | (sub == F.col("brand_slug")) | (sub == F.col("product_slug"))
        )
        cond = in_community & cond
    return comments.join(F.broadcast(pairs), cond, "inner")


def _community_filter(general: Sequence[str]):
    sub = F.col("subreddit")
    return sub.isin(*general) | (sub == community_slug("brand")) | (sub == community_slug("product"))


def _matched(clean: DataFrame, catalog: DataFrame, general: Sequence[str] | None,
             max_pairs: int, prefilter: bool) -> DataFrame:
    pairs = with_slugs(catalog.select("brand", "product"))
    sample = pairs.limit(max_pairs + 1).collect()
    if len(sample) <= max_pairs:
        comments = clean
        if general is not None and prefilter:
            allowed = set(general)
            for row in sample:
                allowed.update(s for s in (row["brand_slug"], row["product_slug"]) if s is not None)
            # A pushed-down IN filter: only comments in a community some pair
            # accepts reach the join.
            comments = clean.where(F.col("subreddit").isin(*sorted(allowed)))
        return _match(comments, pairs, general)
    return match_anchored(clean, pairs, None if general is None else _community_filter(general))


def mention_join(clean: DataFrame, catalog: DataFrame,
                 max_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Every clean comment row paired with every catalog pair it mentions.

    A comment matching several pairs gives several rows; repeated comment
    rows give repeated rows.  Columns: the clean columns plus brand, product.
    """
    joined = _matched(clean, catalog, None, max_pairs, prefilter=False)
    return joined.select(*clean.columns, "brand", "product")


def filter_communities(joined: DataFrame,
                       general: Sequence[str] = GENERAL_COMMUNITIES) -> DataFrame:
    """Keep matched rows posted in a general community or in the community
    named after that row's own brand or product.  Only the catalog side is
    lower-cased, so a capitalised community never passes."""
    return joined.where(_community_filter(general))


def project_mentions(df: DataFrame) -> DataFrame:
    """The seven mention columns; the body becomes ``text``."""
    return df.select(
        "year", "month", "author", F.col("body").alias("text"), "score", "brand", "product"
    )


def find_mentions(clean: DataFrame, catalog: DataFrame,
                  general: Sequence[str] = GENERAL_COMMUNITIES,
                  max_pairs: int = MAX_BROADCAST_PAIRS,
                  extra_columns: Sequence[str] = ()) -> DataFrame:
    """The mention table every influence result builds on.

    Equal to ``project_mentions(filter_communities(mention_join(...)))``, but
    the community test runs inside the join and, first, as an IN filter on
    the comment scan, so rows from other communities never reach the join.
    ``extra_columns`` carries further clean columns (such as a thread id).
    """
    joined = _matched(clean, catalog, tuple(general), max_pairs, prefilter=True)
    return joined.select(
        "year", "month", "author", F.col("body").alias("text"), "score", "brand", "product",
        *extra_columns,
    )


__all__ = [
    "GENERAL_COMMUNITIES",
    "MENTION_COLUMNS",
    "filter_communities",
    "find_mentions",
    "mention_join",
    "project_mentions",
    "with_slugs",
]
