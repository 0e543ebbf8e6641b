"""Finding which of very many name pairs a text contains, in one scan of the texts.

Each pair gets an anchor: a short run of characters from its brand or product
that few other pairs share.  A text that contains the pair contains the anchor,
so the texts' own short runs are joined to the anchors by equality, and only
the pairs found that way are looked up in the text as a whole.

The anchors are broadcast under a fixed number of pairs.  A larger catalog is
matched in parts of that size, with one scan for each part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlab.session import checkpoint_root

ANCHOR_CHARS = 4
"""Length of an anchor; names with fewer characters are their own anchor."""

MAX_ANCHORED_PAIRS = 1_000_000
"""Most pairs that are broadcast together: two names and an anchor each, about 100 MB."""


def runs(text: Column, size: int) -> Column:
    """All runs of ``size`` characters that the text contains; the empty one for size 0."""
    if size == 0:
        return F.when(text.isNotNull(), F.array(F.lit("")))
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)


def _own_runs(name: str) -> Column:
    """The runs of a name's anchor length."""
    by_length = F.when(F.length(name) >= ANCHOR_CHARS, runs(F.col(name), ANCHOR_CHARS))
    return by_length.otherwise(F.array(F.col(name)))


def anchored(pairs: DataFrame) -> DataFrame:
    """The pairs (brand, product, ...) that have both names, each row with its ``anchor``.

    Longer anchors go first, then those that the fewest pairs share."""
    named = pairs.where(F.col("brand").isNotNull() & F.col("product").isNotNull())
    candidates = named.select("brand", "product").distinct().select(
        "brand", "product", F.explode(F.array_distinct(F.concat(_own_runs("brand"), _own_runs("product")))).alias("anchor"))
    shared = candidates.groupBy("anchor").count()
    best = F.min(F.struct(-F.length("anchor"), "count", "anchor"))["anchor"]
    chosen = candidates.join(shared, "anchor").groupBy("brand", "product").agg(best.alias("anchor"))
    return named.join(chosen, ["brand", "product"])


def match_anchored(texts: DataFrame, pairs: DataFrame, also: Column | None = None, text: str = "body",
                   max_pairs: int = MAX_ANCHORED_PAIRS) -> DataFrame:
    """Every row of texts with every row of pairs whose brand and product its text contains.

    ``also`` is a further condition on the columns of both."""
    checkpoint_root(texts.sparkSession)
    known = anchored(pairs).withColumn("_order", F.monotonically_increasing_id()).checkpoint()
    sizes = known.groupBy(F.length("anchor").alias("size")).count().collect()
    if not sizes:
        return texts.join(known.drop("anchor", "_order"), F.lit(False))
    body = F.col(text)
    found = F.array_distinct(F.concat(*(runs(body, row["size"]) for row in sizes)))
    found = texts.withColumn("_anchor", F.explode(found))
    condition = (F.col("_anchor") == F.col("anchor")) & body.contains(F.col("brand")) & body.contains(F.col("product"))
    if also is not None:
        condition = condition & also
    parts = math.ceil(sum(row["count"] for row in sizes) / max_pairs)
    matched = None
    for part in _split(known, parts, max_pairs):
        some = found.join(F.broadcast(part), condition).drop("_anchor", "anchor")
        matched = some if matched is None else matched.unionByName(some)
    return matched


def _split(known: DataFrame, parts: int, max_pairs: int) -> list[DataFrame]:
    """The pairs in parts of at most ``max_pairs`` rows."""
    if parts == 1:
        return [known.drop("_order")]
    while True:
        number = F.pmod(F.xxhash64("_order"), F.lit(parts))
        if known.groupBy(number).count().agg(F.max("count")).first()[0] <= max_pairs:
            return [known.where(number == k).drop("_order") for k in range(parts)]
        parts += math.ceil(parts / 4)
