"""Benchmark decontamination with spaced seeds.

A seed is the hash of three words at the places that a mask counts; those
between may differ.  Seeds of benchmark items are joined with those of all
documents.  Where enough of them agree on one alignment, the whole item is laid
over the document and equal words are counted, so a leaked passage is found
although words in it were replaced.  Everything is DataFrame expressions.

No passage with half of its words equal is missed, wherever the others were
replaced: from one equal word to the next but one are two steps, and these
steps add up to less than twice the passage, so some of them fit a mask.  How
many seeds must agree follows from that.

An item longer than ``EXCERPT_WORDS`` is also found by an excerpt: any so many
of its words in a row count like an item of that length.

Words are runs of characters between white space, with A-Z lower-cased.  An
item of fewer than ``PARTLY_FROM`` words must occur with all of its words in a
row.  Null and empty texts match nothing.  Repeated documents and items each
count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.row_keys import row_key
from mentionlab.session import scratch_path

LEAST_SHARE = 0.5
PARTLY_FROM = 10
EXCERPT_WORDS = 25
EVIDENCE_WORDS = 5
BROADCAST_SEEDS = 1_000_000
# Places of the counted words: all threes within five words, and the one that finds 6 of 12 words left in distant pairs.
MASKS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4), (0, 1, 5))
SHORT_MASKS = {1: (0,), 2: (0, 1)}
_REACH = 4


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[ \t-\r]+"), "")


def _seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """The seeds (at, seed) of each row's word hashes, with the other columns; null where a mask passes the end."""
    others = [c for c in rows.columns if c != "hashes"]
    shifted = {f"w{k}": F.slice("hashes", k + 1, F.size("hashes")) for k in range(1 + max(map(max, masks)))}
    each = rows.withColumns(shifted).select(*others, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))

    def seed(mask: tuple[int, ...]) -> Column:
        counted = [F.col(f"w.w{k}") for k in mask]
        return F.when(counted[-1].isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *counted))

    return each.select(*others, "at", F.explode(F.array(*map(seed, masks))).alias("seed"))


def _agreeing(equal: Column, among: Column) -> Column:
    """The least number of seeds that ``equal`` words in place among so many have."""
    # Of the equal - 2 spans from a word to the next but one, those that fit no mask are longer than the reach, the
    # others 2 at least; together they are 2 * among - 4 at most.
    return F.greatest(F.lit(1), F.ceil(((_REACH + 1) * (equal - 2) - (2 * among - 4)) / (_REACH - 1)))


def _hashed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))


def _broadcast_if(rows: DataFrame, fits: bool) -> DataFrame:
    return F.broadcast(rows) if fits else rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, least_words: int = 1,
               partly_from: int = PARTLY_FROM) -> DataFrame:
    """Pairs (doc_id, item_id, matched_words, item_words) where a document holds an item or an excerpt.

    ``matched_words`` is the most words of the item that are equal under one
    alignment; ``least_share`` of the item's words must be, or of any
    ``EXCERPT_WORDS`` of them in a row.  Items of fewer than ``partly_from``
    words must occur whole, and those of fewer than ``least_words`` are not
    looked for.  Nothing is missed with a share of half or more and
    ``partly_from`` of nine or more.  Documents and items without an id cannot
    be named and are left out.
    """
    spark = docs.sparkSession
    least_excerpt = math.ceil(least_share * EXCERPT_WORDS)
    size = F.size("hashes")
    least = F.when(size < partly_from, size).otherwise(F.ceil(least_share * size)).cast("int")
    enough = F.least(_agreeing(F.col("least"), size), F.when(
        size > EXCERPT_WORDS, _agreeing(F.lit(least_excerpt), F.lit(EXCERPT_WORDS))))
    items = (_hashed(benchmark.filter("item_id is not null").select("item_id", _words(F.col("text")).alias("words"))
                     .filter(F.size("words") >= max(1, least_words))).drop("words")
             .withColumn("least", least).withColumn("agreeing", enough))
    item_seeds, masks = _seeds(items.filter(size > 2).drop("least"), MASKS), MASKS
    # Only a benchmark with items of one or two words needs seeds of so few.
    for row in items.filter(size <= 2).select(size.alias("n")).distinct().collect():
        short = SHORT_MASKS[row["n"]]
        item_seeds = item_seeds.unionAll(_seeds(items.filter(size == row["n"]).drop("least"), (short,)))
        masks += (short,)
    item_seeds = item_seeds.filter("seed is not null").withColumnRenamed("at", "item_at")
    few = item_seeds.count() <= BROADCAST_SEEDS
    texts = docs.filter("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    path = scratch_path(spark, "leak-hits")
    (_seeds(_hashed(texts).drop("words"), masks).join(_broadcast_if(item_seeds, few), "seed")
     .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"))
     .agg(F.count("*").alias("seeds"), F.min("agreeing").alias("agreeing")).filter("seeds >= agreeing")
     .select("doc_id", "item_id", "start").write.parquet(path))
    hits = spark.read.parquet(path)
    hits = _broadcast_if(hits, hits.count() <= BROADCAST_SEEDS)
    places = F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                      lambda k: F.get("item", k) == F.get("hashes", F.col("start") + k))
    # So many equal words lie within one excerpt if the last of them is near enough to the first.
    excerpt = F.exists(F.transform("places", lambda k, n: F.get("places", n + least_excerpt - 1) - k),
                       lambda step: F.coalesce(step < EXCERPT_WORDS, F.lit(False)))
    held = _hashed(texts.join(hits, "doc_id")).drop("words")
    items = _broadcast_if(items.select("item_id", "least", F.col("hashes").alias("item")), few)
    return (held.join(items, "item_id")
            .select("doc_id", "item_id", "least", places.alias("places"), F.size("item").alias("item_words"))
            .withColumn("matched_words", F.size("places"))
            .filter((F.col("matched_words") >= F.col("least")) | (F.col("item_words") > EXCERPT_WORDS) & excerpt)
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words")))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = EVIDENCE_WORDS) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged.

    An item of fewer than ``least_words`` words is no evidence of a leak: many
    documents hold it by chance.  Rows are judged by their text, so that they
    need no id.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    items = benchmark.select(F.md5(F.col("text").cast("binary")).alias("item_id"), "text")
    leaked = find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), items, least_words=least_words)
    leaked = leaked.select(F.col("doc_id").alias("key")).distinct()
    return rows.join(leaked, "key", "left_anti").select("row.*")
