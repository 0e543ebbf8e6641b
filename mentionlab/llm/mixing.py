"""Mixing sources by temperature, realised as blocks of documents.

A source's weight is its share of all tokens (words) to the power of an
exponent between 0 (all sources alike) and 1 (as they are).  The exponent is
the least one under which no source repeats more than a limit, or the one that
gives the weights a wanted entropy; it is found by narrowing a range, with one
small aggregation for each step.

The weights are then spent on a token budget.  Each source is gone through in
a new random order as often as its budget allows, the last time in part, and
its documents are laid out evenly over equal blocks.  So every block holds the
sources by their weights, and a run can stop or restart after any block.

A null source is a source of its own.  Documents without words are left out:
they cannot spend a budget.  Repeated rows are separate documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mentionlab.session import scratch_path

BLOCK_TOKENS = 1_000_000
MOST_REPEATS = 2.0
_RUN_DOCUMENTS = 2_000


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+"))


def find_exponent(sources: DataFrame, budget: float, most_repeats: float | None = MOST_REPEATS,
                  entropy: float | None = None) -> float:
    """The exponent for rows of (source, tokens).

    With ``entropy`` (in nats), the exponent whose weights have it, or the
    nearest one between 0 and 1.  Otherwise the least exponent under which no
    source is gone through more than ``most_repeats`` times; 1 if none is.
    """
    total, least = sources.agg(F.sum("tokens"), F.min("tokens")).first()
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def fits(exponent: float, power: float, power_log: float) -> bool:
        if entropy is not None:
            return math.log(power) - exponent * power_log / power <= entropy
        return budget / total * (least / total) ** (exponent - 1) / power <= most_repeats

    low, high = 0.0, 1.0
    for _ in range(5):
        steps = [low + (high - low) * k / 16 for k in range(17)]
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(x))) for x in steps],
                           *[F.sum(F.pow(share, F.lit(x)) * F.log(share)) for x in steps]).first()
        first = next((k for k, x in enumerate(steps) if fits(x, sums[k], sums[k + 17])), 16)
        if first == 0:
            return low
        low, high = steps[first - 1], steps[first]
    return high


def _uniform(*key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)


def mix_sources(docs: DataFrame, budget: int | None = None, most_repeats: float = MOST_REPEATS,
                entropy: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 5) -> DataFrame:
    """The schedule: (doc_id, source, tokens, pass, block, place), a row for each time a document is used.

    Reading blocks in order, and each block by ``place``, gives the training
    order.  ``budget`` is in tokens and defaults to what ``docs`` holds.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mixing")
    text = F.coalesce("text", F.lit(""))
    (docs.select("doc_id", "source", word_count("text").cast("long").alias("tokens"),
                 F.xxhash64("doc_id", text).alias("key")).filter("tokens > 0").write.parquet(path))
    counted = spark.read.parquet(path)
    sources = counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    path = scratch_path(spark, "sources")
    sources.write.parquet(path)
    sources = spark.read.parquet(path)
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = budget or total
    exponent = find_exponent(sources, budget, most_repeats, entropy)
    powers = sources.agg(F.sum(F.pow(F.col("tokens") / F.lit(total or 1), F.lit(exponent)))).first()[0] or 1.0
    weight = F.pow(F.col("tokens") / F.lit(total or 1), F.lit(exponent)) / F.lit(powers)
    plan = sources.select(F.col("source").alias("of"), F.col("tokens").alias("held"), (weight * budget).alias("spent"),
                          F.ceil(F.col("documents") / _RUN_DOCUMENTS).alias("runs"))
    passes = F.sequence(F.lit(0), F.ceil(F.col("spent") / F.col("held")).cast("int") - 1)
    used = (counted.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("pass", F.explode(passes))
            .withColumn("at", _uniform(F.lit(seed), "pass", "key"))
            .withColumn("run", F.floor(F.col("at") * F.col("runs"))))
    # A running sum over a whole source would be one task; runs of a bounded size are summed, then placed.
    runs = used.groupBy("source", "pass", "run").agg(F.sum("tokens").alias("run_tokens"))
    before = F.coalesce(F.sum("run_tokens").over(
        W.partitionBy("source", "pass").orderBy("run").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("source").alias("of"), F.col("pass").alias("in"), F.col("run").alias("nth"),
                       before.alias("before"))
    within = F.sum("tokens").over(W.partitionBy("source", "pass", "run").orderBy("at", "doc_id")
                                  .rowsBetween(W.unboundedPreceding, 0)) - F.col("tokens")
    placed = (used.drop("of").withColumn("within", within)
              .join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("pass") == F.col("in"))
                    & (F.col("run") == F.col("nth")))
              .withColumn("start", F.col("pass") * F.col("held") + F.col("before") + F.col("within"))
              .filter("start < spent"))
    blocks = max(1, math.ceil(budget / block_tokens))
    return placed.select(
        "doc_id", "source", "tokens", "pass",
        F.floor(F.col("start") / F.col("spent") * blocks).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), "pass", "key").alias("place"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training schedule of all documents, for a budget of as many tokens as they hold."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
