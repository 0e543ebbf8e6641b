"""Bounded-memory estimates and samples over mentions and author totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.session import ship_package

SLICE = ["year", "month", "brand", "product"]


def approx_distinct_authors(mentions: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct authors per month and pair from mergeable HLL
    sketches (about 1.6% standard error at ``lg_k`` 12; small counts are
    kept as exact coupon lists, so they come out exact)."""
    dated = mentions.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return dated.groupBy(*SLICE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("author"), lg_k)).cast("double")
        .alias("authors_est"))


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Author count and approximate 50th, 90th and 99th percentile totals per
    slice; each is an actual total whose rank is within ``1/accuracy`` of the
    requested one."""
    dated = scores.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    q = F.percentile_approx(F.col("score"), [0.5, 0.9, 0.99], accuracy)
    return (
        dated.groupBy(*SLICE)
        .agg(F.count(F.lit(1)).alias("authors"), q.alias("_q"))
        .select(*SLICE, "authors", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def _misra_gries(capacity: int):
    """Per-partition frequent-item summary with at most ``capacity`` counters.

    Counts are underestimated by at most (partition rows) / (capacity + 1).
    A row with a null item carries the partition's row count."""

    def summarize(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf["item"].dropna().value_counts()
            counts = counts.add(vc, fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(object),
                            "count": counts.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})],
                        ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows.

    Every value at ``support`` or above is reported, none below
    ``support - error``, and each estimate is within ``error`` times the row
    count of the truth.  Each partition keeps a Misra-Gries summary of
    ``ceil(1 / error)`` counters; summaries are summed by value on Spark."""
    capacity = math.ceil(1.0 / error)
    ship_package(df.sparkSession)
    summaries = (
        df.select(F.col(column).cast("string").alias("item"))
        .mapInPandas(_misra_gries(capacity), "item string, count long")
        .groupBy("item").agg(F.sum("count").alias("count"))
        .persist()
    )
    total = summaries.where(F.col("item").isNull()).first()
    n = total["count"] if total else 0
    threshold = (support - error) * n
    return summaries.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(threshold))) \
        .select(F.col("item").alias(column), F.col("count").alias("mentions_est"))


def mention_sample(mentions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return mentions.sample(withReplacement=False, fraction=fraction, seed=seed)
