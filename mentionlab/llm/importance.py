"""Quality selection by importance resampling.

Two generative models count hashed words and word pairs: one over texts of the
wanted quality, one over the raw corpus.  A document's log weight is the mean
log ratio of the two over its n-grams, times a common length, so that long and
short documents compete on equal terms.  Gumbel noise drawn from the id is
added, and the documents with the greatest sums are the sample: a draw without
replacement in proportion to the weights.

The same rows give the same sample.  Rows that tie with the last place are all
kept, so repeated rows stay or go together.  A null or empty text has log
weight 0.  Without target texts all weights are 0 and the sample is uniform.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.words import Words, mix, pieces, words
from mentionlab.session import scratch_path, ship_package

BUCKETS = 10_000
COMMON_LENGTH = 100
KEPT_SHARE = 0.8


def _buckets(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and word pair, and the text it belongs to."""
    hashes, bounds = found
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pair = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[rows[1:] == rows[:-1]]
    slots = np.concatenate([hashes, pair]) % np.uint64(BUCKETS)
    return slots.astype(np.int64), np.concatenate([rows, rows[1:][rows[1:] == rows[:-1]]])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How many words and word pairs of all texts fall in each bucket."""
    def of(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, end in pieces(batch["text"]):
                total += np.bincount(_buckets(words(batch["text"].slice(start, end - start)))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    ship_package(texts.sparkSession)
    sums = texts.select("text").mapInArrow(of, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def log_weight(spark: SparkSession, target: np.ndarray, raw: np.ndarray, text: Column | str) -> Column:
    """The log importance weight of a text, given both models' counts."""
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    shared = spark.sparkContext.broadcast(ratio if target.any() else np.zeros(BUCKETS))

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for start, end in pieces(column):
            slots, rows = _buckets(words(column.slice(start, end - start)))
            n = np.bincount(rows, minlength=end - start)
            out[start:end] = np.bincount(rows, shared.value[slots], end - start) / np.maximum(n, 1)
        return pa.array(out * COMMON_LENGTH, pa.float64())

    return of(text)


def gumbel(key: Column | str, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(-F.log(uniform))


def _kth_greatest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th greatest value, by counting ever finer ranges; the driver gets 1,000 counts at a time."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((F.col(column) - low) / F.lit(step)), F.lit(999)) if step else F.lit(0)
        counted = (rows.filter(F.col(column).between(low, high)).groupBy(place.alias("place"))
                   .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                   .orderBy(F.desc("low")).collect())
        for row in counted:
            if k <= row["n"]:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = KEPT_SHARE, seed: int = 17) -> DataFrame:
    """A sample of about ``share`` of the rows of ``docs``: (doc_id, log_weight), repeated rows included.

    ``target`` holds texts of the wanted quality.
    """
    spark = docs.sparkSession
    weight = log_weight(spark, ngram_counts(target), ngram_counts(docs), "text")
    path = scratch_path(spark, "importance")
    docs.select("doc_id", weight.alias("log_weight")).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("key", F.col("log_weight") + gumbel("doc_id", seed))
    kept = round(share * scored.count())
    if not kept:
        return scored.filter("false").drop("key")
    return scored.filter(F.col("key") >= _kth_greatest(scored, "key", kept)).drop("key")


def importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn towards those labelled as of good quality."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    return resample(docs, docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi"))
