"""Toxicity classifier that does not react to who is mentioned.

A text's features are the distinct hashed words, and word beginnings, that it
holds.  A logistic model is fitted to labelled texts.  For each training text
that mentions a group of people, the term is swapped for another of its kind,
and the difference between the two scores is penalised: a model that learned
"toxic" from the mention itself pays for it, so neutral mentions are left
alone.

Fitting takes a bounded sample of the labelled rows (``training_rows``), the
same one for the same rows.  Rows whose label is null are not used.  Without
labelled rows of both kinds, every text scores the share of toxic labels, or 0
without labels.  A null or empty text has no features and scores the model's
base rate.  Repeated texts have equal scores.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.words import letter_runs, pieces
from mentionlab.session import ship_package

TRAINING_ROWS = 10_000

# Terms of one group can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"), ("immigrant", "refugee", "foreigner", "local"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "inmigrantes"),
)

_BITS = 18
_PREFIXES = (4, 5, 6, 7, 8)
_KEPT_FEATURES = 2000
_LEAST_Z = 3.0


class ToxicityModel(NamedTuple):
    """A weight for each feature bucket (most are 0) and the score's offset."""

    weights: np.ndarray
    bias: float


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> list[np.ndarray]:
    """The distinct feature buckets of each text; only those that ``wanted`` marks, if given."""
    found = []
    for start, end in pieces(column):
        runs, bounds = letter_runs(column.slice(start, end - start), _PREFIXES)
        buckets = [(run >> np.uint64(64 - _BITS)).astype(np.int32) for run in runs]
        rows = np.repeat(np.arange(end - start), np.diff(bounds))
        keep = [(run > 0) if wanted is None else (run > 0) & wanted[bucket] for run, bucket in zip(runs, buckets)]
        keys = np.unique(np.concatenate([
            rows[k].astype(np.int64) << _BITS | bucket[k] for k, bucket in zip(keep, buckets)
        ]))
        cuts = np.searchsorted(keys, np.arange(1, end - start, dtype=np.int64) << _BITS)
        found += [x.astype(np.int32) for x in np.split(keys & ((1 << _BITS) - 1), cuts)]
    return found


def _swapper(groups: tuple[tuple[str, ...], ...]) -> tuple[re.Pattern[str], dict[str, str]]:
    """A pattern for all terms, and each term's replacement: the next one of its group."""
    follows = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    terms = "|".join(re.escape(x) for x in sorted(follows, key=len, reverse=True))
    return re.compile(rf"(?i)\b(?:{terms})\b" if terms else r"(?!)"), follows


def _training_features(rows: DataFrame, groups: tuple[tuple[str, ...], ...]) -> DataFrame:
    pattern, follows = _swapper(groups)

    def of(batches):
        for batch in batches:
            texts = [x or "" for x in batch["text"].to_pylist()]
            swapped = [pattern.sub(lambda m: follows.get(m[0].lower(), m[0]), x) for x in texts]
            mentions = [a != b for a, b in zip(texts, swapped)]
            own = _features(pa.array(texts, pa.string()))
            other = _features(pa.array([b if m else "" for b, m in zip(swapped, mentions)], pa.string()))
            yield pa.RecordBatch.from_arrays([
                batch["label"].cast(pa.int32()),
                pa.array([x.tobytes() for x in own], pa.binary()),
                pa.array([x.tobytes() if m else None for x, m in zip(other, mentions)], pa.binary()),
            ], ["label", "features", "swapped"])

    return rows.mapInArrow(of, "label int, features binary, swapped binary")


def _fit(features: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[int, np.ndarray]],
         penalty: float, rounds: int = 150) -> ToxicityModel:
    """Logistic regression with Adam; pairs: the index of a text and its swapped text's features."""
    size, n, toxic = 1 << _BITS, len(labels), labels.mean() if len(labels) else 0.0
    weights = np.zeros(size, np.float32)
    if not 0 < toxic < 1:
        return ToxicityModel(weights, 40.0 if toxic else -40.0)
    rows = np.repeat(np.arange(n), [len(x) for x in features])
    columns = np.concatenate(features)
    seen = np.bincount(columns, minlength=size)
    among_toxic = np.bincount(columns, labels[rows].astype(float), size)
    spread = np.sqrt(seen * toxic * (1 - toxic) * (1 - seen / n) + 0.5)
    strength = np.where(seen >= 3, abs(among_toxic - seen * toxic) / spread, 0)
    kept = np.argsort(-strength, kind="stable")[:_KEPT_FEATURES]
    kept = kept[strength[kept] > _LEAST_Z]
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))

    def matrix(texts):
        row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        column = place[np.concatenate(texts)] if len(texts) else np.empty(0, int)
        return row[column >= 0], column[column >= 0]

    rows, columns = matrix(features)
    base = np.array([i for i, _ in pairs], int)
    other_rows, other_columns = matrix([x for _, x in pairs])
    at = np.full(n, -1)
    at[base] = np.arange(len(base))
    in_pair = at[rows] >= 0
    w, bias = np.zeros(len(kept)), float(np.log(toxic / (1 - toxic)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        score = np.bincount(rows, w[columns], n) + bias
        error = (1 / (1 + np.exp(-score)) - labels) / n
        slope = np.bincount(columns, error[rows], len(kept)) + 0.01 * w / max(1, len(kept))
        if len(base):
            change = score[base] - bias - np.bincount(other_rows, w[other_columns], len(base))
            pull = 2 * penalty * change / n
            slope += np.bincount(columns[in_pair], pull[at[rows[in_pair]]], len(kept))
            slope -= np.bincount(other_columns, pull[other_rows], len(kept))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        bias -= 0.5 * error.sum()
    weights[kept] = w
    return ToxicityModel(weights, float(bias))


def fit_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS, penalty: float = 1.0,
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit to at most ``training_rows`` rows of (text, label); penalty weighs the swaps."""
    ship_package(labelled.sparkSession)
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).filter("label is not null")
    found = _training_features(rows, identity_terms).limit(training_rows).toArrow()
    features = [np.frombuffer(x, np.int32) for x in found["features"].to_pylist()]
    pairs = [(i, np.frombuffer(x, np.int32)) for i, x in enumerate(found["swapped"].to_pylist()) if x is not None]
    return _fit(features, np.array(found["label"].to_pylist(), int), pairs, penalty)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """The probability, 0 to 1, that a text is toxic."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(column: pa.Array) -> pa.Array:
        weights, bias = shared.value
        wanted = weights != 0
        total = np.array([weights[x].sum(dtype=np.float64) for x in _features(column, wanted)]) + bias
        return pa.array(1 / (1 + np.exp(-np.clip(total, -40, 40))), pa.float64())

    return of(text)


def _labelled_sample(docs: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """Texts and labels of the ``training_rows`` labelled ids with the least hashes."""
    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(doc_id: Column | str) -> Column:
    """One of five folds, from the id's CRC-32; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % 5


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(fold("doc_id") != 0)
    model = fit_toxicity(_labelled_sample(docs, labels, TRAINING_ROWS))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
                         toxicity(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame,
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents that score under 0.5, with their columns unchanged."""
    texts = docs.select("doc_id", "text")
    model = fit_toxicity(_labelled_sample(texts, labels, training_rows))
    return docs.filter(toxicity(spark, model, docs["text"]) < 0.5)
