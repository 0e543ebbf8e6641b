"""Document fingerprints by consistent weighted sampling.

A document is a weighted set: its five-word shingles, each weighted by how
often it occurs (a shorter text is one shingle).  Every one of the
fingerprint's samples draws, for each shingle, two gamma variates and a
uniform one from the shingle's hash, and keeps the shingle and weight level
with the least value.  Two documents keep the same sample with a probability
equal to their generalised Jaccard similarity, sum(min) / sum(max) of the
weights, so the share of equal samples estimates it.

Equal texts have equal fingerprints.  A null or empty text, or one of white
space only, has no shingles; its fingerprint is all zeros, alike only to that
of other such texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlab.llm.words import mix, pieces, shingles, words
from mentionlab.session import ship_package

SAMPLES = 64
SHINGLE_WORDS = 5
_DIGITS = 4
_COLUMNS = 512


def _gamma_quantiles(n: int) -> np.ndarray:
    """n quantiles of the gamma distribution of shape 2, whose CDF is 1 - (1 + x) exp(-x)."""
    wanted = (np.arange(n) + 0.5) / n
    grid = np.concatenate([np.geomspace(1e-6, 0.1, 20_000, endpoint=False), np.linspace(0.1, 40, 400_000)])
    return np.interp(wanted, -np.expm1(-grid) - grid * np.exp(-grid), grid)


_GAMMA = _gamma_quantiles(1 << 12).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def _samples(terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, 16 bits that stand for the kept term and its weight level."""
    least = np.full(len(seeds), np.inf, np.float32)
    kept = np.zeros(len(seeds), np.uint64)
    each = np.arange(len(seeds))
    short = (terms >> np.uint64(32)).astype(np.uint32)
    factors = seeds.astype(np.uint32)[:, None]
    for start in range(0, len(terms), _COLUMNS):
        term = terms[start:start + _COLUMNS]
        weight = weights[start:start + _COLUMNS]
        drawn = short[None, start:start + _COLUMNS] * factors
        drawn ^= drawn >> np.uint32(16)
        drawn *= np.uint32(0x7FEB352D)
        drawn ^= drawn >> np.uint32(15)
        rate = _GAMMA.take(drawn >> np.uint32(20))
        value = _LOG_GAMMA.take(drawn & np.uint32(0xFFF))
        drawn *= np.uint32(0x846CA68B)
        shift = drawn.astype(np.float32)
        shift *= np.float32(2.0**-32)
        level = np.zeros((len(seeds), len(term)), np.float32) if weight.max() > 1 else None
        value -= rate * (np.float32(1) - shift)
        if (heavy := np.flatnonzero(weight > 1)).size:
            # A unit weight has level 0; others lie at level floor(ln(weight) / rate + shift).
            high = np.floor(np.log(weight[heavy]).astype(np.float32) / rate[:, heavy] + shift[:, heavy])
            value[:, heavy] -= rate[:, heavy] * high
            level[:, heavy] = high
        best = value.argmin(axis=1)
        lower = value[each, best] < least
        least = np.where(lower, value[each, best], least)
        chosen = term[best]
        if level is not None:
            chosen = chosen + level[each, best].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        kept = np.where(lower, chosen, kept)
    return (mix(kept) >> np.uint64(48)).astype(np.uint16)


def _fingerprints(column: pa.Array, samples: int, size: int) -> pa.Array:
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(column), samples), ">u2")
    for start, end in pieces(column):
        hashes, bounds = shingles(words(column.slice(start, end - start)), size)
        for i in np.flatnonzero(np.diff(bounds)):
            terms, counts = np.unique(hashes[bounds[i]:bounds[i + 1]], return_counts=True)
            out[start + i] = _samples(terms, counts, seeds)
    return pa.array([row.tobytes().hex() for row in out], pa.string())


def fingerprint(text: Column | str, samples: int = SAMPLES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column: four hexadecimal digits for each sample."""

    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return _fingerprints(column, samples, shingle_words)

    return of(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of equal samples, 0 to 1; null if either fingerprint is null."""

    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        same = [
            None if x is None or y is None
            else float((np.frombuffer(x.encode(), "V4") == np.frombuffer(y.encode(), "V4")).mean())
            for x, y in zip(a.to_pylist(), b.to_pylist())
        ]
        return pa.array(same, pa.float64())

    return share(one, other)


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's whole text; a column named ``to`` is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn(to, fingerprint(docs[text]))
