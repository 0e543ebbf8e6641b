"""Words and shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z.  All texts of a piece are hashed at once
with numpy, so the cost is a few nanoseconds a byte.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
"""Texts are hashed in pieces of about this many bytes, to bound memory."""

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(4095, _STEP)]), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each text starts (and the last ends)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(ends):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)] if len(column) else [0]
    yield from zip(cuts[:-1], cuts[1:])


class Words(NamedTuple):
    """Hashes of all words in order; text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def _heads(data: np.ndarray, starts: np.ndarray, gap: np.ndarray) -> np.ndarray:
    first = ~gap
    first[1:] &= gap[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    first[heads] = ~gap[heads]
    return first


def _values(data: np.ndarray, gap: np.ndarray, first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's part of its word's hash, and its place in the word."""
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    place = np.maximum(np.arange(len(data)) - at[np.maximum(np.cumsum(first) - 1, 0)], 0)
    powers = _POWERS
    if (longest := int(place.max())) >= len(powers):
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(longest, _STEP)]), dtype=np.uint64)
    values = _BYTE_VALUES[lower] * powers[place]
    values[gap] = 0
    return values, place


def words(column: pa.Array) -> Words:
    data, starts = utf8(column)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(starts), np.int64))
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    first = _heads(data, starts, gap)
    at = np.flatnonzero(first)
    bounds = np.searchsorted(at, starts)
    if not len(at):
        return Words(np.empty(0, np.uint64), bounds)
    return Words(mix(np.add.reduceat(_values(data, gap, first, at)[0], at)), bounds)


def letter_runs(column: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of letters (and other non-ASCII bytes), whole and cut to each prefix length.

    A run that a prefix length does not shorten has 0 there.
    """
    data, starts = utf8(column)
    gap = ~(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))
    if gap.all():
        return [np.empty(0, np.uint64)] * (1 + len(prefixes)), np.zeros(len(starts), np.int64)
    first = _heads(data, starts, gap)
    at = np.flatnonzero(first)
    values, place = _values(data, gap, first, at)
    lengths = np.add.reduceat((~gap).astype(np.int64), at)
    found = [mix(np.add.reduceat(values, at))]
    for size in prefixes:
        cut = mix(np.add.reduceat(np.where(place < size, values, np.uint64(0)), at) + np.uint64(size))
        found.append(np.where(lengths > size, cut, np.uint64(0)))
    return found, np.searchsorted(at, starts)


def term_runs(column: pa.Array) -> Words:
    """Hashes of all runs of letters, digits and characters outside ASCII."""
    data, starts = utf8(column)
    gap = ~(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 48) & (data <= 57) | (data >= 128))
    if gap.all():
        return Words(np.empty(0, np.uint64), np.zeros(len(starts), np.int64))
    first = _heads(data, starts, gap)
    at = np.flatnonzero(first)
    return Words(mix(np.add.reduceat(_values(data, gap, first, at)[0], at)), np.searchsorted(at, starts))


def shingles(found: Words, size: int) -> Words:
    """Hashes of each run of ``size`` words; a shorter text has its whole sequence as one."""
    hashes, bounds = found
    counts = np.diff(bounds)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], kept)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    last = np.repeat(bounds[1:], kept)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = np.where(at + k < last, padded[at + k], np.uint64(0))
        total = mix(total * np.uint64(3) + inside + np.uint64(k + 1))
    return Words(total, ends)
