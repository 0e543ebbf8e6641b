"""Language-model scores with Katz backoff.

A text's tokens are its words, A-Z lower-cased, and one end.  The model gives
each token a probability after the ``order - 1`` tokens before it, h, or after
those that there are since the text's start, which counts as one:

    P(w | h) = d(n) * n / count(h)      if (h, w) was seen n times
    P(w | h) = alpha(h) * P(w | h')     otherwise; h' is h without its first token
    P(w)     = d(n) * n / all tokens    if w was seen n times
    P(w)     = what is left             for all unknown words together

d is the Good-Turing discount of the n-gram's length, for counts up to
``DISCOUNTED``.  alpha(h) hands what the n-grams of h leave to the words not
seen after it, so that the probabilities after every h sum to 1 over all known
words and the unknown.  Where the discounts leave nothing, count(h) is taken
one higher.

Each text is read once.  Its tokens go into blocks of about ``BLOCK_BYTES`` of
text, however large the corpus is; all else works on these.  A task sorts its
texts first, so that a repeated task makes the same blocks.

Counts are tables over parts of the key space.  Blocks of texts ask each part
for the counts of their distinct n-grams, shortest first, so a frequent word is
one entry for each block and no table passes through one task.  An n-gram is
not asked for if no other block has a shorter one in it, or no learned text: then
the block has all of its occurrences, or there are none.

All texts are scored, those the model learned from as well.  A null or empty
text is one token, the end.  Repeated rows count as often as they occur.
Without texts to learn from, every word is unknown and has probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.blocks import (
    by_part,
    packed_counts,
    part_count,
    rest_of,
    text_blocks,
    unpacked_counts,
)
from mentionlab.llm.words import mix, pieces, words
from mentionlab.session import ship_package

ORDER = 3
BLOCK_BYTES = 10 << 20
DISCOUNTED = 5
_BEGIN, _END = mix(np.array([1, 2], np.uint64))
_STATS = DISCOUNTED + 3
_NOTHING = 1e-6
# Answers of kind k are counts of the n-grams of k tokens, those of kind -k their backoff weights as contexts.
_ANSWER = "block bigint, kind int, part int, found binary, stats array<bigint>"


class _Grams(NamedTuple):
    """A block's n-grams of one length."""

    keys: np.ndarray
    """The distinct ones."""
    number: np.ndarray
    """For each token, the number of the n-gram that it ends."""
    context: np.ndarray
    """For each token, the number of the tokens before it among the n-grams one shorter."""
    there: np.ndarray
    """Whether so many tokens, the start among them, lead up to the token."""
    end: np.ndarray
    """A token that ends the n-gram, for each distinct one."""
    own: np.ndarray
    """How often this block's learned texts have each (the start as a context)."""


def _token_block(number: int, docs: list[pa.StructArray], hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the documents, how many tokens each has, the distinct tokens, and which of them stand where."""
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    token = np.insert(hashes, np.cumsum(counts), _END)
    keys, place, seen = np.unique(np.concatenate([[_BEGIN], token]), return_inverse=True, return_counts=True)
    # Common tokens get low numbers, which take few bits.
    common = np.argsort(-seen, kind="stable")
    rank = np.empty(len(keys), np.int64)
    rank[common] = np.arange(len(keys))
    rows = pa.concat_arrays(docs)
    columns = [_squeezed(x, np.array([0, len(x)])) for x in (counts + 1, rank[place[1:]])]
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
         columns[0], pa.array([keys[common].tobytes()], pa.binary()), columns[1], pa.array([len(token)], pa.int64())],
        ["block", "docs", "counts", "words", "tokens", "n_tokens"])


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a task as blocks of tokens; a longer text has a block of its own."""
    number, size, held = TaskContext.get().partitionId() << 32, 0, ([], [], [])
    for batch in batches:
        rest = rest_of(pa.table([batch["rest"]], ["rest"])).combine_chunks()
        rest = pa.concat_arrays(rest.chunks) if isinstance(rest, pa.ChunkedArray) else rest
        docs = pa.StructArray.from_arrays([batch["doc_id"], rest], ["doc_id", "rest"])
        for start, end in pieces(batch["text"]):
            texts = batch["text"].slice(start, end - start)
            found = words(texts)
            for column, value in zip(held, (docs.slice(start, end - start), found.hashes, np.diff(found.bounds))):
                column.append(value)
            size += pc.sum(pc.binary_length(texts)).as_py()
            if size >= BLOCK_BYTES:
                yield _token_block(number, *held)
                number, size, held = number + 1, 0, ([], [], [])
    if held[0]:
        yield _token_block(number, *held)


class _Tokens:
    """A block's tokens: their rows, and their n-grams by length."""

    def __init__(self, block: pa.Table, order: int):
        docs = pa.concat_arrays([x.flatten() for x in block["docs"].chunks])
        self.block = pa.table([docs.field("doc_id"), docs.field("rest")], ["doc_id", "rest"])
        counts = _released(block["counts"], [len(docs)]).astype(np.int64)
        keys = np.frombuffer(block["words"][0].as_buffer(), np.uint64)
        by_key = np.argsort(keys)
        number = np.empty(len(keys), np.int64)
        number[by_key] = np.arange(len(keys))
        keys, number = keys[by_key], number[_released(block["tokens"], block["n_tokens"].to_pylist()).astype(np.int64)]
        token = keys[number]
        self.rows = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(token)) - np.repeat(np.cumsum(counts) - counts, counts)
        before = np.where(place == 0, _BEGIN, np.roll(token, 1))
        learned = np.array(pc.struct_field(self.block["rest"], "learn").to_pylist(), bool)[self.rows]
        begin = np.searchsorted(keys, _BEGIN)
        own = np.bincount(number[learned], minlength=len(keys))
        own[begin] = (learned & (place == 0)).sum()
        self.grams = {1: _Grams(keys, number, number, place >= 0, np.empty(0, np.int64), own)}
        for length in range(2, order + 1):
            context = np.concatenate([[0], number[:-1]])[:len(token)]
            if length == 2:
                context = np.where(place == 0, begin, context)
            there = place >= length - 2
            at = np.flatnonzero(there)
            gram = mix(before * np.uint64(3) + token)
            keys, found = np.unique(gram[at], return_inverse=True)
            number = np.zeros(len(token), np.int64)
            number[at] = found
            ends = np.zeros(len(keys), np.int64)
            ends[found] = at
            own = np.bincount(found[learned[at]], minlength=len(keys))
            self.grams[length] = _Grams(keys, number, context, there, ends, own)
            before = np.concatenate([[np.uint64(0)], gram[:-1]])[:len(token)]


def _squeezed(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The counts of each cut, byte by byte, and compressed: shuffles don't exploit that some bytes are rare."""
    by_level = zstandard.ZstdCompressor(level=1)
    return pa.array([by_level.compress(x.as_buffer()) for x in packed_counts(counts, bounds)], pa.binary())


def _released(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    reader = zstandard.ZstdDecompressor()
    return unpacked_counts(pa.array([reader.decompress(x.as_buffer()) for x in column], pa.binary()), sizes)


def _packed_keys(keys: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """How many keys each cut has, and the steps from one to the next; they ascend within a cut."""
    # 40 bits beside the part tell the keys of one part apart.  Different n-grams that share them count as one;
    # of a billion distinct ones in a part, one in a thousand is expected to.
    keys = keys >> np.uint64(24)
    steps = np.diff(keys, prepend=np.uint64(0))
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    steps[starts] = keys[starts]
    return [pa.array(np.diff(bounds).astype(np.int32)), _squeezed(steps, bounds)]


def _unpacked_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys end to end, and how many each row has."""
    sizes = rows["n_keys"].to_numpy().astype(np.int64)
    steps = _released(rows["keys"], sizes)
    sums = np.cumsum(steps, dtype=np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), sums])[np.cumsum(sizes) - sizes]
    return sums - np.repeat(before, sizes), sizes


def _packed_floats(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """In 32 bits each, all lowest bytes first: the highest ones are much alike, and compress."""
    return _squeezed(values.astype(np.float32).view(np.uint32), bounds)


def _unpacked_floats(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    return _released(column, sizes).astype(np.uint32).view(np.float32)


def _asked(length: int, parts: int):
    def of(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(block, length)
        grams, asked = tokens.grams[length], _Model(tokens, answers, parts).asked(length)
        order, bounds = by_part(grams.keys[asked], parts)
        # What the block knows by itself goes into the statistics by way of one part.
        alone = [_stats(grams.own[~asked])] + [[0] * _STATS] * (parts - 1)
        return pa.table([pa.array([key[0].as_py()] * parts, pa.int64()), pa.array(range(parts), pa.int32()),
                         *_packed_keys(grams.keys[asked][order], bounds), _squeezed(grams.own[asked][order], bounds),
                         pa.array(alone, pa.list_(pa.int64()))],
                        ["block", "part", "n_keys", "keys", "counts", "alone"])
    return of if length > 1 else lambda key, block: of(key, block, None)


def _stats(total: np.ndarray) -> list[int]:
    """The sum of the counts, how many are not 0, and how many are 1, 2, ..."""
    of_counts = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=_STATS)[1:DISCOUNTED + 2]
    return [int(total.sum()), int((total > 0).sum()), *of_counts.tolist()]


def _numbered(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The part's distinct keys, the number of each entry's key, each key's first entry, and the rows' bounds."""
    keys, sizes = _unpacked_keys(asked)
    distinct, first, number = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, number, first, np.concatenate([[0], np.cumsum(sizes)])


def _total(asked: pa.Table, number: np.ndarray, bounds: np.ndarray, n_keys: int) -> np.ndarray:
    """How often the learned texts of all blocks have each key."""
    return np.bincount(number, _released(asked["counts"], np.diff(bounds)), n_keys).astype(np.int64)


def _shared(number: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Which entries are of keys that several blocks and learned texts have."""
    return ((np.bincount(number, minlength=len(total)) > 1) & (total > 0))[number]


def _totals(length: int, begin_part: int):
    def of(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        distinct, number, first, bounds = _numbered(asked)
        total = _total(asked, number, bounds, len(distinct))
        # The lowest bit marks one entry of each key, so that sums over blocks take every key once; the next one
        # marks learned keys that several blocks have.
        found = (total[number] << 2 | _shared(number, total) << 1).astype(np.uint64)
        found[first] |= np.uint64(1)
        if length == 1 and key[0].as_py() == begin_part:
            total = total[distinct != _BEGIN >> np.uint64(24)]
        stats = np.sum([_stats(total), *asked["alone"].to_pylist()], axis=0).tolist()
        n = len(asked)
        return pa.table([asked["block"], pa.array([length] * n, pa.int32()), asked["part"], _squeezed(found, bounds),
                         pa.array([stats] * n, pa.list_(pa.int64()))],
                        ["block", "kind", "part", "found", "stats"])
    return of


def discounts(of_counts: list[int]) -> np.ndarray:
    """What to multiply counts 0, 1, 2, ... by; of_counts: how many keys were seen 1, 2, ... times.

    Where Good-Turing gives no discount between 0 and 1, half a count is taken off.
    """
    counts = np.arange(1, DISCOUNTED + 1)
    n = np.array([*of_counts, *[0] * (DISCOUNTED + 1)][:DISCOUNTED + 1], float)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (DISCOUNTED + 1) * n[-1] / n[0]
        ratio = ((counts + 1) * n[1:] / (counts * n[:-1]) - common) / (1 - common)
    good = np.isfinite(ratio) & (ratio > 0) & (ratio < 1)
    return np.concatenate([[0], np.where(good, ratio, 1 - 0.5 / counts), [1]])


def _weights(taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """alpha of each context: what its n-grams leave, over what the words not seen after it have without its first token.

    A negative weight says that count(h) is one higher; what is left is then still to be divided by that.
    """
    full = taken > 1 - _NOTHING
    return np.where(taken > 0, np.where(full, -1, 1 - taken) / np.maximum(1 - lower, 1e-12), 1)


class _Model:
    """What a block knows from the answers so far: counts of its n-grams, and backoff weights of its contexts."""

    def __init__(self, tokens: _Tokens, answers: pa.Table | None, parts: int):
        self.tokens, self.counts, self.owned, self.shared = tokens, {}, {}, {}
        self.weights, self.discounts = {}, {}
        kinds = answers["kind"].to_numpy() if answers is not None else np.empty(0, int)
        for length, grams in tokens.grams.items():
            if not (kinds == length).any():
                break
            asked = np.flatnonzero(self.asked(length))
            order, bounds = by_part(grams.keys[asked], parts)
            rows = answers.filter(pa.array(kinds == length)).sort_by("part")
            found = _released(rows["found"], np.diff(bounds))
            self.counts[length], self.owned[length] = grams.own.copy(), np.ones(len(grams.keys), bool)
            self.counts[length][asked[order]] = found >> np.uint64(2)
            self.owned[length][asked[order]] = found & np.uint64(1) == 1
            # Those that learned texts and several blocks have; all else about the others is known here.
            self.shared[length] = np.zeros(len(grams.keys), bool)
            self.shared[length][asked[order]] = found & np.uint64(2) == 2
            # A block has one row from every part, so they add up to the statistics of all texts.
            stats = np.sum(rows["stats"].to_pylist(), axis=0).tolist()
            self.discounts[length] = discounts(stats[2:])
            if length == 1:
                self._single(stats)
            elif (kinds == 1 - length).any():
                weights = _weights(*self.masses(length))
                shared = np.flatnonzero(self.shared[length - 1])
                order, bounds = by_part(tokens.grams[length - 1].keys[shared], parts)
                rows = answers.filter(pa.array(kinds == 1 - length)).sort_by("part")
                weights[shared[order]] = _unpacked_floats(rows["found"], np.diff(bounds))
                self.weights[length - 1] = np.where(weights < 0, weights / (self.counts[length - 1] + 1), weights)

    def _single(self, stats: list[int]) -> None:
        self.all, self.known = stats[:2]
        by_word, count = self.discounts[1], self.counts[1]
        taken = sum((1 - by_word[n]) * n * stats[1 + n] for n in range(1, DISCOUNTED + 1))
        chance = by_word[np.minimum(count, DISCOUNTED + 1)] * count / max(1, self.all)
        self.single = np.where(count > 0, chance, taken / self.all if self.all else 1.0)

    def asked(self, length: int) -> np.ndarray:
        """Which n-grams the block can't count by itself."""
        grams = self.tokens.grams[length]
        if length == 1:
            return np.ones(len(grams.keys), bool)
        shared = self.shared[length - 1]
        return shared[grams.context[grams.end]] & shared[self.tokens.grams[length - 1].number[grams.end]]

    def chances(self, order: int) -> np.ndarray:
        """The probability of each token after the ``order - 1`` before it."""
        chance = self.single[self.tokens.grams[1].number]
        for length in range(2, order + 1):
            grams = self.tokens.grams[length]
            at = np.flatnonzero(grams.there)
            count, context = self.counts[length][grams.number[at]], grams.context[at]
            alpha = self.weights[length - 1][context]
            before = np.maximum(self.counts[length - 1][context] + (alpha < 0), 1)
            own = self.discounts[length][np.minimum(count, DISCOUNTED + 1)] * count / before
            chance[at] = np.where(count > 0, own, abs(alpha) * chance[at])
        return chance

    def masses(self, length: int) -> list[np.ndarray]:
        """For each context, what the n-grams that the block owns take, and what they have without their first token."""
        grams, counts = self.tokens.grams[length], self.counts[length]
        seen = np.flatnonzero(self.owned[length] & (counts > 0))
        at, count = grams.end[seen], counts[seen]
        context = grams.context[at]
        taken = self.discounts[length][np.minimum(count, DISCOUNTED + 1)] * count / self.counts[length - 1][context]
        return [np.bincount(context, x, len(self.counts[length - 1])) for x in (taken, self.chances(length - 1)[at])]


def _masses(length: int, parts: int):
    """The masses of the contexts that other blocks have, too."""
    def of(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(block, length)
        model = _Model(tokens, answers, parts)
        shared = model.shared[length - 1]
        keys = tokens.grams[length - 1].keys[shared]
        order, bounds = by_part(keys, parts)
        sums = [_packed_floats(x[shared][order], bounds) for x in model.masses(length)]
        return pa.table([pa.array([key[0].as_py()] * parts, pa.int64()), pa.array(range(parts), pa.int32()), *sums],
                        ["block", "part", "taken", "lower"])
    return of


def _backoff(length: int):
    """Weights of the contexts that several blocks have; the part knows their keys from the blocks' questions."""
    def of(key: tuple[pa.Scalar, ...], masses: pa.Table, asked: pa.Table) -> pa.Table:
        masses, asked = masses.sort_by("block"), asked.sort_by("block")
        distinct, number, _, bounds = _numbered(asked)
        shared = _shared(number, _total(asked, number, bounds, len(distinct)))
        number, bounds = number[shared], np.concatenate([[0], np.cumsum(shared)])[bounds]
        alpha = _weights(*(np.bincount(number, _unpacked_floats(masses[name], np.diff(bounds)), len(distinct))
                           for name in ("taken", "lower")))
        n = len(masses)
        return pa.table([masses["block"], pa.array([1 - length] * n, pa.int32()), masses["part"],
                         _packed_floats(alpha[number], bounds), pa.nulls(n, pa.list_(pa.int64()))],
                        ["block", "kind", "part", "found", "stats"])
    return of


def _scores(order: int, parts: int):
    def of(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(block, order)
        model = _Model(tokens, answers, parts)
        n, rows = len(tokens.block), tokens.rows
        count = model.counts[1][tokens.grams[1].number]
        base = np.log10((count + 0.5) / (model.all + 0.5 * (model.known + 1)))
        return pa.table([
            tokens.block["doc_id"], pa.array(np.bincount(rows, minlength=n)),
            pa.array(np.bincount(rows[count > 0], minlength=n)), pa.array([model.all] * n, pa.int64()),
            pa.array(np.bincount(rows, base, n)), pa.array(np.bincount(rows, np.log10(model.chances(order)), n)),
            rest_of(tokens.block),
        ], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "rest"])
    return of


def katz_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score rows of (doc_id, text, learn boolean, ...) with a model of the rows marked ``learn``.

    ``order`` is the length of the longest n-grams.  Returns doc_id, n_tokens,
    n_known (tokens that the model knows), train_tokens, base_score (a smoothed
    model of single tokens), score (both log10 probabilities of the text), and
    ``rest``, a struct of the other columns.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = part_count(spark) // 2
    rows = text_blocks(docs.withColumn("learn", F.coalesce("learn", F.lit(False)))).drop("block")
    rest = rows.schema["rest"].dataType.simpleString()
    texts = rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        _token_blocks, f"block bigint, docs array<struct<doc_id: bigint, rest: {rest}>>, counts binary, "
                       "words binary, tokens binary, n_tokens bigint").groupBy("block")
    keys = "block bigint, part int, n_keys int, keys binary"
    begin = int(_BEGIN % np.uint64(parts))
    answers = before = None
    for length in range(1, order + 1):
        known = texts if answers is None else texts.cogroup(answers.groupBy("block"))
        asked = known.applyInArrow(_asked(length, parts), f"{keys}, counts binary, alone array<bigint>")
        # Dealt by block here, answers are computed once for all of their uses.
        counts = asked.groupBy("part").applyInArrow(_totals(length, begin), _ANSWER).repartition("block")
        answers = counts if answers is None else answers.unionAll(counts)
        if length > 1:
            masses = texts.cogroup(answers.groupBy("block")).applyInArrow(
                _masses(length, parts), "block bigint, part int, taken binary, lower binary")
            answers = answers.unionAll(masses.groupBy("part").cogroup(before.groupBy("part"))
                                       .applyInArrow(_backoff(length), _ANSWER).repartition("block"))
        before = asked
    return texts.cogroup(answers.groupBy("block")).applyInArrow(
        _scores(order, parts), "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
        f"base_score double, score double, rest {rest}")


def katz_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside fold 1."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return katz_scores(docs).select("doc_id", (~F.col("rest.learn")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
