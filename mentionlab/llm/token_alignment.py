"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode each text.  For the tokens of a batch of texts, an as-of
join keyed by document finds, for the start of each token of one side, the
token of the other side that covers it.  Both directions together are all
overlaps.  Where tokens of both sides start at the same byte, a group begins:
the least run of tokens of both sides with the same bytes.  Every token of one
side in a group is linked to every one of the other side.

Linked ids are then counted over the corpus: in how many documents a pair
occurs.  Pairs that occur often are few, and their counts are broadcast under a
fixed number of rows; the rest occur seldom by choice of the limit between
them, and are joined by a shuffle.

A null or empty text, and one whose tokens do not give its bytes back (a piece
tokenizer may normalise), has no tokens and no groups.  There is one result for
each row, whatever its id.  A batch is a quarter of a megabyte of texts, or one
longer text, whose tokens take about 100 bytes of memory for each byte of it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.stretches import CUT, Remembered
from mentionlab.llm.words import pieces
from mentionlab.session import scratch_path, ship_package

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MOST_BROADCAST = 500_000
"""Most id pairs whose counts are sent to all tasks."""
WIDE_GROUP = 64
"""Links of a group from which its repeated ids are merged before they are paired."""


class Side(NamedTuple):
    """Tokens of a batch end to end: document number, id, first byte and end."""

    doc: np.ndarray
    id: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Vocabulary(NamedTuple):
    values: list[bytes]
    sizes: np.ndarray
    names: dict[str, np.ndarray]


def _vocabulary(values: list[bytes]) -> Vocabulary:
    names = {after: np.array([f"{k}{after}" for k in range(len(values))], object) for after in (",", "|", ";", "")}
    return Vocabulary(values, np.array([len(x) for x in values], np.int64), names)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizers write for each byte: itself if it prints, else the next unused one."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}


class Tokenizers:
    """A byte-level and a piece tokenizer, with what they made of stretches so far."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bytewise = Tokenizer.from_str(byte_definition)
        self.bytewise.encode_special_tokens = True
        self.piecewise = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        vocabulary = {k: x for x, k in self.bytewise.get_vocab().items()}
        self.a = _vocabulary([bytes(letters.get(c, 32) for c in vocabulary.get(k, "")) for k in range(max(vocabulary) + 1)])
        p = self.piecewise
        self.b = _vocabulary([bytes([int(p.id_to_piece(k)[3:-1], 16)]) if p.is_byte(k) else
                              p.id_to_piece(k).replace("▁", " ").encode() for k in range(p.vocab_size())])
        self.known = Remembered(self._encode)

    def _encode(self, stretches: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Both sides' ids, for a stretch and the space before it; None if they give other bytes."""
        ours = self.bytewise.encode_batch_fast([" " + x for x in stretches], add_special_tokens=False)
        for text, a, b in zip(stretches, ours, self.piecewise.encode(stretches, num_threads=1)):
            wanted, a = b" " + text.encode(), a.ids
            same = b"".join([self.a.values[k] for k in a]) == wanted == b"".join([self.b.values[k] for k in b])
            yield (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else None

    def sides(self, texts: list[str]) -> tuple[Side, Side]:
        """The tokens of all texts; bytes are numbered through the batch."""
        cut = [CUT.split(text) if text else [] for text in texts]
        known = self.known(list(chain.from_iterable(cut)))
        found = [[known[x] for x in stretches] for stretches in cut]
        found = [[] if None in x else x for x in found]
        return tuple(self._side(found, k, vocabulary) for k, vocabulary in enumerate((self.a, self.b)))

    @staticmethod
    def _side(found: list[list], which: int, vocabulary: Vocabulary) -> Side:
        packed = [b"".join([x[which] for x in stretches]) for stretches in found]
        ids = np.frombuffer(b"".join(packed), np.int32)
        end = np.cumsum(vocabulary.sizes[ids])
        return Side(np.repeat(np.arange(len(packed)), [len(x) // 4 for x in packed]), ids, end - vocabulary.sizes[ids], end)


def covering(of: Side, by: Side) -> np.ndarray:
    """For each token of one side, the number of the other side's token that covers its start."""
    left = pd.DataFrame({"doc": of.doc, "start": of.start})
    right = pd.DataFrame({"doc": by.doc, "start": by.start, "number": np.arange(len(by.doc))})
    return pd.merge_asof(left, right, on="start", by="doc")["number"].to_numpy()


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of tokens that share bytes, in order for each side's tokens that start them."""
    of_a, of_b = covering(a, b), covering(b, a)
    later = b.start > a.start[of_b]  # pairs that start together are in both directions
    return (np.concatenate([np.arange(len(a.id)), of_b[later]]),
            np.concatenate([of_a, np.flatnonzero(later)]))


def groups(a: Side, b: Side, pairs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token's group; a group begins where overlapping tokens start together."""
    together = a.start[pairs[0]] == b.start[pairs[1]]
    begins = [np.zeros(len(side.id), np.int64) for side in (a, b)]
    for flags, numbers in zip(begins, pairs):
        flags[numbers[together]] = 1
    return tuple(np.cumsum(flags) - 1 for flags in begins)


def _merged(ids: np.ndarray, group: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups and how often: repeated ids of wide groups once."""
    if not wide.any():
        return ids, group, np.ones(len(ids), np.int64)
    inside = wide[group]
    keys, times = np.unique(group[inside] << 32 | ids[inside], return_counts=True)
    ids = np.concatenate([ids[~inside], keys & 0xFFFFFFFF])
    group = np.concatenate([group[~inside], keys >> 32])
    order = np.argsort(group, kind="stable")
    return ids[order], group[order], np.concatenate([np.ones(int((~inside).sum()), np.int64), times])[order]


def links(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, n_groups: int,
          size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, id pairs (A id times size_b plus B id) and how many links each document has of it."""
    wide = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups) > WIDE_GROUP
    id_a, at_a, times_a = _merged(a.id, group_a, wide)
    id_b, at_b, times_b = _merged(b.id, group_b, wide)
    count = np.bincount(at_b, minlength=n_groups)
    first = np.cumsum(count) - count
    n = count[at_a]
    from_a = np.repeat(np.arange(len(id_a)), n)
    from_b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[at_a], n)
    doc_of = np.zeros(n_groups, np.int64)
    doc_of[group_a] = a.doc
    pair = id_a[from_a].astype(np.int64) * size_b + id_b[from_b]
    rows = pd.DataFrame({"doc": doc_of[at_a[from_a]], "pair": pair, "times": times_a[from_a] * times_b[from_b]})
    summed = rows.groupby(["doc", "pair"], sort=True)["times"].sum().reset_index()
    return summed["doc"].to_numpy(), summed["pair"].to_numpy(), summed["times"].to_numpy()


def written(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, n_groups: int, names: tuple) -> np.ndarray:
    """Each token's decimal id and what follows it, in the order a1,a2|b1;a3|b2,b3."""
    through_a = np.cumsum(np.bincount(group_a, minlength=n_groups))
    through_b = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=n_groups))])
    out = np.empty(len(a.id) + len(b.id), object)
    last = np.append(group_a[1:] != group_a[:-1], True)
    out[np.arange(len(a.id)) + through_b[group_a]] = np.where(last, names[0]["|"][a.id], names[0][","][a.id])
    last = np.append(group_b[1:] != group_b[:-1], True)
    after = np.where(last, names[1][";"][b.id], names[1][","][b.id])
    ends = np.flatnonzero(np.append(b.doc[1:] != b.doc[:-1], True))
    after[ends] = names[1][""][b.id[ends]]
    out[np.arange(len(b.id)) + through_a[group_b]] = after
    return out


def _cut(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def aligned_columns(texts: list[str], tokenizers: Tokenizers) -> list[pa.Array]:
    """n_a, n_b, n_overlaps, n_groups, groups, pairs and times of each text."""
    n = len(texts)
    a, b = tokenizers.sides(texts)
    n_a, n_b = np.bincount(a.doc, minlength=n), np.bincount(b.doc, minlength=n)
    if not len(a.id):
        zeros = np.zeros(n, np.int64)
        return [pa.array(zeros)] * 4 + [pa.array([""] * n), *[_cut(np.empty(0, np.int64), zeros)] * 2]
    found = overlaps(a, b)
    group_a, group_b = groups(a, b, found)
    n_groups = int(group_a[-1]) + 1
    first = np.flatnonzero(np.append(True, group_a[1:] != group_a[:-1]))
    text = written(a, b, group_a, group_b, n_groups, (tokenizers.a.names, tokenizers.b.names))
    cuts = np.concatenate([[0], np.cumsum(n_a + n_b)])
    doc, pair, times = links(a, b, group_a, group_b, n_groups, len(tokenizers.b.values))
    per_doc = np.bincount(doc, minlength=n)
    return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(a.doc[found[0]], minlength=n)),
            pa.array(np.bincount(a.doc[first], minlength=n)),
            pa.array(["".join(text[i:j].tolist()) for i, j in zip(cuts[:-1], cuts[1:])]),
            _cut(pair, per_doc), _cut(times, per_doc)]


COLUMNS = ("n_a bigint, n_b bigint, n_overlaps bigint, n_groups bigint, groups string, "
           "pairs array<bigint>, times array<bigint>")

_LOADED: dict[bytes, Tokenizers] = {}


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_overlaps, n_groups, groups, pairs, times), one for each row of documents.

    A is the byte-level tokenizer, B the piece tokenizer.  ``groups`` lists the
    ids of each group like ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the distinct
    linked ids, the A id times the size of B's vocabulary plus the B id, and
    ``times`` how many links of the text each stands for.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_tokenizer, encoding="utf-8") as first, open(piece_tokenizer, "rb") as second:
        files = spark.sparkContext.broadcast((first.read(), second.read()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = files.value
        if model not in _LOADED:
            _LOADED[model] = Tokenizers(definition, model)
        for batch in batches:
            for start, end in pieces(batch["text"]):
                part = batch.slice(start, end - start)
                found = aligned_columns(part["text"].to_pylist(), _LOADED[model])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *found], ["doc_id", *(x.split()[0] for x in COLUMNS.split(", "))])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(rows, f"doc_id {dict(docs.dtypes)['doc_id']}, {COLUMNS}"))


def with_link_counts(aligned: DataFrame, size_b: int, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """The rows with n_links, n_best and count_sum instead of pairs and times.

    A pair's count is the number of rows that hold it.  ``n_best`` counts the
    links whose pair has the highest count of all pairs with its A id, and
    ``count_sum`` adds up the counts of all links.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    path = scratch_path(spark, "pair-counts")
    rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")).write.parquet(path)
    counts = spark.read.parquet(path)
    # The least power of two from which the pairs with such counts are few enough.
    by_size = counts.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("pairs")).collect()
    limit, total = 0, 0
    for row in sorted(by_size, reverse=True):
        total += row["pairs"]
        if total > most_broadcast:
            limit = 2 ** (row["power"] + 1)
            break
    a_id = F.floor(F.col("pair") / size_b)
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("count").alias("most"))
    judged = (counts.withColumn("a_id", a_id).join(F.broadcast(best), "a_id")  # one row for each id of a vocabulary
              .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    held = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    often = F.broadcast(judged.filter(F.col("count") >= limit))
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    summed = held.join(often, "pair").groupBy("row").agg(*sums)
    if limit:
        seldom = held.join(often, "pair", "left_anti").join(judged.filter(F.col("count") < limit), "pair")
        summed = summed.unionAll(seldom.groupBy("row").agg(*sums))
        summed = summed.groupBy("row").agg(*(F.sum(x).alias(x) for x in ("n_links", "n_best", "count_sum")))
    return (rows.drop("pairs", "times").join(summed, "row", "left").drop("row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))


def alignment_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How both tokenizers' tokens align in each document, and how usual its links are in all documents."""
    import sentencepiece

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    piece_file = os.path.join(folder, PIECE_TOKENIZER)
    found = align(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, BYTE_TOKENIZER), piece_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"),
                               sentencepiece.SentencePieceProcessor(model_file=piece_file).vocab_size())
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
