"""Byte-pair encoding of whole texts, long ones in parallel.

A long text is cut into pieces of equal length wherever the cuts fall, and
tasks encode the pieces on their own.  Neighbours are then joined in pairs, and
the results again, up to the whole text.  A join encodes a window of text
around the cut anew and lets it grow until some of its tokens stand at the same
place in the left encoding, and some in the right one.  Whether two neighbouring
tokens stay apart depends on these two alone, so the joined tokens are those of
the whole text.  Where no window agrees, it grows to both sides' whole texts.

A null text counts as empty and has no tokens.  There is one result for each
row, whatever its id; other columns are left out.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.stretches import CUT, Remembered
from mentionlab.llm.words import pieces
from mentionlab.session import ship_package

TOKENIZER = "word_bpe_49k.json"
LONG_CHARS = 32_768
"""Texts with more characters are cut."""
LONGEST_TOKEN = 64
"""A window's start is moved by up to so many characters to find the start of a token."""
AGREEING = 8
"""Tokens in a row that have to agree: more than word ends or special tokens cut by a window can change."""

Encode = Callable[[str], np.ndarray]
Piece = tuple[str, np.ndarray]

_LOADED: dict[str, tuple] = {}


def _tokenizer(definition: str) -> tuple:
    """The library's tokenizer and a memory of the ids that it gives, as bytes."""
    if definition not in _LOADED:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        _LOADED[definition] = tokenizer, Remembered(lambda new: [
            array("i", x.ids).tobytes() for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)])
    return _LOADED[definition]


def encode_texts(texts: list[str], definition: str) -> list[np.ndarray]:
    """The token ids of each text."""
    cut = [CUT.split(text) for text in texts]
    known = _tokenizer(definition)[1](list(chain.from_iterable(cut)))
    return [np.frombuffer(b"".join([known[x] for x in stretches]), np.int32) for stretches in cut]


def cut_text(text: str, size: int) -> list[str]:
    """Pieces of at least ``size`` characters but for the last; none starts with a mark that belongs to its left."""
    parts, start = [], 0
    while start < len(text):
        end = start + size
        while end < len(text) and unicodedata.combining(text[end]):
            end += 1
        parts.append(text[start:end])
        start = end
    return parts


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many tokens two encodings have in common from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _tail(text: str, ids: np.ndarray, reach: int, encode: Encode) -> tuple[int, np.ndarray]:
    """A place at least ``reach`` characters before the end where a token starts, and the tokens from there."""
    for start in range(len(text) - reach, max(len(text) - reach - LONGEST_TOKEN, 0), -1):
        tokens = encode(text[start:])
        if len(tokens) and np.array_equal(tokens, ids[-len(tokens):]):
            return start, tokens
    return 0, ids


def joined(left: Piece, right: Piece, encode: Encode, reach: int = 64) -> Piece:
    """The encoding of two neighbouring pieces as one text."""
    (before, a), (after, b) = left, right
    while True:
        start, tail = _tail(before, a, reach, encode)
        end = min(reach, len(after))
        window = encode(before[start:] + after[:end])
        if end == len(after):
            head, shared = b, 0
        else:
            head = encode(after[:end])
            shared = _same(head[::-1], window[::-1])
        left_agrees = start == 0 or _same(tail, window) >= AGREEING
        right_agrees = end == len(after) or _same(head, b) + shared >= len(head) + AGREEING
        if left_agrees and right_agrees:
            return before + after, np.concatenate(
                [a[:len(a) - len(tail)], window[:len(window) - shared], b[len(head) - shared:]])
        reach *= 2


def join_all(parts: list[Piece], encode: Encode, reach: int = 64) -> Piece:
    """Join neighbours in pairs until one piece is left."""
    while len(parts) > 1:
        pairs = [joined(*parts[k:k + 2], encode, reach) for k in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[2 * len(pairs):]
    return parts[0]


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def tokenize(docs: DataFrame, tokenizer_file: str, long_chars: int = LONG_CHARS) -> DataFrame:
    """Rows (doc_id, token_ids, decoded): each text's token ids, and the text that these decode to.

    Strings of special tokens in a text are encoded as these tokens; none are
    added.  The tokenizer has to treat words apart, as those with word ends do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def decoded(ids: list[np.ndarray]) -> pa.Array:
        tokenizer = _tokenizer(definition.value)[0]
        return pa.array([tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids], pa.string())

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch["text"]):
                part = batch.slice(start, end - start)
                ids = encode_texts(part["text"].to_pylist(), definition.value)
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(ids), decoded(ids)],
                                                 ["doc_id", "token_ids", "decoded"])

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_texts(batch["piece"].to_pylist(), definition.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(ids)], [*batch.schema.names, "ids"])

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([cut_text(x, long_chars // 2) for x in texts.to_pylist()], pa.list_(pa.string()))

    def whole_text(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids = [np.asarray(x.values, np.int32) for x in table["ids"]]
        _, ids = join_all(list(zip(table["piece"].to_pylist(), ids)),
                          lambda text: encode_texts([text], definition.value)[0])
        return pa.table({"text_hash": table["text_hash"][:1], "token_ids": _lists([ids]), "decoded": decoded([ids])})

    id_type = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > long_chars
    short = rows.filter(~is_long).mapInArrow(encode_rows, f"doc_id {id_type}, token_ids array<int>, decoded string")
    # A long text is encoded once, however many rows have it.
    hashed = rows.filter(is_long).withColumn("text_hash", F.sha2("text", 256))
    parts = (hashed.groupBy("text_hash").agg(F.any_value("text").alias("text"))
             .select("text_hash", F.posexplode(cut("text")).alias("place", "piece"))
             .repartition("text_hash", "place")
             .mapInArrow(encode_pieces, "text_hash string, place int, piece string, ids array<int>"))
    whole = parts.groupBy("text_hash").applyInArrow(whole_text, "text_hash string, token_ids array<int>, decoded string")
    return short.unionAll(hashed.select("doc_id", "text_hash").join(whole, "text_hash")
                          .select("doc_id", "token_ids", "decoded"))


def bpe_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of their ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, TOKENIZER))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
