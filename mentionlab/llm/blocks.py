"""Texts dealt into blocks, and keys packed for questions about the whole corpus.

Some operators ask of every short string of every text whether it occurs
elsewhere.  A row for each string would shuffle many times the corpus.  Here a
task takes a block of texts, packs its keys into one array for each part of
the key space, and the part's task answers for all blocks at once.

A block's rows are sorted before use, so their numbers are the same each time
Spark reads the block's shuffle files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def part_count(spark: SparkSession) -> int:
    """Parts of the key space: two for each shuffle partition."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(docs: DataFrame, per_partition: int = 1) -> DataFrame:
    """Rows (block, doc_id, text, rest); ``rest`` has the other columns, whatever their names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(None).cast("boolean")
    blocks = per_partition * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), rest.alias("rest"))


def in_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _nullable(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(x.name, _nullable(x.type)) for x in kind])
    if pa.types.is_list(kind):
        return pa.list_(_nullable(kind.value_type))
    if pa.types.is_map(kind):
        return pa.map_(_nullable(kind.key_type), _nullable(kind.item_type))
    return kind


def rest_of(block: pa.Table) -> pa.ChunkedArray:
    """The block's other columns, in the type that Spark reads back."""
    return block["rest"].cast(_nullable(block["rest"].type))


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups 64-bit keys by part, and where each part starts in it (and the last ends)."""
    part = (keys % np.uint64(parts)).astype(np.uint32 if parts > 65_535 else np.uint16)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def packed(arrays: list[np.ndarray], bounds: np.ndarray) -> list[pa.Array]:
    """Each array cut at the bounds, a binary value for each cut."""
    found = []
    for array in arrays:
        raw = np.ascontiguousarray(array)
        ends = pa.py_buffer((bounds * raw.itemsize).astype(np.int64).tobytes())
        found.append(pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, ends, pa.py_buffer(raw.tobytes())])
                     .cast(pa.binary()))
    return found


def unpacked(column: pa.ChunkedArray | pa.Array, dtype: str | type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column end to end, and how many each row has."""
    rows = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    return (np.concatenate(rows) if rows else np.empty(0, dtype)), np.array([len(x) for x in rows], np.int64)


def packed_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``packed`` for counts, in as few bytes as a cut's largest one needs: all lowest bytes, then the next."""
    counts, cuts = counts.astype("<u8"), []
    for start, end in zip(bounds[:-1], bounds[1:]):
        width = -(-int(counts[start:end].max(initial=0)).bit_length() // 8)
        cuts.append(counts[start:end].view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return pa.array(cuts, pa.binary())


def unpacked_counts(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """All counts end to end; sizes: how many each row has."""
    counts, start = np.zeros((int(sum(sizes)), 8), np.uint8), 0
    for row, size in zip(column, sizes):
        if size:
            planes = np.frombuffer(row.as_buffer(), np.uint8).reshape(-1, size)
            counts[start:start + size, :len(planes)] = planes.T
        start += size
    return counts.view("<u8").ravel()
