"""Removal of passages that an earlier document holds, by prefix-free parsing.

Texts are bytes.  The hash of each 24-byte string is rolled over them; in
every 50 bytes, the string with the least hash is the trigger.  Triggers cut a
text into phrases: a phrase is the run of 50-byte strings that share one
trigger, so phrases overlap by 49 bytes and each 50-byte string lies in exactly
one.  Equal strings have equal triggers, wherever they stand.

1. Triggers are counted over the corpus.  A phrase whose trigger occurs once
   cannot repeat; most phrases end here.
2. The other phrases meet by trigger.  Distinct phrases form a dictionary with
   the least document id that the parse gives each; the dictionary's suffixes
   are sorted by their first 50 bytes, and equal neighbours give each string's
   first document.
3. Bytes of strings whose first document comes before their own are removed.

The result is exact and does not depend on the partitions.  Matches do not
cross documents, and a repeat within one document stays.  A null text is empty.
Documents with equal ids are not earlier than each other; one without an id
comes after all others.  Texts under 50 bytes stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.blocks import by_part, in_order, packed, part_count, rest_of, text_blocks, unpacked
from mentionlab.llm.words import PIECE_BYTES, mix, pieces, utf8
from mentionlab.session import ship_package

LENGTH = 50
TRIGGER = 24
_REACH = LENGTH - TRIGGER + 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LAST_ID = np.iinfo(np.int64).max
_SORTED_STRINGS = 1 << 17


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), n, 2**64))


def _phrases(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of texts end to end: first byte, number of 50-byte strings, and the trigger's hash."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    one = mix(np.arange(1, 257, dtype=np.uint64))[data]
    rolled = {1: one}
    for size in (1, 2, 4, 8):
        half = rolled[size]
        rolled[2 * size] = half[:-size] * _power(size) + half[size:]
    hashes = mix(rolled[16][:-8] * _power(8) + rolled[8][16:])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    for size in (1, 2, 4, 8):
        least = np.minimum(least[:-size], least[size:])
    least = np.minimum(least[:n], least[_REACH - 16:][:n])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    place = np.arange(n)
    whole = np.zeros(n + 1, np.int64)
    first, end = np.minimum(starts[:-1], n), np.clip(starts[1:] - LENGTH + 1, 0, n)
    np.add.at(whole, first[first < end], 1)
    np.add.at(whole, end[first < end], -1)
    inside = np.cumsum(whole[:-1]) > 0
    new = inside.copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | ~inside[:-1]
    new[first[first < end]] = True
    at = np.flatnonzero(new)
    counts = np.add.reduceat(inside.astype(np.int64), at) if len(at) else np.empty(0, np.int64)
    return at, counts, hashes[trigger[at]]


def _parsed(texts: pa.Array):
    """For each piece of a block: its first row, bytes, text starts and phrases."""
    for first, last in pieces(texts):
        data, starts = utf8(texts.slice(first, last - first))
        yield first, data, starts, *_phrases(data, starts)


def _triggers(parts: int):
    def of(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        found = [x[5] for x in _parsed(in_order(block)["text"].chunk(0))]
        keys = np.concatenate(found) if found else np.empty(0, np.uint64)
        order, bounds = by_part(keys, parts)
        # The part and 32 more bits: a chance match only sends a phrase on to the exact step.
        short = (keys[order] >> np.uint64(32)).astype(np.uint32)
        return pa.table([pa.array([key[0].as_py()] * parts, pa.int32()), pa.array(range(parts), pa.int32()),
                         *packed([short], bounds)], ["block", "part", "triggers"])
    return of


def _repeated(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
    keys, counts = unpacked(asked["triggers"], np.uint32)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    repeats = np.zeros(len(keys), np.uint8)
    repeats[order] = same[1:] | same[:-1]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return pa.table([asked["block"], asked["part"], *packed([repeats], bounds)], ["block", "part", "repeats"])


_PHRASE_SCHEMA = "block int, part int, ids binary, rows binary, starts binary, counts binary, bytes binary"


def _repeated_phrases(parts: int):
    def of(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_order(block)
        ids = block["doc_id"].fill_null(_LAST_ID).to_numpy()
        found = list(_parsed(block["text"].chunk(0))) if len(block) else []
        keys = np.concatenate([x[5] for x in found]) if found else np.empty(0, np.uint64)
        order, bounds = by_part(keys, parts)
        repeats = np.zeros(len(keys), bool)
        repeats[order] = unpacked(answers.sort_by("part")["repeats"], bool)[0]
        rows, starts, counts, chosen, texts, done = [], [], [], [], [], 0
        for first, data, begins, at, n, hashes in found:
            keep = repeats[done:done + len(at)]
            done += len(at)
            at, n = at[keep], n[keep]
            row = np.searchsorted(begins, at, side="right") - 1
            rows.append(row + first)
            starts.append(at - begins[row])
            counts.append(n)
            chosen.append(hashes[keep])
            texts.append(data[_ranges(at, n + LENGTH - 1)])
        if not sum(map(len, rows)):
            return pa.table([[], [], [], [], [], [], []], pa.schema([
                ("block", pa.int32()), ("part", pa.int32()), *((x, pa.binary()) for x in ("ids", "rows", "starts", "counts", "bytes"))]))
        rows, starts, counts, chosen, data = map(np.concatenate, (rows, starts, counts, chosen, texts))
        order, bounds = by_part(chosen, parts)
        ends = np.cumsum(counts + LENGTH - 1)
        sizes = (counts + LENGTH - 1)[order]
        data = data[_ranges(ends[order] - sizes, sizes)]
        cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        columns = packed([ids[rows[order]], rows[order].astype(np.int32), starts[order].astype(np.int32),
                          counts[order].astype(np.uint8)], bounds)
        return pa.table([pa.array([key[0].as_py()] * parts, pa.int32()), pa.array(range(parts), pa.int32()), *columns,
                         *packed([data], cuts)], ["block", "part", "ids", "rows", "starts", "counts", "bytes"])
    return of


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _first_documents(data: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each 50-byte string of the dictionary, the least id of a document that holds it."""
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    suffixes = np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    first = np.empty(len(order), np.int64)
    first[order] = least[np.cumsum(new) - 1]
    return first


def _string_groups(hashes: np.ndarray, counts: np.ndarray):
    """Phrases in groups that keep equal hashes together, each with a bounded number of strings if it can."""
    order = np.argsort(hashes, kind="stable")
    total = np.cumsum(counts[order])
    new = np.flatnonzero(np.diff(hashes[order])) + 1
    start = 0
    while start < len(order):
        limit = (total[start - 1] if start else 0) + _SORTED_STRINGS
        end = np.searchsorted(total, limit, side="right")
        nearest = new[np.searchsorted(new, end, side="right") - 1] if len(new) and new[0] <= end else 0
        if end >= len(order):
            nearest = len(order)
        elif nearest <= start:
            later = new[new > start]
            nearest = later[0] if len(later) else len(order)
        yield order[start:nearest]
        start = nearest


def _covered(key: tuple[pa.Scalar, ...], phrases: pa.Table) -> pa.Table:
    """For each phrase with strings of earlier documents: block, row, first byte, and a bit for each string."""
    block = np.repeat(phrases["block"].to_numpy(), [len(x.as_buffer()) for x in phrases["counts"]])
    ids, rows, starts, counts, data = (
        unpacked(phrases[name], kind)[0] for name, kind in
        (("ids", np.int64), ("rows", np.int32), ("starts", np.int32), ("counts", np.uint8), ("bytes", np.uint8)))
    counts = counts.astype(np.int64)
    sizes = counts + LENGTH - 1
    at = np.cumsum(sizes) - sizes
    bits = np.zeros(len(ids), np.uint32)
    if len(ids):
        trigger, whole = _identities(data, at, sizes)
        for group in _string_groups(trigger, counts):
            _, entry, phrase = np.unique(whole[group], return_index=True, return_inverse=True)
            least = np.full(len(entry), _LAST_ID)
            np.minimum.at(least, phrase, ids[group])
            n = counts[group][entry]
            first = _first_documents(data, _ranges(at[group][entry], n), np.repeat(least, n))
            begin = np.cumsum(n) - n
            own = counts[group]
            earlier = first[_ranges(begin[phrase], own)] < np.repeat(ids[group], own)
            place = _ranges(np.zeros(len(own), np.int64), own)
            heads = np.cumsum(own) - own
            bits[group] = np.add.reduceat(earlier.astype(np.uint32) << place.astype(np.uint32), heads)
    hit = np.flatnonzero(bits)
    order = hit[np.argsort(block[hit], kind="stable")]
    blocks, begins = np.unique(block[order], return_index=True)
    return pa.table([pa.array(blocks.astype(np.int32)),
                     *packed([rows[order], starts[order], bits[order]], np.append(begins, len(order)))],
                    ["block", "rows", "starts", "bits"])


def _identities(data: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each phrase's trigger, and of the whole phrase."""
    triggers, wholes = [], []
    values = mix(np.arange(1, 257, dtype=np.uint64))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * LENGTH, _STEP)]), dtype=np.uint64)
    step = PIECE_BYTES // LENGTH
    for low in range(0, len(at), step):
        size, start = sizes[low:low + step], at[low:low + step] - at[low]
        piece = data[at[low]:at[low] + size.sum()]
        place = _ranges(np.zeros(len(size), np.int64), size)
        wholes.append(mix(np.add.reduceat(values[piece] * powers[place], start) + size.astype(np.uint64)))
        first, _, hashes = _phrases(piece, np.append(start, len(piece)))
        triggers.append(hashes[np.searchsorted(first, start)])
    return np.concatenate(triggers), np.concatenate(wholes)


def _cut(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
    block = in_order(block)
    texts = block["text"].chunk(0) if len(block) else pa.array([], pa.string())
    rows, starts, bits = (unpacked(answers[name], kind)[0]
                          for name, kind in (("rows", np.int32), ("starts", np.int32), ("bits", np.uint32)))
    order = np.argsort(rows, kind="stable")
    rows, starts, bits = rows[order], starts[order].astype(np.int64), bits[order]
    kept, removed, spans = [], [], []
    for first, last in pieces(texts):
        data, begins = utf8(texts.slice(first, last - first))
        low, high = np.searchsorted(rows, [first, last])
        change = np.zeros(len(data) + 1, np.int32)
        at = begins[rows[low:high] - first] + starts[low:high]
        for k in range(_REACH):
            hit = at[(bits[low:high] >> np.uint32(k)) & np.uint32(1) == 1] + k
            np.add.at(change, hit, 1)
            np.add.at(change, hit + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        begin = gone.copy()
        begin[1:] &= ~gone[:-1]
        heads = begins[:-1][begins[:-1] < begins[1:]]
        begin[heads] = gone[heads]
        for values, out in ((gone, removed), (begin, spans)):
            total = np.concatenate([[0], np.cumsum(values)])
            out.append(total[begins[1:]] - total[begins[:-1]])
        total = np.concatenate([[0], np.cumsum(~gone)])
        kept.append(packed([data[~gone]], total[begins])[0])
    joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (removed, spans)]
    return pa.table([block["doc_id"], pa.chunked_array(kept, pa.binary()), *map(pa.array, joined), rest_of(block)],
                    ["doc_id", "kept", "n_removed", "n_spans", "rest"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, kept, n_removed, n_spans, rest): each text's remaining bytes and what was removed.

    ``rest`` is a struct of the other columns of ``docs``, null if there are none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = part_count(spark)
    blocks = text_blocks(docs, per_partition=2)
    texts = blocks.groupBy("block")
    asked = texts.applyInArrow(_triggers(parts), "block int, part int, triggers binary")
    answers = asked.groupBy("part").applyInArrow(_repeated, "block int, part int, repeats binary")
    phrases = texts.cogroup(answers.groupBy("block")).applyInArrow(_repeated_phrases(parts), _PHRASE_SCHEMA)
    covered = phrases.groupBy("part").applyInArrow(_covered, "block int, rows binary, starts binary, bits binary")
    rest = blocks.schema["rest"].dataType.simpleString()
    return texts.cogroup(covered.groupBy("block")).applyInArrow(
        _cut, f"doc_id bigint, kept binary, n_removed bigint, n_spans bigint, rest {rest}")


def remove_repeats(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """The documents without their repeated passages; characters that were cut in half go as well.

    Texts of which nothing is left stay as empty texts, or go if ``keep_emptied`` is false.
    ``n_chars``, if there, is counted anew.
    """
    kept = find_repeats(docs)
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    clean = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    if not keep_emptied:
        kept = kept.filter((F.col("n_removed") == 0) | (clean != ""))
    new = {"doc_id": F.col("doc_id"), "text": clean, "n_chars": F.length(clean).cast("long")}
    return kept.select(*[new.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def suffix_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
