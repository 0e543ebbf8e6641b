"""Exact similarity join of documents by their word shingles.

Two documents link when the Jaccard similarity of their sets of three-word
shingles is at least 90 %.  The join skips work by how sets relate:

1. A shingle that no other text has cannot be shared.  If a set has more of
   them than a link allows, no document is like it, and it needs no comparison.
2. Equal sets are one set from here on.
3. A set's shingles are listed from rare to common.  Linked sets share one of
   the first few, so sets that share one form a neighbourhood, and all other
   list positions are skipped.  Within it, a shingle's list is ordered by how
   much of each set lies behind the shingle's position; a set reads the list only
   as far as enough is left for a link.
4. Each set is compared with one set of its neighbourhood, the pivot.  Sets
   that link to it are in one class already.  For the others, the overlaps with
   the pivot bound the overlap with every further set from both sides; only
   where the bounds leave it open are two sets compared.

The result is exact: a document's class is the least id reachable by links.
Null and empty texts, and those of white space, have no shingles and no links;
texts under three words are one shingle.  Repeated rows are in one class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.llm.blocks import by_part, in_order, packed, part_count, text_blocks, unpacked
from mentionlab.llm.components import components
from mentionlab.llm.row_keys import row_key
from mentionlab.llm.words import mix, pieces, shingles, words
from mentionlab.session import drop_scratch, scratch_path, ship_package

SHINGLE_WORDS = 3
PERCENT = 90
CHUNK_SETS = 1_000


def _least_overlap(one, other, percent: int):
    """The least intersection of two linked sets of these sizes."""
    return -(-percent * (one + other) // (100 + percent))


def _sets(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of an ordered block, end to end, and where each text's start."""
    found, counts = [np.empty(0, np.uint64)], []
    texts = block["text"].chunk(0) if len(block) else pa.array([], pa.string())
    for start, end in pieces(texts):
        hashes, bounds = shingles(words(texts.slice(start, end - start)), size)
        for low, high in zip(bounds[:-1], bounds[1:]):
            found.append(np.unique(hashes[low:high]))
            counts.append(len(found[-1]))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def _asked(parts: int, size: int):
    def of(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys, _ = _sets(in_order(block), size)
        order, bounds = by_part(keys, parts)
        # 32 bits and the part: shingles that share them only look more common than they are.
        short = (keys[order] >> np.uint64(32)).astype(np.uint32)
        return pa.table([pa.array([key[0].as_py()] * parts, pa.int32()), pa.array(range(parts), pa.int32()),
                         *packed([short], bounds)], ["block", "part", "keys"])
    return of


def _commonness(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
    """How many texts have each shingle, as eight times the logarithm to base two; 0 for one text."""
    keys, sizes = unpacked(asked["keys"], np.uint32)
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    level = np.minimum(np.round(8 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table([asked["block"], asked["part"], *packed([level[number]], bounds)], ["block", "part", "levels"])


def _linkable(parts: int, size: int, percent: int):
    """Each document's set: its size, identity and, if it can have links, its shingles from rare to common."""
    def of(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_order(block)
        keys, bounds = _sets(block, size)
        order, _ = by_part(keys, parts)
        levels = np.empty(len(keys), np.uint8)
        levels[order] = unpacked(answers.sort_by("part")["levels"], np.uint8)[0]
        identity, elements = [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            own, level = keys[low:high], levels[low:high]
            identity.append(np.array([own.sum(), mix(own).sum()]).tobytes() if len(own) else None)
            shared = np.count_nonzero(level)
            fits = len(own) and 100 * shared >= percent * len(own)
            elements.append(own[np.lexsort([own, level])].tobytes() if fits else None)
        return pa.table([block["doc_id"], pa.array(np.diff(bounds)), pa.array(identity, pa.binary()),
                         pa.array(elements, pa.binary())], ["doc_id", "n_shingles", "set", "elements"])
    return of


def _overlap(one: str, other: str) -> Column:
    """How many shingles two sets share."""
    @F.arrow_udf("int")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        both = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(a, b))
        return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in both], pa.int32())

    return of(one, other)


def _compared(percent: int):
    """Links between the sets of a chunk that are not linked to the pivot and those of another chunk."""
    def of(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        open_rows = np.flatnonzero(chunk["asks"].to_numpy())
        others = np.flatnonzero(~chunk["asks"].to_numpy())
        names = chunk["set"].to_pylist()
        size, pivot, held = (chunk[c].to_numpy().astype(np.int64) for c in ("size", "pivot_size", "overlap"))
        elements = [np.frombuffer(x.as_buffer(), np.uint64) for x in chunk["elements"]]
        # Only sets that share one of their first, rare shingles can be linked.
        rare = [x[:len(x) - -(-percent * len(x) // 100) + 1] for x in elements]
        elements = [np.sort(x) for x in elements]
        listed = np.concatenate([rare[j] for j in others]) if len(others) else np.empty(0, np.uint64)
        holder = np.repeat(np.arange(len(others)), [len(rare[j]) for j in others])
        # Two sets whose first common shingle has position b in the second share at most size - b.  That is enough
        # for a link with a first set of at most behind / percent shingles.
        position = np.concatenate([np.arange(len(rare[j])) for j in others]) if len(others) else np.empty(0, np.int64)
        behind = 100 * size[others[holder]] - (100 + percent) * position
        order = np.lexsort([-behind, listed])
        listed, holder, behind = listed[order], holder[order], -behind[order]
        # Rows of one class have one number; links within a class add nothing and are not looked for.
        numbers = {name: k + 1 for k, name in enumerate(dict.fromkeys(names))}
        group = np.where(chunk["linked"].to_numpy(), 0, [numbers[name] for name in names])
        found = []
        for i in open_rows:
            from_, to = (np.searchsorted(listed, rare[i], side) for side in ("left", "right"))
            near = np.unique(np.concatenate([
                holder[a:a + np.searchsorted(behind[a:b], -percent * size[i], "right")]
                for a, b in zip(from_, to) if a < b] or [holder[:0]]))
            near = near[group[others[near]] != group[i]]
            sizes, shared = size[others[near]], held[others[near]]
            need = _least_overlap(size[i], sizes, percent)
            most = np.minimum(held[i], shared) + np.minimum(size[i] - held[i], sizes - shared)
            surely = held[i] + shared - pivot[i] >= need
            for k in np.flatnonzero(most >= need):
                j = others[near[k]]
                if group[i] == group[j]:
                    continue
                if surely[k] or len(np.intersect1d(elements[i], elements[j], assume_unique=True)) >= need[k]:
                    found.append((names[i], names[j]))
                    group[group == group[j]] = group[i]
        return pa.table([pa.array([x for x, _ in found], pa.binary()), pa.array([x for _, x in found], pa.binary())],
                        ["a", "b"])
    return of


def _stored(rows: DataFrame, name: str, passing: list[str] | None = None) -> DataFrame:
    """The rows, written and read again; the path of a table that the result won't read goes into ``passing``."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    if passing is not None:
        passing.append(path)
    return rows.sparkSession.read.parquet(path)


def _set_links(sets: DataFrame, percent: int, passing: list[str]) -> DataFrame:
    """Links (a, b) that connect the same distinct sets as all links do; sets: (set, size, elements)."""
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    hexed = F.hex(F.substring("elements", F.lit(1), (8 * first).cast("int")))
    rare = sets.select("set", F.explode(F.regexp_extract_all(hexed, F.lit("(.{16})"), F.lit(1))).alias("shingle"))
    rare = _stored(rare, "rare-shingles", passing)
    least = rare.groupBy("shingle").agg(F.min("set").alias("b"), F.count("*").alias("n")).filter("n > 1")
    near = components(rare.join(least, "shingle").select(F.col("set").alias("a"), "b"))
    members = _stored(sets.join(near.withColumnsRenamed({"id": "set", "root": "near"}), "set"), "neighbours", passing)
    # The pivot is the set with the most copies, or else the least one.
    pivots = members.groupBy("near").agg(
        F.max_by(F.struct("set", "size", "elements"), F.struct("copies", "set")).alias("pivot"), F.count("*").alias("n"))
    against = members.join(pivots, "near").select(
        "near", "set", "size", "elements", "n", F.col("pivot.set").alias("pivot"), F.col("pivot.size").alias("pivot_size"),
        _overlap("elements", "pivot.elements").alias("overlap"))
    need = F.ceil(F.lit(percent) * (F.col("size") + F.col("pivot_size")) / (100 + percent))
    against = _stored(against.withColumn("linked", F.col("overlap") >= need), "against-pivot", passing)
    to_pivot = against.filter("linked and set != pivot").select(F.col("set").alias("a"), F.col("pivot").alias("b"))
    # Sets that the pivot leaves open meet all others of the neighbourhood, chunk by chunk.
    open_count = against.filter("not linked").groupBy("near").agg(F.count("*").alias("n_open"))
    split = against.join(open_count, "near")
    chunks, open_chunks = (F.ceil(F.col(c) / CHUNK_SETS).cast("int") for c in ("n", "n_open"))
    own = F.xxhash64("set")
    every = F.sequence(F.lit(0), chunks - 1)
    asking = (split.filter("not linked").withColumn("asks", F.lit(True))
              .withColumn("i", F.pmod(own, open_chunks)).withColumn("j", F.explode(every)))
    asked = (split.withColumn("asks", F.lit(False)).withColumn("j", F.pmod(own, chunks))
             .withColumn("i", F.explode(F.sequence(F.lit(0), open_chunks - 1))))
    pairs = asking.select(*(c := ["near", "i", "j", "set", "size", "elements", "pivot_size", "overlap", "linked", "asks"])
                          ).unionAll(asked.select(*c))
    # One key for all three: dealt by neighbourhood alone, all chunks of a large one would be in one task.
    pairs = pairs.withColumn("chunks", F.struct("near", "i", "j"))
    found = pairs.groupBy("chunks").applyInArrow(_compared(percent), "a binary, b binary")
    return to_pivot.unionAll(found)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``docs``; ids are numbers or text."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ship_package(spark)
    parts = part_count(spark)
    texts = text_blocks(docs.select("doc_id", "text")).groupBy("block")
    asked = texts.applyInArrow(_asked(parts, shingle_words), "block int, part int, keys binary")
    answers = asked.groupBy("part").applyInArrow(_commonness, "block int, part int, levels binary")
    rows = _stored(texts.cogroup(answers.groupBy("block")).applyInArrow(
        _linkable(parts, shingle_words, percent), f"doc_id {id_type}, n_shingles bigint, set binary, elements binary"), "sets")
    shared, passing = rows.filter("elements is not null"), []
    sets = _stored(shared.groupBy("set").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"),
        F.first("elements").alias("elements")), "distinct-sets", passing)
    classes = components(_set_links(sets.select("set", "copies", "size", "elements"), percent, passing))
    roots = sets.select("set", "first").join(classes.withColumnRenamed("id", "set"), "set", "left")
    least = roots.groupBy(F.coalesce("root", "set").alias("root")).agg(F.min("first").alias("component_id"))
    known = _stored(roots.select("set", F.coalesce("root", "set").alias("root")).join(least, "root")
                    .select("set", "component_id"), "classes")
    drop_scratch(spark, *passing)
    linked = shared.select("doc_id", "n_shingles", "set").join(known, "set").drop("set")
    alone = rows.filter("elements is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def jaccard_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class, one with the least id; its columns are unchanged.

    Rows are told apart by id and text: different texts that share an id are
    each kept, and of rows that repeat both, one is.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"))
    found = similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, percent)
    kept = found.filter("component_id = doc_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
