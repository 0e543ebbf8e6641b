"""Ranked lexical search: the best documents of a corpus for each query text.

Documents are indexed once: their terms as hashes with how often each occurs.
A task reads the index in blocks of documents and builds for each block the
lists of the query terms.  Each query first adds up its short lists, term at a
time, into one accumulator for each document.  The accumulators are then one
more list with a known highest value beside the long lists, and documents are
taken in order, a small range at a time: a range is skipped when the highest
values of its lists together cannot reach the worst of the best documents found
so far.  These carry over from block to block, so that later ones are mostly
skipped.  A task returns its best for each query, and a ranking over all tasks
gives the result.

A term is a run of letters, digits and characters outside ASCII; only A-Z are
lower-cased.  Scores are integers from term frequency, document length and the
rarity of the term.  A null or empty text has no terms; a row without terms
counts in no statistic and is never found.  Equal scores go by document id,
those without one last; rows that repeat an id are ranked each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mentionlab.llm.words import Words, pieces, term_runs
from mentionlab.session import scratch_path, ship_package

BEST = 20
QUERIES_AT_ONCE = 5_000
"""Queries sent to the tasks together; more are searched in several passes over the index."""
RANGE = 128
"""Documents of a block that are skipped or scored together."""
SHORT_SHARE = 16
"""A list is short if it holds fewer than one in so many of the block's documents."""

INDEX = "n_terms bigint, terms array<bigint>, times array<int>"


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def counted_terms(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms with how often they occur, and where each text's ends."""
    doc = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    order = np.lexsort((found.hashes, doc))
    doc, terms = doc[order], found.hashes[order].view(np.int64)
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (terms[1:] != terms[:-1]))[:len(doc)])
    times = np.diff(np.append(first, len(doc))).astype(np.int32)
    return terms[first], times, np.searchsorted(doc[first], np.arange(len(found.bounds)))


def index_terms(docs: DataFrame, key: str) -> DataFrame:
    """Rows (key, n_terms, terms, times) for the texts that have terms."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch["text"]):
                part = batch.slice(start, end - start)
                found = term_runs(part["text"])
                terms, times, ends = counted_terms(found)
                yield pa.RecordBatch.from_arrays(
                    [part[key], pa.array(np.diff(found.bounds)), _lists(terms, ends), _lists(times, ends)],
                    [key, "n_terms", "terms", "times"])

    return docs.select(key, "text").mapInArrow(rows, f"{key} {dict(docs.dtypes)[key]}, {INDEX}").filter("n_terms > 0")


class Queries:
    """Query texts as numbers of the terms that the corpus holds, with the weights of these."""

    def __init__(self, terms: list[np.ndarray], known: dict[int, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.vocabulary = np.array(sorted(known), np.int64)
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known[x] + 1)))
                                 for x in self.vocabulary.tolist()], np.int64)
        self.terms = []
        for wanted in terms:
            wanted = wanted[np.isin(wanted, self.vocabulary)]
            self.terms.append(np.unique(np.searchsorted(self.vocabulary, wanted), return_counts=True))


class Block:
    """The lists of all query terms over a block of documents, which are numbered in the order of ties."""

    def __init__(self, queries: Queries, n: np.ndarray, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray):
        self.size = len(n)
        doc = np.repeat(np.arange(len(n)), sizes)
        place = np.searchsorted(queries.vocabulary, terms)
        held = queries.vocabulary[np.minimum(place, len(queries.vocabulary) - 1)] == terms
        doc, place, times = doc[held], place[held], times[held].astype(np.int64)
        length = 100 - 25 + 25 * n * queries.n_docs // queries.n_terms
        worth = queries.weights[place] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
        order = np.argsort(place, kind="stable")
        self.doc, self.worth = doc[order], worth[order]
        self.starts = np.searchsorted(place[order], np.arange(len(queries.vocabulary) + 1))
        # The highest value of each list in each range of documents.
        self.ranges = -(-self.size // RANGE)
        self.highest = np.zeros((len(queries.vocabulary), self.ranges), np.int64)
        cell = place[order] * self.ranges + self.doc // RANGE
        if len(cell):
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            self.highest.ravel()[cell[first]] = np.maximum.reduceat(self.worth, first)

    def best(self, terms: np.ndarray, repeats: np.ndarray, worst: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among a query's best k, given the worst score that these have so far."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        short = sizes * SHORT_SHARE < self.size
        sums = np.zeros(self.ranges * RANGE, np.int64)
        for term, times in zip(terms[short].tolist(), repeats[short].tolist()):
            held = slice(self.starts[term], self.starts[term + 1])
            sums[self.doc[held]] += times * self.worth[held]
        long, times = terms[~short], repeats[~short]
        bound = sums.reshape(-1, RANGE).max(1) + times @ self.highest[long]
        docs, scores = [], []
        top = np.empty(0, np.int64)
        for number in np.flatnonzero(bound >= max(worst, 1)).tolist():
            if bound[number] < worst:
                continue
            start = number * RANGE
            score = sums[start:start + RANGE].copy()
            for term, n in zip(long.tolist(), times.tolist()):
                left, right = self.starts[term], self.starts[term + 1]
                left, right = left + np.searchsorted(self.doc[left:right], (start, start + RANGE))
                score[self.doc[left:right] - start] += n * self.worth[left:right]
            good = np.flatnonzero(score >= max(worst, 1))
            docs.append(good + start)
            scores.append(score[good])
            top = np.sort(np.concatenate([top, score[good]]))[-k:]
            if len(top) == k:
                worst = max(worst, int(top[0]))
        return (np.concatenate(docs), np.concatenate(scores)) if docs else (top, top)


def _search(index: DataFrame, key: str, queries: Queries, k: int) -> DataFrame:
    """Each task's best k documents for each query: (query, key, score)."""
    sent = index.sparkSession.sparkContext.broadcast(queries)
    id_type = dict(index.dtypes)[key]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best, kind = sent.value, {}, None
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([(key, "ascending")]).combine_chunks()
            ids, kind = table[key].combine_chunks(), table.schema.field(key).type
            terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
            block = Block(asked, table["n_terms"].to_numpy(), terms.flatten().to_numpy(), times.flatten().to_numpy(),
                          terms.value_lengths().to_numpy())
            for number, (wanted, repeats) in enumerate(asked.terms):
                before = best.get(number, [])
                docs, scores = block.best(wanted, repeats, before[-1][0] if len(before) == k else 0, k)
                if len(docs):
                    order = np.lexsort((docs, -scores))[:k]
                    new = zip(scores[order].tolist(), ids.take(pa.array(docs[order])).to_pylist())
                    best[number] = sorted([*before, *new], key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        found = [(number, doc, score) for number, rows in best.items() for score, doc in rows]
        if found:
            number, doc, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(doc, kind), pa.array(score, pa.int64())],
                                             ["query", key, "score"])

    return index.mapInArrow(rows, f"query bigint, {key} {id_type}, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = BEST, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each query (item_id, text) its k best documents (doc_id, text).

    Documents with a score of 0 are left out, and so are queries without any
    other.  The queries are read by the driver, a fixed number at a time.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "search-index")
    index_terms(docs, "doc_id").write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    asked = spark.createDataFrame([], f"item_id {dict(queries.dtypes)['item_id']}, rank int, "
                                      f"doc_id {dict(docs.dtypes)['doc_id']}, score bigint")
    waiting, passes = queries.select("item_id", "text").toLocalIterator(), []
    while n_docs and (some := [row for _, row in zip(range(queries_at_once), waiting)]):
        found = term_runs(pa.array([row["text"] for row in some], pa.string()))
        terms = [found.hashes[i:j].view(np.int64) for i, j in zip(found.bounds[:-1], found.bounds[1:])]
        wanted = spark.createDataFrame([(x,) for x in np.unique(np.concatenate(terms)).tolist()], "term bigint")
        held = dict(index.select(F.explode("terms").alias("term")).join(F.broadcast(wanted), "term")
                    .groupBy("term").count().collect())
        if not held:
            continue
        best = _search(index, "doc_id", Queries(terms, held, n_docs, n_terms), k)
        ids = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(some)],
                                    f"query bigint, item_id {dict(queries.dtypes)['item_id']}")
        order = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        passes.append(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                      .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    for some in passes:
        asked = asked.unionAll(some)
    return asked


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for the text of each benchmark item."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
