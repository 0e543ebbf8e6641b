"""Exact operators compared with plain Python on small made-up rows."""

import collections
import random
import re

from pyspark.sql import functions as F

from mentionlab.llm.components import components
from mentionlab.llm.decontamination import MASKS, drop_leaks, find_leaks
from mentionlab.llm.jaccard_join import keep_one_of_each, similar_documents
from mentionlab.llm.suffix_dedup import find_repeats, remove_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def kept_bytes(rows, size=50):
    """What is left of each (id, text) when strings of documents with smaller ids go."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - size + 1):
            key = data[k:k + size]
            first[key] = min(first.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - size + 1):
            if first[data[k:k + size]] < (float("inf") if doc_id is None else doc_id):
                gone[k:k + size] = [True] * size
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def test_repeats_equal_brute_force(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = [(r["doc_id"], bytes(r["kept"])) for r in find_repeats(odd_docs).collect()]
    assert sorted(found, key=repr) == kept_bytes(rows)


def test_removal_keeps_columns_and_whole_characters(spark, odd_docs, no_docs):
    cleaned = remove_repeats(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0
    # Made-up texts that share all but the first byte of a two-byte character.
    tail = "é" * 60
    docs = spark.createDataFrame([(1, "a" + tail), (2, "bà" + tail)], "doc_id bigint, text string")
    texts = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert texts[1] == "a" + tail and texts[2] == "bà"


def classes(rows, size, percent):
    sets = []
    for _, text in rows:
        found = words_of(text)
        whole = {tuple(found)} if found else set()
        sets.append({tuple(found[k:k + size]) for k in range(len(found) - size + 1)} or whole)
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = collections.defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        least[g] += [] if doc_id is None else [doc_id]
    return sorted(((d, len(s), min(least[g], default=None) if s else d)
                   for (d, _), s, g in zip(rows, sets, group)), key=repr)


def test_similar_documents_equal_brute_force(spark, odd_docs, no_docs):
    base = [f"t{k}" for k in range(80)]
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    # Chains of near copies: each step changes a few more words than the last.
    for k in range(40):
        changed = list(base)
        for step in range(k % 8):
            changed[(7 * step + k // 8) % 80] = f"c{step}"
        rows.append((100 + k, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size, percent in ((3, 90), (5, 80)):
        found = sorted((tuple(r) for r in similar_documents(docs, size, percent).collect()), key=repr)
        assert found == classes(rows, size, percent)
    assert similar_documents(no_docs).count() == 0


def test_one_document_of_each_class_stays(odd_docs, no_docs):
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == [1, 2, 4, 5, 6, 7, 8, 9, None]
    assert keep_one_of_each(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(90, 91), (91, 91), (None, 3)], "a int, b int")
    found = dict(map(tuple, components(links).collect()))
    assert found == {k: 0 for k in range(51)} | {90: 90, 91: 90}


def test_leaks_with_replaced_words_are_found(spark, odd_docs, no_docs):
    item = [f"q{k}" for k in range(24)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, "five words are quite enough"), (3, None), (4, "too short"), (None, "no id " * 9)],
        "item_id bigint, text string")
    changed = [w if k % 9 else "changed" for k, w in enumerate(item)]
    docs = spark.createDataFrame(
        [(1, "so " + " ".join(item).upper() + " end"), (2, "a b " + " ".join(changed)), (3, " ".join(item[::2])),
         (4, "Five words are quite enough"), (5, "too short"), (5, None), (None, " ".join(item))],
        "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): 24, (2, 1): 21, (4, 2): 5, (5, 4): 2}
    assert find_leaks(docs, benchmark, least_words=3).count() == 3
    left = drop_leaks(odd_docs, benchmark)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    assert drop_leaks(no_docs, benchmark).count() == 0
    assert sorted(map(tuple, drop_leaks(docs, benchmark).collect()), key=repr) == [
        (3, " ".join(item[::2])), (5, "too short"), (5, None)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_no_leak_with_half_of_its_words_is_missed(spark):
    # Made-up words; which of them are replaced is random, down to the least share.
    chance, items, docs = random.Random(5), [], []
    for size in (10, 15, 20, 30):
        for k in range(100):
            words = [f"w{size}x{k}x{i}" for i in range(size)]
            gone = set(chance.sample(range(size), size // 2)) if k else {3, 5}
            items.append((len(items), " ".join(words)))
            docs.append((len(docs), "before it " + " ".join("new" if i in gone else w for i, w in enumerate(words))))
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(len(items))]


def test_every_pattern_of_half_equal_words_has_a_seed():
    def most_without(size):
        """The most equal words in so many places that no mask fits."""
        best = {(): 0}  # by which of the last five places are equal
        for _ in range(size):
            after = {}
            for last, n in best.items():
                for equal in (False, True):
                    held = [k for k, x in enumerate((*last, equal)) if x]
                    at = len(last)
                    if equal and any(tuple(k - a for k in (a, b, at)) in MASKS for a in held for b in held if a < b < at):
                        continue
                    key = (*last, equal)[-5:]
                    after[key] = max(after.get(key, 0), n + equal)
            best = after
        return max(best.values())

    assert all(most_without(size) < (size + 1) // 2 for size in range(9, 120))


def test_short_items_are_found_whole(spark):
    items = ["yes", "very well", "so be it", "that is not all"]
    texts = ["Yes we do", "very, well", "it went very well", "so be it then, that is not all", "so let it be", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (2, 1), (3, 2), (3, 3)]


def test_stages_take_any_columns_and_repeated_ids(spark):
    # Made-up rows: two texts share an id, and columns have names that the stages use themselves.
    item = " ".join(f"q{k}" for k in range(20))
    other = " ".join(f"z{k}" for k in range(40))
    rows = [(1, item, {"a": 1}, True), (1, other, {"b": 2}, None), (1, other, {"b": 3}, None), (-2, other + " end", None, False),
            (None, "so " + item, {}, True), (None, None, None, None), (7, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row map<string,int>, leaked boolean").withColumn("key", F.lit(1))
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(
        [(1, item), (-2, other + " end"), (None, None), (7, "")], key=repr)
    left = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert left.schema == docs.schema
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=repr) == sorted(
        [(1, other), (1, other), (-2, other + " end"), (None, None), (7, "")], key=repr)


def test_excerpts_of_long_items_are_found(spark):
    # Made-up words.  Twelve in a row are too few, and so are thirteen that are spread out.
    item = [f"w{k}" for k in range(300)]
    texts = [item[100:200], item[10:39], item[287:], item[:12],
             [w if k % 3 == 0 else "new" for k, w in enumerate(item[:60])],
             [w if k % 2 == 0 else "new" for k, w in enumerate(item[:25])]]
    docs = spark.createDataFrame([(k, "so " + " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:59]))], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): 100, (1, 1): 29, (1, 2): 29, (2, 1): 13, (5, 1): 13, (5, 2): 13}


def test_only_documents_emptied_by_removal_go(spark):
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, passage), (2, passage), (3, ""), (4, None)], "doc_id bigint, text string")
    left = remove_repeats(docs, keep_emptied=False).collect()
    assert sorted(r["doc_id"] for r in left) == [1, 3, 4]
    assert remove_repeats(docs).count() == 4
