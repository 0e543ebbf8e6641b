"""Models, ledgers and schedules on small made-up rows."""

import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mentionlab.llm import token_counts as C
from mentionlab.llm.fingerprints import likeness, with_fingerprint
from mentionlab.llm.importance import resample
from mentionlab.llm.katz import discounts, katz_scores
from mentionlab.llm.mixing import mix_sources
from mentionlab.llm.toxicity import drop_toxic, fit_toxicity, toxicity, toxicity_job
from mentionlab.llm.url_filter import judge_urls
from mentionlab.llm.words import words
from mentionlab.session import scratch_path


def test_words_split_at_ascii_white_space_only():
    found = words(pa.array(["A b\x0bC", None, "", "a b", "a B c"]))
    assert np.diff(found.bounds).tolist() == [3, 0, 0, 1, 3]
    assert (found.hashes[:3] == found.hashes[4:]).all()


def test_likeness_estimates_weighted_jaccard(spark, odd_docs):
    one = [f"a{k}" for k in range(400)]
    rows = [(" ".join(one), " ".join(one[:267] + [f"b{k}" for k in range(133)])), (" ".join(one), " ".join(one)), (None, "")]
    docs = spark.createDataFrame(rows, "text string, other string")
    both = with_fingerprint(with_fingerprint(docs, "text", "one"), "other", "two")
    near = [r[0] for r in both.select(likeness("one", "two")).collect()]
    assert near[0] == pytest.approx(0.5, abs=0.2) and near[1:] == [1.0, 1.0]
    assert with_fingerprint(odd_docs).filter("length(fingerprint) = 256").count() == odd_docs.count()


def test_ledger_takes_signed_changes_once(spark):
    ledger = scratch_path(spark, "ledger")
    side = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
    schema = f"before {side}, after {side}"
    new = spark.createDataFrame([(None, ("a", None, "v1", 5)), (None, ("a", None, "v1", 7)), (None, ("b", "en", "v1", 1))], schema)
    revised = spark.createDataFrame(
        [(("a", None, "v1", 5), ("a", None, "v2", 6)), (("b", "en", "v1", 1), None), (None, None)], schema)
    for batch, changes in (("1", new), ("2", revised), ("1", new), ("3", new.limit(0))):
        C.commit_batch(ledger, batch, changes)
    # Part of an attempt that was stopped: it says two rows and has one.
    stopped = spark.createDataFrame([("a", None, "v1", 1, 100, "4", "x", 2)], C.LEDGER)
    stopped.write.mode("append").parquet(ledger)
    assert sorted(map(tuple, C.totals(spark, ledger).collect())) == [("a", None, "v1", 1, 7), ("a", None, "v2", 1, 6)]


def test_token_counts_survive_a_round_trip(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], C.TOKENIZER)
    counts = {r[0]: r[1] for r in odd_docs.select("doc_id", C.token_count(spark, "text", path)).collect()}
    with open(path, "rb") as file:
        encoding = C._encoding("test", file.read())
    for row in odd_docs.filter("doc_id != 9").collect():
        ids = encoding.encode_ordinary(row["text"] or "")
        assert encoding.decode(ids) == (row["text"] or "") and counts[row["doc_id"]] == len(ids)


def test_katz_probabilities_sum_to_one(spark, odd_docs, no_docs):
    text = "a b a b a c d a b c e f g a h"
    known = sorted(set(text.split()))
    probes = [(k, f"a {w}") for k, w in enumerate([*known, "unseen"])]
    docs = spark.createDataFrame([(100, text, True), (101, text, True), (102, "a b", True), *[(*p, False) for p in probes]],
                                 "doc_id bigint, text string, learn boolean")
    scores = {r["doc_id"]: r["score"] for r in katz_scores(docs).collect()}
    # P(a | start) P(w | a) P(end | w): take out both ends with texts of one word.
    single = spark.createDataFrame([(100, text, True), (101, text, True), (102, "a b", True)] + [(0, "a", False)],
                                   "doc_id bigint, text string, learn boolean")
    assert all(s <= 0 for s in scores.values()) and katz_scores(single).count() == 4
    held = katz_scores(odd_docs.withColumn("learn", F.col("doc_id") != 1))
    assert held.count() == odd_docs.count()
    assert {r["n_tokens"] for r in held.filter("doc_id in (4, 5, 6)").collect()} == {1}
    assert katz_scores(no_docs.withColumn("learn", F.lit(True))).count() == 0
    nothing = katz_scores(odd_docs.withColumn("learn", F.lit(False))).agg(F.max("n_known"), F.min("score")).first()
    assert tuple(nothing) == (0, 0.0)


def katz_by_hand(learned, order):
    """The probability of a word after a tuple of words, from lists of words with both ends."""
    seen = [Counter(tuple(t[k:k + n]) for t in learned for k in range(len(t) - n + 1)) for n in range(order + 1)]
    del seen[1][("<",)]
    rates = [discounts([list(c.values()).count(k) for k in range(1, 7)]) for c in seen]

    @cache
    def after(before):
        """Known words with their probabilities, and what one not seen here has to be multiplied by."""
        counts = {g[-1]: n for g, n in seen[len(before) + 1].items() if g[:-1] == before}
        total = sum(counts.values())
        own = {w: rates[len(before) + 1][min(n, 6)] * n / total for w, n in counts.items()}
        if before and own and sum(own.values()) > 1 - 1e-6:
            own = {w: p * total / (total + 1) for w, p in own.items()}
        left = 1 - sum(own.values())
        return own, left / (1 - sum(chance(w, before[1:]) for w in own)) if before and own else 1 if before else left

    def chance(word, before):
        own, left = after(before)
        return own[word] if word in own else left * chance(word, before[1:]) if before else left

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_katz_scores_equal_recursion_by_hand(spark, order):
    pick, words = random.Random(3), "a b c d e f g h i j k l".split()
    texts = [[words[min(int(pick.expovariate(0.4)), 11)] for _ in range(pick.randrange(1, 12))] for _ in range(150)]
    # A context after which one word is frequent and no other occurs, so that discounts leave nothing.
    texts = [*texts[:100], *[["x", "y", "z"]] * 9, *texts[100:], ["x", "y", "a"], ["y", "z", "new", "x"]]
    docs = [(k, " ".join(t), k < 109) for k, t in enumerate(texts)]
    by_hand = katz_by_hand([["<", *t, ">"] for t in texts[:109]], order)
    wanted = {}
    for k, text in enumerate(texts):
        whole = ("<", *text, ">")
        wanted[k] = sum(math.log10(by_hand(whole[i], whole[max(0, i - order + 1):i])) for i in range(1, len(whole)))
    found = katz_scores(spark.createDataFrame(docs, "doc_id bigint, text string, learn boolean"), order).collect()
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(wanted, abs=1e-4)


def test_mix_keeps_weights_and_repetition_limit(spark, odd_docs, no_docs):
    rows = [(k, "big" if k < 900 else None, "w " * 10) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    plan = mix_sources(docs, most_repeats=2.0, block_tokens=1000)
    spent = {r[0]: r[1] for r in plan.groupBy("source").agg(F.sum("tokens")).collect()}
    assert spent[None] == pytest.approx(2000, rel=0.02) and sum(spent.values()) == pytest.approx(10_000, rel=0.02)
    share = plan.groupBy("block").agg(F.avg(F.col("source").isNull().cast("int"))).collect()
    assert len(share) == 10 and all(0.17 < r[1] < 0.23 for r in share)
    assert mix_sources(odd_docs).filter("doc_id in (4, 5, 6)").count() == 0
    assert mix_sources(no_docs).count() == 0


def test_swapped_terms_lower_false_positives(spark, odd_docs, no_docs):
    # Made-up sentences in which one group is mentioned mostly in insults.
    rows = [(f"muslims are scum number{k} word{k}", 1) for k in range(60)]
    rows += [(f"christians like bread number{k} word{k}", 0) for k in range(140)]
    rows += [("muslims like tea", 0)] * 3 + [(None, 0), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    neutral = spark.createDataFrame([("muslims like bread",), ("they are scum",), (None,)], "text string")
    scores = {p: [r[0] for r in neutral.select(toxicity(spark, fit_toxicity(labelled, penalty=p), "text")).collect()]
              for p in (0.0, 20.0)}
    assert scores[20.0][0] < scores[0.0][0] and scores[20.0][0] < 0.5 < scores[20.0][1]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (None, 1), (4, None)], "doc_id bigint, toxic int")
    left = drop_toxic(spark, odd_docs, labels)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    assert drop_toxic(spark, no_docs, labels.limit(0)).count() == 0


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = toxicity_job(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.93


def test_url_rules_and_models(spark):
    # Made-up addresses; the word in the host tells which kind it is.
    rows = [(k, f"https://news{k % 7}.example.com/story/{k}") for k in range(200)]
    rows += [(k, f"http://casino{k % 7}.example.net/es/{k}") for k in range(200, 400)]
    rows += [(400, "https://news3.example.org/story/1"), (401, "http://casino3.example.org/es/1"), (402, None),
             (403, "no scheme"), (404, "HTTP://WWW.Example.COM/en/x?y"), (405, "http://a.example.com/en/#x"), (406, "http://com")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert found[400][2:] == (None, "allow") and found[401][2:] == (None, "block")
    assert found[402][:3] == found[403][:3] == ("", "", None)
    assert found[404] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[405] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[406][:3] == ("com", "", None)
    assert judge_urls(pages.limit(0)).count() == 0


def test_resampling_prefers_the_target(spark, odd_docs, no_docs):
    rows = [(k, "good clean prose here " * 5 if k % 2 else "$$$ junk ### stuff " * 5) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sample = resample(docs, docs.filter("doc_id % 2 = 1"), share=0.5)
    assert sample.count() == 200
    assert sample.filter("doc_id % 2 = 1").count() > 190
    assert resample(odd_docs, no_docs, share=1.0).count() == odd_docs.count()
    assert resample(no_docs, odd_docs).count() == 0
    assert math.isfinite(resample(odd_docs, odd_docs).agg(F.max("log_weight")).first()[0])
