"""Results of the corpus operators compared with their definitions, on made-up rows."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from mentionlab.llm.decontamination import find_leaks
from mentionlab.llm.fingerprints import likeness, with_fingerprint
from mentionlab.llm.katz import katz_scores
from mentionlab.llm.mixing import mix_sources
from mentionlab.llm.url_filter import RULES, judge_urls


def shingle_counts(text, size=5):
    words = text.split()
    return Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


def test_likeness_is_near_the_exact_similarity(spark):
    pick = random.Random(1)
    rows = []
    for k in range(200):
        text = [f"w{pick.randrange(50)}" for _ in range(pick.randint(30, 200))]
        edited = list(text) * pick.choice([1, 1, 2])  # a doubled text has the same shingles with other weights
        for _ in range(pick.randint(0, 10)):
            edited[pick.randrange(len(edited))] = "new"
        a, b = shingle_counts(" ".join(text)), shingle_counts(" ".join(edited))
        rows.append((k, " ".join(text), " ".join(edited), (a & b).total() / (a | b).total()))
    docs = spark.createDataFrame(rows, "doc_id int, text string, edited string, exact double")
    printed = with_fingerprint(with_fingerprint(docs), "edited", "other")
    off = [r["near"] - r["exact"] for r in printed.select(likeness("fingerprint", "other").alias("near"), "exact").collect()]
    assert abs(sum(off) / len(off)) < 0.02 and max(map(abs, off)) < 0.3
    assert math.sqrt(sum(x * x for x in off) / len(off)) < 0.08


def leaks_by_hand(text, item, excerpt=25):
    """The most equal words under one alignment, or None if these are too few."""
    words, wanted = text.lower().split(), item.lower().split()
    n, best = len(wanted), None
    for start in range(1 - n, len(words)):
        equal = [0 <= start + k < len(words) and words[start + k] == wanted[k] for k in range(n)]
        whole = sum(equal) >= (n if n < 10 else math.ceil(n / 2))
        part = n > excerpt and any(sum(equal[k:k + excerpt]) >= math.ceil(excerpt / 2) for k in range(n))
        if whole or part:
            best = max(best or 0, sum(equal))
    return best


def test_leaks_equal_all_alignments(spark):
    pick = random.Random(2)
    words = [f"v{k}" for k in range(30)]
    items = [(k, " ".join(pick.choices(words, k=pick.choice([5, 7, 10, 12, 20, 40])))) for k in range(12)]
    docs = []
    for k in range(60):
        held = pick.choice(items)[1].split()
        held = held[pick.randrange(3):len(held) - pick.randrange(3)]
        for _ in range(pick.randint(0, len(held) // 2)):
            held[pick.randrange(len(held))] = pick.choice(["Other", "v1"])
        docs.append((k, " ".join([*pick.choices(words, k=pick.randrange(20)), *held, *pick.choices(words, k=pick.randrange(20))])))
    wanted = {(d, i, best) for d, text in docs for i, item in items if (best := leaks_by_hand(text, item))}
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r["doc_id"], r["item_id"], r["matched_words"]) for r in found.collect()} == wanted and len(wanted) > 20


@pytest.mark.parametrize("entropy", [0.9, 1.05])
def test_mix_has_the_wanted_entropy(spark, entropy):
    sizes = {"a": 4000, "b": 1000, "c": 600}
    rows = [(f"{source}{k}", source, "w " * 10) for source, n in sizes.items() for k in range(n)]
    plan = mix_sources(spark.createDataFrame(rows, "doc_id string, source string, text string"), entropy=entropy, block_tokens=5000)
    spent = [r[1] for r in plan.groupBy("source").agg(F.sum("tokens")).collect()]
    shares = [x / sum(spent) for x in spent]
    assert -sum(x * math.log(x) for x in shares) == pytest.approx(entropy, abs=0.01)
    assert sum(spent) == pytest.approx(10 * sum(sizes.values()), rel=0.01)


def test_single_token_scores_equal_their_formula(spark):
    texts = [("A b  a\tB c", True), ("b b é", True), ("a z É", False), ("", True), (None, False), ("c", True)]
    docs = spark.createDataFrame([(k, *x) for k, x in enumerate(texts)], "doc_id bigint, text string, learn boolean")
    tokens = [[w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["<end>"] for text, _ in texts]
    counts = Counter(w for found, (_, learn) in zip(tokens, texts) if learn for w in found)
    n = counts.total()
    for row in katz_scores(docs).collect():
        found = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in found)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(found), sum(counts[w] > 0 for w in found), n)
        assert row["base_score"] == pytest.approx(base, abs=1e-9)


def test_longest_fitting_rule_wins(spark):
    urls = ["http://Example.com/en/x", "https://www.example.com/en/?q#f", "http://a.www.example.com/en/", "http://example.com/english",
            "http://badexample.com/en/", "x://net/es/a", "http://sub.net/fr/", "http://net", "http://planet/es/", "ftp://com", "no scheme", "", None]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for row in judge_urls(rows).collect():
        parts = urlsplit(row["url"] or "") if "://" in (row["url"] or "") else urlsplit("")
        host, path = parts.netloc.lower(), parts.path
        fitting = [(kind, rule) for kind, rule in RULES if host and path.startswith("/" + rule.partition("/")[2])
                   and f".{host}".endswith("." + rule.partition("/")[0])]
        kind, rule = max(fitting, key=lambda x: len(x[1]), default=(None, None))
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), row["url"]
        assert kind is None or row["verdict"] == kind
