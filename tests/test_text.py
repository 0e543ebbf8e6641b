"""Text jobs checked against a direct statement of the rules."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mentionlab.operators import sentiment as S
from mentionlab.plans import core, text
from tests import text_rules as T
from tests.oracle import rows_of

TEST_WEIGHTS = [("great", 1_000_000), ("good", 1_000_000), ("love", 1_000_000),
                ("awful", -1_000_000), ("bad", -1_000_000)]
TEST_WEIGHTS += [("not_" + f, -w) for f, w in TEST_WEIGHTS]


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(TEST_WEIGHTS, "feature string, weight bigint")


def _docs(spark, texts):
    rows = [(str(i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "text_id string, text string")


def test_sentences_respect_abbreviations_and_decimals(spark):
    docs = _docs(spark, ["Dr. Lee likes v2.5. Buy it!", "...", "a\n!!b", "e.g. this. i.e. that",
                         "  Wow!!! Really?\r\nYes.  ", "Mr.Smith vs. Dr.Who etc. end"])
    got = {}
    for r in S.sentence_table(docs).collect():
        got.setdefault(r["text_id"], []).append((r["sentence_no"], r["sentence"]))
    assert [s for _, s in sorted(got["0"])] == ["Dr. Lee likes v2.5.", "Buy it!"]
    assert "1" not in got
    for i, t in enumerate(["Dr. Lee likes v2.5. Buy it!", "...", "a\n!!b", "e.g. this. i.e. that",
                           "  Wow!!! Really?\r\nYes.  ", "Mr.Smith vs. Dr.Who etc. end"]):
        assert [s for _, s in sorted(got.get(str(i), []))] == T.sentences(t)


def test_negation_rules(spark, weights):
    docs = _docs(spark, ["not bad", "not not bad", "no, great", "Don't love it", "it is okay"])
    got = {r["text_id"]: r["result"] for r in S.label_texts(docs, weights).collect()}
    assert got == {"0": "positive", "1": "negative", "2": "positive", "3": "negative",
                   "4": "neutral"}


def test_annotate_matches_rules_on_comments(spark, sf001):
    weights = {r["feature"]: r["weight"] for r in
               spark.read.parquet(f"{sf001}/sentiment_model.parquet").collect()}
    got = text.annotate_sentiment_job(spark, sf001).select(
        "id", "body", F.col("sentiment.result").alias("r")).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/comments.parquet").count()
    mismatches = [(r["body"], r["r"], T.label_array(r["body"], weights))
                  for r in got if list(r["r"]) != T.label_array(r["body"], weights)]
    assert not mismatches[:5]


def test_sentence_table_matches_rules(spark, odd):
    got = {}
    for r in text.sentence_table_job(spark, odd).collect():
        got.setdefault(r["text_id"], []).append((r["sentence_no"], r["sentence"]))
    bodies = {r["body"] for r in spark.read.parquet(f"{odd}/comments.parquet").select("body").collect()
              if r["body"] is not None}
    for b in bodies:
        tid = hashlib.sha256(b.encode("utf-8")).hexdigest()
        assert [s for _, s in sorted(got.get(tid, []))] == T.sentences(b), b


def test_document_ids_are_sha256(spark, odd):
    for r in text.document_table_job(spark, odd).collect():
        assert r["text_id"] == hashlib.sha256(r["text"].encode("utf-8")).hexdigest()


def test_weights_match_rules(spark, sf001):
    ex = spark.read.parquet(f"{sf001}/sentiment_examples.parquet").collect()
    docs = [(r["text"], r["label"]) for r in ex
            if r["text"] is not None and r["label"] in ("positive", "negative")]
    want = T.train(docs)
    got = {r["feature"]: (r["pos"], r["neg"], r["weight"])
           for r in text.sentiment_weights_job(spark, sf001).collect()}
    assert got == want
    assert sum(v[0] for v in got.values()) == sum(v[1] for v in got.values())
    pruned = {r["feature"]: (r["pos"], r["neg"], r["weight"])
              for r in text.sentiment_weights_pruned_job(spark, sf001).collect()}
    assert pruned == {f: v for f, v in want.items() if v[0] + v[1] >= 5}


def test_best_comment_sentiment_matches_rules(spark, sf001):
    weights = {r["feature"]: r["weight"] for r in
               spark.read.parquet(f"{sf001}/sentiment_model.parquet").collect()}
    best = core.best_comments_job(spark, sf001).distinct().collect()
    want = [
        (r["year"], r["month"], r["author"], r["brand"], r["product"], r["score"], r["text"], lab)
        for r in best for lab in T.majority(r["text"], weights)
    ]
    got = sorted(rows_of(text.best_comment_sentiment_job(spark, sf001)), key=repr)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    literal = sorted(rows_of(text.majority_label_job(spark, sf001)), key=repr)
    assert literal == sorted(want, key=repr)


def test_evaluation_uses_held_out_rows(spark, sf001):
    rows = {r["label"]: r for r in text.sentiment_model_evaluation_job(spark, sf001).collect()}
    ex = spark.read.parquet(f"{sf001}/sentiment_examples.parquet").collect()
    usable = [r for r in ex if r["text"] is not None and r["label"] in ("positive", "negative")]
    train = [(r["text"], r["label"]) for r in usable if r["text_id"] % 5 != 0]
    w = {f: v[2] for f, v in T.train(train).items()}
    for lab in ("positive", "negative"):
        test_rows = [r for r in usable if r["text_id"] % 5 == 0 and r["label"] == lab]
        correct = 0
        for r in test_rows:
            arr = T.label_array(r["text"], w)
            p, n = arr.count("positive"), arr.count("negative")
            pred = "positive" if p > n else "negative" if n > p else "neutral"
            correct += pred == lab
        assert rows[lab]["n"] == len(test_rows)
        assert rows[lab]["correct"] == correct


def test_word_level_matches_rules(spark, sf001):
    weights = {r["feature"]: r["weight"] for r in
               spark.read.parquet(f"{sf001}/sentiment_model.parquet").collect()}
    best = core.best_comments_job(spark, sf001).distinct().collect()
    want = [
        (r["year"], r["month"], r["author"], r["brand"], r["product"], r["score"], r["text"], lab)
        for r in best for lab in T.word_majority(r["text"], weights)
    ]
    got = rows_of(text.word_level_sentiment_job(spark, sf001))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_author_sentiment_profile_counts_labels(spark, odd):
    top = rows_of(text.best_comment_sentiment_job(spark, odd))
    got = {r["author"]: r for r in text.author_sentiment_profile_job(spark, odd).collect()}
    authors = {t[2] for t in top}
    assert set(got) == authors
    for a in authors:
        mine = [t for t in top if t[2] == a]
        r = got[a]
        assert r["labels"] == len(mine)
        assert r["positive"] == sum(t[7] == "positive" for t in mine)
        assert r["negative"] == sum(t[7] == "negative" for t in mine)
        assert r["pairs"] == len({(t[3], t[4]) for t in mine})
        assert abs(r["positive_share"] - r["positive"] / r["labels"]) < 1e-12


def test_sentences_keep_every_character(spark):
    # Made-up texts holding a Unicode non-character and other rare code points.
    texts = ["a\uffffb. Dr.\uffff x!", "\ufffe. 1.5\uffff2.3?", "x.\uffff.y"]
    docs = _docs(spark, texts)
    got = {}
    for r in S.sentence_table(docs).collect():
        got.setdefault(r["text_id"], []).append((r["sentence_no"], r["sentence"]))
    for i, t in enumerate(texts):
        assert [s for _, s in sorted(got.get(str(i), []))] == T.sentences(t)


def test_saved_model_round_trip(spark, odd):
    from mentionlab.session import scratch_path

    path = scratch_path(spark, "model")
    weights = text.sentiment_weights_job(spark, odd)
    text.save_model(weights, path)
    comments = spark.read.parquet(f"{odd}/comments.parquet").select("id", "body")
    direct = S.annotate_sentiment(comments, weights.select("feature", "weight"), text_col="body")
    saved = text.annotate_with_saved_model(spark, comments, path, text_col="body")
    assert sorted(rows_of(direct), key=repr) == sorted(rows_of(saved), key=repr)


def test_evaluation_reports_both_labels_without_test_rows(spark):
    from mentionlab.operators.sentiment import evaluate_weights

    # Made-up labelled texts; no text_id is a multiple of 5, so nothing is held out.
    rows = [(1, "great phone", "positive"), (2, "awful phone", "negative"), (3, "fine", None)]
    ex = spark.createDataFrame(rows, "text_id long, text string, label string")
    got = {r["label"]: (r["n"], r["correct"], r["accuracy"]) for r in evaluate_weights(ex).collect()}
    assert got == {"positive": (0, 0, None), "negative": (0, 0, None)}


def test_long_texts_without_sentence_ends(spark):
    # Made-up texts: no punctuation at all, and a run of dots after a letter.
    docs = spark.createDataFrame([("word " * 40_000,), ("a" + "." * 100_000,)], "body string")
    pieces = S.sentence_table(S.document_table(docs)).collect()
    assert len(pieces) == 2


def test_clause_closes_only_at_the_very_end_of_a_token(spark):
    # Made-up tokens: the comma in the second sentence is followed by U+0085.
    tokens = spark.createDataFrame(
        [("a", 1, 1, "not", "not"), ("a", 1, 2, "so,", "so"), ("a", 1, 3, "good", "good"),
         ("a", 2, 1, "not", "not"), ("a", 2, 2, "so,\u0085", "so"), ("a", 2, 3, "good", "good")],
        "text_id string, sentence_no int, token_no int, token string, term string")
    found = {(r["sentence_no"], r["token_no"]): r["feature"]
             for r in S.sentence_features(tokens, "text_id").collect()}
    assert (found[1, 3], found[2, 3]) == ("good", "not_good")


def test_mention_sentiment_matches_rules(spark, odd):
    weights = {r["feature"]: r["weight"] for r in spark.read.parquet(f"{odd}/sentiment_model.parquet").collect()}
    mentions = core.find_mentions_job(spark, odd).select(
        "year", "month", "author", "brand", "product", "score", "text").distinct().collect()
    want = [(*r, lab) for r in mentions for lab in T.majority(r["text"], weights)]
    assert want
    assert sorted(rows_of(text.mention_sentiment_job(spark, odd)), key=repr) == sorted(want, key=repr)


def test_brand_sentiment_share_counts_labels(spark, odd):
    want = {}
    for r in text.best_comment_sentiment_job(spark, odd).collect():
        if r["year"] is not None and r["month"] is not None:
            key = (r["year"], r["month"], r["brand"], r["product"])
            want.setdefault(key, []).append(r["sentiment_result"])
    got = {tuple(r[:4]): r for r in text.brand_sentiment_share_job(spark, odd).collect()}
    assert want and set(got) == set(want)
    for key, labels in want.items():
        counts = [labels.count(x) for x in ("positive", "negative", "neutral")]
        assert list(got[key][4:8]) == [*counts, len(labels)]
        assert abs(got[key]["positive_share"] - counts[0] / len(labels)) < 1e-12


def test_retrained_labels_match_rules(spark, odd):
    examples = [(r["text"], r["label"]) for r in spark.read.parquet(f"{odd}/sentiment_examples.parquet").collect()
                if r["text"] is not None and r["label"] in ("positive", "negative")]
    weights = {feature: counts[2] for feature, counts in T.train(examples).items()}
    best = core.best_comments_job(spark, odd).distinct().collect()
    want = [(r["year"], r["month"], r["author"], r["brand"], r["product"], r["score"], r["text"], lab)
            for r in best for lab in T.majority(r["text"], weights)]
    assert want
    assert sorted(rows_of(text.retrain_and_label_job(spark, odd)), key=repr) == sorted(want, key=repr)


def test_odd_sentences_and_tokens_are_trimmed(spark, sf001):
    # Texts made up for the test.
    texts = ["  One\u0085. \x1c'Two'\u2028 \t\r\n...\n (?) 3.5%!", "  ", "\u3000--Été-Σ\u2028. #a#", "", None,
             "\U0001f600y\U0001f600 \U0001d400."]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "text_id string, text string")
    sentences = S.sentence_table(docs)
    assert sorted((r.text_id, r.sentence_no, r.sentence) for r in sentences.collect()) == [
        ("0", 0, "One\u0085."), ("0", 1, "'Two'"), ("0", 2, ") 3.5%!"), ("2", 0, "--Été-Σ\u2028."), ("2", 1, "#a#"),
        ("5", 0, "\U0001f600y\U0001f600 \U0001d400.")]
    tokens = sorted((r.text_id, r.sentence_no, r.token_no, r.term) for r in S.token_table(sentences).collect())
    assert tokens == [("0", 0, 0, "one"), ("0", 1, 0, "two"), ("0", 2, 0, ""), ("0", 2, 1, "3.5"), ("2", 0, 0, "été-σ"),
                      ("2", 1, 0, "a"), ("5", 0, 0, "y"), ("5", 0, 1, "\U0001d400")]
    odd = spark.createDataFrame([("great fun!",), ("...",), ("",), (None,), ("a\n.",), ("\n",)], "token string")
    assert [r[0] for r in odd.select(S.term_of(F.col("token"))).collect()] == ["great fun", "", "", None, "a", ""]
    # One match finds what is kept; a replacement would try every character.
    assert "regexp_replace" not in text.token_table_job(spark, sf001)._jdf.queryExecution().toString()
