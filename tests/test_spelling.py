"""Spelling correction against a direct search over the dictionary."""

from pyspark.sql import functions as F

from mentionlab.operators.spelling import spelling_corrections
from mentionlab.plans import text


def _edit1(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def _direct(tokens, words):
    out = {}
    for t in tokens:
        if len(t) <= 3 or t in words:
            out[t] = t
            continue
        cands = [(-f, w) for w, f in words.items() if _edit1(t, w)]
        out[t] = min(cands)[1] if cands else t
    return out


def test_example(spark):
    toks = spark.createDataFrame([("greet",), ("teh",), ("zzzz",), ("great",), ("gr😀at",)], "token string")
    dic = spark.createDataFrame([("great", 9), ("green", 4), ("the", 99)], "word string, frequency long")
    got = {r["token"]: r["checked"] for r in spelling_corrections(toks, dic).collect()}
    assert got == {"greet": "great", "teh": "teh", "zzzz": "zzzz", "great": "great",
                   "gr😀at": "great"}


def test_matches_direct_search(spark, odd):
    got = {r["token"]: r["checked"] for r in text.spelling_corrections_job(spark, odd).collect()}
    words = {r["word"]: r["frequency"] for r in
             spark.read.parquet(f"{odd}/spell_dictionary.parquet").collect()}
    assert got == _direct(list(got), words)


def test_corrected_sentiment_shape(spark, odd):
    df = text.corrected_text_sentiment_job(spark, odd)
    assert df.columns == ["text_id", "sentence_no", "result", "original", "changed"]
    n_sent = text.sentence_table_job(spark, odd).count()
    assert df.count() == n_sent
    assert df.where(F.col("changed") != (F.col("result") != F.col("original"))).count() == 0


def test_corrected_sentiment_equals_two_separate_labelings(spark, odd):
    from mentionlab.operators import sentiment as S
    from mentionlab.operators.spelling import spelling_corrections
    from mentionlab.plans.tables import read_model, read_table

    tokens = S.token_table(S.sentence_table(text.document_table_job(spark, odd)))
    fixes = spelling_corrections(tokens, read_table(spark, odd, "spell_dictionary"))
    weights = read_model(spark, odd)
    corrected = (tokens.join(fixes, "token", "left")
                 .select("text_id", "sentence_no", "token_no",
                         F.coalesce("checked", "token").alias("token"))
                 .withColumn("term", S.term_of(F.col("token"))))
    after = {(r[0], r[1]): r[3] for r in S.sentence_sentiment(corrected, weights).collect()}
    before = {(r[0], r[1]): r[3] for r in S.sentence_sentiment(tokens, weights).collect()}
    got = {(r["text_id"], r["sentence_no"]): (r["result"], r["original"], r["changed"])
           for r in text.corrected_text_sentiment_job(spark, odd).collect()}
    assert got == {k: (after[k], before[k], after[k] != before[k]) for k in before}
    assert any(v[2] for v in got.values())


def test_only_telling_words_are_looked_at_again(spark):
    from mentionlab.operators import sentiment as S

    # Misspelled texts made up for the test.
    texts = ["Not slow, great watch.", "I nott like slow screens", "A graet watch", "Grreat, not slow", "Plain words here",
             "Not plain; great words", "can't say its goodd", "nice", "a watchh."]
    words = {"slow": 9, "great": 8, "not": 7, "watch": 6, "great fun": 5, "good": 4, "words": 3, "like": 2, "plain": 1, "nine": 1}
    sentences = S.sentence_table(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "text_id string, text string"))
    weights = spark.createDataFrame([("slow", -5), ("not_slow", 3), ("great", 4), ("not_great", -9), ("good", 2), ("not_good", -2),
                                     ("nice", 1), ("watch", 0)], "feature string, weight long")
    tokens = S.token_table(sentences)
    fixes = spelling_corrections(tokens, spark.createDataFrame(list(words.items()), "word string, frequency long"))

    # Neither lost punctuation nor words without a weight matter; lost commas and negators do.
    telling = {(r["token"], r["_anew"], r["_closes"]) for r in S._telling_words(fixes, weights).collect()}
    assert telling == {("slow", False, False), ("slow,", False, False), ("slow,", True, True), ("great", False, False),
                       ("nott", True, False), ("plain;", True, True), ("goodd", True, False), ("nice", True, False)}

    fixed = (tokens.join(fixes, "token").select("text_id", "sentence_no", "token_no", F.col("checked").alias("token"))
             .withColumn("term", S.term_of(F.col("token"))))
    before, after = ({(r[0], r[1]): r["result"] for r in S.sentence_sentiment(t, weights).collect()} for t in (tokens, fixed))
    got = {(r["text_id"], r["sentence_no"]): (r["result"], r["original"], r["changed"])
           for r in S.corrected_sentence_sentiment(sentences, fixes, weights).collect()}
    assert got == {k: (after[k], before[k], after[k] != before[k]) for k in before}
    assert sum(v[2] for v in got.values()) >= 2
