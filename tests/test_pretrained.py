"""Words and phrases of a downloaded sentiment model, on sentences made up for the test."""

from mentionlab.operators import pretrained as P
from mentionlab.operators import sentiment as S


def test_phrases_and_labels(spark):
    docs = spark.createDataFrame([("a", "Not very good, fine"), ("b", "plain words"), ("c", "very good")],
                                 "text_id string, text string")
    tokens = S.token_table(S.sentence_table(docs))
    got = {r.feature for r in P.phrase_features(tokens).where("text_id = 'a'").collect()}
    assert got == {"not", "not_very", "not_good", "fine", "not not_very", "not_very not_good", "not_good fine",
                   "not not_very not_good", "not_very not_good fine"}
    counts = spark.createDataFrame([("fine", 9, 4), ("not_very not_good", 1, 9), ("very good", 9, 1)],
                                   "feature string, positive long, negative long")
    labels = {r.text_id: r.result for r in P.phrase_sentiment(tokens, counts).collect()}
    assert labels == {"a": "negative", "b": "neutral", "c": "positive"}
