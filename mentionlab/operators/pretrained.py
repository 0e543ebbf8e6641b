"""Labels from a downloaded, already trained sentiment model.

Such a model is a table of features with the numbers of positive and negative
training texts that had them.  A feature is a word, or a phrase of two or three
words in a row; each word after an odd number of negators in its clause is
marked ``not_``.  Unlike in the weight table trained here, negators are
features too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.operators import sentiment as S
from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.schemas import KEY
from mentionlab.session import checkpoint_root


def phrase_features(tokens: DataFrame, id_col: str = "text_id") -> DataFrame:
    """The distinct words and phrases of up to three words of every sentence:
    ``id_col``, ``sentence_no``, ``feature``."""
    words = S.sentence_features(tokens, id_col, negators=True).where(F.col("feature").isNotNull())
    order = Window.partitionBy(id_col, "sentence_no").orderBy("token_no")
    second, third = F.lead("feature", 1).over(order), F.lead("feature", 2).over(order)
    phrases = words.select(id_col, "sentence_no", F.array(
        F.col("feature"), F.concat("feature", F.lit(" "), second),
        F.concat("feature", F.lit(" "), second, F.lit(" "), third)).alias("features"))
    return phrases.select(id_col, "sentence_no", F.explode(F.array_compact("features")).alias("feature")).distinct()


def phrase_sentiment(tokens: DataFrame, counts: DataFrame, id_col: str = "text_id") -> DataFrame:
    """One row per sentence with a word: ``id_col``, ``sentence_no``, ``result``.

    The sentence is positive when its features are likelier in positive texts
    than in negative ones (naive Bayes, one added to each count); features
    that the model lacks do not count."""
    log_odds = F.log((F.col("positive") + 1) / (F.col("negative") + 1))
    # Whole millionths, so that the order of the sum does not matter.
    weights = counts.select("feature", F.round(log_odds * 1e6).cast("long").alias("weight"))
    return (
        phrase_features(tokens, id_col).join(broadcast_if_small(weights), "feature", "left")
        .groupBy(id_col, "sentence_no").agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("margin"))
        .select(id_col, "sentence_no", S.label_of(F.col("margin")).alias("result"))
    )


def pretrained_labels(best: DataFrame, counts: DataFrame,
                      abbreviations: Sequence[str] = S.DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Best comments with the most frequent label of their sentences (both
    polar labels on a tie) under the downloaded model."""
    checkpoint_root(best.sparkSession)
    keyed = (best.select(*KEY, "score", "text").distinct()
             .withColumn("text_id", F.sha2("text", 256)).checkpoint())
    docs = keyed.groupBy("text_id").agg(F.any_value("text").alias("text"))
    labels = phrase_sentiment(S.token_table(S.sentence_table(docs, abbreviations)), counts)
    return keyed.join(S.majority_labels(labels), "text_id").select(*KEY, "score", "text", "sentiment_result")
