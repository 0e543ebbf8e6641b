"""Spelling correction of comment tokens against a word-frequency dictionary.

Candidates one edit away are found without comparing all pairs: each token
and each dictionary word is keyed by itself and by every way of deleting one
character; two strings one edit apart always share a key.  Shared keys are
joined, the edit distance is confirmed, and the most frequent word wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.session import held

# Tokens of up to this many characters are never corrected.
MIN_CORRECTED_LENGTH = 4


def _keys_sql(name: str) -> str:
    """SQL for the array of ``name`` and its one-character deletions."""
    return (f"CASE WHEN char_length({name}) > 0 THEN concat(array({name}), "
            f"transform(sequence(1, char_length({name})), "
            f"i -> concat(substring({name}, 1, i - 1), substring({name}, i + 1)))) "
            f"ELSE array({name}) END")


def spelling_corrections(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per distinct token: ``token``, ``checked``.

    ``checked`` is the token itself when it is a dictionary word or shorter
    than four characters; otherwise the most frequent dictionary word at edit
    distance exactly 1 (ties to the smallest word), or the token when there
    is none."""
    # Stored, so that the texts are cut into tokens only once.
    distinct = held(tokens.select("token").where(F.col("token").isNotNull()).distinct(), "tokens")
    words = dictionary.select("word", "frequency").where(F.col("word").isNotNull())
    word_keys = broadcast_if_small(
        words.select("word", "frequency", F.explode(F.expr(_keys_sql("word"))).alias("key"))
    )
    known = broadcast_if_small(words.select(F.col("word").alias("token")))
    # A longer token is more than one edit away from every word.
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    unknown = (distinct.where(F.char_length("token").between(MIN_CORRECTED_LENGTH, longest + 1))
               .join(known, "token", "left_anti"))
    candidates = (
        unknown.select("token", F.explode(F.expr(_keys_sql("token"))).alias("key"))
        .join(word_keys, "key")
        .select("token", "word", "frequency").distinct()
        .where(F.levenshtein(F.col("token"), F.col("word")) == 1)
    )
    best = candidates.groupBy("token").agg(
        F.min(F.struct((-F.col("frequency")).alias("f"), F.col("word").alias("w"))).alias("_b"))
    return (
        distinct.join(best, "token", "left")
        .select("token", F.coalesce(F.col("_b.w"), F.col("token")).alias("checked"))
    )
