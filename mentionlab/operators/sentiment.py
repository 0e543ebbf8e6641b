"""Sentence sentiment as table jobs.

A corpus of texts becomes three long tables -- documents, sentences and
tokens -- and each sentence is labelled by summing the weights of its
features, a naive Bayes log-odds margin with negation handling (after
Narayanan, Arora and Bhatia, 2013, without n-grams).

Texts are deduplicated and keyed by ``text_id``; after that one shuffle every
later step (sentences, tokens, the clause windows, per-sentence and per-text
sums) keeps the ``text_id`` partitioning, so no further exchange is planned
unless the weight table is too large to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlab.operators.sizing import broadcast_if_small
from mentionlab.schemas import KEY
from mentionlab.session import checkpoint_root, held

# Abbreviations whose dots never end a sentence.
DEFAULT_ABBREVIATIONS = ("Dr.", "Mr.", "Mrs.", "Ms.", "St.", "vs.", "etc.", "e.g.", "i.e.", "approx.")

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
LABEL_ARRAY_TYPE = "array<struct<result:string>>"

_TOKEN = r"[^ \t\n\x0B\f\r]+"
_GAP = r"[ \t\n\x0B\f\r]"
# From the first to the last character that counts, found in one match; removing
# what is around them would try every position of the text.
_TRIMMED = r"(?Us)[^\s\x1c-\x1f](?:.*[^\s\x1c-\x1f])?"
_TRIMMED_TERM = r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?"
_PUNCTUATION = r"[^\p{L}\p{N} \t\n\x0B\f\r]"

# On lower-case text: the gap after a clause, a token that negates, and a term.
_CLAUSE_END = rf"(?<=[,;:]){_GAP}+"
_NEGATOR = rf"(?<![^ \t\n\x0B\f\r])(?:{_PUNCTUATION}*+not?|[^ \t\n\x0B\f\r]*n't){_PUNCTUATION}*+(?={_GAP}|\z)"
_TERM = r"[\p{L}\p{N}]++(?:[^ \t\n\x0B\f\r]*[\p{L}\p{N}])?"
# Found in every text with a negator, and in few others; quicker to look for.
_MAYBE_NEGATED = r"n(?:'t|(?<![\p{L}\p{N}]n)ot?(?![\p{L}\p{N}]))"


def non_terminal_dot_condition(abbreviations: Sequence[str]) -> str:
    """A zero-width condition, checked just after a dot, that holds when the
    dot must not end a sentence: it is a dot of a listed abbreviation that
    starts at the text start or after a non-letter, or it lies between two
    digits.  Lookbehinds cover what precedes the dot (the dot included),
    lookaheads what follows it."""
    conditions = []
    for abbr in abbreviations:
        for i, ch in enumerate(abbr):
            if ch != ".":
                continue
            through, after = re.escape(abbr[: i + 1]), re.escape(abbr[i + 1:])
            cond = rf"(?<=(?<!\p{{L}}){through})"
            conditions.append(cond + (f"(?={after})" if after else ""))
    conditions.append(r"(?<=\p{Nd}\.)(?=\p{Nd})")
    return "(?:" + "|".join(conditions) + ")"


def sentence_piece_pattern(abbreviations: Sequence[str]) -> str:
    """A maximal run of characters other than line feed and sentence-ending
    ``.!?`` (a dot meeting the condition above does not end a sentence),
    followed by the run of sentence-ending ``.!?`` right after it.  The
    engine only evaluates the lookarounds at dots.  All runs are possessive:
    they never need to give characters back, and so a long one takes no stack."""
    cond = non_terminal_dot_condition(abbreviations)
    return rf"(?:[^.!?\n]++|\.{cond})++(?:[!?]|\.(?!{cond}))*+"


def document_table(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Each distinct non-null text once, keyed by its SHA-256 (hex).

    Grouping on the hash collapses repeats map-side, so a text posted a
    million times costs one row after the exchange."""
    return (
        df.select(F.col(text_col).alias("text"))
        .where(F.col("text").isNotNull())
        .groupBy(F.sha2(F.col("text"), 256).alias("text_id"))
        .agg(F.any_value("text").alias("text"))
    )


def sentence_table(docs: DataFrame, abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS,
                   id_col: str = "text_id", text_col: str = "text",
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per sentence: ``id_col``, ``sentence_no`` (from 0), ``sentence``.

    A sentence is a maximal run of characters other than ``.``, ``!``, ``?``
    and line feed, plus the run of ``.!?`` right after it, trimmed; pieces
    without a letter or digit are dropped.  Columns in ``keep`` are carried.
    """
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(sentence_piece_pattern(abbreviations)), 0)
    cleaned = F.transform(pieces, lambda p: F.regexp_extract(p, _TRIMMED, 0))
    kept = F.filter(cleaned, lambda s: s.rlike(r"[\p{L}\p{N}]"))
    return docs.select(id_col, *keep, F.posexplode(kept).alias("sentence_no", "sentence"))


def term_of(token: Column) -> Column:
    """The token lower-cased, without leading or trailing characters that are
    not letters or digits; may be empty."""
    return F.regexp_extract(F.lower(token), _TRIMMED_TERM, 0)


def token_table(sentences: DataFrame, id_col: str = "text_id",
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (runs of characters other than ASCII white space):
    ``id_col``, ``sentence_no``, ``token_no`` (from 0), ``token``, ``term``."""
    tokens = F.regexp_extract_all(F.col("sentence"), F.lit(_TOKEN), 0)
    return (
        sentences.select(id_col, *keep, "sentence_no",
                         F.posexplode(tokens).alias("token_no", "token"))
        .withColumn("term", term_of(F.col("token")))
    )


def is_negator(term: Column) -> Column:
    return term.isin("not", "no") | term.endswith("n't")


def closes_clause(token: Column) -> Column:
    return token.rlike(r"[,;:]\z")


def sentence_features(tokens: DataFrame, id_col: str = "text_id",
                      keep: Sequence[str] = (), token_col: str = "token",
                      term_col: str = "term", out: str = "feature",
                      negators: bool = False) -> DataFrame:
    """Each token's feature: its term, or ``not_`` + term after an odd number
    of negators earlier in its clause; null for empty terms and, unless
    ``negators`` is set, for negators.

    A token ending in ``,``, ``;`` or ``:`` closes the clause after itself.
    Both running counts are window sums over the sentence's token order."""
    sent = [id_col, "sentence_no"]
    order = Window.partitionBy(*sent).orderBy("token_no")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    t = tokens.withColumns({
        "_neg": is_negator(F.col(term_col)).cast("int"),
        "_close": closes_clause(F.col(token_col)),
    })
    # Negators up to each token, and up to the last clause-closing token
    # before it; both windows share one ordering, so one sort serves both.
    t = t.withColumn("_cum", F.sum("_neg").over(upto))
    t = t.withColumn("_base", F.coalesce(
        F.max(F.when(F.col("_close"), F.col("_cum"))).over(before), F.lit(0)))
    t = t.withColumn("_negs", F.col("_cum") - F.col("_neg") - F.col("_base"))
    feature = F.when(
        (F.col(term_col) != "") & ((F.col("_neg") == 0) | F.lit(negators)),
        F.when(F.col("_negs") % 2 == 1, F.concat(F.lit("not_"), F.col(term_col)))
        .otherwise(F.col(term_col)),
    )
    return t.select(*sent, *keep, "token_no", feature.alias(out))


def feature_array(sentence: Column) -> Column:
    """A sentence's distinct features, as ``sentence_features`` gives them to its tokens.

    Each clause is cut at its negators, so that every other piece of it is
    negated; no token needs to know the ones before it."""
    def of_piece(piece: Column, number: Column) -> Column:
        terms = F.regexp_extract_all(piece, F.lit(_TERM), 0)
        return F.when(number % 2 == 1, F.transform(terms, lambda t: F.concat(F.lit("not_"), t))).otherwise(terms)

    clauses = F.split(F.lower(sentence), _CLAUSE_END)
    pieces = F.transform(clauses, lambda c: F.flatten(F.transform(F.split(c, _NEGATOR), of_piece)))
    plain = F.regexp_extract_all(F.lower(sentence), F.lit(_TERM), 0)
    return F.array_distinct(F.when(F.lower(sentence).rlike(_MAYBE_NEGATED), F.flatten(pieces)).otherwise(plain))


def label_of(margin: Column) -> Column:
    return (F.when(margin > 0, F.lit(POSITIVE))
            .when(margin < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def sentence_sentiment(tokens: DataFrame, weights: DataFrame,
                       id_col: str = "text_id") -> DataFrame:
    """One row per sentence: ``id_col``, ``sentence_no``, ``margin`` (sum of
    the weights of its distinct features, unknown ones 0) and ``result``."""
    feats = sentence_features(tokens, id_col)
    w = broadcast_if_small(weights.select("feature", "weight"))
    # Tokens without a feature still mark their sentence; their key is made
    # unique per sentence (and matches no weight), so a shuffled join never
    # gathers them all under one null key.
    key = F.coalesce(F.col("feature"), F.concat(F.lit("\u0000"), F.col(id_col).cast("string"),
                                                 F.lit(":"), F.col("sentence_no").cast("string")))
    scored = (feats.select(id_col, "sentence_no", key.alias("feature"))
              .join(w, "feature", "left"))
    distinct_features = F.collect_set(F.struct("feature", F.coalesce("weight", F.lit(0)).alias("w")))
    margin = F.aggregate(F.col("_f"), F.lit(0).cast("long"), lambda acc, x: acc + x["w"])
    return (
        scored.groupBy(id_col, "sentence_no").agg(distinct_features.alias("_f"))
        .select(id_col, "sentence_no", margin.alias("margin"))
        .withColumn("result", label_of(F.col("margin")))
    )


def label_texts(docs: DataFrame, weights: DataFrame,
                abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS,
                id_col: str = "text_id", text_col: str = "text") -> DataFrame:
    """Sentence labels of every document: ``id_col``, ``sentence_no``,
    ``margin``, ``result``."""
    return label_sentences(sentence_table(docs, abbreviations, id_col=id_col, text_col=text_col), weights, id_col)


def label_sentences(sentences: DataFrame, weights: DataFrame, id_col: str = "text_id") -> DataFrame:
    """The label of each row of a sentence table: ``id_col``, ``sentence_no``, ``margin``, ``result``."""
    features = sentences.select(id_col, "sentence_no", F.explode_outer(feature_array(F.col("sentence"))).alias("feature"))
    # Most features have no weight; only polar ones are added up.
    w = broadcast_if_small(weights.where("weight != 0").select("feature", "weight"))
    key = F.coalesce("feature", F.concat(F.lit("\u0000"), F.col(id_col).cast("string")))
    return (features.withColumn("feature", key).join(w, "feature", "left").groupBy(id_col, "sentence_no")
            .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("margin"))
            .withColumn("result", label_of(F.col("margin"))))


def _telling_words(corrections: DataFrame, weights: DataFrame) -> DataFrame:
    """The tokens that can take part in a label: ``token``, ``_anew``, ``_closes``.

    These have a weighted term or, where ``_anew`` is set, a correction that can
    change a label: it gives or takes a weighted term or a negator.  Where
    ``_closes`` is set too, it only moves the end of a clause, which counts in
    a sentence with a negator."""
    feature, token, checked = F.col("feature"), F.col("token"), F.col("checked")
    weighted = weights.where("weight != 0").select(F.explode(F.array(
        feature, F.regexp_replace(feature, "^not_", ""))).alias("term")).distinct().withColumn("_weighted", F.lit(True))
    before, after = term_of(token), term_of(checked)
    terms = (corrections.select("token", (before != after).alias("_anew"), F.explode(F.array(before, after)).alias("term"))
             .join(broadcast_if_small(weighted), "term", "left")
             .where(F.col("_weighted") | (F.col("_anew") & is_negator(F.col("term"))))
             .select("token", "_anew", F.lit(False).alias("_closes")))
    ends = (corrections.where(closes_clause(token) != closes_clause(checked))
            .select("token", F.lit(True).alias("_anew"), F.lit(True).alias("_closes")))
    return terms.unionByName(ends).distinct()


def corrected_sentence_sentiment(sentences: DataFrame, corrections: DataFrame, weights: DataFrame,
                                 id_col: str = "text_id") -> DataFrame:
    """Sentence labels with and without spelling correction.

    ``corrections`` has each token of the sentences and its ``checked`` value.
    Sentences without a weighted word are neutral.  The others are labelled as
    they are and, if a correction can change that, again from their corrected
    tokens.  One row per sentence: ``id_col``, ``sentence_no``, ``result``
    (after correction), ``original`` and ``changed``."""
    sent = [id_col, "sentence_no"]
    telling = (
        sentences.select(*sent, "sentence", F.explode(F.regexp_extract_all("sentence", F.lit(_TOKEN), 0)).alias("token"))
        .join(broadcast_if_small(_telling_words(corrections, weights)), "token")
        .where(~F.col("_closes") | F.lower("sentence").rlike(_MAYBE_NEGATED))
        .groupBy(*sent).agg(F.any_value("sentence").alias("sentence"), F.bool_or("_anew").alias("_anew"))
    )
    telling = held(telling, "telling-sentences")
    changed = broadcast_if_small(corrections.where(F.col("checked") != F.col("token")).select("token", "checked"))
    fixed = (
        token_table(telling.where("_anew"), id_col).join(changed, "token", "left")
        .select(*sent, "token_no", F.coalesce("checked", "token").alias("token"))
        .withColumn("term", term_of(F.col("token")))
    )
    labels = (label_sentences(telling, weights, id_col).withColumn("_fixed", F.lit(False))
              .unionByName(sentence_sentiment(fixed, weights, id_col).withColumn("_fixed", F.lit(True))))

    def by_number(rows: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.when(rows, F.struct("sentence_no", "result"))))

    by_text = labels.groupBy(id_col).agg(by_number(~F.col("_fixed")).alias("_before"), by_number(F.col("_fixed")).alias("_after"))
    original = F.coalesce(F.col("_before")[F.col("sentence_no")], F.lit(NEUTRAL))
    return (
        sentences.groupBy(id_col).agg(F.max("sentence_no").alias("_last")).join(by_text, id_col, "left")
        .select(id_col, "_before", "_after", F.explode(F.sequence(F.lit(0), "_last")).alias("sentence_no"))
        .select(*sent, F.coalesce(F.col("_after")[F.col("sentence_no")], original).alias("result"), original.alias("original"))
        .withColumn("changed", F.col("result") != F.col("original"))
    )


def label_arrays(sentence_labels: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Per text, its sentence results in order as ``array<struct<result>>``,
    leaving out neutral sentences unless every sentence is neutral."""
    ordered = F.sort_array(F.collect_list(F.struct("sentence_no", "result")))
    results = F.transform(F.col("_s"), lambda x: x["result"])
    polar = F.filter(results, lambda r: r != NEUTRAL)
    chosen = F.when(F.size(polar) > 0, polar).otherwise(results)
    return (
        sentence_labels.groupBy(id_col).agg(ordered.alias("_s"))
        .select(id_col, F.transform(chosen, lambda r: F.struct(r.alias("result")))
                .alias("sentiment"))
    )


def majority_labels(sentence_labels: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Per text, every label with the highest count among its label array
    (see ``label_arrays``): one row per (``id_col``, ``sentiment_result``)."""
    counts = sentence_labels.groupBy(id_col).agg(
        F.count_if(F.col("result") == POSITIVE).alias("_pos"),
        F.count_if(F.col("result") == NEGATIVE).alias("_neg"),
    )
    pos, neg = F.col("_pos"), F.col("_neg")
    winners = (
        F.when(pos + neg == 0, F.array(F.lit(NEUTRAL)))
        .when(pos > neg, F.array(F.lit(POSITIVE)))
        .when(neg > pos, F.array(F.lit(NEGATIVE)))
        .otherwise(F.array(F.lit(POSITIVE), F.lit(NEGATIVE)))
    )
    return counts.select(id_col, F.explode(winners).alias("sentiment_result"))


def annotate_sentiment(df: DataFrame, weights: DataFrame, text_col: str = "text",
                       abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """``df`` with a ``sentiment`` array for its text column.

    Each distinct text is labelled once and the arrays are joined back by
    text hash.  A null text or a text without sentences gets an empty array.
    """
    docs = document_table(df, text_col)
    arrays = label_arrays(label_texts(docs, weights, abbreviations))
    empty = F.array().cast(LABEL_ARRAY_TYPE)
    # Rows without text never match; they bypass the join instead of all
    # hashing to one reducer.
    with_text = df.where(F.col(text_col).isNotNull()).withColumn(
        "_text_id", F.sha2(F.col(text_col), 256))
    joined = with_text.join(arrays.withColumnRenamed("text_id", "_text_id"), "_text_id", "left")
    labelled = joined.withColumn("sentiment", F.coalesce(F.col("sentiment"), empty)).drop("_text_id")
    no_text = df.where(F.col(text_col).isNull()).withColumn("sentiment", empty)
    return labelled.unionByName(no_text)


def explode_labels(annotated_best: DataFrame) -> DataFrame:
    """One row per best comment row and element of its label array."""
    return annotated_best.select(
        *KEY, "score", "text",
        F.explode(F.col("sentiment.result")).alias("sentiment_result"),
    )


def label_counts(labels: DataFrame) -> DataFrame:
    """Count of each label per (K, score, text, label)."""
    return labels.groupBy(*KEY, "score", "text", "sentiment_result").count()


def majority_label(counts: DataFrame) -> DataFrame:
    """Every label whose count is the highest for its (K, score, text)."""
    w = Window.partitionBy(*KEY, "score", "text").orderBy(F.col("count").desc())
    return (
        counts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
        .select(*KEY, "score", "text", "sentiment_result")
    )


def text_sentiment(df: DataFrame, weights: DataFrame, text_col: str = "text",
                   abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Distinct rows of ``df`` joined to the majority label(s) of their text.

    Counting labels per row and text and keeping the most frequent gives the
    same labels as the text's own majority, since every copy of a text
    contributes the same label counts; so each text is voted on once.  The
    distinct rows feed both the vote and the final join, so they are
    stored once instead of being derived twice.
    """
    keyed = held(df.distinct().withColumn("text_id", F.sha2(F.col(text_col), 256)), "texts")
    docs = keyed.groupBy("text_id").agg(F.any_value(text_col).alias("text"))
    winners = majority_labels(label_texts(docs, weights, abbreviations))
    return keyed.join(winners, "text_id", "inner").drop("text_id")


def word_labels(docs: DataFrame, weights: DataFrame,
                abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS,
                id_col: str = "text_id", text_col: str = "text") -> DataFrame:
    """One label per word that carries a feature (negators and empty terms
    carry none): the sign of its feature's weight, unknown features neutral.
    Columns ``id_col``, ``sentence_no``, ``token_no``, ``feature``, ``result``."""
    sentences = sentence_table(docs, abbreviations, id_col=id_col, text_col=text_col)
    feats = sentence_features(token_table(sentences, id_col), id_col).where(
        F.col("feature").isNotNull())
    w = broadcast_if_small(weights.select("feature", "weight"))
    return (feats.join(w, "feature", "left")
            .select(id_col, "sentence_no", "token_no", "feature",
                    label_of(F.coalesce(F.col("weight"), F.lit(0))).alias("result")))


def word_level_sentiment(best: DataFrame, weights: DataFrame,
                         abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Best comments labelled by a vote over their word labels instead of
    their sentence labels: the most frequent polar word label (both on a
    tie), or neutral when no word is polar; a text without labelled words
    gets no row."""
    checkpoint_root(best.sparkSession)
    keyed = (best.select(*KEY, "score", "text").distinct()
             .withColumn("text_id", F.sha2(F.col("text"), 256)).checkpoint())
    docs = keyed.groupBy("text_id").agg(F.any_value("text").alias("text"))
    winners = majority_labels(word_labels(docs, weights, abbreviations))
    return keyed.join(winners, "text_id", "inner").select(
        *KEY, "score", "text", "sentiment_result")


def best_comment_sentiment(best: DataFrame, weights: DataFrame,
                           abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """The top comments table: each K's best comment texts with their
    majority sentence label; ties of labels give several rows."""
    return text_sentiment(best.select(*KEY, "score", "text"), weights, "text",
                          abbreviations).select(*KEY, "score", "text", "sentiment_result")


def sentiment_weights(examples: DataFrame, min_count: int = 1,
                      abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Feature weights counted from labelled texts.

    Each row with a text and a label ``positive`` or ``negative`` is one
    document.  Each distinct feature of a document is credited to its label
    and its negated twin to the other label, so both classes get equal
    totals.  ``weight = round(1e6 * ln((pos + 1) / (neg + 1)))``.
    """
    docs = examples.where(
        F.col("text").isNotNull() & F.col("label").isin(POSITIVE, NEGATIVE)
    ).select("text_id", "text", "label")
    sentences = sentence_table(docs, abbreviations, keep=["label"])
    feats = sentences.select(
        "text_id", "label", F.explode(feature_array(F.col("sentence"))).alias("feature")).distinct()
    twin = F.when(F.col("feature").startswith("not_"), F.substring(F.col("feature"), 5, 1 << 30)) \
        .otherwise(F.concat(F.lit("not_"), F.col("feature")))
    other = F.when(F.col("label") == POSITIVE, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))
    credits = feats.select(F.explode(F.array(
        F.struct(F.col("feature").alias("f"), F.col("label").alias("l")),
        F.struct(twin.alias("f"), other.alias("l")),
    )).alias("c"))
    counts = credits.groupBy(F.col("c.f").alias("feature")).agg(
        F.count_if(F.col("c.l") == POSITIVE).alias("pos"),
        F.count_if(F.col("c.l") == NEGATIVE).alias("neg"),
    )
    weight = F.round(F.lit(1e6) * F.log((F.col("pos") + 1) / (F.col("neg") + 1))).cast("long")
    return (
        counts.where(F.col("pos") + F.col("neg") >= min_count)
        .select("feature", "pos", "neg", weight.alias("weight"))
    )


def predict_majority(docs: DataFrame, weights: DataFrame, id_col: str = "text_id",
                     text_col: str = "text",
                     abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """One predicted label per document: the majority of its label array,
    ``neutral`` on a tie, for an all-neutral text or a text without
    sentences."""
    labels = label_texts(docs, weights, abbreviations, id_col=id_col, text_col=text_col)
    counts = labels.groupBy(id_col).agg(
        F.count_if(F.col("result") == POSITIVE).alias("_pos"),
        F.count_if(F.col("result") == NEGATIVE).alias("_neg"),
    )
    pred = (F.when(F.col("_pos") > F.col("_neg"), F.lit(POSITIVE))
            .when(F.col("_neg") > F.col("_pos"), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))
    return (
        docs.join(counts.select(id_col, pred.alias("prediction")), id_col, "left")
        .withColumn("prediction", F.coalesce(F.col("prediction"), F.lit(NEUTRAL)))
    )


def evaluate_weights(examples: DataFrame, test_modulus: int = 5, min_count: int = 1,
                     abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Held-out accuracy: train on rows with ``text_id % m != 0``, predict the
    rest, and report per true label the rows, correct rows and accuracy."""
    usable = examples.where(
        F.col("text").isNotNull() & F.col("label").isin(POSITIVE, NEGATIVE)
    ).select("text_id", "text", "label")
    is_test = F.pmod(F.col("text_id"), F.lit(test_modulus)) == 0
    weights = sentiment_weights(usable.where(~is_test), min_count, abbreviations)
    predicted = predict_majority(usable.where(is_test), weights, abbreviations=abbreviations)
    scored = predicted.groupBy(F.col("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    # Both true labels always get a row, with zero counts when no test row
    # carries that label.
    labels = examples.sparkSession.createDataFrame([(POSITIVE,), (NEGATIVE,)], "label string")
    return (
        labels.join(scored, "label", "left")
        .select("label", F.coalesce("n", F.lit(0)).alias("n"),
                F.coalesce("correct", F.lit(0)).alias("correct"))
        .withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n")).cast("double"))
    )
