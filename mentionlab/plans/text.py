"""Runnable sentiment jobs over a tables folder.

Texts come from the comments table; weights come from the stored
``sentiment_model`` table or are trained from ``sentiment_examples``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.operators import influence as I
from mentionlab.operators.analytics import author_sentiment_profile
from mentionlab.operators import pretrained
from mentionlab.operators import reports as R
from mentionlab.operators import sentiment as S
from mentionlab.operators import spelling as SP
from mentionlab.plans.core import mentions_from_tables
from mentionlab.plans.tables import read_comments, read_model, read_table
from mentionlab.session import checkpoint_root, held, scratch_path


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.document_table(read_comments(spark, tables_dir), "body")


def document_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct comment text once with its SHA-256 id."""
    return _docs(spark, tables_dir)


def sentence_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentences of every distinct comment text."""
    return S.sentence_table(_docs(spark, tables_dir))


def token_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens and normalized terms of every sentence."""
    return S.token_table(S.sentence_table(_docs(spark, tables_dir)))


def sentence_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label of every sentence under the stored weights."""
    return S.label_texts(_docs(spark, tables_dir), read_model(spark, tables_dir))


def annotate_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment with the label array of its body."""
    comments = read_comments(spark, tables_dir).select("id", "body")
    return S.annotate_sentiment(comments, read_model(spark, tables_dir), text_col="body")


def _best(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return I.best_comments(mentions_from_tables(spark, tables_dir).checkpoint())


def explode_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best comments, one row per element of their label arrays."""
    checkpoint_root(spark)
    best = _best(spark, tables_dir).checkpoint()
    annotated = S.annotate_sentiment(best, read_model(spark, tables_dir))
    return S.explode_labels(annotated)


def label_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts per best comment text and key."""
    return S.label_counts(explode_labels_job(spark, tables_dir))


def majority_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent label(s) of each best comment: the top comments table."""
    return S.majority_label(label_counts_job(spark, tables_dir))


def best_comment_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's best comment per month and pair with its majority label."""
    return S.best_comment_sentiment(_best(spark, tables_dir), read_model(spark, tables_dir))


def word_level_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each best comment labelled by a vote over its word labels."""
    return S.word_level_sentiment(_best(spark, tables_dir), read_model(spark, tables_dir))


def pretrained_model_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each best comment labelled by the downloaded sentiment model."""
    return pretrained.pretrained_labels(_best(spark, tables_dir),
                                        read_table(spark, tables_dir, "pretrained_counts"))


def master_rows(spark: SparkSession, tables_dir: str, weights: DataFrame | None = None,
                only: Column | None = None) -> DataFrame:
    """Master rows, of the mentions that ``only`` selects if given; the
    mentions feed both sides, so they are checkpointed once rather than
    matched twice."""
    checkpoint_root(spark)
    mentions = mentions_from_tables(spark, tables_dir)
    mentions = (mentions if only is None else mentions.where(only)).checkpoint()
    model = read_model(spark, tables_dir) if weights is None else weights
    top = S.best_comment_sentiment(I.best_comments(mentions), model)
    return I.master_join(top, I.author_scores(mentions))


def master_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top comments joined to author totals on the five-part key."""
    return master_rows(spark, tables_dir)


def comment_report_job(spark: SparkSession, tables_dir: str, brand: str = "Norvik",
                       product: str = "Pulse", year: int = 2018, month: int = 6,
                       n: int = 10) -> DataFrame:
    """Ten best-comment rows of a slice with sentiment, by author total."""
    in_slice = ((F.col("brand") == brand) & (F.col("product") == product)
                & (F.col("year") == year) & (F.col("month") == month))
    return R.comment_report(master_rows(spark, tables_dir, only=in_slice), brand, product, year, month, n)


def mention_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority sentence label of every kept mention text and key."""
    mentions = mentions_from_tables(spark, tables_dir).select(
        "year", "month", "author", "brand", "product", "score", "text")
    return S.text_sentiment(mentions, read_model(spark, tables_dir)).select(
        "year", "month", "author", "brand", "product", "score", "text", "sentiment_result")


def brand_sentiment_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral best-comment labels per pair and month."""
    top = best_comment_sentiment_job(spark, tables_dir).where(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    return (
        top.groupBy("year", "month", "brand", "product")
        .agg(F.count_if(F.col("sentiment_result") == S.POSITIVE).alias("positive"),
             F.count_if(F.col("sentiment_result") == S.NEGATIVE).alias("negative"),
             F.count_if(F.col("sentiment_result") == S.NEUTRAL).alias("neutral"),
             F.count(F.lit(1)).alias("rows"))
        .withColumn("positive_share", (F.col("positive") / F.col("rows")).cast("double"))
    )


def author_sentiment_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's mix of best-comment labels across months and pairs."""
    return author_sentiment_profile(best_comment_sentiment_job(spark, tables_dir))


def sentiment_weights_job(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    """Feature weights trained from the labelled examples."""
    return S.sentiment_weights(read_table(spark, tables_dir, "sentiment_examples"), min_count)


def sentiment_weights_pruned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature weights keeping features credited at least five times."""
    return sentiment_weights_job(spark, tables_dir, min_count=5)


def sentiment_model_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of weights trained on four fifths of the examples."""
    return S.evaluate_weights(read_table(spark, tables_dir, "sentiment_examples"))


def save_model(weights: DataFrame, path: str) -> None:
    """Store a weight table (``feature``, ``weight``) as Parquet."""
    weights.select("feature", "weight").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("feature", "weight")


def annotate_with_saved_model(spark: SparkSession, df: DataFrame, model_path: str,
                              text_col: str = "text") -> DataFrame:
    """``df`` with the label array of its text under a model saved with
    ``save_model``."""
    return S.annotate_sentiment(df, load_model(spark, model_path), text_col=text_col)


def retrain_and_label_job(spark: SparkSession, tables_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Train weights from the examples, save and reload them, then label
    every best comment with them."""
    path = model_path or scratch_path(spark, "sentiment-model")
    save_model(sentiment_weights_job(spark, tables_dir), path)
    return S.best_comment_sentiment(_best(spark, tables_dir), load_model(spark, path))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.token_table(S.sentence_table(_docs(spark, tables_dir)))


def spelling_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct comment token with its dictionary spelling."""
    return SP.spelling_corrections(_tokens(spark, tables_dir),
                                   read_table(spark, tables_dir, "spell_dictionary"))


def corrected_text_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence labels before and after spelling correction."""
    sentences = held(sentence_table_job(spark, tables_dir), "sentences")
    fixes = held(SP.spelling_corrections(S.token_table(sentences), read_table(spark, tables_dir, "spell_dictionary")),
                 "corrections")
    return S.corrected_sentence_sentiment(sentences, fixes, read_model(spark, tables_dir))
