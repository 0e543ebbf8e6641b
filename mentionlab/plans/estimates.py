"""Runnable bounded-memory estimate and sampling jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.operators import influence as I
from mentionlab.operators import sketches as K
from mentionlab.plans.core import mentions_from_tables


def approx_distinct_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per month and pair."""
    return K.approx_distinct_authors(mentions_from_tables(spark, tables_dir))


def approx_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile author totals per slice."""
    return K.approx_score_quantiles(I.author_scores(mentions_from_tables(spark, tables_dir)))


def heavy_hitter_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors writing at least one percent of all kept mentions."""
    return K.heavy_hitters(mentions_from_tables(spark, tables_dir), "author")


def mention_sample_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """A uniform sample of kept mentions for manual audit."""
    return K.mention_sample(mentions_from_tables(spark, tables_dir), fraction, seed)
