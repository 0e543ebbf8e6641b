"""From raw documents to a training schedule, one operator after the other.

Each stage reads what the one before it kept, decides for every document, and
hands on the rest with the same columns; the last one returns the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.llm.decontamination import drop_leaks
from mentionlab.llm.jaccard_join import keep_one_of_each
from mentionlab.llm.mixing import mix_sources
from mentionlab.llm.suffix_dedup import remove_repeats
from mentionlab.llm.toxicity import drop_toxic
from mentionlab.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted to the labels, accepts."""
    return drop_toxic(spark, docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those that this empties go."""
    return remove_repeats(docs, keep_emptied=False)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The order in which training uses the documents."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
