"""Reading the input tables of a tables folder.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``.  Raw comments are always read with the fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlab.schemas import RAW_COMMENT_COLUMNS, RAW_COMMENT_SCHEMA
from mentionlab.sources.catalog import catalog_load


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw comments with the fixed 23-column schema."""
    return (
        spark.read.schema(RAW_COMMENT_SCHEMA)
        .parquet(table_path(tables_dir, "comments"))
        .select(*RAW_COMMENT_COLUMNS)
    )


def read_catalog(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    return catalog_load(spark, table_path(tables_dir, "brand_product"), normalize=normalize)


def read_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence sentiment weights: ``feature``, ``weight``."""
    return read_table(spark, tables_dir, "sentiment_model").select("feature", "weight")
