"""The tracked catalog of brand and product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlab.functions.text import trim_space
from mentionlab.schemas import CATALOG_SCHEMA


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Trim padding, drop pairs with a blank side and keep each pair once.

    The stored catalog pads brands with spaces; an untrimmed brand would match
    almost nothing, an empty product would match every comment and a repeated
    pair would count every mention twice.
    """
    trimmed = catalog.select(
        trim_space("brand").alias("brand"), trim_space("product").alias("product")
    )
    return (
        trimmed.where(
            F.col("brand").isNotNull() & (F.col("brand") != "")
            & F.col("product").isNotNull() & (F.col("product") != "")
        )
        .distinct()
    )


def catalog_load(spark: SparkSession, path: str, normalize: bool = True,
                 fmt: str = "parquet") -> DataFrame:
    """Load the catalog from Parquet, or from a headed CSV with ``fmt='csv'``."""
    if fmt == "csv":
        raw = spark.read.csv(path, schema=CATALOG_SCHEMA, header=True)
    else:
        raw = spark.read.schema(CATALOG_SCHEMA).parquet(path)
    return normalize_catalog(raw) if normalize else raw.select("brand", "product")
