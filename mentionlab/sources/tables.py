"""Named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table_as(df: DataFrame, name: str, path: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new named table at ``path`` and return it read back.

    Fails with an error, leaving the existing table untouched, when ``name``
    already exists."""
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
