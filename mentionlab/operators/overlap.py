"""Authors shared by brands over any span of months, from stored summaries.

Each month keeps one sketch for each brand: a fixed number of hash values that
stand for all its authors.  Sketches of months are merged and those of brands
intersected, so a question about any span reads a few kilobytes for each brand
and month, and never the comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_ENTRIES = 14
"""A sketch keeps 2 to this power of hash values: exact up to so many authors, then within about
one percent of the authors of both brands (one standard error)."""


def author_sketches(mentions: DataFrame) -> DataFrame:
    """One summary for each month and brand: ``year``, ``month``, ``brand``, ``authors``."""
    return (mentions.where("year is not null and month is not null").groupBy("year", "month", "brand")
            .agg(F.theta_sketch_agg("author", LOG_ENTRIES).alias("authors")))


def store_sketches(mentions: DataFrame, path: str) -> None:
    """Add the months of ``mentions`` to the stored summaries, replacing these months if they are there."""
    (author_sketches(mentions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def audience_overlap(sketches: DataFrame, months: int = 12) -> DataFrame:
    """For each month and two brands mentioned in the span of months that ends with it: the authors of
    either brand and of both, estimated."""
    number = F.col("year") * 12 + F.col("month") - 1
    rows = sketches.select(number.cast("int").alias("at"), "brand", "authors")
    ends = F.broadcast(rows.select("at").distinct())  # one row for each month of the data
    spans = (rows.withColumn("at", F.explode(F.sequence("at", F.col("at") + months - 1))).join(ends, "at", "left_semi")
             .groupBy("at", "brand").agg(F.theta_union_agg("authors", LOG_ENTRIES).alias("authors")))
    pairs = spans.toDF("at", "brand_a", "a").join(spans.toDF("at", "brand_b", "b"), "at").where("brand_a < brand_b")
    return pairs.select(F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                        "brand_a", "brand_b",
                        F.theta_sketch_estimate(F.theta_union("a", "b", LOG_ENTRIES)).cast("double").alias("either_est"),
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_est"))
