"""Connected components of links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlab.session import drop_scratch, scratch_path


def _stored(links: DataFrame) -> tuple[DataFrame, str]:
    path = scratch_path(links.sparkSession, "components")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path), path


def components(links: DataFrame) -> DataFrame:
    """Rows (id, root) for every key of links (a, b): root is the component's least key.

    Each step hangs a key's neighbours on the least of them; the number of
    steps grows with the logarithm of a component's width.  Links of a key
    with itself or with null are ignored.
    """
    links, path = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a is not null and b is not null and a != b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger, larger_path = _stored(larger.distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(least, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            joined.select("a", F.col("low").alias("b"))).filter("a != b").distinct()
        done = path, larger_path
        links, path = _stored(smaller)
        drop_scratch(links.sparkSession, *done)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        before = now
