"""Replacing stored tables so that a stop never loses rows.

New rows are first written whole beside the table, then moved into it.  A stop
before the copy is complete leaves the table as it was.  After a later stop,
``finish_replace`` repeats the move from the copy; every replace calls it
first, and so must a reader that follows a stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_MOVED = "moved"


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.next"


def _is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended: Spark then leaves a marker there."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_partitions(df: DataFrame, path: str, partitions: Sequence[str], only_given: bool = False) -> None:
    """Write ``df`` by partition, in one file each or more where one is large.

    With ``only_given``, partitions without rows in ``df`` stay as they are."""
    (df.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if only_given else "static")
     .partitionBy(*partitions).parquet(path))


def finish_replace(spark: SparkSession, path: str, partitions: Sequence[str] = (),
                   only_given: bool = False) -> None:
    """Move a complete copy that waits beside the table into it, if there is one."""
    if not _is_complete(spark, _staging(path)):
        return
    staged = spark.read.parquet(_staging(path))
    if staged.columns == [_MOVED]:
        return
    # One task finds a row; ``isEmpty`` would start to read every file.
    if partitions and staged.select(*partitions).head(1):
        write_partitions(staged, path, partitions, only_given)
    elif not only_given:
        staged.write.mode("overwrite").parquet(path)
    spark.range(1).toDF(_MOVED).write.mode("overwrite").parquet(_staging(path))


def replace_table(df: DataFrame, path: str, partitions: Sequence[str] = (),
                  only_given: bool = False) -> None:
    """Replace the table at ``path`` by ``df``, which may read that table.

    With ``only_given``, partitions without rows in ``df`` stay as they are."""
    finish_replace(df.sparkSession, path, partitions, only_given)
    df.write.mode("overwrite").parquet(_staging(path))
    finish_replace(df.sparkSession, path, partitions, only_given)
