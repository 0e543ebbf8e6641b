"""Session settings and shared scratch locations.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared
storage so any executor can read what another one wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files of DataFrames no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running totals per author, month and pair) outgrows
    # executor memory at scale; RocksDB keeps it on local disk, checkpointed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mentionlab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    (tests, a laptop) without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder is
    invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mentionlab-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
    )


_SCRATCH: dict[tuple[str, str], str] = {}


def _folder(spark: SparkSession, path: str):
    """The folder and the file system it is on."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run.

    All of these lie in one folder for each application, which is deleted when
    the application's process ends.  Tables to keep belong elsewhere."""
    key = (spark.sparkContext.applicationId, checkpoint_root(spark))
    if key not in _SCRATCH:
        path = f"{key[1]}/scratch-{uuid.uuid4().hex[:12]}"
        folder, files = _folder(spark, path)
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        _SCRATCH[key] = path
    return f"{_SCRATCH[key]}/{name}-{uuid.uuid4().hex[:12]}"


def held(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a scratch table and read back.

    It cuts lineage as a checkpoint does, but wide rows take far less room:
    Spark writes checkpoints uncompressed."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete folders that ``scratch_path`` named for this application, once nothing reads them any more."""
    own = [root for (application, _), root in _SCRATCH.items() if application == spark.sparkContext.applicationId]
    for path in paths:
        if path.rpartition("/")[0] not in own:
            raise ValueError(f"not a scratch folder of this application: {path}")
        folder, files = _folder(spark, path)
        files.delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs with Pandas-backed operators call this once per application; the
    package is zipped on the driver and distributed by Spark itself."""
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    fd, archive = tempfile.mkstemp(prefix="mentionlab-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
