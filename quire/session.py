"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "quire", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time, ANSI semantics (Spark's default), adaptive execution with
    partition coalescing and skew-join splitting, the RocksDB state store for
    streams (their de-duplication state grows with the keys seen), and no web UI.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false")
          .config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.execution.arrow.pyspark.enabled", "true")
          .config("spark.sql.streaming.stateStore.providerClass",
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. On a local master with the setting
    unset, a fresh private folder is created and recorded in the context so
    later calls agree; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    if not d:
        d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="quire-work-")
    # the setting itself can't change while a session runs; later calls ask the context
    sc.setCheckpointDir(d)
    return d


#: Paths that this process has made up, the only ones that it may remove.
_OWN_PATHS: set[str] = set()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one written table."""
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _OWN_PATHS.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table written to a path from :func:`fresh_path` once no DataFrame in use reads it."""
    if path not in _OWN_PATHS:
        raise ValueError(f"{path} was not made in this run")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    _OWN_PATHS.remove(path)


def cut_lineage(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared work folder and return it read back.

    Used where one intermediate result feeds several branches of a job: the
    branches then read the written rows instead of each re-running the plan
    that made them, the plan is computed once (an RDD checkpoint would compute
    it twice), and a lost executor re-reads files rather than recomputing.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
