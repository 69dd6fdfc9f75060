"""Reading the source tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return
the table as stored; the operators select only the columns they need, so the
scan's ReadSchema stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute rows over ``spark.sql.shuffle.partitions`` partitions by ``keys``.

    Used before CPU-heavy per-row text work: an explicit partition count is not
    coalesced by adaptive execution, so a small but expensive input still runs
    on every core, and a later aggregation or de-duplication on the same keys
    reuses this distribution instead of shuffling again.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def parallel(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism when the scan yields fewer partitions.

    A large input already arrives in many file splits and is left alone; a
    small one (a few files) would otherwise be parsed by a few tasks.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def vault_notes(spark: SparkSession, root: str, collections=None, prefix: str | None = None,
                filename: str | None = None,
                columns=("note_id", "owner_id", "path", "collection", "filename", "text", "modified_at"),
                dedup: bool = True) -> DataFrame:
    """Vault notes, one row per note_id, optionally limited to collections.

    Rows with the same note_id are copies of one scan, so any one of them is
    kept. Jobs whose results are small and keyed by note can pass
    ``dedup=False`` and remove copies from their results instead, which
    avoids shuffling the note texts. The rows are first spread by note_id (see :func:`spread`), which the
    de-duplication reuses. The collection and file-name predicates are applied
    first, where Parquet pushes them into the scan.
    """
    df = read_table(spark, root, "vault_notes")
    if collections is not None:
        df = df.filter(F.col("collection").isin(list(collections)))
    if prefix is not None:
        df = df.filter(F.col("collection").startswith(prefix))
    if filename is not None:
        df = df.filter(F.col("filename") == filename)
    if not dedup:
        return parallel(df.select(*columns))
    return spread(df.select(*columns), "note_id").dropDuplicates(["note_id"])
