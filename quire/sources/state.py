"""Tables that jobs keep from run to run, so that each run continues where the last one ended.

A session that names a folder in ``spark.quire.state.dir`` has such tables. A run
saves all its tables together as one step: a numbered folder that counts only once its
marker is written, after the last table. What a crashed run left behind has no marker
and is never read. Without the setting nothing is carried over: jobs start
from the given tables alone, and what they save goes to a new folder each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import fresh_path

SETTING = "spark.quire.state.dir"
#: Files that claim a step's number and that complete it.
_CLAIMED, _COMPLETE = "_STARTED", "_COMPLETE"


class SavedTables:
    """The tables that runs have saved under one name."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        folder = spark.conf.get(SETTING, None)
        self.kept = bool(folder)
        self.base = f"{folder.rstrip('/')}/{name}" if folder else fresh_path(spark, name)

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.base, *parts)))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _steps(self) -> list[str]:
        files = self._files()
        return sorted(s.getPath().getName() for s in files.listStatus(self._path())) if files.exists(self._path()) else []

    def save(self, **tables: DataFrame) -> None:
        """Write all tables as the next step. Other runs see either all of them or none."""
        files, number = self._files(), int((self._steps() or ["0"])[-1]) + 1
        while not files.createNewFile(self._path(f"{number:08d}", _CLAIMED)):  # another run has this number
            number += 1
        for name, df in tables.items():
            df.write.parquet(f"{self.base}/{number:08d}/{name}")
        files.createNewFile(self._path(f"{number:08d}", _COMPLETE))

    def _written(self, table: str) -> list[str]:
        """The steps that have this table, oldest first."""
        if not self.kept:
            return []
        files = self._files()
        return [s for s in self._steps() if files.exists(self._path(s, _COMPLETE)) and files.exists(self._path(s, table))]

    def newest(self, table: str, first: DataFrame) -> DataFrame:
        """The table as last saved, or ``first`` before any run."""
        steps = self._written(table)
        return self.spark.read.schema(first.schema).parquet(f"{self.base}/{steps[-1]}/{table}") if steps else first

    def with_added(self, table: str, first: DataFrame, since: str | None = None) -> DataFrame:
        """``first`` and all rows that steps have added under this name; with ``since``, only steps after the last that has that table."""
        after = max(self._written(since), default="") if since else ""
        steps = [s for s in self._written(table) if s > after]
        if not steps:
            return first
        return first.unionByName(self.spark.read.schema(first.schema).parquet(*(f"{self.base}/{s}/{table}" for s in steps)))
