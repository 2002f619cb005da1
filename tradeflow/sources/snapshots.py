"""Versioned table snapshots in a folder.

Each write puts a whole table into a fresh folder, then what it changed beside it, and last
appends one row to ``<root>/_log``.  The log row is the commit: it names the folder, so a
reader never sees a half-written version, and a write that was stopped can simply be
repeated.  One writer per root is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, path string, sequence_mark bigint, source_batch bigint, written_at timestamp_ntz"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        top = log.agg(F.max("version")).first()[0]
        return int(top or 0)

    def write(self, df: DataFrame, sequence_mark: int | None = None, source_batch: int | None = None,
              changes: DataFrame | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        ``source_batch`` records which input batch produced the version, so a replayed
        batch can be recognised (``has_batch``) and skipped.  ``changes`` are kept with the version.
        """
        version = self.latest_version() + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{path}/table")
        if changes is not None:
            changes.write.mode("errorifexists").parquet(f"{path}/changes")
        self._commit(version, path, sequence_mark, source_batch)
        return version

    def _commit(self, *entry) -> None:
        written_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(*entry, written_at)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def has_batch(self, source_batch: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("source_batch") == source_batch).limit(1).count() > 0

    def read(self, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self._path(version)}/table")

    def changes(self, version: int | None = None) -> DataFrame:
        """What the version changed, if it was written with ``changes``."""
        return self.spark.read.parquet(f"{self._path(version)}/changes")

    def _path(self, version: int | None) -> str:
        """Folder of a committed version, the latest by default."""
        return self._log().where(F.col("version") == (version or self.latest_version())).first()["path"]

    def sequence_mark(self, version: int | None = None) -> int | None:
        """The highest key handed out up to ``version`` (so deleted keys are never reused)."""
        log = self._log()
        if log is None:
            return None
        version = version or self.latest_version()
        value = log.where(F.col("version") <= version).agg(F.max("sequence_mark")).first()[0]
        return None if value is None else int(value)
