"""Merge-on-read upserts on plain Parquet.

An upsert writes only the changed rows to a versioned directory. Readers merge these changes with the latest
snapshot, and the two are periodically compacted into a new snapshot. A directory is visible only after its
write completes, so upserts are atomic even if the job is interrupted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.errors import MissingInputError
from wearwatch.sources import files
from wearwatch.sources.tables import write_table

_VERSION = "_version"


class KeyedTable:
    """A single-writer table with ``keys`` as its unique, non-null primary key.

    A long-running writer deletes its own directories once two newer snapshots exist, which gives readers
    time to finish. Data written by earlier runs is never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        changes_per_snapshot: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.changes_per_snapshot = changes_per_snapshot
        self._superseded = files.OwnFolders(spark)
        self._current = files.OwnFolders(spark)

    def _versions(self, subdir: str) -> list[int]:
        markers = files.glob_paths(self.spark, f"{self.path}/{subdir}/*/_SUCCESS")
        return [int(marker.split("/")[-2]) for marker in markers]

    def _state(self) -> tuple[int | None, list[int]]:
        """Return the latest snapshot version and the change versions committed after it."""
        snapshot_version = max(self._versions("snapshots"), default=None)
        if snapshot_version is None:
            return None, []
        return snapshot_version, [
            version
            for version in self._versions("changes")
            if version > snapshot_version
        ]

    def latest_version(self) -> int | None:
        """Return the version of the last committed upsert, or None if the table was never written."""
        snapshot_version, change_versions = self._state()
        return max(change_versions, default=snapshot_version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_version, change_versions = self._state()
        if snapshot_version is None:
            raise MissingInputError(f"No table has been written to {self.path} yet.")
        snapshot_df = self.spark.read.parquet(
            f"{self.path}/snapshots/{snapshot_version}"
        )
        if not change_versions:
            return snapshot_df
        changes_df = self.spark.read.parquet(
            *[f"{self.path}/changes/{version}" for version in change_versions]
        )
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*snapshot_df.columns), _VERSION).alias("row")
        )
        return latest_df.select("row.*").unionByName(
            snapshot_df.join(changes_df, self.keys, "left_anti")
        )

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df``, which must have at most one row per key. Replaying the latest version is idempotent."""
        snapshot_version, change_versions = self._state()
        if snapshot_version is None:
            self._write(updates_df, f"snapshots/{version}")
            return
        if version < max(change_versions, default=snapshot_version):
            raise ValueError(
                f"Version {version} is older than what {self.path} already holds."
            )
        self._write(
            updates_df.withColumn(_VERSION, F.lit(version).cast("bigint")),
            f"changes/{version}",
        )
        if (
            version > snapshot_version
            and len({*change_versions, version}) >= self.changes_per_snapshot
        ):
            expired, self._superseded, self._current = (
                self._superseded,
                self._current,
                files.OwnFolders(self.spark),
            )
            self._write(self.read(), f"snapshots/{version}")
            expired.clear()

    def _write(self, df: DataFrame, name: str) -> None:
        self._current.claim(f"{self.path}/{name}")
        write_table(df, self.path, name)
