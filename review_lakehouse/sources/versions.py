"""Append-only, single-writer Parquet tables. Each commit adds a numbered folder and never rewrites one."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from review_lakehouse.sources import storage
from review_lakehouse.sources.tables import create_dataframe, read_table

_COMPACTION_MIN_CHANGES = 4
_COMPACTION_SNAPSHOT_RATIO = 0.25


class _NumberedFolders:
    """Base class for tables stored as ``<label>=N`` folders under one path.

    A folder is committed once Spark has written its ``_SUCCESS`` marker, so a failed job leaves the table
    unchanged. A retry of that version writes to ``<label>=N.1``, and so on.
    """

    label: str

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folders = self.committed(spark, path)
        self._sizes: dict[int, int] = {}

    @classmethod
    def committed(cls, spark: SparkSession, path: str) -> dict[int, str]:
        """Return the committed folders keyed by version, in ascending order."""
        markers = storage.matching(spark, f"{path}/{cls.label}=*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return dict(
            sorted((_parse_folder_number(folder), folder) for folder in folders)
        )

    @property
    def versions(self) -> list[int]:
        return list(self.folders)

    @property
    def newest(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return next(reversed(self.folders), -1)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given versions, or of all versions by default."""
        folders = [
            self.folders[version]
            for version in (self.versions if versions is None else versions)
        ]
        if not folders:
            return create_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def size_in_bytes(self, versions: Sequence[int]) -> int:
        for version in set(versions) - self._sizes.keys():
            self._sizes[version] = storage.size_in_bytes(
                self.spark, self.folders[version]
            )
        return sum(self._sizes[version] for version in versions)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given version, or as the next version by default.

        Committing the latest version again is a no-op, so a stream that passes its batch ID can
        replay a batch safely.
        """
        version = self.newest + 1 if version is None else version
        if version < self.newest:
            raise ValueError(
                f"{self.path} is at version {self.newest} and cannot take version {version}"
            )
        if version > self.newest:
            folder = f"{self.path}/{self.label}={version}"
            if storage.exists(self.spark, folder):
                folder += f".{len(storage.matching(self.spark, f'{folder}.*')) + 1}"
            storage.write_owned_folder(df.select(*self.schema.names), folder)
            self.folders[version] = storage.qualify_path(self.spark, folder)

    def expire_before(self, version: int) -> None:
        """Delete this run's folders older than ``version``. Folders written by earlier runs are never deleted."""
        for existing_version in self.versions:
            if existing_version < version and storage.remove_if_owned(
                self.spark, self.folders[existing_version]
            ):
                del self.folders[existing_version]


class BatchLog(_NumberedFolders):
    """An append-only table with one folder per micro-batch. Its contents are the union of all folders."""

    label = "batch"


class VersionedTable(_NumberedFolders):
    """A table stored as successive full snapshots. Its current contents are in the latest folder."""

    label = "version"

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame before the first commit."""
        return self.read(self.versions[-1:])

    def expire(self, keep: int) -> None:
        """Delete this run's versions except the latest ``keep``, which readers may still be using."""
        if keep < 1:
            raise ValueError("at least the newest version must be kept")
        self.expire_before(min(self.versions[-keep:], default=0))


class MergeOnReadTable:
    """A large table that a stream updates incrementally.

    Rewriting it for every micro-batch would not scale, so each batch's changes are stored separately
    and merged with the latest snapshot at read time using ``resolve``. They are compacted into a new
    snapshot once they reach a quarter of its size, which keeps the total work linear. Folders written by
    this run are deleted once they are two snapshots old.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._changes = BatchLog(spark, f"{path}/changes", schema)
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._resolve = resolve

    def read(self) -> DataFrame:
        snapshot = self._snapshots.latest()
        pending = self._pending()
        return (
            self._resolve(snapshot.unionByName(self._changes.read(pending)))
            if pending
            else snapshot
        )

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes and compact if needed. Replaying the last batch is idempotent."""
        self._changes.commit(changes, batch_id)
        pending = self._pending()
        previous_snapshot_version = self._snapshots.newest
        if len(pending) >= _COMPACTION_MIN_CHANGES:
            snapshot_bytes = self._snapshots.size_in_bytes(
                self._snapshots.versions[-1:]
            )
            if (
                self._changes.size_in_bytes(pending)
                >= snapshot_bytes * _COMPACTION_SNAPSHOT_RATIO
            ):
                self._snapshots.commit(self.read(), batch_id)
                self._snapshots.expire(keep=2)
                self._changes.expire_before(previous_snapshot_version + 1)

    def _pending(self) -> list[int]:
        return [
            version
            for version in self._changes.versions
            if version > self._snapshots.newest
        ]


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of a versioned table's latest version, or ``path`` itself for any other table."""
    return next(reversed(VersionedTable.committed(spark, path).values()), path)


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """List the current data folders of a plain table, a versioned table or a batch log."""
    return list(BatchLog.committed(spark, path).values()) or [
        get_current_folder(spark, path)
    ]


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest version of a versioned table, or a plain table in full."""
    return read_table(spark, get_current_folder(spark, path), schema)


def superseded_folders(
    spark: SparkSession, table: str, keep: int = 1
) -> tuple[str, ...]:
    """List the folders of a versioned table that are safe to delete: old versions and failed writes.

    The latest ``keep`` versions are retained, as is anything newer, which may be a write in progress.
    """
    retained = dict(
        list(VersionedTable.committed(spark, table).items())[-max(1, keep) :]
    )
    folders = set(storage.matching(spark, f"{table}/{VersionedTable.label}=*")) - set(
        retained.values()
    )
    return tuple(
        sorted(
            (
                folder
                for folder in folders
                if _parse_folder_number(folder) <= max(retained, default=-1)
            ),
            key=_parse_folder_number,
        )
    )


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition(".")[0])
