"""A file-based warehouse of Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Instead, every write here goes to a new
Parquet folder, and a small numbered commit file then lists the folders that make up the table. A failed or
interrupted write has no commit file, so readers never see it. Files are never deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackledger.errors import LoadError
from rackledger.filesystem import CommitLog, Location
from rackledger.scratch import new_scratch_path
from rackledger.session import write_with_metrics

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "partition_name"
_UNPARTITIONED = ""


class _DataFolder(NamedTuple):
    """A data folder's partition, its path relative to the table root and the version that added it."""

    partition: str
    path: str
    version: int


class _Commit(NamedTuple):
    """One version of a table. The schema is empty if the table was dropped or never written (version 0)."""

    version: int
    schema: dict[str, Any]
    folders: list[_DataFolder]
    notes: dict[str, Any]


class Table:
    """A versioned table that supports concurrent readers and a single writer.

    ``notes`` are small JSON metadata values that are committed with the data and persist until a later
    write overwrites them. Incremental jobs use them to checkpoint their progress.

    A ``guarded`` table is never replaced with an empty DataFrame, which protects it from source outages.
    """

    def __init__(self, location: Location, guarded: bool = False):
        self.location = location
        self.guarded = guarded
        self.spark = location.spark
        self._commits = CommitLog(location / "commits")

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._commits.last_number()

    def exists(self) -> bool:
        return bool(self._head().schema)

    def is_incremental(self) -> bool:
        """Return whether the table is partitioned or has checkpoint notes."""
        return bool(self.notes() or self.partitions() - {_UNPARTITIONED})

    def notes(self) -> dict[str, Any]:
        return self._head().notes

    def partitions(self) -> set[str]:
        return set(self.folder_counts())

    def folder_counts(self) -> Counter[str]:
        """Count the data folders in each partition, one per write since it was last replaced."""
        return Counter(folder.partition for folder in self._head().folders)

    def folders(self) -> list[str]:
        """Return the absolute paths of the current version's Parquet folders."""
        return [
            (self.location / folder.path).absolute() for folder in self._head().folders
        ]

    def unused_folders(self) -> list[str]:
        """List folders from superseded, failed and in-progress writes, for use by an external retention policy."""
        in_use = {folder.path.split("/")[1] for folder in self._head().folders}
        data_dir = self.location / "data"
        return [
            (data_dir / name).path for name in data_dir.names() if name not in in_use
        ]

    def row_count(self) -> int:
        """Return the current row count, or 0 if the table doesn't exist."""
        return self.read().count() if self.exists() else 0

    def read(
        self,
        partitions: Collection[str] | None = None,
        added_after: int = 0,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by partition, the version that added them or a predicate.

        The result is a snapshot and is unaffected by later writes.
        """
        head = self._head()
        if not head.schema:
            raise LoadError(f"no table is stored at {self.location.path}")
        folders = [
            folder
            for folder in head.folders
            if folder.version > added_after
            and (partitions is None or folder.partition in partitions)
        ]
        df = self._scan(folders, StructType.fromJson(head.schema))
        return df if where is None else df.filter(where)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data. ``options`` are passed to the Parquet writer."""
        head = self._head()
        new_folders = self._write(df, _UNPARTITIONED, head.version + 1, options or {})
        if (
            self.guarded
            and (written_df := self._scan(new_folders, df.schema)).isEmpty()
        ):
            log.warning(
                "the load has no rows, so %s stays as it is", self.location.path
            )
            return written_df
        self._commit(head, df.schema, new_folders, notes or {})
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table. Its columns must match the table's."""
        self.update(df, _UNPARTITIONED)

    def drop(self) -> None:
        """Mark the table as dropped and clear its notes by writing an empty commit."""
        version = self.version() + 1
        self._commits.write(version, _Commit(version, {}, [], {})._asdict())

    def update(
        self,
        df: DataFrame,
        partition: Column | str,
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df`` by ``partition``, removing the existing rows of the partitions listed in ``replacing``.

        ``partition`` is either a static partition name for all rows, or a low-cardinality column of non-null
        dates, integers or strings without special characters.
        """
        head = self._head()
        retained_folders = [
            folder for folder in head.folders if folder.partition not in replacing
        ]
        new_folders = self._write(df, partition, head.version + 1, {})
        self._commit(head, df.schema, retained_folders + new_folders, notes or {})

    def _write(
        self,
        df: DataFrame,
        partition: Column | str,
        version: int,
        options: Mapping[str, str],
    ) -> list[_DataFolder]:
        path = f"data/{uuid.uuid4().hex}"
        folder = self.location / path
        if isinstance(partition, str):
            df.write.options(**options).parquet(folder.path)
            return [_DataFolder(partition, path, version)]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition.cast("string")).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
            folder.path
        )
        partition_dirs = (
            name for name in folder.names() if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return [
            _DataFolder(name.partition("=")[2], f"{path}/{name}", version)
            for name in partition_dirs
        ]

    def _scan(self, folders: list[_DataFolder], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *((self.location / folder.path).path for folder in folders)
        )

    def _head(self) -> _Commit:
        raw_commit = self._commits.last()
        if raw_commit is None:
            return _Commit(0, {}, [], {})
        return _Commit(**raw_commit)._replace(
            folders=[_DataFolder(*folder) for folder in raw_commit["folders"]]
        )

    def _commit(
        self,
        head: _Commit,
        schema: StructType,
        folders: list[_DataFolder],
        notes: Mapping[str, Any],
    ) -> None:
        commit = _Commit(
            head.version + 1, schema.jsonValue(), folders, {**head.notes, **notes}
        )
        self._commits.write(commit.version, commit._asdict())


class Warehouse:
    """A collection of tables under the ``target`` folder, which defaults to a new shared scratch folder.

    If ``guarded`` is set, user-facing tables are protected from empty overwrites.
    """

    def __init__(
        self, spark: SparkSession, target: str | None = None, guarded: bool = False
    ):
        self.spark = spark
        self.guarded = guarded
        self.root = Location(spark, target or new_scratch_path(spark, "target"))

    def table(self, name: str) -> Table:
        """Return a user-facing table."""
        return self._open("tables", name)

    def snapshot(self, name: str) -> Table:
        """Return the snapshot of a loader's full output, before rows were filtered or quarantined."""
        return self._open("snapshots", name)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from the table ``name``."""
        return self._open("quarantine", name)

    def finding(self, name: str) -> Table:
        """Return a table of data quality findings that need manual review."""
        return self._open("findings", name)

    def changes(self, name: str) -> Table:
        """Return the streaming changelog for the table ``name``."""
        return self._open("changes", name)

    def state(self, name: str) -> Table:
        """Return the table that persists an incremental job's state between runs."""
        return self._open("state", name)

    def contents(self, area: str = "tables") -> dict[str, Table]:
        """Return the existing tables in a warehouse subfolder, keyed by name."""
        tables = {
            name: self._open(area, name)
            for name in map(unquote, (self.root / area).names())
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def report(self, name: str, findings: DataFrame) -> int:
        """Overwrite a findings table, log a warning if it is non-empty and return its row count."""
        table = self.finding(name)
        _, count = write_with_metrics(table.replace, findings, F.count("*"))
        if count:
            log.warning("%s: %d found, see %s", name, count, *table.folders())
        return count

    def _open(self, area: str, name: str) -> Table:
        # Some names come from input data, so escape them to prevent path traversal.
        return Table(
            self.root / area / quote(name, safe="").replace(".", "%2E"),
            self.guarded and area == "tables",
        )
