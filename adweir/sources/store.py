"""A versioned store of Parquet tables with atomic multi-table commits.

::

    <root>/data/<table>-<id>/[day=<day>/]    immutable data files
    <root>/versions/<number>.json            manifest of each table's folders and files
    <root>/streams/<name>/                   streaming checkpoints

A writer stages new folders in a ``Transaction`` and commits them by adding one manifest. Readers
use the latest manifest, so they never see staged or partially written data. Transactions within
one application are serialized. Only one application may write to a store at a time; a transaction
that detects a concurrent commit fails to publish.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from adweir.functions.clock import day_partition_value
from adweir.operators.columns import align_to_schema
from adweir.schema import get_storage_types, struct_of
from adweir.sources import folders, parquet
from adweir.sources.scratch import create_scratch_folder

_writer_locks: dict[str, threading.RLock] = {}


class ConcurrentPublishError(RuntimeError):
    """Another writer modified the store after this transaction began."""


@dataclass(frozen=True)
class Table:
    """A stored table's name and declared schema. ``widens`` enables additive schema evolution."""

    name: str
    schema: StructType
    widens: bool = False


class Part(NamedTuple):
    """One folder or file of a table. ``day`` is set if it belongs to a single day partition."""

    path: str
    day: str | None = None


class Snapshot:
    """A view of all tables at a given version. Version 0 is the empty store."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.spark = store.spark
        self.version = version
        manifest = {"tables": {}, "stream_batches": {}}
        if version:
            manifest = json.loads(
                folders.read_text(self.spark, store.version_file(version))
            )
        self.stream_batches: dict[str, int] = manifest["stream_batches"]
        self.row_counts: dict[str, int] = manifest.get("row_counts", {})
        self.added_columns: dict[str, DataType] = {
            name: DataType.fromDDL(ddl)
            for name, ddl in manifest.get("added_columns", {}).items()
        }
        self._parts = {
            name: [Part(*part) for part in parts]
            for name, parts in manifest["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._parts

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts, or raise ``LookupError`` if the table does not exist."""
        if not self.has(table):
            raise LookupError(f"{self.store.root} has no table {table.name}")
        return self._parts[table.name]

    def is_by_day(self, table: Table) -> bool:
        """Return whether the table is fully partitioned by day."""
        return all(part.day for part in self.parts(table))

    def schema(self, table: Table) -> StructType:
        """Return the declared columns, followed by any added through schema evolution."""
        added_types = get_storage_types(self.added_columns) if table.widens else {}
        return StructType([*table.schema, *struct_of(**added_types)])

    def count(self, table: Table) -> int:
        """Return the row count, using the value in the manifest when available."""
        return self.row_counts.get(table.name) or self.read(table).count()

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table, pruning partitions not in ``days``. Unpartitioned parts are always read."""
        paths = [
            self.store.absolute(part.path)
            for part in self.parts(table)
            if days is None or part.day is None or part.day in days
        ]
        return parquet.read(self.spark, paths, self.schema(table))

    def paths(self) -> set[str]:
        """Return all data paths referenced by this version."""
        return {
            self.store.absolute(part.path)
            for parts in self._parts.values()
            for part in parts
        }


@dataclass(frozen=True)
class PartitionedOutput:
    """The output of a single write partitioned by one column."""

    spark: SparkSession
    schema: StructType
    folder: str
    paths: dict[str, str]

    def read(self, value: str) -> DataFrame:
        """Read the partition for ``value``, or return an empty DataFrame if there is none."""
        paths = [self.paths[value]] if value in self.paths else []
        return parquet.read(self.spark, paths, self.schema)

    def read_all(self) -> DataFrame:
        """Read all partitions, including the partition column."""
        return parquet.read(self.spark, [self.folder], self.schema)


class Transaction(Snapshot):
    """Staged changes for the next version, visible only to this transaction until published."""

    def __init__(self, store: Store, version: int):
        super().__init__(store, version)
        self._published = self._describe()
        self._staged: list[str] = []

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist."""
        for table in tables:
            self._parts.setdefault(table.name, [])

    def adopt(self, table: Table, path: str, optional: Collection[str] = ()) -> None:
        """Initialize a missing table from existing Parquet data without copying or modifying it."""
        if self.has(table):
            return
        columns = [name.lower() for name in self.spark.read.parquet(path).columns]
        if missing := sorted(set(table.schema.names).difference(columns, optional)):
            raise ValueError(
                f"{path} does not fit {table.name}: it lacks {', '.join(missing)}"
            )
        self._parts[table.name] = [Part(folders.qualify_path(self.spark, path))]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it is missing."""
        path = self._new_path(table.name)
        parquet.write(align_to_schema(df, self.schema(table)), path)
        self._add(table, path)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self.append(table, df)
        self._parts[table.name] = self.parts(table)[-1:]

    def compact(self, table: Table, beyond: int = 32) -> None:
        """Compact a table into one folder if it has more than ``beyond`` parts."""
        if len(self.parts(table)) > beyond:
            self.replace(table, self.read(table).hint("rebalance"))

    def replace_days(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, partitioned by day."""
        self._parts[table.name] = []
        self.replace_files(
            table, [], repartition_by_day(align_to_schema(df, self.schema(table)))
        )

    def replace_files(
        self, table: Table, files: Collection[str], df: DataFrame
    ) -> None:
        """Replace a table's ``files`` with ``df``, partitioned by ``day`` without a shuffle."""
        removed = set(files)
        ancestors = folders.get_ancestor_folders(files)
        pending = [(self.store.absolute(path), day) for path, day in self.parts(table)]
        pending += [
            (path, day) for day, path in self.split(df, "day", table.name).paths.items()
        ]
        self._parts[table.name] = []
        self.row_counts.pop(table.name, None)
        for path, day in pending:
            if path in ancestors:
                pending += [
                    (child, day) for child in folders.list_data_paths(self.spark, path)
                ]
            elif path not in removed:
                self._add(table, path, day)

    def stage(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize intermediate data outside any table. The next store cleanup deletes it."""
        path = self._new_path(prefix)
        parquet.write(df, path)
        return parquet.read(self.spark, [path], df.schema)

    def split(self, df: DataFrame, partition_by: str, prefix: str) -> PartitionedOutput:
        """Stage ``df`` partitioned by the given column, evaluating it only once."""
        path = self._new_path(prefix)
        parquet.write(df, path, partition_by=partition_by)
        return PartitionedOutput(
            self.spark, df.schema, path, folders.list_partitions(self.spark, path)
        )

    def attach(self, table: Table, output: PartitionedOutput, value: str) -> None:
        """Append one staged partition to a table without copying it."""
        self.create(table)
        if value in output.paths:
            self._add(table, output.paths[value])

    def publish(self) -> None:
        """Commit all staged changes atomically. No version is created if nothing changed."""
        manifest_json = self._describe()
        if manifest_json == self._published:
            return
        conflict = ConcurrentPublishError(
            f"{self.store.root} was changed after version {self.version}"
        )
        staged_data_deleted = not all(map(folders.is_owned_path, self._staged))
        if staged_data_deleted or self.store.latest_version() != self.version:
            raise conflict
        version_file = self.store.version_file(self.version + 1)
        try:
            folders.write_text_atomically(self.spark, version_file, manifest_json)
        except FileExistsError as error:
            raise conflict from error
        self.version += 1
        self._published, self._staged = manifest_json, []

    def _describe(self) -> str:
        added_types = {
            name: dtype.simpleString() for name, dtype in self.added_columns.items()
        }
        state = {"stream_batches": self.stream_batches, "row_counts": self.row_counts}
        return json.dumps(
            {"tables": self._parts, "added_columns": added_types, **state}
        )

    def _add(self, table: Table, path: str, day: str | None = None) -> None:
        self._parts.setdefault(table.name, []).append(
            Part(self.store.relative(path), day)
        )
        self.row_counts.pop(table.name, None)

    def _new_path(self, prefix: str) -> str:
        self._staged.append(self.store.new_data_path(prefix))
        return self._staged[-1]


class Store:
    """A collection of versioned tables under one root folder.

    ``keep_versions`` is the number of recent versions to retain. Increase it if readers may
    still be using one version while a writer publishes the next.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 1):
        if keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        self.spark = spark
        self.root = folders.qualify_path(spark, root).rstrip("/")
        self.keep_versions = keep_versions
        self._data, self._versions = f"{self.root}/data", f"{self.root}/versions"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version."""
        return Snapshot(self, self.latest_version())

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest published version."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest published version."""
        return Transaction(self, self.latest_version())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction, publish it if the block succeeds, and always clean up."""
        with _writer_locks.setdefault(self.root, threading.RLock()):
            txn = self.begin()
            try:
                yield txn
                txn.publish()
            finally:
                self.clean()

    def obsolete(self) -> list[str]:
        """List paths no retained version needs, such as replaced data and orphaned staging folders.

        Call this only when no writer is active, since its staged folders would be listed too.
        """
        referenced = self._needed()
        candidates = list(map(self.version_file, self.versions()))
        ancestors = [
            path
            for path in folders.get_ancestor_folders(referenced)
            if path.startswith(f"{self._data}/")
        ]
        for folder in [self._data, *ancestors]:
            candidates += folders.list_data_paths(self.spark, folder)
        return sorted(set(candidates) - referenced)

    def clean(self) -> None:
        """Delete obsolete files and folders written by this run."""
        referenced = self._needed()
        prefixes = (f"{self._data}/", f"{self._versions}/")
        folders.remove_owned_paths(
            self.spark,
            lambda path: path.startswith(prefixes) and path not in referenced,
        )

    def new_data_path(self, prefix: str) -> str:
        """Reserve a unique folder path for one write."""
        return folders.reserve_path(self._data, prefix)

    def versions(self) -> list[int]:
        """List the version numbers in ascending order."""
        names = folders.children(self.spark, self._versions)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return max(self.versions(), default=0)

    def version_file(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self._versions}/{version:012d}.json"

    def relative(self, path: str) -> str:
        """Strip the store root from a path, so manifests stay valid if the store is moved."""
        return path.removeprefix(f"{self.root}/")

    def absolute(self, path: str) -> str:
        """Resolve a path recorded in a manifest to an absolute path."""
        return f"{self.root}/{path}" if path.startswith("data/") else path

    def _needed(self) -> set[str]:
        retained = self.versions()[-self.keep_versions :]
        paths = {
            path for version in retained for path in Snapshot(self, version).paths()
        }
        return {
            *map(self.version_file, retained),
            *paths,
            *folders.get_ancestor_folders(paths),
        }


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Add ``day`` and rebalance on it, so skewed days span many tasks and small days get one file."""
    return df.withColumn("day", day_partition_value()).hint("rebalance", "day")
