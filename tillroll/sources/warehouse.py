"""Write-audit-publish for output tables, so that readers never see a partial write.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, every
write goes to a new directory, and a job commits by adding a small manifest of active directories::

    <warehouse>/<table>/write=<id>/[<column>=<date or number>/]part-*.parquet
    <warehouse>/_releases/<number>.json

A failed or cancelled job publishes nothing and is safe to rerun. Files are never deleted;
:meth:`Warehouse.unused_folders` lists the directories that a retention job can expire. A warehouse
supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.sources.folders import AppendOnlyFolder
from tillroll.sources.partitioning import REBALANCED, ShuffleStrategy
from tillroll.sources.schemas import SchemaError
from tillroll.sources.scratch import create_temp_dir

_RELEASES_DIR = "_releases"

# Compact after this many appends, so that small files from frequent loads do not slow down reads.
APPENDS_PER_MERGE = 100
_WRITTEN, _APPENDED = "write=w", "write=a"

# Consecutive sorted IDs differ by only a byte or two, and Parquet v2 delta encoding stores just
# the difference.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary#transaction_id": "false",
}

PartitionValue = date | int

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A table's schema, partition column and data directories, relative to the warehouse root."""

    schema: dict
    partition_column: str | None
    folders: list[str]


def partition_of(directory: str) -> PartitionValue:
    """Parse the date or integer partition value from a partition directory path."""
    value = directory.rpartition("=")[2]
    return int(value) if value.isdigit() else date.fromisoformat(value)


class Release:
    """A consistent snapshot of the last published tables, plus any uncommitted writes.

    ``notes`` holds settings that are published with the tables and used by later jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: AppendOnlyFolder,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any],
    ):
        self.spark = spark
        self._root = root
        self.path = root.path
        self.tables = dict(tables)
        self.notes = dict(notes)

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, partitions: Container[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Pruned partitions incur no file listing."""
        return self._scan(name, self._folders(name, partitions))

    def replace(
        self,
        name: str,
        df: DataFrame,
        by: str | None = None,
        route: ShuffleStrategy = REBALANCED,
    ) -> None:
        """Overwrite the table with ``df``, optionally partitioned by the column ``by``."""
        written_dirs = self._write(name, df, by, route=route)
        self.tables[name] = StoredTable(df.schema.jsonValue(), by, written_dirs)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def replace_in_parts(
        self, name: str, builders: Iterable[Callable[[], DataFrame]]
    ) -> None:
        """Overwrite the table with parts that are built concurrently and must share a schema."""

        def write_part(builder: Callable[[], DataFrame]) -> tuple[dict, str]:
            df = builder()
            return df.schema.jsonValue(), *self._write(name, df, None)

        schemas, directories = zip(
            *run_concurrently(
                self.spark, [partial(write_part, builder) for builder in builders]
            )
        )
        self.tables[name] = StoredTable(schemas[0], None, list(directories))

    def replace_dates(
        self, name: str, df: DataFrame, by: str, emptied: Iterable[date] = ()
    ) -> None:
        """Overwrite only the date partitions present in ``df`` or listed in ``emptied``."""
        if not self.has(name):
            self.replace(name, df, by)
            return
        self._check(name, df, by)
        written_dirs = self._write(name, df, by)
        self._exchange(
            name,
            self._folders(name, {*emptied, *map(partition_of, written_dirs)}),
            written_dirs,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        by: str | None = None,
        route: ShuffleStrategy = REBALANCED,
    ) -> DataFrame:
        """Append ``df`` as new files and return the appended rows, read back from storage."""
        if not self.has(name):
            self.replace(name, df, by, route)
            return self.read(name)
        self._check(name, df, by)
        written_dirs = self._write(name, df, by, _APPENDED, route)
        appended_df = self._scan(name, written_dirs)
        if by or not appended_df.isEmpty():
            self._exchange(name, [], written_dirs)
            self._compact(name)
        return appended_df

    def swap(
        self,
        name: str,
        delete_keys_df: DataFrame,
        partitions: Container[PartitionValue],
        inserts_df: DataFrame,
        route: ShuffleStrategy = REBALANCED,
    ) -> None:
        """Delete rows matching ``delete_keys_df`` from ``partitions`` and append ``inserts_df``.

        Only directories that contain a matching row are rewritten.
        """
        by = self.tables[name].partition_column
        join_keys = delete_keys_df.columns
        self._check(name, inserts_df, by)

        def rewrite_affected_dirs() -> tuple[list[str], list[str]]:
            if not (candidate_dirs := self._folders(name, partitions)):
                return [], []
            matched_df = self._files(name, candidate_dirs).join(
                delete_keys_df, join_keys, "left_semi"
            )
            locations = matched_df.select("write", by).distinct().collect()
            affected_dirs = [
                f"{name}/write={write_id}/{by}={value}" for write_id, value in locations
            ]
            existing_df = self._scan(name, affected_dirs)
            retained_df = route.widen(
                route.narrow(existing_df).join(delete_keys_df, join_keys, "left_anti")
            )
            return affected_dirs, self._write(
                name, retained_df.select(*existing_df.columns), by, route=route
            )

        tasks = [
            rewrite_affected_dirs,
            partial(self._write, name, inserts_df, by, _APPENDED, route),
        ]
        (removed_dirs, rewritten_dirs), appended_dirs = run_concurrently(
            self.spark, tasks
        )
        self._exchange(name, removed_dirs, rewritten_dirs + appended_dirs)
        self._compact(name)

    def drop(self, *names: str) -> None:
        """Drop tables from the release if they exist, without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def _folders(
        self, name: str, partitions: Container[PartitionValue] | None
    ) -> list[str]:
        if not self.has(name):
            raise LookupError(f"no table {name!r} is published in {self.path}")
        table = self.tables[name]
        if partitions is None:
            return table.folders
        if table.partition_column is None:
            raise ValueError(f"table {name!r} is not stored by date or bucket")
        return [
            directory
            for directory in table.folders
            if partition_of(directory) in partitions
        ]

    def _exchange(
        self, name: str, removed_dirs: Iterable[str], added_dirs: list[str]
    ) -> None:
        table, removed_dirs = self.tables[name], set(removed_dirs)
        retained_dirs = [
            directory for directory in table.folders if directory not in removed_dirs
        ]
        self.tables[name] = replace(table, folders=retained_dirs + added_dirs)

    def _compact(self, name: str) -> None:
        """Compact appends once they reach ``APPENDS_PER_MERGE``. Rows are compacted at most once."""
        table = self.tables[name]
        appended_dirs = [
            directory for directory in table.folders if _APPENDED in directory
        ]
        if (
            len({directory.split("/")[1] for directory in appended_dirs})
            >= APPENDS_PER_MERGE
        ):
            compacted_dirs = self._write(
                name, self._scan(name, appended_dirs), table.partition_column
            )
            self._exchange(name, appended_dirs, compacted_dirs)

    def _check(self, name: str, df: DataFrame, by: str | None) -> None:
        table = self.tables[name]
        stored_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if stored_types != dict(df.dtypes) or table.partition_column != by:
            raise SchemaError(
                f"{name} holds {stored_types} by {table.partition_column}, "
                f"not {dict(df.dtypes)} by {by}"
            )

    def _write(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        prefix: str = _WRITTEN,
        route: ShuffleStrategy = REBALANCED,
    ) -> list[str]:
        write_dir = f"{name}/{prefix}{uuid4().hex}"
        path = f"{self.path}/{write_dir}"
        if by is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
            return [write_dir]
        route.arranged(df, by).write.options(**_PARQUET_OPTIONS).partitionBy(
            by
        ).parquet(path)
        partition_dirs = [
            entry for entry in self._root.names(write_dir) if entry.startswith(f"{by}=")
        ]
        if f"{by}=__HIVE_DEFAULT_PARTITION__" in partition_dirs:
            raise ValueError(f"{name} is stored by {by}, which must not be null")
        return [f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs]

    def _files(self, name: str, directories: list[str]) -> DataFrame:
        """Read the given directories, including each row's write ID in the ``write`` column."""
        reader = self.spark.read.schema(StructType.fromJson(self.tables[name].schema))
        paths = [f"{self.path}/{directory}" for directory in directories]
        return reader.option("basePath", f"{self.path}/{name}").parquet(*paths)

    def _scan(self, name: str, directories: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        if not directories:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self._files(name, directories).select(*schema.names)


class Warehouse:
    """A directory of published Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = AppendOnlyFolder(spark, path)
        self.path = self._root.path

    def _latest(self) -> tuple[int, dict[str, StoredTable], dict[str, Any]]:
        manifest_file = self._root.last_name(f"{_RELEASES_DIR}/*.json")
        if manifest_file is None:
            return 0, {}, {}
        manifest = json.loads(self._root.read_text(f"{_RELEASES_DIR}/{manifest_file}"))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return int(manifest_file.removesuffix(".json")), tables, manifest["notes"]

    def current(self) -> Release:
        """Return the latest published release, which stays readable after newer ones are added."""
        return Release(self.spark, self._root, *self._latest()[1:])

    def read(
        self, name: str, partitions: Container[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions, from the latest published release."""
        return self.current().read(name, partitions)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Atomically publish all tables written in the block, or none if the block raises."""
        version, tables, notes = self._latest()
        release = Release(self.spark, self._root, tables, notes)
        yield release
        if (release.tables, release.notes) != (tables, notes):
            table_metadata = {
                name: asdict(table) for name, table in sorted(release.tables.items())
            }
            manifest_json = json.dumps(
                {"tables": table_metadata, "notes": release.notes}
            )
            self._root.create(
                f"{_RELEASES_DIR}/{version + 1:012d}.json", manifest_json.encode()
            )
            changed_tables = [
                name
                for name in table_metadata
                if release.tables[name] != tables.get(name)
            ]
            log.info(
                "release %d of %s: %s",
                version + 1,
                self.path,
                ", ".join(changed_tables),
            )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or uncommitted data. Call only while no job is writing."""
        tables = self._latest()[1]
        active_dirs = {
            directory for table in tables.values() for directory in table.folders
        }
        active_parent_dirs = {directory.rpartition("/")[0] for directory in active_dirs}
        candidate_dirs = []
        for name in tables:
            for write_dir in (f"{name}/{entry}" for entry in self._root.names(name)):
                if write_dir in active_parent_dirs:
                    candidate_dirs += [
                        f"{write_dir}/{child}"
                        for child in self._root.names(write_dir)
                        if "=" in child
                    ]
                else:
                    candidate_dirs.append(write_dir)
        return [
            f"{self.path}/{directory}"
            for directory in candidate_dirs
            if directory not in active_dirs
        ]


def create_temp_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create an empty warehouse for a one-off run. It is deleted when the application exits."""
    return Warehouse(spark, create_temp_dir(spark, label))
