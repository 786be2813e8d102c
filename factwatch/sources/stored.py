"""Parquet tables with atomic commits, so an interrupted job cannot leave a partial update.

An in-place Parquet overwrite deletes the old data first. To avoid that, every write goes to a new
directory, and a small manifest then records the active directories and the job's progress:

    <table>/rows/write=<id>/by_<column>=<value>/*.parquet
    <table>/pointer/0000000007.json

Spark handles the rest: the schema comes from the files, and filters on the partition column use
partition pruning. Files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructType

from factwatch.errors import ConcurrentWriteError, ParameterError, SchemaError
from factwatch.sources.files import Folder
from factwatch.sources.schemas import as_struct, conform_to_schema

DAY_PARTITION_COLUMN = "data"

# Spark's partition name for nulls. Also used for strings that may not round-trip through a
# directory name, meaning anything other than dates and short lowercase words.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[a-z]{1,32})\z"

# A task with more partition values than concurrent writers falls back to sorting remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

Progress = Mapping[str, str | int | bool]


class Manifest(NamedTuple):
    """The data directories and progress of a table version; `number` 0 means never written."""

    number: int
    folders: list[str]
    progress: Progress


class StoredTable:
    """A table at `path`, created on first write. An existing table can be opened by path alone.

    `partition_by` names a column of dates, integers or lowercase words. Rows are repartitioned by
    it before writing. Set `few_values` if its cardinality is low enough for each task to keep one
    file open per value, which avoids both the shuffle and the sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        few_values: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.few_values = few_values
        self.path = self.folder.path
        self.partition_by = partition_by
        if folders := self.pointer().folders:
            self.schema = spark.read.parquet(f"{self.path}/rows/{folders[0]}").schema
            self.partition_by = (
                folders[0].partition("/by_")[2].partition("=")[0] or None
            )
        elif schema is None:
            raise ParameterError(f"there is no stored table at {path}")
        elif set(self.folder.names("")) - {"rows", "pointer"}:
            raise ParameterError(
                f"{path} holds other files; a stored table needs its own folder"
            )
        else:
            self.schema = as_struct(schema)
        if (
            schema is not None
            and as_struct(schema).simpleString() != self.schema.simpleString()
        ):
            raise SchemaError(
                f"the table at {path} has other columns: {self.schema.toDDL()}"
            )

    @property
    def progress(self) -> Progress:
        """The progress metadata that jobs have committed with their writes."""
        return self.pointer().progress

    def pointer(self) -> Manifest:
        """Read the latest manifest."""
        return _read_manifest(self.folder)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values."""
        return self.read_folders(
            _filter_partition_folders(self.pointer().folders, partitions)
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given data directories, deriving the partition column from their names."""
        scans = []
        if default_folders := _filter_partition_folders(folders, [DEFAULT_PARTITION]):
            scans.append(
                self.spark.read.schema(self.schema).parquet(
                    *self._paths(default_folders)
                )
            )
        if value_folders := sorted(set(folders) - set(default_folders)):
            column = self.partition_by
            path_column = f"by_{self.partition_by}"
            read_schema = StructType([*self.schema]).add(
                path_column, self.schema[column].dataType
            )
            reader = self.spark.read.schema(read_schema).option(
                "basePath", f"{self.path}/rows"
            )
            df = reader.parquet(*self._paths(value_folders)).withColumn(
                column, col(path_column)
            )
            scans.append(df.drop("write", path_column))
        if scans:
            return reduce(DataFrame.union, scans)
        # Unlike an empty file scan, an empty relation lets Spark optimize away joins and unions.
        null_struct = lit(None).cast(self.schema).alias("row")
        return (
            self.spark.range(0).select(null_struct).select("row.*").filter(lit(False))
        )

    def partition(self, as_text: bool = True) -> Column:
        """Return the partition value expression, as a string or in the column's original type."""
        if self.partition_by is None:
            return lit(DEFAULT_PARTITION)
        value = col(self.partition_by)
        if isinstance(self.schema[self.partition_by].dataType, StringType):
            value = when(value.rlike(_PARTITION_VALUE_PATTERN), value)
        return (
            coalesce(value.cast("string"), lit(DEFAULT_PARTITION)) if as_text else value
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows in `df` map to."""
        existing = set(map(_partition_value, self.pointer().folders))
        if not existing or self.partition_by is None:
            return existing
        return existing & {
            row[0] for row in df.select(self.partition()).distinct().collect()
        }

    @contextmanager
    def update(self, progress: Progress | None = None) -> Iterator[TableUpdate]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        base = self.pointer()
        txn = TableUpdate(self, base.folders)
        yield txn
        updated = Manifest(
            base.number + 1, txn.folders(), {**base.progress, **(progress or {})}
        )
        if (updated.folders, updated.progress) != (base.folders, base.progress):
            manifest_path = f"pointer/{updated.number:010d}.json"
            if not self.folder.publish_text(
                manifest_path, json.dumps(updated._asdict(), indent=1)
            ):
                raise ConcurrentWriteError(
                    f"{self.path} was changed by another job; run again"
                )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to the table."""
        with self.update(progress) as txn:
            txn.add(df)

    def overwrite(
        self, df: DataFrame, progress: Progress | None = None, gathered: bool = False
    ) -> None:
        """Overwrite the whole table. See `TableUpdate.add` for the meaning of `gathered`."""
        with self.update(progress) as txn:
            txn.replace(None, df, gathered)

    def rewrite(
        self,
        partitions: Collection | None,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Apply `transform` to the given partitions (all if None) and overwrite them."""
        with self.update(progress) as txn:
            txn.replace(partitions, transform(txn.stored(partitions)))

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/rows/{folder}" for folder in folders]


class TableUpdate:
    """An uncommitted transaction that tracks directories to add to or remove from the manifest."""

    def __init__(self, table: StoredTable, folders: list[str]) -> None:
        self._table = table
        self._stored = folders
        self._kept = folders
        self._added = []

    @property
    def extended_partitions(self) -> set[str]:
        """The partitions that contain both existing and newly added rows."""
        return set(map(_partition_value, self._kept)) & set(
            map(_partition_value, self._added)
        )

    def stored(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all if None) as of the start of this transaction."""
        return self._table.read_folders(
            _filter_partition_folders(self._stored, partitions)
        )

    def added(self) -> DataFrame:
        """Read back the rows written so far in this transaction."""
        return self._table.read_folders(self._added)

    def add(self, df: DataFrame, gathered: bool = False) -> None:
        """Stage rows to append by writing them to a new directory.

        Set `gathered` to skip the shuffle if `df` is range-partitioned by the partition column.
        """
        table = self._table
        df = conform_to_schema(df, self._table.schema)
        write_folder = _new_write_folder()
        path_column = f"by_{table.partition_by}"
        if table.partition_by is None:
            df.write.parquet(f"{table.path}/rows/{write_folder}")
            self._added.append(write_folder)
            return
        # With the partition value cast to string, Spark sorts even rows that are already sorted.
        df = df.withColumn(path_column, table.partition(as_text=not gathered))
        df = df if table.few_values or gathered else df.hint("rebalance", path_column)
        with _unsorted_writes(df.sparkSession) if table.few_values else nullcontext():
            df.write.partitionBy(path_column).parquet(
                f"{table.path}/rows/{write_folder}"
            )
        names = sorted(table.folder.names(f"rows/{write_folder}"))
        self._added += [
            f"{write_folder}/{name}" for name in names if name.startswith(path_column)
        ]

    def replace(
        self, partitions: Collection | None, df: DataFrame, gathered: bool = False
    ) -> None:
        """Replace the existing rows of the given partitions (all if None) with `df`."""
        self._kept = sorted(
            set(self._kept) - set(_filter_partition_folders(self._kept, partitions))
        )
        self.add(df, gathered)

    def folders(self) -> list[str]:
        """Return the directories to commit. If none, write an empty file to preserve the schema."""
        if self._kept or self._added:
            return sorted(self._kept + self._added)
        table, folder = self._table, _new_write_folder()
        folder += (
            f"/by_{table.partition_by}={DEFAULT_PARTITION}"
            if table.partition_by
            else ""
        )
        self.added().write.parquet(f"{table.path}/rows/{folder}")
        return [folder]


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether a stored table has been committed at `path`."""
    return _read_manifest(Folder(spark, path)).number > 0


def _read_manifest(folder: Folder) -> Manifest:
    name = folder.last_name("pointer/*.json")
    if name is None:
        return Manifest(0, [], {})
    return Manifest(**json.loads(folder.read_text(f"pointer/{name}")))


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes skip the sort.

    By default, a task keeps one file open at a time, so it must buffer and sort its rows first.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _new_write_folder() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2] or DEFAULT_PARTITION


def _filter_partition_folders(
    folders: list[str], partitions: Collection | None
) -> list[str]:
    if partitions is None:
        return folders
    values = set(map(str, partitions))
    return [folder for folder in folders if _partition_value(folder) in values]
