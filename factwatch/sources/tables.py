"""Batch and streaming readers for input tables."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from factwatch.errors import ParameterError
from factwatch.sources.stored import StoredTable, is_stored_table

# Split a large backlog into micro-batches of this size, so a restart reprocesses at most one.
_BYTES_PER_BATCH = 2**40


def table_path(data_dir: str, name: str) -> str:
    """Return `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def is_path(location: str) -> bool:
    """Return whether `location` is a path (contains a slash) rather than a catalog table name."""
    return "/" in location


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table by name, or a stored table or Parquet dataset by path.

    `<path>#<partition>` selects one partition of a stored table, e.g. the `clean` validated lines.
    """
    path, _, partition = location.partition("#")
    if is_path(location) and is_stored_table(spark, path):
        return StoredTable(spark, path).read([partition] if partition else None)
    try:
        return (
            spark.read.parquet(location) if is_path(location) else spark.table(location)
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise ParameterError(f"there is no table {location}") from error
        raise


def read_afresh(spark: SparkSession, location: str) -> DataFrame:
    """Read like `read_location`, but first invalidate the catalog's cached file listing."""
    if not is_path(location) and spark.catalog.tableExists(location):
        spark.catalog.refreshTable(location)
    return read_location(spark, location)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files over a week older than the newest. Accept files of any age.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob, which can also match a single file; a plain path must be a directory.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
    return reader.parquet(f"{parent}{separator}{{{escaped_name}}}")
