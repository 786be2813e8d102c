"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is put here outlives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from factwatch.errors import ParameterError
from factwatch.sources.files import TemporaryTable

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ParameterError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factwatch-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/factwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str, keep: bool = False) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back, so it is computed only once.

    Inside a `temporary_tables` block, the table is deleted on exit unless `keep` is set.
    """
    path = work_folder(df.sparkSession, prefix)
    stack = _cleanup_stack.get()
    if keep or stack is None:
        df.write.parquet(path)
    else:
        stack.callback(TemporaryTable(df, path).remove)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables this thread materialized in the block on exit, even after an error.

    Results must be written inside the block. Other files in the checkpoint directory are kept.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
