"""Helpers for applying vectorised functions to a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factwatch.llm.arrays import lengths_to_offsets, run_offsets

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition. It must yield batches of columns in schema order."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), names=arrow_schema.names
            )

    return df.mapInArrow(process_partition, output_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each size-limited batch and return the resulting rows."""
    return map_partitions(
        df,
        lambda batches: map(func, split_batches(batches, sized_by, batch_bytes)),
        schema,
    )


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns computed by `func`, replacing existing columns with the same name."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    keep_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType([*(df.schema[i] for i in keep_indices), *added_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, sized_by, batch_bytes):
            # Copy the slice, because Spark expects it to have its own buffers.
            passthrough = pa.concat_batches([batch.select(keep_indices)]).columns
            yield pa.record_batch(
                passthrough + _cast_to_schema(func(batch), arrow_schema),
                names=output_schema.names,
            )

    # Spark resolves input columns by name, which fails for names that contain a dot.
    safe_names = (
        name if name.isidentifier() else f"column {i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(process_partition, output_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` is under `batch_bytes` in each, excluding the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // batch_bytes)
        ):
            yield batch.slice(start, end - start)


def replace_rows(column: pa.Array, updates: dict[int, object]) -> pa.Array:
    """Return the column with `updates`, a mapping of row index to new value, applied."""
    is_replaced = np.zeros(len(column), bool)
    is_replaced[list(updates)] = True
    replacements = pa.array([updates[row] for row in sorted(updates)], column.type)
    return pc.replace_with_mask(column, is_replaced, replacements)


def _cast_to_schema(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
