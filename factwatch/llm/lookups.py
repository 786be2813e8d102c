"""Count text keys across a corpus, and sum the looked-up values of those keys per text.

Word and n-gram tables grow with the corpus, so they are never broadcast in full. Only the head (a
fixed number of the most frequent keys) is broadcast. This resolves most lookups map-side and
removes every hot key from the join that handles the long tail.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from factwatch.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, sum_segments
from factwatch.llm.batches import split_batches, map_batches, map_partitions
from factwatch.llm.tables import ROW_KEY, collect_most_frequent, settle
from factwatch.llm.texts import Texts

# Returns the 64-bit keys of all texts and the start offset of each text's keys.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

HEAD_ROWS = 1 << 20

_COUNT_BATCH_BYTES = 4 << 20

# A task flushes its partial counts once they exceed this many distinct keys.
_MAX_PARTIAL_COUNT_KEYS = 1 << 20


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, flag_column: str
) -> DataFrame:
    """Return every `key` in the texts with its `count` over rows where `flag_column` is true."""

    def count_partition(batches: Iterator[pa.RecordBatch]):
        partial_counts = []
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            for weight, mask in enumerate(
                [pc.invert(batch[flag_column]), batch[flag_column]]
            ):
                keys, _ = extract_keys(Texts.of(batch["text"].filter(mask)))
                keys, counts = np.unique(keys, return_counts=True)
                partial_counts.append((keys, counts * weight))
            if (
                sum(len(keys) for keys, _ in partial_counts)
                > 2 * _MAX_PARTIAL_COUNT_KEYS
            ):
                partial_counts = [_merge_partial_counts(partial_counts)]
                if len(partial_counts[0][0]) > _MAX_PARTIAL_COUNT_KEYS:
                    yield partial_counts.pop()
        if partial_counts:
            yield _merge_partial_counts(partial_counts)

    partials = map_partitions(
        texts.select("text", flag_column), count_partition, "key long, count long"
    )
    return partials.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_partial_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


class _KeyIndex:
    """A hash table of distinct keys, optimized for lookups with a high hit rate."""

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 2
        slots = self._slots(keys)
        order = np.argsort(slots, kind="stable")
        self._keys = np.append(keys[order], 0)
        self._places = np.append(order, -1).astype(np.int32)
        self._offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is missing."""
        slots = self._slots(keys)
        entries = self._offsets.take(slots)
        pending = np.flatnonzero(self._keys.take(entries) != keys)
        while len(pending):
            next_entries = entries[pending] + 1
            next_entries[next_entries >= self._offsets[slots[pending] + 1]] = -1
            entries[pending] = next_entries
            pending = pending[
                (next_entries >= 0) & (self._keys[next_entries] != keys[pending])
            ]
        return self._places.take(entries)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - self._bits).view(
            np.int64
        )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    value_columns: Sequence[str],
    head_rows: int,
) -> DataFrame:
    """Return `copies`, `n_keys` and the sums of the looked-up values for each distinct row key.

    The lookup table must have `key`, `count` and the value columns. Missing keys add nothing.
    """
    head = collect_most_frequent(table, head_rows).sort_by([("count", "descending")])
    head_values = [np.append(head[name].to_numpy(), 0.0) for name in value_columns]
    head_bc = texts.sparkSession.sparkContext.broadcast(
        (head["key"].to_numpy(), head_values)
    )
    index = None

    def sum_head_values(batch: pa.RecordBatch):
        nonlocal index
        head_keys, columns = head_bc.value
        index = index or _KeyIndex(head_keys)
        keys, offsets = extract_keys(Texts.of(batch["text"]))
        head_indices = index.find(keys)
        misses = np.flatnonzero(head_indices < 0)
        tail_keys = pa.LargeListArray.from_arrays(
            misses.searchsorted(offsets), keys[misses]
        )
        totals = (
            sum_segments(column.take(head_indices), offsets) for column in columns
        )
        return *batch.select(ROW_KEY).columns, tail_keys, np.diff(offsets), *totals

    sum_fields = ", ".join(f"{name} double" for name in value_columns)
    schema = f"doc_id long, variant long, rare array<long>, n_keys long, {sum_fields}"
    head_sums = settle(map_batches(texts, sum_head_values, schema), "head-sums")
    tail_values = head_sums.select(*ROW_KEY, explode("rare").alias("key")).join(
        table, "key"
    )
    tail_values = tail_values.select(*ROW_KEY, *value_columns)
    partial_sums = head_sums.drop("rare").unionByName(
        tail_values, allowMissingColumns=True
    )
    n_copies = count("n_keys")
    return partial_sums.groupBy(*ROW_KEY).agg(
        n_copies.alias("copies"),
        F.max("n_keys").alias("n_keys"),
        *((F.sum(name) / n_copies).alias(name) for name in value_columns),
    )
