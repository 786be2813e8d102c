"""Arrays, sequences and a priority queue that spill to disk when they exceed a memory budget.

Spill files are created in Spark's local directories. They are anonymous temporary files scoped to
one task attempt, so anything lost with an executor is recomputed on retry.
"""

import os
import tempfile
import weakref
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from factwatch.llm.arrays import run_offsets


@dataclass(frozen=True)
class MemoryBudget:
    """Per-structure limits: keep at most `bytes` in memory and read `block` rows at a time."""

    bytes: int = 64 << 20
    block: int = 1 << 15

    def array(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if length * np.dtype(dtype).itemsize <= self.bytes:
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> Iterator[slice]:
        """Yield consecutive slices of at most `block` rows that cover `length` rows."""
        return (
            slice(i, min(i + self.block, length)) for i in range(0, length, self.block)
        )


def _create_spill_file():
    local_dirs = filter(
        os.path.isdir, os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    )
    return tempfile.TemporaryFile(dir=next(local_dirs, None))


class _SpillStore:
    """An append-only file of arrays. A chunk is an in-memory array or a handle to a spilled one."""

    def __init__(self) -> None:
        self._file = None

    def write(self, rows: np.ndarray) -> tuple:
        if self._file is None:
            self._file = _create_spill_file()
            weakref.finalize(self, self._file.close)
        offset = self._file.seek(0, os.SEEK_END)
        self._file.write(rows.tobytes())
        return offset, rows.shape, rows.dtype

    def read(self, chunk: np.ndarray | tuple) -> np.ndarray:
        if isinstance(chunk, np.ndarray):
            return chunk
        offset, shape, dtype = chunk
        rows = np.empty(shape, dtype)
        self._file.seek(offset)
        self._file.readinto(rows)
        return rows


class Spool:
    """A spillable sequence of rows that is written once and then read in either direction."""

    def __init__(self, memory: MemoryBudget) -> None:
        self._memory, self._disk = memory, _SpillStore()
        self._chunks, self._rows, self._bytes = [], 0, 0

    def append(self, rows: np.ndarray) -> None:
        """Append rows, spilling them to disk once the memory budget is exceeded."""
        if len(rows):
            self._rows += len(rows)
            self._bytes += rows.nbytes
            fits_in_memory = self._bytes <= self._memory.bytes
            self._chunks.append(rows if fits_in_memory else self._disk.write(rows))

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self._disk.read, self._chunks)

    def __reversed__(self) -> Iterator[np.ndarray]:
        return (self._disk.read(chunk)[::-1] for chunk in reversed(self._chunks))

    def to_array(self, dtype) -> np.ndarray:
        """Copy a one-dimensional spool into a single array for random access."""
        result = self._memory.array(self._rows, dtype)
        offset = 0
        for rows in self:
            result[offset : offset + len(rows)] = rows
            offset += len(rows)
        return result


class _Bucket:
    """Rows with keys from `low` up to the next bucket's lower bound, in insertion order."""

    def __init__(self, low: int) -> None:
        self.low, self.rows = low, 0
        self.spilled, self.held = deque(), deque()


class SpillQueue:
    """A priority queue of integer rows, ordered by their first column and then by insertion order.

    Implemented as a radix heap: rows are stored unsorted in key-range buckets, spilling to disk as
    needed, and the lowest bucket is split until it is small enough to sort. Keys must be less than
    `n_keys`, and a pushed key must not be lower than any key already dequeued.
    """

    _FAN_OUT = 32

    def __init__(self, n_keys: int, memory: MemoryBudget) -> None:
        self._n_keys = n_keys
        self._memory = memory
        self._disk = _SpillStore()
        self._buckets = deque([_Bucket(0)])
        self._held_bytes = 0
        self._inbox, self._inbox_rows = [], 0
        self._front, self._front_limit = (), 0
        # Keep the front of the queue small because every insert into it triggers a re-sort.
        self._sorted_rows = max(memory.block // 4, 1)

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows after any queued rows with the same key."""
        in_front_range = rows[:, 0] < self._front_limit
        if in_front_range.any():
            self._front = _sort_by_key(
                np.concatenate([self._front, rows.compress(in_front_range, axis=0)])
            )
            rows = rows.compress(~in_front_range, axis=0)
        if len(rows):
            self._inbox.append(rows)
            self._inbox_rows += len(rows)
        if self._inbox_rows > self._memory.block:
            self._empty_inbox()

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the lowest-key rows, empty only if the queue is empty."""
        if not len(self._front):
            self._empty_inbox()
            self._refill()
        return self._front

    def drop(self, count: int) -> None:
        """Dequeue the first `count` rows returned by `peek`."""
        self._front = self._front[count:]

    def _refill(self) -> None:
        buckets = self._buckets
        sort_threshold = self._sorted_rows
        while buckets and not len(self._front):
            first = buckets[0]
            high = buckets[1].low if len(buckets) > 1 else self._n_keys
            if not first.rows:
                buckets.popleft()
            elif first.rows <= sort_threshold:
                self._front, self._front_limit = _sort_by_key(self._take(first)), high
            elif high - first.low == 1:
                self._front, self._front_limit = self._take(first), first.low
            else:
                n_splits = min(
                    self._FAN_OUT, 2 * first.rows // sort_threshold, high - first.low
                )
                sub_buckets = [
                    _Bucket(first.low + (high - first.low) * k // n_splits)
                    for k in range(n_splits)
                ]
                buckets.popleft()
                buckets.extendleft(reversed(sub_buckets))
                while first.rows:
                    self._distribute(self._take(first))

    def _take(self, bucket: _Bucket) -> np.ndarray:
        """Remove and return a bucket's oldest rows: at least one block, or all that remain."""
        chunks, n_taken = [], 0
        while n_taken < min(bucket.rows, self._memory.block):
            if bucket.spilled:
                chunks.append(self._disk.read(bucket.spilled.popleft()))
            else:
                chunks.append(bucket.held.popleft())
                self._held_bytes -= chunks[-1].nbytes
            n_taken += len(chunks[-1])
        bucket.rows -= n_taken
        return np.concatenate(chunks)

    def _empty_inbox(self) -> None:
        if self._inbox:
            self._distribute(np.concatenate(self._inbox))
            self._inbox, self._inbox_rows = [], 0

    def _distribute(self, rows: np.ndarray) -> None:
        buckets = list(self._buckets)
        lower_bounds = np.array([bucket.low for bucket in buckets[1:]], rows.dtype)
        bucket_indices = lower_bounds.searchsorted(rows[:, 0], side="right").astype(
            np.uint16
        )
        order = np.argsort(bucket_indices, kind="stable")
        for start, end in pairwise(run_offsets(bucket_indices[order]).tolist()):
            bucket = buckets[bucket_indices[order[start]]]
            bucket.held.append(rows.take(order[start:end], axis=0))
            bucket.rows += end - start
        self._held_bytes += rows.nbytes
        for bucket in reversed(buckets):
            if self._held_bytes <= self._memory.bytes:
                break
            self._spill(bucket)

    def _spill(self, bucket: _Bucket) -> None:
        if bucket.held:
            rows = np.concatenate(bucket.held)
            for block in self._memory.blocks(len(rows)):
                bucket.spilled.append(self._disk.write(rows[block]))
            bucket.held.clear()
            self._held_bytes -= rows.nbytes


def _sort_by_key(rows: np.ndarray) -> np.ndarray:
    return rows.take(stable_argsort(rows[:, 0]), axis=0)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of non-negative keys by packing each key with its index."""
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1
