"""Exact substring deduplication using suffix arrays.

Spark partitions the corpus by anchor so that equal byte strings land in the same shard. A string's
anchor is its minimizer, the fixed-length substring with the smallest hash (see `repeats`). Each
task then sorts its shard's suffixes by external induced sorting. Adjacent suffixes with a long
enough common prefix are occurrences of the same string, and all but the earliest are removed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factwatch.errors import ParameterError
from factwatch.llm.arrays import merge_spans, mix64, find_segment_indices, run_offsets
from factwatch.llm.batches import Columns, map_batches
from factwatch.llm.induced_sort import Suffixes, sort_suffixes
from factwatch.llm.repeats import Chunks, gaps, merge_repeat_spans, with_repeats
from factwatch.llm.spill import MemoryBudget, Spool
from factwatch.llm.texts import Texts, span_hashes, window_hashes

# Sentinel that terminates each chunk in a shard's text. Smaller symbols are byte values.
_SEPARATOR = 256

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long,"
    " removed array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 2 << 20,
    memory: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Remove all bytes covered by a `min_length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by `doc_id` and then by start offset. Substrings are matched against the
    original UTF-8 input and never cross document boundaries. The result has `doc_id`, `n_bytes`,
    `n_removed`, the `removed` byte spans, and the `kept` bytes, which may contain partial
    characters. `memory` bounds a task's memory usage regardless of shard size.

    Each input row produces one output row. Null and empty texts have zero bytes, and long texts are
    not truncated. Duplicate rows do not take precedence over each other and get identical results.
    Rows with a null `doc_id` are unchanged and do not affect other rows. Other columns are ignored.
    """
    if min_length < 8:
        raise ParameterError("a repeated string must have at least 8 bytes")
    repeats = with_repeats(docs, SuffixSearch(min_length, memory), shard_bytes)
    return map_batches(repeats, _remove_repeated_spans, _RESULT_SCHEMA)


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed = merge_repeat_spans(batch)
    deduplicated = [
        b"".join(text[gap] for gap in gaps(spans))
        for text, spans in zip(texts, removed)
    ]
    n_removed = [
        len(text) - len(remaining) for text, remaining in zip(texts, deduplicated)
    ]
    return (
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        n_removed,
        removed,
        deduplicated,
    )


@dataclass(frozen=True)
class SuffixSearch:
    """A `repeats.RepeatFinder` for substrings of `window` bytes."""

    window: int
    memory: MemoryBudget
    precedence = ("doc_id", "start")

    def cut(self, texts: Texts) -> Chunks:
        """Split texts into one chunk per run of windows that share a minimizer position."""
        # A minimizer a third of the window wide rarely matches by chance and allows long chunks.
        n_blocks = max(self.window // 24, 1)
        width = 8 * n_blocks
        hashes = window_hashes(mix64(texts.octets().copy()), n_blocks, step=8)
        minimizers = _find_minimizers(hashes, self.window - width + 1)
        stops = np.maximum(texts.offsets[1:] - self.window + 1, texts.offsets[:-1])
        bounds = np.sort(
            np.concatenate([run_offsets(minimizers), texts.offsets, stops])
        )
        bounds = bounds[run_offsets(bounds)[:-1]]
        rows = find_segment_indices(texts.offsets, bounds[:-1])
        is_valid = bounds[:-1] < stops[rows]
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid] + self.window - 1
        anchors = mix64(hashes[minimizers[starts]])
        digests = span_hashes(hashes, width, starts, ends)
        base = texts.offsets[rows]
        return Chunks(rows, starts - base, ends - base, anchors, digests)

    def contents(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        """Return the bytes of each span."""
        return [text[start:end] for start, end in spans]

    def search(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Sort the suffixes of all chunks and yield the spans that duplicate earlier substrings."""
        shard = _Shard(chunks, self.memory)
        is_repeat = self.memory.array(len(shard.text), bool)
        suffixes = sort_suffixes(shard.text, _SEPARATOR + 1, self.memory)
        for positions, groups in _group_by_prefix(suffixes, self.window):
            chunk_ids = find_segment_indices(shard.offsets, positions)
            in_bounds = positions + self.window < shard.offsets[chunk_ids + 1]
            positions = positions[in_bounds]
            groups = groups[in_bounds]
            chunk_ids = chunk_ids[in_bounds]
            is_later = _is_later_occurrence(
                groups, shard.doc_ids[chunk_ids], shard.in_text(chunk_ids, positions)
            )
            is_repeat[positions[is_later]] = True
        for block in self.memory.blocks(len(is_repeat)):
            repeat_starts = np.flatnonzero(is_repeat[block]) + block.start
            starts, ends = merge_spans(repeat_starts, repeat_starts + self.window)
            chunk_ids = find_segment_indices(shard.offsets, starts)
            spans = shard.in_text(chunk_ids, starts), shard.in_text(chunk_ids, ends)
            yield shard.doc_ids[chunk_ids], shard.variants[chunk_ids], *spans


class _Shard:
    """A task's chunks concatenated into one text, with the source location of each chunk."""

    def __init__(self, chunks: Iterator[pa.RecordBatch], memory: MemoryBudget) -> None:
        text = Spool(memory)
        offsets = Spool(memory)
        length = 0
        metadata = {name: Spool(memory) for name in ("doc_id", "variant", "start")}
        offsets.append(np.zeros(1, np.int64))
        for batch in chunks:
            contents = Texts.of(batch["content"])
            symbols = np.frombuffer(contents.data, np.uint8).astype(np.uint16)
            text.append(np.insert(symbols, contents.offsets[1:], _SEPARATOR))
            offsets.append(length + contents.offsets[1:] + np.arange(1, len(batch) + 1))
            length += len(symbols) + len(batch)
            for name, spool in metadata.items():
                spool.append(np.array(batch[name]))
        self.text = text.to_array(np.uint16)
        self.offsets = offsets.to_array(np.int64)
        self.doc_ids, self.variants, self._starts = (
            x.to_array(np.int64) for x in metadata.values()
        )

    def in_text(self, chunk_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert shard positions to offsets in their source documents."""
        return positions - self.offsets[chunk_ids] + self._starts[chunk_ids]


def _find_minimizers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `size` hashes, comparing the upper 32 bits."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000)
    packed |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width += step
    return packed.astype(np.uint32)


def _group_by_prefix(
    suffixes: Suffixes, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and group IDs for complete groups of two or more suffixes sharing a prefix."""

    def drop_singletons(
        positions: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        has_duplicate = np.bincount(groups)[groups] > 1
        return positions[has_duplicate], groups[has_duplicate]

    pending = np.zeros(0, np.int64)
    for positions, lcps in suffixes:
        groups = np.concatenate([np.zeros_like(pending), np.cumsum(lcps < length)])
        positions = np.concatenate([pending, positions])
        last_group_start = groups.searchsorted(groups[-1])
        yield drop_singletons(positions[:last_group_start], groups[:last_group_start])
        pending = positions[last_group_start:]
    yield drop_singletons(pending, np.zeros_like(pending))


def _is_later_occurrence(
    groups: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag occurrences later than the earliest in their group. `groups` must be ascending."""
    runs = run_offsets(groups)
    earliest = np.repeat(
        np.lexsort((starts, doc_ids, groups))[runs[:-1]], np.diff(runs)
    )
    return (doc_ids != doc_ids[earliest]) | (starts != starts[earliest])
