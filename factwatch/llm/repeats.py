"""Distributed detection of duplicate text windows without materializing a row per window.

A `RepeatFinder` assigns each window an *anchor* derived only from its content, so identical windows
share an anchor. Consecutive windows with the same anchor form a *chunk*. The first shuffle carries
chunk hashes rather than text, and each chunk falls into one of three cases:

- Unique: no other chunk shares its anchor, so none of its windows is repeated.
- Duplicate: it is an exact copy of an earlier chunk, so all its windows are repeats. Deduplicating
  whole chunks first avoids comparing every copy of a heavily duplicated passage.
- Candidate: a different chunk shares its anchor. Its text is shuffled to the anchor's shard, where
  the finder searches for repeated windows.

Chunks with a hot anchor are deduplicated in salted groups to limit skew. If that anchor's remaining
chunks would still fill many shards, they are exploded into windows and aggregated instead.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, rank, struct

from factwatch.llm.arrays import HashSet, merge_spans, mix64, concat_ranges
from factwatch.llm.batches import Columns, map_batches, map_partitions
from factwatch.llm.tables import (
    ROW_KEY,
    crowded_keys,
    prepare_for_skew_join,
    join_on_row_key,
    select_keyed_texts,
    settle,
)
from factwatch.llm.texts import Texts

_SPANS = "doc_id long, variant long, start int, end int"
_PIECES = f"{_SPANS}, anchor long, content binary"

# Target number of chunks per group when salting a hot anchor.
SALTED_GROUP = 512

# Maximum load that one anchor may put on a task, as a multiple of the normal shard size.
MAX_ANCHOR_SHARDS = 8


class Chunks(NamedTuple):
    """Parallel arrays holding each chunk's text index, span, anchor and content hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


class RepeatFinder(Protocol):
    """A strategy for finding repeated windows of `window` units, such as bytes or words."""

    window: int
    # Sort columns, chosen from `doc_id` and `start`. An occurrence that sorts later is a repeat.
    precedence: tuple[str, ...]

    def cut(self, texts: Texts) -> Chunks:
        """Split the texts into chunks that cover every window exactly once."""

    def contents(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        """Return the content of each span as a text made of the same units."""

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        """Find repeated spans in a shard's chunks, which arrive sorted by anchor and precedence."""


def with_repeats(docs: DataFrame, finder: RepeatFinder, shard_units: int) -> DataFrame:
    """Return each row's key, text and `repeats` (possibly overlapping spans, or null if none).

    Rows with a null `doc_id` cannot be ordered, so they are excluded from matching.
    """
    texts = select_keyed_texts(docs)
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    hot_keys = crowded_keys(
        texts_with_id, lambda batch: finder.cut(batch).anchors.view(np.int64)
    )
    chunks = settle(
        _find_shared_chunks(
            _split_into_chunks(texts_with_id, finder, hot_keys), finder
        ),
        "shared-pieces",
    )
    spans = chunks.filter("is_copy").select(*ROW_KEY, "start", "end")
    candidates = chunks.filter(~col("is_copy"))
    sizes = candidates.groupBy("anchor").agg(
        F.sum(col("end") - col("start")).alias("units")
    )
    total_units, max_units = sizes.agg(F.sum("units"), F.max("units")).first()
    if total_units and max_units > MAX_ANCHOR_SHARDS * shard_units:
        oversized = sizes.filter(col("units") > MAX_ANCHOR_SHARDS * shard_units)
        oversized = settle(oversized, "oversized-anchors")
        skewed_chunks = _attach_chunk_content(
            texts, candidates.join(oversized, "anchor", "left_semi"), finder
        )
        spans = spans.unionByName(_find_repeats_by_window(skewed_chunks, finder))
        candidates = candidates.join(oversized, "anchor", "left_anti")
    if total_units:
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        sharded = (
            _attach_chunk_content(texts, candidates, finder)
            .repartition(
                max(parallelism, math.ceil(total_units / shard_units)), "anchor"
            )
            .sortWithinPartitions("anchor", *finder.precedence)
        )
        spans = spans.unionByName(map_partitions(sharded, finder.search, _SPANS))
    repeats = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("repeats")
    )
    return join_on_row_key(texts, repeats, "left")


def merge_repeat_spans(batch: pa.RecordBatch) -> list[list[tuple[int, int]]]:
    """Merge each row's overlapping or adjacent `repeats` into sorted, disjoint spans."""
    rows = batch["repeats"].value_parent_indices().to_numpy().astype(np.int64)
    starts, ends = (
        rows << 32 | field.to_numpy() for field in batch["repeats"].flatten().flatten()
    )
    merged = [[] for _ in range(len(batch))]
    for start, end in zip(*(bounds.tolist() for bounds in merge_spans(starts, ends))):
        merged[start >> 32].append((start & 0xFFFFFFFF, end & 0xFFFFFFFF))
    return merged


def gaps(spans: list[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after the sorted spans."""
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [slice(*bounds[i : i + 2]) for i in range(0, len(bounds), 2)]


def _split_into_chunks(
    texts: DataFrame, finder: RepeatFinder, hot_keys: Broadcast
) -> DataFrame:
    """Return chunk metadata without content. Only chunks with a hot anchor get a nonzero `salt`."""
    lookup = None

    def split_batch(batch: pa.RecordBatch):
        nonlocal lookup
        keys, estimated_counts = hot_keys.value
        lookup = lookup or HashSet(keys)
        rows, starts, ends, anchors, digests = finder.cut(Texts.of(batch["text"]))
        doc_ids, variants = (batch[name].to_numpy()[rows] for name in ROW_KEY)
        anchors, salts = anchors.view(np.int64), np.zeros(len(rows), np.int32)
        hits, key_idx = lookup.matches(anchors)
        salt_hash = mix64(
            (doc_ids[hits] + starts[hits] + TaskContext.get().partitionId()).view(
                np.uint64
            )
        )
        salts[hits] = 1 + salt_hash.view(np.int64) % (
            estimated_counts[key_idx] // SALTED_GROUP + 1
        )
        return doc_ids, variants, starts, ends, anchors, digests.view(np.int64), salts

    schema = f"{_SPANS}, anchor long, digest long, salt int"
    return map_batches(texts, split_batch, schema, batch_bytes=1 << 18)


def _find_shared_chunks(chunks: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Return duplicate and candidate chunks, with `is_copy` flagging the duplicates."""
    by_anchor = Window.partitionBy("anchor", "salt")
    by_digest = Window.partitionBy("anchor", "salt", "digest")
    is_salted = col("salt") > 0
    group_size = col("sharing")
    # Identical windows have their anchor at the same offset, so no chunk contains two of them.
    is_candidate = is_salted | (F.count("*").over(by_digest) < group_size)
    is_duplicate = rank().over(by_digest.orderBy(*finder.precedence)) > 1
    return (
        chunks.withColumn("sharing", F.count("*").over(by_anchor))
        .filter(is_salted | (group_size > 1))
        .withColumns({"is_copy": is_duplicate, "has_rival": is_candidate})
        .filter("is_copy OR has_rival")
        .select(*ROW_KEY, "start", "end", "anchor", "is_copy")
    )


def _attach_chunk_content(
    texts: DataFrame, chunks: DataFrame, finder: RepeatFinder
) -> DataFrame:
    """Add each chunk's content, joining each text only once regardless of its chunk count."""

    def extract_contents(batch: pa.RecordBatch):
        chunk_lists = batch["wanted"]
        starts, ends, anchors = chunk_lists.flatten().flatten()
        spans = zip(starts.to_pylist(), ends.to_pylist())
        contents = []
        for text, count in zip(
            batch["text"].cast(pa.binary()), chunk_lists.value_lengths().to_pylist()
        ):
            contents += finder.contents(
                text.as_py(), [next(spans) for _ in range(count)]
            )
        row_key = batch.select(ROW_KEY).take(chunk_lists.value_parent_indices())
        return *row_key.columns, starts, ends, anchors, contents

    chunk = struct("start", "end", "anchor")
    chunk_lists = chunks.groupBy(*ROW_KEY).agg(collect_set(chunk).alias("wanted"))
    return map_batches(join_on_row_key(texts, chunk_lists), extract_contents, _PIECES)


def _find_repeats_by_window(chunks: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Find repeated windows in the chunks using a skew-resistant aggregation."""

    def explode_windows(batch: pa.RecordBatch):
        starts = batch["start"].to_numpy()
        counts = batch["end"].to_numpy() - starts - finder.window + 1
        digests = []
        for content, count in zip(batch["content"].to_pylist(), counts.tolist()):
            windows = finder.contents(
                content, ((i, i + finder.window) for i in range(count))
            )
            digests += [
                hashlib.blake2b(window, digest_size=16).digest() for window in windows
            ]
        row_key = (np.repeat(batch[name].to_numpy(), counts) for name in ROW_KEY)
        starts = concat_ranges(starts, counts)
        return *row_key, starts, starts + finder.window, digests

    occurrences = map_batches(
        chunks, explode_windows, f"{_SPANS}, digest binary", sized_by="content"
    )
    # Pack doc_id and start into one decimal so that Spark can aggregate without sorting.
    position = col("doc_id").cast("decimal(20,0)")
    if "start" in finder.precedence:
        position = position * (1 << 31) + col("start")
    first_seen = occurrences.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    repeated = occurrences.join(
        prepare_for_skew_join(first_seen.filter(col("n") > 1)), "digest"
    )
    return repeated.filter(position > col("first")).select(*ROW_KEY, "start", "end")
