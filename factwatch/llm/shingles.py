"""Build document shingle sets and count how many sets contain each shingle.

A shingle is identified by a 64-bit hash, called a *token*, and a set by a 128-bit hash of its
tokens, so exact duplicate texts map to the same set up front.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, substring

from factwatch.llm.arrays import (
    HashSet,
    mix64,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    run_offsets,
    sum_segments,
)
from factwatch.llm.batches import map_batches
from factwatch.llm.tables import ROW_KEY, crowded_keys, settle
from factwatch.llm.texts import Texts, window_hashes

_COUNTED_TOKEN = np.dtype([("token", "<i8"), ("count", "<i8")])

# Target number of tokens per bucket. Tokens are shuffled first by token and then by set.
_BUCKET_TOKENS = 2 << 20

# Each row is a block of packed arrays for one bucket: set IDs, value counts per set, and values.
_BLOCKS_SCHEMA = "bucket long, set_ids binary, lengths binary, values binary"
_SETS_SCHEMA = "set_id binary, size long, tokens array<long>, counts array<long>"


class ShingleSets(NamedTuple):
    """A batch of shingle sets; set i has the sorted tokens `tokens[offsets[i]:offsets[i + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: Texts, size: int) -> "ShingleSets":
        """Build sets of lowercased `size`-word shingles; a shorter text's words form one shingle."""
        words = texts.lower().words()
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        shingles = window_hashes(np.pad(hashes, (0, size - 1)), size)
        for length in np.unique(n_words[(n_words > 0) & (n_words < size)]):
            starts = words.offsets[:-1][n_words == length]
            short_text_hashes = hashes[
                concat_ranges(starts, np.full(len(starts), length))
            ]
            shingles[starts] = window_hashes(short_text_hashes, length)[::length]
        counts = np.maximum(n_words - size + 1, n_words > 0)
        tokens = mix64(shingles[concat_ranges(words.offsets[:-1], counts)]).view(
            np.int64
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        unique_indices = run_offsets(tokens, np.repeat(np.arange(len(counts)), counts))[
            :-1
        ]
        return ShingleSets(tokens[unique_indices], unique_indices.searchsorted(offsets))

    def ids(self) -> np.ndarray:
        """Return a 16-byte fingerprint for each set."""
        tokens = self.tokens.view(np.uint64)
        lanes = [sum_segments(lane, self.offsets) for lane in (tokens, mix64(tokens))]
        return np.stack(lanes, axis=1).view("V16").ravel()


def build_shingle_sets(
    texts: DataFrame, size: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return row keys with their `set_id` and `size`, and the distinct near-duplicate candidates.

    A set is a candidate if at least `min_percent` of its tokens also occur in other sets. Each
    candidate has its shared `tokens`, in ascending order of frequency, and the `counts` of sets
    containing them. The few hot tokens that would skew a bucket bypass the shuffle by token and
    use estimated counts.
    """
    hot_tokens = crowded_keys(texts, lambda batch: ShingleSets.of(batch, size).tokens)
    profiles = settle(_build_set_profiles(texts, size, hot_tokens), "shingle-sets")
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil((profiles.agg(F.sum("size")).first()[0] or 0) / _BUCKET_TOKENS),
    )
    token_counts = (
        _bucket_by_token(texts, size, hot_tokens, n_buckets)
        .groupBy("bucket")
        .applyInArrow(lambda blocks: _count_tokens(blocks, n_buckets), _BLOCKS_SCHEMA)
    )
    set_id_prefix = conv(F.hex(substring("set_id", 1, 4)), 16, 10).cast("long")
    distinct_sets = profiles.filter(col("size") > 0).drop(*ROW_KEY).distinct()
    candidates = (
        distinct_sets.withColumn("bucket", set_id_prefix % n_buckets)
        .groupBy("bucket")
        .cogroup(token_counts.groupBy("bucket"))
        .applyInArrow(
            lambda sets, blocks: _gather_sets(sets, blocks, min_percent), _SETS_SCHEMA
        )
    )
    return profiles.drop("crowded"), settle(candidates, "shared-tokens")


def _build_set_profiles(
    texts: DataFrame, size: int, hot_tokens: Broadcast
) -> DataFrame:
    lookup = None

    def profile_batch(batch: pa.RecordBatch):
        nonlocal lookup
        keys, estimated_counts = hot_tokens.value
        lookup = lookup or HashSet(keys)
        sets = ShingleSets.of(Texts.of(batch["text"]), size)
        positions, entries = lookup.matches(sets.tokens)
        token_counts = np.rec.fromarrays(
            [keys[entries], estimated_counts[entries]], _COUNTED_TOKEN
        )
        packed = _pack_segments(token_counts, positions.searchsorted(sets.offsets))
        return (
            *batch.select(ROW_KEY).columns,
            sets.ids().tolist(),
            np.diff(sets.offsets),
            packed,
        )

    schema = "doc_id long, variant long, set_id binary, size long, crowded binary"
    return map_batches(texts, profile_batch, schema)


def _bucket_by_token(
    texts: DataFrame, size: int, hot_tokens: Broadcast, n_buckets: int
) -> DataFrame:
    lookup = None

    def bucket_batch(batch: pa.RecordBatch):
        nonlocal lookup
        lookup = lookup or HashSet(hot_tokens.value[0])
        sets = ShingleSets.of(Texts.of(batch["text"]), size)
        rows = np.repeat(np.arange(len(batch)), np.diff(sets.offsets))
        hot_positions, _ = lookup.matches(sets.tokens)
        tokens, rows = np.delete(sets.tokens, hot_positions), np.delete(
            rows, hot_positions
        )
        buckets = ((tokens >> 32) + (1 << 31)) * n_buckets >> 32
        runs = run_offsets(buckets, rows)
        return _build_blocks(
            buckets[runs[:-1]], sets.ids()[rows[runs[:-1]]], tokens, runs
        ).columns

    return map_batches(
        texts.select("text"), bucket_batch, _BLOCKS_SCHEMA, batch_bytes=4 << 20
    )


def _count_tokens(blocks: pa.Table, n_buckets: int) -> pa.Table:
    """Count the sets containing each token in a bucket, and re-bucket shared tokens by set ID."""
    set_ids, lengths, tokens = _unpack_blocks(blocks, np.int64)
    set_ids, first_indices = np.unique(set_ids, return_index=True)
    tokens = tokens[
        concat_ranges(
            lengths_to_offsets(lengths)[first_indices], lengths[first_indices]
        )
    ]
    unique_tokens, counts = np.unique(tokens, return_counts=True)
    positions, entries = HashSet(unique_tokens[counts > 1]).matches(tokens)
    token_counts = np.rec.fromarrays(
        [tokens[positions], counts[counts > 1][entries]], _COUNTED_TOKEN
    )
    set_indices = find_segment_indices(
        lengths_to_offsets(lengths[first_indices]), positions
    )
    runs = run_offsets(set_indices)
    set_ids = set_ids[set_indices[runs[:-1]]]
    return pa.table(
        _build_blocks(set_ids.view(">u4")[::4] % n_buckets, set_ids, token_counts, runs)
    )


def _gather_sets(sets: pa.Table, blocks: pa.Table, min_percent: int) -> pa.Table:
    """Collect shared tokens per set in a bucket, keeping sets with at least `min_percent` shared."""
    set_ids, lengths, token_counts = _unpack_blocks(blocks, _COUNTED_TOKEN)
    rows = pc.index_in(
        _pack_segments(set_ids, np.arange(len(set_ids) + 1)), sets["set_id"]
    ).to_numpy()
    hot_tokens = Texts.of(sets["crowded"].combine_chunks())
    n_hot = np.diff(hot_tokens.offsets) // _COUNTED_TOKEN.itemsize
    rows = np.concatenate(
        [np.repeat(rows, lengths), np.repeat(np.arange(len(sets)), n_hot)]
    )
    token_counts = np.concatenate(
        [token_counts, np.frombuffer(hot_tokens.data, _COUNTED_TOKEN)]
    )

    n_shared = np.bincount(rows, minlength=len(sets))
    is_candidate = 100 * n_shared >= min_percent * sets["size"].to_numpy()
    rows, token_counts = rows[is_candidate[rows]], token_counts[is_candidate[rows]]
    token_counts = token_counts[
        np.lexsort((token_counts["token"], token_counts["count"], rows))
    ]
    offsets = pa.array(lengths_to_offsets(n_shared[is_candidate]), pa.int32())
    candidates = sets.select(["set_id", "size"]).filter(is_candidate)
    for field in _COUNTED_TOKEN.names:
        candidates = candidates.append_column(
            f"{field}s", pa.ListArray.from_arrays(offsets, token_counts[field])
        )
    return candidates


def _build_blocks(
    buckets: np.ndarray, set_ids: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Pack segments of values, each with a bucket and a set ID, into one row per bucket."""
    order = np.argsort(buckets)
    lengths = np.diff(offsets)[order]
    block_offsets = run_offsets(buckets[order])
    values = values[concat_ranges(offsets[order], lengths)]
    return pa.record_batch(
        {
            "bucket": buckets[order[block_offsets[:-1]]].astype(np.int64),
            "set_ids": _pack_segments(set_ids[order], block_offsets),
            "lengths": _pack_segments(lengths.astype(np.int32), block_offsets),
            "values": _pack_segments(
                values, lengths_to_offsets(lengths)[block_offsets]
            ),
        }
    )


def _pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        Texts(values.tobytes(), offsets * values.itemsize).to_arrow().cast(pa.binary())
    )


def _unpack_blocks(blocks: pa.Table, value_dtype) -> list[np.ndarray]:
    dtypes = {"set_ids": "V16", "lengths": np.int32, "values": value_dtype}
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]
