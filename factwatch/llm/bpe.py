"""Byte-level BPE encoding and decoding.

The distinct pre-tokens of a batch are stored as a single linked list of bytes. Adjacent pairs are
pushed onto a `RankQueue`, and each step merges all queued pairs with the lowest rank. This avoids
scanning for the next merge, so a million-byte pre-token costs no more per byte than a single word.
There is no shuffle, and only the vocabulary is broadcast.
"""

import base64
from collections import defaultdict
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from factwatch.errors import ParameterError
from factwatch.llm.arrays import lengths_to_offsets
from factwatch.llm.batches import add_columns
from factwatch.llm.rank_queue import RankQueue
from factwatch.llm.texts import Texts

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Pre-tokens repeat more often in larger batches, which makes deduplication more effective.
_ENCODE_BATCH_BYTES = 6 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file that has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    df: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `token_ids`, packed as little-endian unsigned 32-bit integers, and `n_tokens`.

    Each pattern match is encoded independently by repeatedly merging the lowest-ranked adjacent
    pair (leftmost on ties) until no pair forms a token. There are no special tokens. Null or empty
    text produces no ids, and long text is never truncated. All rows are kept regardless of their
    other columns. Existing columns that share a name with an output column are replaced.
    """
    if regex.compile(pattern).groups:
        raise ParameterError("the split pattern must not have capturing groups")
    merges_bc = df.sparkSession.sparkContext.broadcast(tuple(_Merges.of(ranks)))

    def encode_batch(batch: pa.RecordBatch):
        pretokens, indices, offsets = _pretokenize(batch["text"], pattern)
        ids = _concat_segments(
            _apply_merges(pretokens, _Merges(*merges_bc.value)).to_arrow(),
            indices,
            offsets,
        )
        return ids.to_arrow(), np.diff(ids.offsets) // ID_TYPE.itemsize

    schema = "token_ids binary, n_tokens long"
    return add_columns(df, encode_batch, schema, batch_bytes=_ENCODE_BATCH_BYTES)


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column with that name.

    Null or empty input decodes to empty bytes. Truncated or out-of-vocabulary ids fail the job.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocab)

    def decode_batch(batch: pa.RecordBatch):
        packed = Texts.of(batch["token_ids"])
        offsets, remainders = np.divmod(packed.offsets, ID_TYPE.itemsize)
        if remainders.any():
            raise ValueError(
                "token_ids holds a value that is not a whole number of ids"
            )
        return [
            _concat_segments(
                vocab_bc.value, np.frombuffer(packed.data, ID_TYPE), offsets
            ).to_arrow()
        ]

    return add_columns(df, decode_batch, "decoded binary", sized_by="token_ids")


class _Merges(NamedTuple):
    """Lookup table of all mergeable token pairs. `none` is a sentinel above every token id."""

    none: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(ranks: dict[bytes, int]) -> "_Merges":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ParameterError(
                "a byte-level vocabulary must have a token for each of 256 bytes"
            )
        sentinel = max(ranks.values()) + 1
        merges = {sentinel << 32 | sentinel: sentinel}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return _Merges(sentinel, byte_ids, *np.array(sorted(merges.items())).T.copy())

    def rank_of(self, left, right) -> np.ndarray:
        """Return the rank of each pair's merged token, or `none` if the pair cannot be merged."""
        pairs = left << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.none)


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each match's index into them, and per-text match offsets."""
    find_all = regex.compile(pattern).findall
    pretoken_to_index = defaultdict(count().__next__)
    indices = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        matches = find_all(text.decode(errors="replace"), concurrent=False)
        indices.append(
            np.fromiter(
                map(pretoken_to_index.__getitem__, matches), np.int32, len(matches)
            )
        )
    pretokens = Texts.of(pa.array(list(pretoken_to_index), pa.large_string()))
    return (
        pretokens,
        np.concatenate(indices),
        lengths_to_offsets([len(part) for part in indices]),
    )


def _concat_segments(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> Texts:
    """Gather `values` at `indices` and concatenate them within each segment."""
    gathered = values.take(indices)
    if gathered.null_count:
        raise ValueError("token_ids holds an id that the vocabulary lacks")
    flat = Texts.of(gathered)
    return Texts(flat.data, flat.offsets[offsets])


def _apply_merges(pretokens: Texts, merges: _Merges) -> Texts:
    """Apply BPE merges and return the packed token ids of each pre-token."""
    # A single sentinel node, which never merges, terminates every pre-token at both ends.
    sentinel_node = len(pretokens.data)
    token_ids = np.append(
        merges.byte_ids[np.frombuffer(pretokens.data, np.uint8)], merges.none
    )
    nodes = np.arange(sentinel_node + 1, dtype=np.int32)
    prev_node, next_node = nodes - 1, nodes + 1
    prev_node[pretokens.offsets] = next_node[pretokens.offsets - 1] = sentinel_node
    pair_rank = merges.rank_of(token_ids, token_ids[next_node])
    queue = RankQueue(merges.none)
    queue.push(pair_rank, nodes)

    while queue:
        rank, candidates = queue.pop()
        candidates = np.sort(candidates[pair_rank[candidates] == rank])
        if not len(candidates):
            continue
        left = _drop_overlapping_pairs(candidates, next_node)
        right = next_node[left]
        before, after = prev_node[left], next_node[right]
        token_before = token_ids[before]
        adjacent = np.flatnonzero(before[1:] == right[:-1])
        before[adjacent + 1], token_before[adjacent + 1] = left[adjacent], rank
        rank_before = merges.rank_of(token_before, rank)
        rank_after = merges.rank_of(rank, token_ids[after])

        # With some rank files, a merge can create a lower-ranked pair, which must be merged first.
        preempting = np.flatnonzero(np.minimum(rank_before, rank_after) < rank)
        if len(preempting):
            left, right, before, after, rank_before, rank_after = (
                array[: preempting[0] + 1]
                for array in (left, right, before, after, rank_before, rank_after)
            )
            deferred = candidates[candidates > right[-1]]
            queue.push(pair_rank[deferred], deferred)

        token_ids[left], next_node[left], prev_node[after] = rank, after, left
        token_ids[right] = pair_rank[right] = merges.none
        pair_rank[left] = rank_after
        pair_rank[before] = rank_before
        queue.push(
            np.concatenate([rank_before, rank_after]), np.concatenate([before, left])
        )

    remaining_nodes = np.flatnonzero(token_ids != merges.none)
    offsets = np.searchsorted(remaining_nodes, pretokens.offsets) * ID_TYPE.itemsize
    return Texts(token_ids[remaining_nodes].astype(ID_TYPE).tobytes(), offsets)


def _drop_overlapping_pairs(positions: np.ndarray, next_node: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. `aaaa`), leftmost first."""
    overlaps = next_node[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]
