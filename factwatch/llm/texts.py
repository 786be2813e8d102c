"""Represent a batch of texts as flat arrays of bytes, words and 64-bit hashes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def byte_table(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(pattern.encode(), bytes([byte]))) for byte in range(256)
    )


_WORD_BYTES = byte_table(WORD)


class Texts(NamedTuple):
    """The UTF-8 bytes of a batch of texts; text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return Texts(
            bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def words(self, word_bytes: bytes = _WORD_BYTES) -> Words:
        """Split the texts into maximal runs of word bytes, never crossing a text boundary."""
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        is_boundary = np.ones(len(in_word) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


class Words(NamedTuple):
    """The byte spans of words; text i contains words `offsets[i]` through `offsets[i + 1] - 1`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return all words as one binary column."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        gaps_and_words = Texts(self.texts.data, bounds).to_arrow()
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.texts.octets()
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            return mix64(
                (blocks[starts] << excess_bits)
                + bytes_left.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_ids] + offsets, lengths[word_ids] - offsets
        )
        hashes[long_words] += sum_segments(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word window within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def window_hashes(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Return a combined hash for each full sliding window of `size` hashes spaced `step` apart."""
    n_windows = max(len(hashes) - (size - 1) * step, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(step, size * step, step):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return combined


def span_hashes(
    hashes: np.ndarray, width: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span from its `width`-sized window hashes. Spans must be at least `width` long."""
    combined = (ends - starts).astype(np.uint64)
    for offset in range(0, int(combined.max(initial=0)), width):
        block_hashes = hashes[np.minimum(starts + offset, ends - width)]
        combined = np.where(
            starts + offset < ends, mix64(combined) + block_hashes, combined
        )
    return combined
