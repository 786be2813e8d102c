"""Cross-document passage deduplication using word-level recompression.

Recompression (Jeż, 2016) compresses a text in rounds: it replaces each run of identical symbols
with a new symbol, then does the same for each pair of a "left" and a "right" symbol. Symbol names
and sides come from content hashes, so all tasks agree on them without a shared dictionary.
Identical passages therefore yield the same symbols at any position, except near their boundaries.

Each symbol records its context: the span of words that determined how it was formed. A symbol is
*interior* to a window that contains its context, so it appears in every occurrence of that window.
A high-level interior symbol serves as the window's anchor (see `repeats`). Windows that share an
anchor are verified word by word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factwatch.errors import ParameterError
from factwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    mix64,
    find_segment_indices,
    run_offsets,
)
from factwatch.llm.batches import Columns, map_batches
from factwatch.llm.repeats import Chunks, gaps, merge_repeat_spans, with_repeats
from factwatch.llm.tables import ROW_KEY
from factwatch.llm.texts import Texts, span_hashes, window_hashes

# Unrelated texts rarely share a symbol of this many words, so longer ones are no better as anchors.
_MIN_DISTINCTIVE_WORDS = 6

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: int, end: int>>, kept string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 2 << 20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. The result contains `doc_id`, `n_words`, `n_removed`, the `removed`
    word spans, and the `kept` words joined by single spaces.

    Returns one row per input row. Null or empty texts have no words, and long texts are not
    truncated. Rows sharing a `doc_id` are not deduplicated against each other, so duplicate rows
    get identical results. Rows with a null `doc_id` keep all their words and do not affect other
    rows. Other columns are ignored.
    """
    if window < 1:
        raise ParameterError("a window must have at least one word")
    return map_batches(
        with_repeats(docs, SymbolSearch(window), shard_words),
        _remove_repeated_spans,
        _RESULT_SCHEMA,
    )


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    removed_spans = merge_repeat_spans(batch)
    n_words = []
    deduped_texts = []
    for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), removed_spans):
        words = text.split()
        segments = (b" ".join(words[gap]) for gap in gaps(spans))
        n_words.append(len(words))
        deduped_texts.append(b" ".join(filter(None, segments)).decode(errors="replace"))
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return batch["doc_id"], n_words, n_removed, removed_spans, deduped_texts


class Symbols(NamedTuple):
    """A sequence in which symbol i has hash `names[i]` and covers words `edges[i]:edges[i + 1]`.

    Its context, words `decided_from[i]:decided_to[i]`, is enough to determine that it is formed.
    """

    names: np.ndarray
    edges: np.ndarray
    decided_from: np.ndarray
    decided_to: np.ndarray

    @staticmethod
    def of(word_hashes: np.ndarray) -> "Symbols":
        """Create one symbol per word."""
        edges = np.arange(len(word_hashes) + 1, dtype=np.int32)
        return Symbols(word_hashes, edges, edges[:-1], edges[1:])

    def name_runs(self) -> "Symbols":
        """Collapse each run of identical symbols. A run's extent depends on both its neighbours."""
        runs = run_offsets(self.names)
        hashes = self.names[runs[:-1]]
        run_lengths = np.diff(runs)
        repeated = np.flatnonzero(run_lengths > 1)
        hashes[repeated] = mix64(
            mix64(hashes[repeated]) + run_lengths[repeated].view(np.uint64)
        )
        return self._grouped(hashes, runs, True, True)

    def name_pairs(self, level: int) -> "Symbols":
        """Merge each adjacent left-right pair of symbols. Sides are reassigned at every level."""
        is_left = (self.names >> level & 1).astype(bool)
        is_boundary = np.ones(len(is_left) + 1, bool)
        is_boundary[1:-1] = is_left[1:] | ~is_left[:-1]
        offsets = np.flatnonzero(is_boundary)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        hashes = self.names[first_idx]
        pairs = np.flatnonzero(first_idx != last_idx)
        hashes[pairs] = mix64(
            hashes[pairs] * GOLDEN_RATIO_64 + self.names[last_idx[pairs]]
        )
        # An unpaired symbol's context includes the neighbour it could have paired with.
        return self._grouped(hashes, offsets, ~is_left[first_idx], is_left[last_idx])

    def _grouped(self, hashes, offsets: np.ndarray, lookbehind, lookahead) -> "Symbols":
        sentinels = np.array([-1, self.edges[-1] + 1], np.int32)
        context_starts = np.append(self.decided_from, sentinels[0])[
            offsets[:-1] - lookbehind
        ]
        context_ends = np.append(self.decided_to, sentinels[1])[
            offsets[1:] - 1 + lookahead
        ]
        return Symbols(hashes, self.edges[offsets], context_starts, context_ends)


def recompress(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the symbols at each level while a typical symbol's context still fits in a window."""
    symbols, level = Symbols.of(word_hashes), 0
    yield symbols
    # Symbols grow by a third per level, and each depends on about four symbols on either side.
    while 5 * (4 / 3) ** level < window:
        symbols = symbols.name_runs().name_pairs(level)
        level += 1
        yield symbols


@dataclass(frozen=True)
class SymbolSearch:
    """A `repeats.RepeatFinder` for passages of `window` words."""

    window: int
    precedence = ("doc_id",)

    def cut(self, texts: Texts) -> Chunks:
        """Return one chunk per run of consecutive windows that select the same interior symbol."""
        words = texts.words()
        word_hashes = words.hashes()
        window_starts, _ = words.window_starts(self.window)
        symbol_hashes, anchor_idx = self._choose_symbols(word_hashes)
        runs = run_offsets(
            anchor_idx[window_starts], window_starts - np.arange(len(window_starts))
        )
        starts = window_starts[runs[:-1]]
        ends = window_starts[runs[1:] - 1] + self.window
        width = min(self.window, 8)
        digests = span_hashes(window_hashes(word_hashes, width), width, starts, ends)
        rows = find_segment_indices(words.offsets, starts)
        base = words.offsets[rows]
        return Chunks(
            rows, starts - base, ends - base, symbol_hashes[anchor_idx[starts]], digests
        )

    def contents(self, text: bytes, spans: Iterable[tuple[int, int]]) -> list[bytes]:
        """Return the words in each span, joined by single spaces."""
        words = text.split()
        return [b" ".join(words[start:end]) for start, end in spans]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the spans of windows already seen under the same anchor in an earlier document."""
        current_anchor, first_seen = None, {}
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("doc_id", "start", "anchor", "content")
            )
            matches = []
            for row, (doc_id, start, anchor, content) in enumerate(zip(*columns)):
                if anchor != current_anchor:
                    current_anchor, first_seen = anchor, {}
                for position, passage in enumerate(
                    self._passages(content), row << 32 | start
                ):
                    if first_seen.setdefault(passage, doc_id) < doc_id:
                        matches.append(position)
            matches = np.array(matches, np.int64)
            starts, ends = merge_spans(matches, matches + self.window)
            row_key = batch.select(ROW_KEY).take(starts >> 32)
            yield *row_key.columns, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

    def _passages(self, content: bytes) -> Iterator[bytes]:
        words = content.split(b" ")
        start = 0
        end = len(b" ".join(words[: self.window]))
        yield content[:end]
        for outgoing, incoming in zip(words, words[self.window :]):
            start = start + len(outgoing) + 1
            end = end + len(incoming) + 1
            yield content[start:end]

    def _choose_symbols(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return symbol hashes and, for each window start, the index of its best interior symbol.

        Prefer longer symbols, then those that are interior to more windows. Break ties by hash,
        then level, then position, all of which are the same in every occurrence of the window.
        """
        # Sparse table: row k holds the best candidate for the 2 ** k windows starting at each
        # position. Any range can be covered by two such blocks.
        table = np.full(
            (self.window.bit_length(), len(word_hashes)), np.iinfo(np.int64).max
        )
        symbol_hashes, n_candidates = [], 0
        for level, symbols in enumerate(recompress(word_hashes, self.window)):
            lengths = np.diff(symbols.edges)
            context_sizes = symbols.decided_to - symbols.decided_from
            fits = (context_sizes <= self.window) & (symbols.decided_from >= 0)
            eligible = np.flatnonzero(
                fits & (lengths > min(level, _MIN_DISTINCTIVE_WORDS // 2))
            )
            symbol_hashes.append(symbols.names[eligible])
            penalty = np.maximum(_MIN_DISTINCTIVE_WORDS - lengths[eligible], 0).astype(
                np.int64
            )
            cost = penalty << 5 | 16 * context_sizes[eligible] // self.window
            sort_keys = cost << 52 | (symbol_hashes[-1] >> 44).view(np.int64) << 32
            sort_keys |= n_candidates + np.arange(len(eligible))
            n_candidates += len(eligible)
            start = np.maximum(symbols.decided_to[eligible] - self.window, 0)
            end = symbols.decided_from[eligible] + 1
            row = np.frexp(end - start)[1].astype(np.int64) - 1
            for block_start in (start, end - (1 << row)):
                np.minimum.at(
                    table.reshape(-1), row * len(word_hashes) + block_start, sort_keys
                )
        for row in range(len(table) - 1, 0, -1):
            parent = table[row]
            child = table[row - 1]
            half = 1 << row - 1
            np.minimum(child, parent, out=child)
            np.minimum(child[half:], parent[:-half], out=child[half:])
        return np.concatenate(symbol_hashes), table[0] & 0xFFFFFFFF
