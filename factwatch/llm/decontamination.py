"""Detect and remove benchmark contamination in training documents.

Spark extracts the benchmark's word windows (n-grams). Their hashes are broadcast, each task looks
up every window of its documents, and each hash match is verified by comparing the words. The
documents are not shuffled unless the benchmark is too large to broadcast.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from factwatch.errors import ParameterError
from factwatch.functions.fences import let
from factwatch.llm.arrays import HashSet, merge_spans, find_segment_indices, run_offsets
from factwatch.llm.batches import add_columns, replace_rows
from factwatch.llm.columns import ascii_lower, word_windows
from factwatch.llm.tables import settle
from factwatch.llm.texts import Texts, Words, byte_table, window_hashes

# In lowercased text, a word is a run of digits, a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = byte_table(WORD)

MAX_BROADCAST_BYTES = 64 << 20

_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, clean_text string"
_CANDIDATES_COLUMN = "_decontamination_candidates"
_DIGEST_COLUMN = "_decontamination_digest"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `clean_text` and `contaminated` to the documents.

    The benchmark must have `item_id` and `text` columns. A window is `window` consecutive words of
    an item, or all words of a shorter item. Matching ignores ASCII case and punctuation. `n_hit`
    counts the document words covered by a matching window. `item_ids` lists the distinct matched
    items, sorted as strings, and `clean_text` is the text with the matched spans removed.

    Null or empty texts and items have no words, and an empty benchmark matches nothing. An item
    with a null id still matches but is not listed. Each row is evaluated in full and independently,
    regardless of its id. Existing columns with the same name as an output column are overwritten.
    """
    if window < 1:
        raise ParameterError("a window must have at least one word")
    windows = settle(_build_benchmark_windows(benchmark, window), "benchmark-windows")
    row_bytes = octet_length(concat_ws("", "window", "item_id")) + 32
    total_bytes, lengths = windows.agg(F.sum(row_bytes), collect_set("length")).first()
    if (total_bytes or 0) <= max_broadcast_bytes:
        scanned = _scan_with_broadcast(docs, windows)
    else:
        scanned = _scan_with_join(docs, windows, lengths)
    return scanned.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all input columns."""
    scanned = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return scanned.filter(~col("contaminated")).select("row.*")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    )
    items = items.filter(size("words") > 0)
    length = least(size("words"), lit(window))
    windows = explode(word_windows(col("words"), length))
    return items.select(
        windows.alias("window"), "item_id", length.alias("length")
    ).distinct()


def _extract_words():
    return regexp_extract_all(ascii_lower(col("text")), lit(WORD), 0)


def _scan_with_broadcast(docs: DataFrame, windows: DataFrame) -> DataFrame:
    windows_bc = docs.sparkSession.sparkContext.broadcast(
        windows.select("window", "item_id").toArrow()
    )
    index = None

    def scan_batch(batch: pa.RecordBatch):
        nonlocal index
        index = index or _Index.of(windows_bc.value)
        return _scan(batch["text"], index)

    return add_columns(docs, scan_batch, _RESULT_SCHEMA)


def _scan_with_join(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Join on window hash to find candidate benchmark windows, then scan each text for them."""

    def hash_windows(words):
        ngrams = concat(*(word_windows(words, length) for length in lengths))
        return array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))

    def scan_batch(batch: pa.RecordBatch):
        candidate_windows = pa.RecordBatch.from_struct_array(
            batch[_CANDIDATES_COLUMN].flatten()
        )
        return _scan(batch["text"], _Index.of(pa.table(candidate_windows)))

    docs = docs.drop(_CANDIDATES_COLUMN).withColumn(_DIGEST_COLUMN, sha2("text", 256))
    candidates = (
        docs.select(
            _DIGEST_COLUMN, explode(let(_extract_words(), hash_windows)).alias("hash")
        )
        .join(windows.withColumn("hash", xxhash64("window")), "hash")
        .groupBy(_DIGEST_COLUMN)
        .agg(collect_set(struct("window", "item_id")).alias(_CANDIDATES_COLUMN))
    )
    joined = docs.join(candidates, _DIGEST_COLUMN, "left")
    return add_columns(joined, scan_batch, _RESULT_SCHEMA).drop(
        _DIGEST_COLUMN, _CANDIDATES_COLUMN
    )


class _Index(NamedTuple):
    """Index of distinct benchmark windows, sorted by hash, with their lengths and item ids."""

    hashes: HashSet
    lengths: np.ndarray
    windows: pa.Array
    item_ids: pa.Array

    @staticmethod
    def of(windows: pa.Table) -> "_Index":
        grouped = windows.group_by("window", use_threads=False).aggregate(
            [("item_id", "distinct")]
        )
        texts = grouped["window"].combine_chunks().cast(pa.large_binary())
        words = Texts.of(texts).words()
        word_hashes = words.hashes()
        lengths = np.diff(words.offsets)
        hashes = np.zeros(len(texts), np.uint64)
        for length in np.unique(lengths):
            starts = words.offsets[:-1][lengths == length]
            hashes[lengths == length] = window_hashes(word_hashes, length)[starts]
        order = np.argsort(hashes)
        item_ids = grouped["item_id_distinct"].combine_chunks().take(order)
        return _Index(
            HashSet(hashes[order]), np.unique(lengths), texts.take(order), item_ids
        )

    def occurrences(self, words: Words) -> np.ndarray:
        """Return verified matches as (start word, end word, window index) rows, sorted by start."""
        word_hashes = words.hashes()
        tokens = words.to_arrow()
        hit_chunks = [np.zeros((0, 3), np.int64)]
        for length in self.lengths:
            starts, window_ids = self.hashes.matches(window_hashes(word_hashes, length))
            parts = [tokens.take(starts + offset) for offset in range(length)]
            ngrams = pc.binary_join_element_wise(
                *parts, pa.scalar(b" ", pa.large_binary())
            )
            is_equal = pc.equal(ngrams, self.windows.take(window_ids)).to_numpy(
                zero_copy_only=False
            )
            in_same_text = (
                starts + length
                <= words.offsets[find_segment_indices(words.offsets, starts) + 1]
            )
            hit_chunks.append(
                np.stack([starts, starts + length, window_ids], 1)[
                    is_equal & in_same_text
                ]
            )
        hits = np.concatenate(hit_chunks)
        return hits[np.argsort(hits[:, 0])]


def _scan(column: pa.Array, index: _Index):
    texts = Texts.of(column)
    words = texts.lower().words(_WORD_BYTES)
    hits = index.occurrences(words)
    rows = find_segment_indices(words.offsets, hits[:, 0])
    n_hit = np.zeros(len(column), np.int64)
    item_ids = [[]] * len(column)
    cleaned = {}
    for run_start, run_end in pairwise(run_offsets(rows)):
        row, (starts, ends, window_ids) = rows[run_start], hits[run_start:run_end].T
        starts, ends = merge_spans(starts, ends)
        n_hit[row] = (ends - starts).sum()
        matched_items = index.item_ids.take(np.unique(window_ids)).flatten().unique()
        item_ids[row] = sorted(matched_items.to_pylist())
        clean_starts = [texts.offsets[row], *words.ends[ends - 1]]
        clean_ends = [*words.starts[starts], texts.offsets[row + 1]]
        clean_bytes = b"".join(
            texts.data[a:b] for a, b in zip(clean_starts, clean_ends)
        )
        cleaned[row] = clean_bytes.decode(errors="replace")
    return np.diff(words.offsets), n_hit, item_ids, replace_rows(column, cleaned)
