"""Test external suffix sorting and byte-level deduplication against brute-force references."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factwatch.llm import repeats
from factwatch.llm.induced_sort import sort_suffixes
from factwatch.llm.spill import MemoryBudget, SpillQueue
from factwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpus import row_multiset, make_documents

TINY_MEMORY = MemoryBudget(bytes=64, block=4)


def run_suffix_dedup(docs, **options) -> Counter:
    result = remove_repeated_bytes(docs, **options).withColumn(
        "n_spans", F.size("removed")
    )
    return row_multiset(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def test_spill_queue_preserves_insertion_order_for_equal_keys():
    keys = np.random.default_rng(1).choice([3, 3, 3, 500, *range(1000)[::37]], 600)
    queue = SpillQueue(1000, TINY_MEMORY)
    dequeued = []
    for batch in np.split(np.stack([keys, np.arange(600)], axis=1), 60):
        queue.push(batch)
    while len(head := queue.peek()):
        dequeued += head[:3, 1].tolist()
        queue.drop(3)
    assert dequeued == np.argsort(keys, kind="stable").tolist()


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 6))
    ),
    memory=st.sampled_from([TINY_MEMORY, MemoryBudget()]),
)
def test_suffix_order_and_lcp_lengths_match_reference(parts, memory):
    text = [symbol for part, n_repeats in parts for symbol in part * n_repeats]
    blocks = sort_suffixes(np.array(text, np.uint8), 4, memory)
    sorted_suffixes = sorted((text[pos:] for pos in range(len(text))), reverse=True)
    assert [pair for block in blocks for pair in zip(*block)] == [
        (len(text) - len(suffix), len(os.path.commonprefix([previous, suffix])))
        for previous, suffix in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


def test_sort_peak_memory_is_well_below_total_queue_size():
    text = np.tile(np.random.default_rng(2).integers(0, 4, 2_000, np.uint8), 200)
    tracemalloc.start()
    n_sorted = sum(
        len(positions)
        for positions, _ in sort_suffixes(text, 4, MemoryBudget(30_000, 1024))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    queued_bytes = 16 * len(text)
    assert n_sorted == len(text) and peak < queued_bytes / 4


@pytest.mark.parametrize("size", [100, 13])
def test_edge_cases_match_reference(docs, rows, size):
    actual = run_suffix_dedup(
        docs, min_length=size, memory=MemoryBudget(bytes=20_000, block=512)
    )
    assert actual == Counter(plain.repeated_bytes(rows, size))


def test_skewed_anchors_match_reference(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "SALTED_GROUP", 2)
    monkeypatch.setattr(repeats, "MAX_ANCHOR_SHARDS", 0.02)
    assert run_suffix_dedup(docs, shard_bytes=20_000) == Counter(
        plain.repeated_bytes(rows, 100)
    )


def test_matches_respect_document_boundaries_and_min_length(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "abcdefghij"),
        (4, "+abcdefghi"),
        (5, "-abcdefghij-"),
    ]
    result = remove_repeated_bytes(
        make_documents(spark, rows).coalesce(1), min_length=10
    )
    assert row_multiset(result.filter("n_removed > 0"), "doc_id", "kept") == {
        (5, b"--"): 1
    }


def test_empty_table(no_docs):
    assert not run_suffix_dedup(no_docs)
