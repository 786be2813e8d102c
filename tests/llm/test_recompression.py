"""Test recompression and passage deduplication against a brute-force reference."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from factwatch.llm import repeats
from factwatch.llm.recompression import SymbolSearch, remove_repeated_passages
from factwatch.llm.texts import Texts
from tests.llm import plain
from tests.llm.corpus import row_multiset, generate_text


def run_recompression(docs, window: int = 50, **options) -> Counter:
    result = remove_repeated_passages(docs, window, **options)
    return row_multiset(result, "doc_id", "n_words", "n_removed", "kept")


@pytest.mark.parametrize("window", [1, 7, 50])
@pytest.mark.parametrize("n_kinds", [1, 2, 3, 200])
def test_identical_windows_share_anchor_regardless_of_position(window, n_kinds):
    rng = Random(n_kinds)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(n_kinds)}" for _ in range(count)]

    shared = generate_words(300)
    texts = [
        generate_words(n % 9) + shared[2 * n : 3 * n + 50] + generate_words(n % 5)
        for n in range(100)
    ]
    segments = SymbolSearch(window).cut(Texts.of(pa.array(map(" ".join, texts))))
    anchors, covered = {}, []
    for row, start, end, anchor, _ in zip(*segments):
        for pos in range(start, end - window + 1):
            assert (
                anchors.setdefault(tuple(texts[row][pos : pos + window]), anchor)
                == anchor
            )
            covered.append((row, pos))
    assert covered == [
        (n, pos) for n, x in enumerate(texts) for pos in range(len(x) - window + 1)
    ]


def test_shuffles_far_fewer_segments_than_windows():
    segments = SymbolSearch(50).cut(Texts.of(pa.array([generate_text(1, 20_000)])))
    assert len(segments.rows) < 20_000 / 10


@pytest.mark.parametrize("window", [50, 2])
def test_edge_cases_match_reference(docs, rows, window):
    assert run_recompression(docs, window) == Counter(
        plain.repeated_passages(rows, window)
    )


def test_skewed_anchors_match_reference(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeats, "SALTED_GROUP", 2)
    monkeypatch.setattr(repeats, "MAX_ANCHOR_SHARDS", 0.02)
    assert run_recompression(docs, shard_words=10_000) == Counter(
        plain.repeated_passages(rows, 50)
    )


def test_empty_table(no_docs):
    assert not run_recompression(no_docs)
