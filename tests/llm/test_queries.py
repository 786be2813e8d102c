"""Test the built-in corpus queries against brute-force references on the smallest dataset."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from factwatch.llm import queries
from tests.compare import assert_same_rows
from tests.llm import plain


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_table_rows(small_dir, "documents", "doc_id", "text")


def test_bpe_round_trip(spark, small_dir, texts, library_encoding):
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(library_encoding.encode_ordinary(text or ""), "<u4")
        expected.append(
            (doc_id, len(token_ids), sha256(token_ids.tobytes()), sha256(text or ""))
        )
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_secret_spans(spark, small_dir, texts):
    actual = {
        row.doc_id: row for row in queries.secret_spans(spark, small_dir).collect()
    }
    assert len(actual) == len(texts)
    for doc_id, text in texts:
        spans = ["{}:{}:{}".format(*span) for span in plain.pattern_spans(text)]
        counts = (
            sum(x.startswith(kind) for x in spans)
            for kind in ("assign", "access", "hex")
        )
        assert actual[doc_id][1:5] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(actual[doc_id].spans.split(","))


def test_repeated_bytes(spark, small_dir, texts):
    expected = [
        (*counts, sha256(deduped))
        for *counts, deduped in plain.repeated_bytes(texts, 100)
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_dir), expected)


def test_unigram_token_counts(spark, small_dir, texts):
    counts = queries.unigram_token_counts(spark, small_dir).collect()
    assert_same_rows(
        [row[:2] for row in counts],
        [(doc_id, len(plain.split_words(text))) for doc_id, text in texts],
    )
    assert all(row.n_tokens >= row.n_pretokens for row in counts)


def test_quality_ledger_matches_reference_and_labels(spark, small_dir, texts):
    ledger = {
        row.doc_id: row for row in queries.quality_ledger(spark, small_dir).collect()
    }
    for doc_id, text in texts:
        metrics = plain.quality_metrics(text)
        base_failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        assert ledger[doc_id][1:7] == (*metrics, base_failed)
        assert not (base_failed and ledger[doc_id].kept)
    labels = read_table_rows(small_dir, "labels", "doc_id", "quality", "toxic")
    matches = [
        ledger[doc_id].kept == label for doc_id, label, toxic in labels if toxic == 0
    ]
    assert np.mean(matches) > 0.9


def test_language_model_scores(spark, small_dir, texts):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    scored = queries.language_model_scores(spark, small_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored], plain.word_scores(texts, is_held_out)
    )
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 3


def test_benchmark_overlap(spark, small_dir, texts):
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(matches.split(",")) if matches else 0,
            sha256(matches),
            is_contaminated,
        )
        for *counts, matches, is_contaminated in plain.contamination(texts, items)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)


def test_maximal_chats_preserve_all_turns(spark, small_dir):
    rendered = "".join(
        row.text for row in queries.maximal_chats(spark, small_dir).collect()
    )
    turns = read_table_rows(small_dir, "conversations", "role", "text")
    assert all(
        f"{role or 'unknown'}\n{text or ''}<|im_end|>" in rendered
        for role, text in turns
    )


def test_repeated_passages(spark, small_dir, texts):
    expected = [
        (*counts, sha256(deduped))
        for *counts, deduped in plain.repeated_passages(texts, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_similar_documents(spark, small_dir, texts):
    assert_same_rows(
        queries.similar_documents(spark, small_dir), plain.jaccard_classes(texts, 4, 85)
    )
