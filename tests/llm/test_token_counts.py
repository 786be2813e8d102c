"""Test unigram token counts against an independent unigram tokenizer."""

import math

import pytest
from tokenizers.models import Unigram

from factwatch.llm.queries import PIECE_FILE, resolve_tokenizer_path
from factwatch.llm.token_counts import (
    WORD_START,
    ForwardTrie,
    count_tokens,
    read_piece_scores,
    token_totals,
)
from tests.llm.corpus import row_multiset, make_documents, split_words


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(resolve_tokenizer_path(PIECE_FILE))


def test_piece_scores_form_probability_distribution(scores):
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    assert "<unk>" not in scores and "<0x41>" not in scores


def test_edge_case_counts_match_reference_tokenizer(docs, rows, scores):
    fallbacks = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *fallbacks, *scores.items()], 0, True)
    counts = count_tokens(docs, scores).collect()
    assert len(counts) == len(rows)
    for row in counts:
        words = split_words(row.text)
        expected = sum(len(model.tokenize(WORD_START + word)) for word in words)
        assert (row.n_pretokens, row.n_tokens) == (len(words), expected)


def test_segmentation_maximizes_score_and_breaks_ties_by_fewest_tokens(spark):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁abb": -9.0}
    counts = count_tokens(
        make_documents(spark, [(1, "abb"), (2, "é a"), (3, None)]), scores, 1
    )
    expected = {(1, 3, -4.0): 1, (2, 5, -22.0): 1, (3, 0, 0.0): 1}
    assert row_multiset(counts, "doc_id", "n_tokens", "log_probability") == expected
    assert token_totals(counts).first() == (3, 3, 8, 8 / 3)


def test_shared_prefixes_are_scored_once():
    trie = ForwardTrie({"a": -1.0}, -5.0)
    terminals = [trie.insert(word) for word in ("aab", "aac", "aa", "aab")]
    assert (len(trie.scores), terminals) == (5, [3, 4, 2, 3])


def test_empty_table(no_docs, scores):
    assert count_tokens(no_docs, scores).collect() == []
