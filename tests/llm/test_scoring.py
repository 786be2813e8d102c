"""Test language model scores against reference implementations of both models."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from factwatch.llm.scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import ascii_lower, make_documents, generate_text


def bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[pos - depth : pos][::-1], int(
                bits[bit_index]
            )


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Recursively compute the context tree weighting log probability of (context, bit) events."""
    bit_counts = [0, 0]
    log_estimated = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_estimated += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimated
    return np.logaddexp(
        log_estimated, sum(map(log_weighted, children.values()))
    ) - math.log(2)


@pytest.mark.parametrize(("depth", "head_rows"), [(4, 20), (2, 1000)])
def test_score_matches_conditional_mixture_log_probability(spark, depth, head_rows):
    rows = [(n, generate_text(n, 6, vocabulary=4)) for n in range(8)] + [
        (8, "Zé!"),
        (9, None),
    ]
    trees = defaultdict(list)
    for _, text in rows[:7]:
        for node, context, bit in bit_contexts(text, depth):
            trees[node].append((context, bit))
    scored = score_documents(
        make_documents(spark, rows), col("doc_id") >= 7, depth, head_rows
    )
    for row in scored.filter("doc_id >= 6").collect():
        expected = sum(
            log_weighted([*trees[node], (context, bit)]) - log_weighted(trees[node])
            for node, context, bit in bit_contexts(rows[row.doc_id][1], depth)
        )
        assert row.score == pytest.approx(expected / math.log(10), rel=1e-8)


def test_edge_cases_match_reference_when_most_keys_are_not_broadcast(docs, rows):
    scored = score_documents(docs, col("doc_id") % 2 != 0, head_rows=50).collect()
    expected = plain.word_scores(rows, lambda doc_id: doc_id is not None and doc_id % 2)
    assert_same_rows([row[:5] for row in scored], expected)
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scored)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_documents(make_documents(spark, [(1, "abc")]), lit(True)).collect()
    assert row[:5] == (1, 2, 0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(no_docs):
    assert score_documents(no_docs, lit(False)).collect() == []
