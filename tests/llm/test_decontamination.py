"""Tests for benchmark decontamination against a brute-force reference, using synthetic items."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_join

from factwatch.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.compare import explain_plan
from tests.llm import plain
from tests.llm.corpus import row_multiset, make_documents, generate_text

BENCHMARK_ITEMS = [
    (10, generate_text(2, 70)),
    (9, generate_text(2, 30).replace(" ", ", ")),
    (9, generate_text(3, 12)),
    (4, "Two-WORDS"),
    (4, "Two-WORDS"),
    (5, "ha " * 10),
    (6, "İß 日本語 текст 🙂"),
    (None, "one"),
    (7, "?!"),
    (8, None),
]


@pytest.fixture(scope="module")
def items(spark):
    return make_documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"])
def test_edge_cases_match_reference(docs, rows, items, limit):
    result = find_contamination(docs, items, max_broadcast_bytes=limit)
    assert ("Join" in explain_plan(result)) == (limit == 0)
    actual = result.withColumn("item_ids", array_join("item_ids", ","))
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert row_multiset(actual, *columns) == Counter(
        plain.contamination(rows, BENCHMARK_ITEMS)
    )


def test_removes_spans_without_matching_across_documents(spark, items):
    texts = [
        "Say é: two words, one! Done (TWO\nwords).",
        "ends in two",
        "words begin",
        None,
    ]
    docs = (
        make_documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    cleaned = row_multiset(find_contamination(docs, items), "doc_id", "clean_text")
    assert sorted(cleaned) == list(enumerate(["Say é: ! Done ().", *texts[1:]]))
    uncontaminated = drop_contaminated(docs, items)
    assert (uncontaminated.columns, sorted(row_multiset(uncontaminated, "doc_id"))) == (
        docs.columns,
        [(1,), (2,), (3,)],
    )


def test_empty_tables(docs, rows, no_docs, items):
    assert find_contamination(no_docs, items).collect() == []
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
