"""Tests for the Jaccard similarity join and near-duplicate classes against an all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from factwatch.llm import jaccard
from factwatch.llm.components import connected_components
from factwatch.llm.jaccard import (
    choose_prefix_scheme,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm import plain
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.tables import make_df


def compute_classes(docs, shingle_size: int, threshold_percent: int) -> Counter:
    return row_multiset(
        near_duplicate_classes(docs, shingle_size, threshold_percent), "*"
    )


def test_edge_cases_with_skewed_shingles(docs, rows, crowded):
    assert compute_classes(docs, 4, 85) == Counter(plain.jaccard_classes(rows, 4, 85))


@pytest.mark.parametrize(("size", "percent", "n_kinds"), [(1, 60, 70), (2, 80, 12)])
def test_no_false_negatives_with_small_shared_vocabulary(spark, size, percent, n_kinds):
    rng, texts = Random(size), []
    for _ in range(40):
        words = [f"w{rng.randrange(n_kinds)}" for _ in range(rng.randint(3, 70))]
        for _ in range(5):
            for _ in range(rng.randint(1, 6)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(n_kinds)}"
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = Counter(plain.jaccard_classes(rows, size, percent))
    assert compute_classes(make_documents(spark, rows), size, percent) == expected


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base = generate_text(1, 200)
    docs = make_documents(
        spark, [(n, apply_random_edits(base, n, 1)) for n in range(600)]
    )
    assert row_multiset(near_duplicate_classes(docs), "component_id") == {(0,): 600}
    assert sum(pair_counts) < 5 * 600


def test_keeps_one_row_per_class_with_inclusive_threshold(spark):
    base = generate_text(1, 14)
    at_threshold, below_threshold = (base.rsplit(" ", n)[0] for n in (2, 5))
    rows = [
        (3, base),
        (2, at_threshold),
        (2, at_threshold),
        (None, base),
        (1, below_threshold),
    ]
    docs = make_documents(spark, [*rows, (4, ""), (5, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        [rows[1], rows[4], (4, ""), (5, None)]
    )


def test_similar_pairs_include_all_distinct_matches_and_each_duplicate_once(spark):
    texts = [
        apply_random_edits(generate_text(1, 100), seed, 1 + seed % 3)
        for seed in range(30)
    ]
    shingle_sets = [
        set(plain.windows(tuple(text.lower().split()), 5)) for text in texts
    ]
    matching_pairs = [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    rows = [
        *enumerate(texts),
        (40, texts[3]),
        (41, texts[3]),
        (None, texts[3]),
        (42, None),
    ]
    expected = Counter([*matching_pairs, (3, 40, 96, 96), (3, 41, 96, 96)])
    assert (
        row_multiset(jaccard.similar_pairs(make_documents(spark, rows)), "*")
        == expected
    )


def test_prefix_matches_are_summed_across_both_probe_directions(spark):
    text = generate_text(1, 104)
    _, shingle_sets = jaccard._build_document_sets(
        make_documents(spark, [(1, text), (2, text.rsplit(" ", 20)[0])]), 5, 80
    )
    postings = jaccard._build_prefix_postings(shingle_sets, 80).withColumn(
        "root", col("set_id")
    )
    is_probe = (col("position") % 2 == 0) == (col("size") == 100)
    assert (
        jaccard._generate_candidate_pairs(
            postings.filter(is_probe), postings, lit(True), 80
        ).count()
        == 1
    )


def test_prefix_is_extended_only_while_cost_decreases():
    assert choose_prefix_scheme(np.full(100, 2), 100, 85)[0] > 1
    assert choose_prefix_scheme(np.array([2] * 16 + [10**6] * 84), 100, 85) == (1, 16)
    assert choose_prefix_scheme(np.array([5]), 1, 85) == (1, 1)


def test_connected_components_of_shuffled_path_and_pair(spark):
    path = Random(1).sample(range(30), 30)
    edges = [
        {"one": a, "other": b} for a, b in [*zip(path, path[1:]), (50, 40), (60, 60)]
    ]
    actual = row_multiset(
        connected_components(make_df(spark, "one bigint, other bigint", edges)), "*"
    )
    assert actual == Counter([*((node, 0) for node in range(1, 30)), (50, 40)])


def test_empty_table(no_docs):
    assert not compute_classes(no_docs, 4, 85)
