"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

from itertools import pairwise, product

import numpy as np
import pytest

from factwatch.errors import ParameterError
from factwatch.llm.crf import LinearChainCRF, fit_crf
from factwatch.llm.secret_labels import bootstrap_labels
from factwatch.llm.secret_scan import TAGGED, find_secrets, train_tagger
from factwatch.sources.tables import read_table
from tests.llm import plain
from tests.llm.corpus import row_multiset, make_documents, generate_text


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return train_tagger(bootstrap_labels(read_table(spark, medium_dir, "documents")))


def scan_texts(spark, tagger, texts: list[str]) -> list:
    result = find_secrets(make_documents(spark, list(enumerate(texts))), tagger)
    return sorted(result.collect(), key=lambda row: row.doc_id)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decodes_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(
        rng.normal(size=(19, 3)) * 2 + [1, 0, 0], rng.normal(size=(3, 3))
    )
    offsets = np.array([0, 0, 1, 7, 12, 12, 19])
    labels = crf.decode([np.arange(19)], offsets)
    for start, end in pairwise(offsets):

        def score_path(path: tuple) -> float:
            transition_score = sum(
                crf.transitions[edge] for edge in pairwise([0, *path, 0])
            )
            return transition_score + sum(
                crf.weights[pos, label] for pos, label in enumerate(path, start)
            )

        assert tuple(labels[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_crf_learns_labels_that_depend_on_transitions():
    features = np.tile([0, 1, 2, 0, 2, 0], 50)
    labels = np.tile([0, 1, 2, 0, 0, 0], 50)
    offsets = np.arange(0, 301, 6)
    crf = fit_crf([features], labels, offsets, (3, 3))
    assert crf.decode([features], offsets).tolist() == labels.tolist()


def test_patterns_match_leftmost_with_code_point_offsets(spark, tagger):
    texts = [
        'é🙂 PassWord\' : "abc123" and api_key=12345 then apikey = x/y+z.=',
        "token=abc secret=token=abcdefg ſecret=abcdefg",
        f"token = {'ab12' * 6}; {'f' * 23} {'0' * 24}G",
        f"AKIA{'Z' * 15} AKIAAKIA{'1' * 24}",
        f"{generate_text(1, 20_000)} passwd:hunter2",
    ]
    for row in scan_texts(spark, tagger, texts):
        spans = [secret[:3] for secret in row.secrets if secret.kind != TAGGED]
        assert spans and spans == plain.pattern_spans(row.text)


def test_tagger_detects_secrets_missed_by_patterns_and_redaction_preserves_context(
    spark, tagger
):
    secrets = {
        "Authorization: Bearer {}": "Zk3Jd8Qw1LxP0vNs7Ty5UbHm2RcE",
        "é pushed with {} today": "ghp_a8Kq2Zr7Lm4Xw9Tb1Yc6Vd3Ns5Pe0Hg7Jf2U",
        "export DB_PASS={}": "q7Rw2pLx9Kd4",
        'password = "{}"': "hunter2",
    }
    template = generate_text(1, 30) + " {}\n" + generate_text(2, 30)
    texts = [
        template.format(snippet.format(value)) for snippet, value in secrets.items()
    ]
    redacted = [row.redacted_text for row in scan_texts(spark, tagger, texts)]
    assert redacted == [
        template.format(snippet.format("<SECRET>")) for snippet in secrets
    ]


def test_held_out_precision_and_recall(spark, tagger):
    held_out_df = make_documents(spark, [(n, generate_text(n, 30)) for n in range(400)])
    labelled_df = bootstrap_labels(held_out_df, seed=1).withColumnRenamed(
        "secrets", "truth"
    )
    true_positives = n_predicted = n_expected = 0
    for row in find_secrets(labelled_df, tagger).collect():
        expected = {pos for span in row.truth for pos in range(span.start, span.end)}
        predicted = {
            pos for span in row.secrets for pos in range(span.value_start, span.end)
        }
        true_positives += len(expected & predicted)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    assert min(true_positives / n_predicted, true_positives / n_expected) > 0.95


def test_edge_case_rows_without_secrets_are_unchanged(docs, rows, tagger):
    result = find_secrets(docs, tagger)
    assert sum(row_multiset(result, "doc_id").values()) == len(rows)
    for row in result.collect():
        if not plain.pattern_spans(row.text) and "edit" not in (row.text or ""):
            assert (row.secrets, row.redacted_text) == ([], row.text)


def test_tagger_trains_on_empty_table(no_docs):
    assert (
        find_secrets(no_docs, train_tagger(bootstrap_labels(no_docs))).collect() == []
    )


def test_training_rejects_texts_over_max_chars(no_docs):
    with pytest.raises(ParameterError, match="at most 10 characters"):
        train_tagger(bootstrap_labels(no_docs), max_chars=10)
