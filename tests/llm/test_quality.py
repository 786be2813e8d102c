"""Tests for quality metrics, filter policies and rule ablations, using synthetic texts."""

import re
from collections import Counter

import pytest

from factwatch.errors import ParameterError
from factwatch.llm import quality
from tests.compare import explain_plan
from tests.llm import plain
from tests.llm.corpus import row_multiset, make_documents, generate_text

CLEAN_TEXT = generate_text(1, 60)
SAMPLES = {
    (): f"{CLEAN_TEXT} Take out the trash, said the idiotic clowns.",
    ("too_short",): generate_text(1, 9),
    ("repeated_passages",): f"{CLEAN_TEXT} {CLEAN_TEXT}",
    ("many_symbols",): CLEAN_TEXT.replace(" ", "# "),
    ("repeated_lines",): "\nMenu.\n".join(generate_text(n, 8) for n in range(12)),
    ("shouting",): CLEAN_TEXT.upper(),
    ("unfinished_lines",): CLEAN_TEXT[:-1],
    ("abusive",): f"{CLEAN_TEXT} You stupid IDIOT.",
    ("few_letters", "unfinished_lines"): " ".join(map(str, range(1000, 1040))),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.measure(
        make_documents(spark, list(enumerate(SAMPLES.values())))
    ).drop("text")


def test_metrics_match_reference_on_edge_cases(docs, rows):
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = Counter((doc_id, *plain.quality_metrics(text)) for doc_id, text in rows)
    assert row_multiset(quality.measure(docs), "doc_id", *metric_columns) == expected


def test_each_violation_flags_the_matching_rule(ledger):
    results = quality.apply_policy(ledger).select("doc_id", "failed_rules").collect()
    assert [tuple(failed_rules) for _, failed_rules in sorted(results)] == list(SAMPLES)


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (quality.MINIMAL, [0, 3, 4, 5, 6, 7, 8]),
        (quality.STANDARD, [0, 6]),
        (quality.STRICT, [0]),
    ],
)
def test_policies_do_not_require_text_column(ledger, policy, kept):
    accepted_df = quality.apply_policy(ledger, policy).filter("kept")
    assert sorted(row_multiset(accepted_df, "doc_id", "policy")) == [
        (doc_id, policy.version) for doc_id in kept
    ]


def test_ablation_reports_removals_unique_to_each_rule(ledger):
    ablations = {
        (row.policy, row.rule): row[2:]
        for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert len(ablations) == len(quality.POLICIES) * len(quality.RULES)
    assert ablations["standard-1", "too_short"] == (1, 2, 1, 9)
    assert ablations["standard-1", "unfinished_lines"] == (2, 2, 1, 40)
    assert ablations["strict-1", "unfinished_lines"] == (2, 1, 1, 60)
    assert ablations["strict-1", "few_letters"] == (1, 1, 0, 0)


def test_filter_preserves_columns_and_splits_text_once_without_udfs_or_shuffle(docs):
    accepted_df = quality.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert all(len(row.text.split()) >= 10 for row in accepted_df.collect())
    plan = explain_plan(accepted_df)
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array_remove(split(") == 1
    )


def test_empty_table(no_docs):
    assert quality.drop_rejected(no_docs).collect() == []
    assert quality.compute_rule_ablations(quality.measure(no_docs)).collect() == []


def test_unknown_rule_raises_parameter_error():
    with pytest.raises(ParameterError, match="too_long"):
        quality.rule_mask(["too_long"])
