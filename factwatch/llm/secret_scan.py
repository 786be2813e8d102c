"""Detect and redact credentials.

Patterns match secrets with well-known formats. A conditional random field (CRF) assigns BIO tags to
tokens to detect additional secrets from their shape and context. The scan requires no shuffle, and
the tagger is only a few hundred kilobytes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from factwatch.errors import ParameterError
from factwatch.llm.arrays import merge_spans, find_segment_indices, run_offsets
from factwatch.llm.batches import add_columns, replace_rows
from factwatch.llm.crf import LinearChainCRF, fit_crf
from factwatch.llm.secret_features import (
    N_FEATURES,
    build_vocabulary,
    extract_token_features,
    tokenize,
)
from factwatch.llm.secret_patterns import Finding, find_pattern_matches
from factwatch.llm.texts import Texts

OUTSIDE, BEGIN, INSIDE = range(3)

TAGGED = "tagged"
PLACEHOLDER = "<SECRET>"

_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, value_start: int>>,"
    " redacted_text string"
)


class SecretTagger(NamedTuple):
    """A trained linear-chain CRF and the vocabulary of word hashes used by its features."""

    chain: LinearChainCRF
    vocabulary: np.ndarray

    def findings(self, texts: Texts) -> dict[int, list[Finding]]:
        """Return the spans tagged as secrets, keyed by text index."""
        tokens = tokenize(texts)
        labels = self.chain.decode(
            extract_token_features(tokens, self.vocabulary), tokens.offsets
        )
        tagged = np.flatnonzero(labels != OUTSIDE)
        rows = find_segment_indices(tokens.offsets, tagged)
        span_ids = np.cumsum(labels[tagged] == BEGIN)
        runs = run_offsets(tagged - np.arange(len(tagged)), span_ids, rows)
        bounds = np.stack(
            [tokens.starts[tagged[runs[:-1]]], tokens.ends[tagged[runs[1:] - 1]]], 1
        )
        rows, by_row = rows[runs[:-1]], {}
        for first, end in pairwise(run_offsets(rows)):
            byte_ranges = pairwise(
                [texts.offsets[rows[first]], *bounds[first:end].ravel()]
            )
            char_offsets = np.cumsum(
                [len(texts.data[a:b].decode(errors="replace")) for a, b in byte_ranges]
            )
            spans = char_offsets.reshape(-1, 2).tolist()
            by_row[int(rows[first])] = [
                Finding(TAGGED, start, stop, start) for start, stop in spans
            ]
        return by_row


def train_tagger(
    labelled: DataFrame, max_rows: int = 5000, max_chars: int = 2000
) -> SecretTagger:
    """Train a tagger on rows of `text` and `secrets`, an array of code point spans.

    Training uses at most `max_rows` rows, sampled by hash. Texts longer than `max_chars` raise
    `ParameterError` to keep the sample size bounded; split them into excerpts first.
    """
    non_empty = labelled.select("text", "secrets").filter(length("text") > 0)
    too_long = length("text") > max_chars
    sample = (
        non_empty.orderBy(too_long.desc(), xxhash64("text", "secrets"))
        .limit(max_rows)
        .select(when(~too_long, col("text")).alias("text"), "secrets")
        .collect()
    )
    if not sample or sample[0].text is None:
        raise ParameterError(
            f"a tagger needs labelled texts, of at most {max_chars} characters"
        )
    texts = Texts.of(pa.array([row.text for row in sample]))
    tokens = tokenize(texts)
    labels = np.full(len(tokens.starts), OUTSIDE)
    for base, (text, secrets) in zip(texts.offsets, sample):
        for secret in secrets or ():
            start, end = (
                base + len(text[:pos].encode()) for pos in (secret.start, secret.end)
            )
            span_labels = labels[
                tokens.ends.searchsorted(start + 1) : tokens.starts.searchsorted(end)
            ]
            span_labels[:1], span_labels[1:] = BEGIN, INSIDE
    vocabulary = build_vocabulary(tokens)
    features = list(extract_token_features(tokens, vocabulary))
    return SecretTagger(
        fit_crf(features, labels, tokens.offsets, (N_FEATURES, 3)), vocabulary
    )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Add the columns `secrets`, sorted by start offset, and `redacted_text`.

    Each secret has a `kind`, a code point span from `start` to `end`, and a `value_start` where
    replacement by the placeholder begins. Pattern matches have kind `assign`, `access` or `hex` and
    are always reported. Tagger spans have kind `tagged` and are reported unless pattern matches
    fully cover them.

    Null and empty texts have no secrets and are unchanged. Long texts are not truncated. Rows are
    scanned independently and never dropped. Existing columns with an output name are overwritten.
    """

    def scan_batch(batch: pa.RecordBatch):
        texts = Texts.of(batch["text"])
        secrets = find_pattern_matches(batch["text"])
        for row, tagged in tagger.findings(texts).items():
            combined = secrets[row] + _drop_covered_findings(tagged, secrets[row])
            secrets[row] = sorted(combined, key=lambda finding: finding.start)
        raw = texts.to_arrow()
        redacted = {
            row: _redact_text(
                raw[row].as_py().decode(errors="replace"), findings, placeholder
            )
            for row, findings in enumerate(secrets)
            if findings
        }
        return secrets, replace_rows(batch["text"], redacted)

    return add_columns(docs, scan_batch, _RESULT_SCHEMA)


def _drop_covered_findings(
    tagged: list[Finding], matches: list[Finding]
) -> list[Finding]:
    starts, ends = merge_spans(
        [-1, *(x.start for x in matches)], [-1, *(x.end for x in matches)]
    )
    covered_ends = ends[
        find_segment_indices(starts, [finding.start for finding in tagged])
    ]
    return [finding for finding, end in zip(tagged, covered_ends) if finding.end > end]


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    starts, ends = merge_spans(
        [x.value_start for x in findings], [x.end for x in findings]
    )
    return placeholder.join(text[a:b] for a, b in zip([0, *ends], [*starts, None]))
