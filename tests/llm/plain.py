"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import groupby

from tests.llm.corpus import Rows, ascii_lower, split_words


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def remove_repeats(rows: list[tuple], size: int, within_document: bool) -> list[tuple]:
    """Return (id, units, retained units, removed span count) for each (id, units) row."""
    first_seen = {}
    for doc_id, units in rows:
        for start, window in enumerate(
            windows(units, size) if doc_id is not None else ()
        ):
            position = doc_id, start * within_document
            first_seen[window] = min(first_seen.get(window, position), position)
    results = []
    for doc_id, units in rows:
        is_removed = [False] * len(units)
        for start, window in enumerate(
            windows(units, size) if doc_id is not None else ()
        ):
            if first_seen[window] < (doc_id, start * within_document):
                is_removed[start : start + size] = [True] * size
        retained = [unit for unit, removed in zip(units, is_removed) if not removed]
        results.append(
            (
                doc_id,
                units,
                retained,
                sum(removed for removed, _ in groupby(is_removed)),
            )
        )
    return results


def repeated_bytes(rows: Rows, size: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text_bytes),
            len(text_bytes) - len(retained),
            n_spans,
            bytes(retained),
        )
        for doc_id, text_bytes, retained, n_spans in remove_repeats(encoded, size, True)
    ]


def repeated_passages(rows: Rows, size: int) -> list[tuple]:
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    return [
        (doc_id, len(words), len(words) - len(retained), " ".join(retained))
        for doc_id, words, retained, _ in remove_repeats(tokenized, size, False)
    ]


def jaccard_classes(
    rows: Rows, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [tuple(split_words(ascii_lower(text))) for _, text in rows]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_percent * (
                len(left) + len(right) - overlap
            ):
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    component_doc_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (doc_id, len(shingles), min(doc_ids, default=None), len(component))
        for (doc_id, _), shingles, doc_ids, component in zip(
            rows, shingle_sets, component_doc_ids, components
        )
    ]


def contamination(rows: Rows, items: Rows, ngram_size: int = 10) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for ngram in (
            windows(item_words, min(ngram_size, len(item_words))) if item_words else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokenize(text), length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        results.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hit_positions),
                item_ids_csv,
                bool(hit_positions),
            )
        )
    return results


def quality_metrics(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 5))
    duplicate_starts = [
        start
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(5)}),
    )


def word_scores(rows: Rows, is_held_out) -> list[tuple]:
    tokenized = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]


def pattern_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", match)
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )
