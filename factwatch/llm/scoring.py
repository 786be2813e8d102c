"""Document scoring with language models trained on the corpus itself."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, sequence

from factwatch.errors import ParameterError
from factwatch.llm.context_tree import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    extract_ngrams,
    compute_code_lengths,
)
from factwatch.llm.lookups import HEAD_ROWS, count_keys, sum_over_keys
from factwatch.llm.tables import ROW_KEY, join_on_row_key, select_keyed_texts, settle
from factwatch.llm.texts import Texts


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = MAX_DEPTH,
    head_rows: int = HEAD_ROWS,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every document.

    Scoring is ASCII case-insensitive. `score` is the log10 probability of a text's bytes and its
    end-of-sequence (EOS) marker under context-tree weighting with `depth` bytes of context.
    `bits_per_byte` is the code length per byte, counting EOS as one byte. As a baseline,
    `base_score` is the log10 probability of the text's `n_tokens` words, including EOS, under a
    unigram model with add-one smoothing and one out-of-vocabulary slot. `n_known` counts how many
    of those tokens occur among the `train_tokens` training tokens. Counts are never pruned;
    `head_rows` only limits how much of each table is broadcast instead of joined.

    Returns one row per input row with its `doc_id`, even if null. Duplicate rows all count. Null or
    empty texts consist of EOS alone, and long texts are not truncated. Without training data, each
    byte costs eight bits. Other columns are used only by `held_out`.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ParameterError(
            f"the depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes"
        )
    texts = select_keyed_texts(
        docs, (~coalesce(held_out, lit(False))).alias("is_training")
    )
    word_scores = _compute_word_scores(texts, head_rows)
    byte_scores = _compute_byte_scores(texts, depth, head_rows)
    scored = join_on_row_key(word_scores, byte_scores)
    copy_idx = explode(sequence(lit(1), "copies"))
    return scored.withColumn("copies", copy_idx).drop("variant", "copies")


def _compute_word_scores(texts: DataFrame, head_rows: int) -> DataFrame:
    counts = count_keys(texts, _hash_tokens, "is_training").filter(col("count") > 0)
    counts = settle(counts, "word-counts")
    total, vocab_size = counts.agg(coalesce(F.sum("count"), lit(0)), count("*")).first()
    lookup = counts.withColumns(
        {"known": lit(1.0), "log_count": log10(col("count") + 1)}
    )
    doc_totals = sum_over_keys(
        texts, _hash_tokens, lookup, ["known", "log_count"], head_rows
    )
    log_normalizer = col("n_keys") * math.log10(total + vocab_size + 1)
    scores = doc_totals.select(
        *ROW_KEY,
        "copies",
        col("n_keys").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        lit(total).cast("long").alias("train_tokens"),
        (col("log_count") - log_normalizer).alias("base_score"),
    )
    return settle(scores, "word-scores")


def _compute_byte_scores(texts: DataFrame, depth: int, head_rows: int) -> DataFrame:
    get_ngrams = partial(_extract_lowercase_ngrams, depth=depth)
    counts = settle(count_keys(texts, get_ngrams, "is_training"), "gram-counts")
    code_lengths = settle(compute_code_lengths(counts, depth), "code-lengths")
    return sum_over_keys(texts, get_ngrams, code_lengths, ["bits"], head_rows).select(
        *ROW_KEY,
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
    )


def _extract_lowercase_ngrams(
    texts: Texts, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    return extract_ngrams(texts.lower(), depth)


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase word hashes, with a zero EOS marker after each text, and text offsets."""
    words = texts.lower().words()
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], 0)
    return hashes, words.offsets + np.arange(len(words.offsets))
