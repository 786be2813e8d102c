"""Queries that run each operator with production parameters on a full table in a data directory.

Texts and IDs are reported as SHA-256 digests to keep results small and easy to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from factwatch.errors import ParameterError
from factwatch.llm import bpe, quality
from factwatch.llm.chats import format_chats
from factwatch.llm.decontamination import find_contamination
from factwatch.llm.jaccard import near_duplicate_classes
from factwatch.llm.recompression import remove_repeated_passages
from factwatch.llm.scoring import score_documents
from factwatch.llm.secret_labels import bootstrap_labels
from factwatch.llm.secret_patterns import PATTERNS
from factwatch.llm.secret_scan import find_secrets, train_tagger
from factwatch.llm.suffix_dedup import remove_repeated_bytes
from factwatch.llm.token_counts import count_tokens, read_piece_scores
from factwatch.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ParameterError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory) / filename


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the 50k byte-level BPE vocabulary, then decode the token IDs."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.encode(_read_documents(spark, data_dir), ranks).drop("text")
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's regex matches and list all detected secrets as kind:start:end."""
    docs = _read_documents(spark, data_dir)
    tagger = train_tagger(bootstrap_labels(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return find_secrets(docs, tagger).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram segmentation with the 32k piece vocabulary."""
    scores = read_piece_scores(resolve_tokenizer_path(PIECE_FILE, tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), scores).drop("text")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules and result under the standard policy."""
    report = quality.apply_policy(
        quality.measure(_read_documents(spark, data_dir)).drop("text")
    )
    report = report.withColumn(
        "base_failed", ~quality.MINIMAL.keeps(col("failed_bits"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return report.select(*leading_cols, *report.drop(*leading_cols).columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored = score_documents(_read_documents(spark, data_dir), held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document overlap benchmark 10-grams, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations that are not a prefix of another as ChatML with training spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep 50-word passages only in their first document and report removals per document."""
    return remove_repeated_passages(_read_documents(spark, data_dir), window=50).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), shingle_words=4, percent=85
    )
