"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage reads the previous stage's output and materializes its result as Parquet in the
session's shared directory, so losing an executor recomputes at most part of one stage. A stage's
temporary tables are deleted once its result is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from factwatch.llm import bpe
from factwatch.llm.decontamination import drop_contaminated
from factwatch.llm.jaccard import drop_near_duplicates
from factwatch.llm.quality import drop_rejected
from factwatch.llm.queries import RANK_FILE, resolve_tokenizer_path
from factwatch.llm.secret_labels import bootstrap_labels
from factwatch.llm.secret_scan import find_secrets, train_tagger
from factwatch.llm.tables import settle
from factwatch.sources.tables import read_table
from factwatch.sources.workspace import temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the lowest `doc_id`."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars`. Other rows are unchanged."""
    tagger = train_tagger(bootstrap_labels(docs))
    scanned_df = find_secrets(docs.select("text", struct("*").alias("row")), tagger)
    redacted = col("row").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted_text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", n_chars)
    row = when(size("secrets") > 0, redacted).otherwise(col("row"))
    return scanned_df.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with packed `token_ids` and `n_tokens`. Null or empty text has no tokens."""
    return bpe.encode(docs, bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory.

    Texts are never truncated, and an empty table produces an empty result. Extra columns of any
    name and nulls in other columns are passed through; only `token_ids` and `n_tokens` are
    overwritten in the final stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables():
            docs = settle(stage(spark, docs, sf_dir), name, keep=True)
    return docs
