"""Helpers for intermediate tables and size-bounded extracts that are safe to broadcast."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from factwatch.functions.fences import select_without_pushdown
from factwatch.llm.batches import map_batches
from factwatch.llm.texts import Texts
from factwatch.sources.workspace import materialize

# `variant` is a hash of the text that distinguishes rows with a duplicate or null `doc_id`.
ROW_KEY = ("doc_id", "variant")

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A hot key occurs at least CROWDED_IN_PROBE times in a sample of 1 in PROBE_ONE_IN documents.
PROBE_ONE_IN = 32
CROWDED_IN_PROBE = 16
_MOST_CROWDED_KEYS = 1 << 19


def select_keyed_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select the row key, the text with nulls replaced by empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id, xxhash64(text).alias("variant"), text.alias("text"), *extra_cols
    )


def join_on_row_key(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join `facts` to `rows` on the row key using null-safe equality."""
    facts = facts.withColumnsRenamed({name: f"of_{name}" for name in ROW_KEY})
    join_condition = [col(name).eqNullSafe(col(f"of_{name}")) for name in ROW_KEY]
    return rows.join(facts, join_condition, how).drop(
        *(f"of_{name}" for name in ROW_KEY)
    )


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to its input without sending a hot key to one task.

    Spark splits a skewed join only if both sides come directly from a shuffle. Hiding the
    aggregate's existing partitioning enables this, at the cost of reshuffling its few rows.
    """
    return select_without_pushdown(aggregate, *aggregate.columns)


def settle(rows: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Materialize `rows` in the shared directory and let Spark clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, purpose, keep)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the highest `count`; ties are kept or dropped together."""
    # The histogram is safe to collect: counts summing to n have < sqrt(2n) + 1 distinct values.
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows")).collect()
    for count, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return counts.filter(col("count") > count).toArrow()
    return counts.toArrow()


def crowded_keys(
    docs: DataFrame, extract_keys: Callable[[Texts], np.ndarray]
) -> Broadcast:
    """Broadcast the sorted hot keys that would overload a task, with their estimated counts.

    Estimates come from a sample of the documents, and the broadcast is capped at 8 MB. Callers use
    them only to route rows, so an inaccurate estimate never changes a result.
    """

    def count_keys(batch: pa.RecordBatch):
        return np.unique(extract_keys(Texts.of(batch["text"])), return_counts=True)

    sample = docs.filter(pmod(xxhash64("doc_id"), lit(PROBE_ONE_IN)) == 0)
    key_counts = (
        map_batches(sample.select("text"), count_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= CROWDED_IN_PROBE)
    )
    hot_keys = collect_most_frequent(
        settle(key_counts, "crowded-keys"), _MOST_CROWDED_KEYS
    ).sort_by("key")
    estimated_counts = hot_keys["count"].to_numpy() * PROBE_ONE_IN
    return docs.sparkSession.sparkContext.broadcast(
        (hot_keys["key"].to_numpy(), estimated_counts)
    )
