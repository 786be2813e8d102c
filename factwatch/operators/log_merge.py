"""Upsert run results into the log and deduplicate the log by key.

Log key uniqueness is not enforced, so a key may have any number of duplicates. To limit skew, rows
are reduced before the shuffle when only one is needed, and distributed across tasks when all are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from factwatch.functions.amounts import coalesce_zero
from factwatch.functions.dates import real_date
from factwatch.operators import skew
from factwatch.operators.ranks import first_row_per_key
from factwatch.operators.skew import KeySalting, skew_aware_join, replicate_rows
from factwatch.sources.schemas import (
    LOG_COLUMNS,
    LOG_KEY,
    LOG_RESULTS,
    TABLE_NAME_COLUMNS,
)

# Each range partition is sorted twice (to rank and to write), so keep it well below an input split.
_RANGES_PER_SPLIT = 4


def get_latest_per_key(
    df: DataFrame, order_by: Sequence[str] = ("created_at",)
) -> DataFrame:
    """Return the last row by `order_by` for each log key; null platforms are grouped together."""
    return first_row_per_key(df, _hash_prefixed_key(), *map(desc, order_by)).select(
        *LOG_COLUMNS
    )


def get_latest_range_partitioned(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply `get_latest_per_key` over balanced date ranges, so writing needs no further shuffle.

    Triggers a job to detect hot tables, whose rows are deduplicated before repartitioning.
    """
    hot_rows, other_rows = KeySalting.measure(
        df, TABLE_NAME_COLUMNS, skew.MIN_HOT_ROWS
    ).split(df)
    reduced = other_rows.union(
        first_row_per_key(hot_rows, _hash_prefixed_key(), *map(desc, order_by))
    )
    n_partitions = _RANGES_PER_SPLIT * max(df.rdd.getNumPartitions(), 1)
    return get_latest_per_key(
        reduced.repartitionByRange(n_partitions, *LOG_KEY), order_by
    )


def invalid_key_reason() -> Column:
    """Return `null_platform` or `bad_date` for an invalid log key, or null for a valid one."""
    return when(col("plataforma").isNull(), "null_platform").when(
        real_date(col("data")).isNull(), "bad_date"
    )


def current_log(log: DataFrame) -> DataFrame:
    """Return the latest row for each key with a valid date and a non-null platform."""
    return get_latest_per_key(log.filter(invalid_key_reason().isNull()))


def get_rows_to_archive(log: DataFrame) -> DataFrame:
    """Return every row that `current_log` excludes, including duplicates, with its `reason`."""
    invalid = log.withColumn("reason", invalid_key_reason()).filter(
        col("reason").isNotNull()
    )

    def rank_within(*cols: str) -> Column:
        window = Window.partitionBy(*_hash_prefixed_key(), *cols).orderBy(
            desc("created_at")
        )
        return row_number().over(window)

    # Rank within each input partition first, so no single task receives all rows of a hot key.
    valid = log.filter(invalid_key_reason().isNull()).withColumn(
        "origin", spark_partition_id()
    )
    local_ranks = valid.withColumn("rank", rank_within("origin"))
    global_ranks = local_ranks.filter(col("rank") == 1).withColumn(
        "rank", rank_within()
    )
    duplicates = local_ranks.union(global_ranks).filter(col("rank") > 1)
    return invalid.unionByName(
        duplicates.select(*LOG_COLUMNS, lit("repeated_key").alias("reason"))
    )


def matching_keys(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the keys of `updates` already in the log, with their log row count as `n_matched`.

    A null platform matches nothing.
    """
    counts = log.groupBy(*LOG_KEY).agg(count("*").alias("n_matched"))
    return counts.join(updates, list(LOG_KEY), "left_semi")


def get_merge_remainder(
    log: DataFrame,
    updates: DataFrame,
    matches: DataFrame,
    match_bytes: int,
    n_duplicates: int,
) -> DataFrame:
    """Return the rows of the merged log other than `updates`, given their `matching_keys`.

    These are the unmatched log rows, plus `n_duplicates` extra copies of updates in total. The
    copies are needed because an update overwrites every log row with its key, duplicates included.
    """
    unmatched = skew_aware_join(
        log, matches.select(*LOG_KEY), LOG_KEY, "left_anti", match_bytes
    )
    if not n_duplicates:
        return unmatched
    dup_keys = matches.select(*LOG_KEY, (col("n_matched") - 1).alias("times")).filter(
        "times > 0"
    )
    to_replicate = skew_aware_join(updates, dup_keys, LOG_KEY, "inner", match_bytes)
    return unmatched.unionByName(replicate_rows(to_replicate, "times", n_duplicates))


def drop_stale_rows(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop updates whose key has a newer result in the log. Update keys must be unique."""
    latest = log.groupBy(*LOG_KEY).agg(F.max("created_at").alias("logged_at"))
    joined = updates.join(
        latest.join(updates, list(LOG_KEY), "left_semi"), list(LOG_KEY), "left"
    )
    is_stale = (col("logged_at") > col("created_at")).eqNullSafe(True)
    return joined.filter(~is_stale).select(*LOG_COLUMNS)


def changed_rows(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep updates that differ from the log, ignoring `created_at`. Update keys must be unique."""
    joined = updates.join(_aggregate_logged_results(log), list(LOG_KEY), "left")
    return joined.filter(~_matches_logged_results(struct(*LOG_RESULTS))).select(
        *LOG_COLUMNS
    )


def preview_merge(log: DataFrame, staged: DataFrame) -> DataFrame:
    """Dry-run a merge, reporting the action for the latest staged row of each key."""
    latest_staged = staged.groupBy(*LOG_KEY).agg(
        count("*").alias("n_staged"),
        F.max("created_at").alias("staged_at"),
        max_by(struct(*LOG_RESULTS), "created_at").alias("offer"),
    )
    action = (
        when(col("n_matched").isNull(), "insert")
        .when(_matches_logged_results(col("offer")), "unchanged")
        .otherwise("update")
    )
    return latest_staged.join(
        _aggregate_logged_results(log), list(LOG_KEY), "left"
    ).select(
        *LOG_KEY,
        "n_staged",
        coalesce_zero("n_matched").alias("n_matched"),
        action.alias("action"),
        (col("logged_at") > col("staged_at"))
        .eqNullSafe(True)
        .alias("overwrites_newer"),
    )


def _hash_prefixed_key() -> list[Column | str]:
    """Prefix the log key with its hash, as sorting is faster when the first eight bytes differ."""
    return [xxhash64(*LOG_KEY), *LOG_KEY]


def _aggregate_logged_results(log: DataFrame) -> DataFrame:
    results = struct(*LOG_RESULTS)
    return log.groupBy(*LOG_KEY).agg(
        count("*").alias("n_matched"),
        F.max("created_at").alias("logged_at"),
        F.min(results).alias("least"),
        F.max(results).alias("greatest"),
    )


def _matches_logged_results(results: Column) -> Column:
    """Check whether all log rows for a key equal `results` by comparing with their min and max.

    Inside a struct, null equals null and NaN equals NaN.
    """
    return col("least").eqNullSafe(results) & col("greatest").eqNullSafe(results)
