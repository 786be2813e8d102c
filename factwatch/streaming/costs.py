"""Streaming jobs that maintain the live log and running totals from cost rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, pmod, shiftright, struct, when

from factwatch.functions.amounts import total
from factwatch.functions.periods import format_log_timestamp
from factwatch.functions.platforms import is_listed
from factwatch.operators.deliveries import (
    get_latest_records,
    get_latest_range_partitioned,
    measure_line_skew,
)
from factwatch.operators.totals import daily_summary
from factwatch.plans.loads import TABLE_TOTALS_SCHEMA
from factwatch.plans.refresh import DAILY_SUMMARY_SCHEMA, LiveLog
from factwatch.sources.facts import filter_by_period, with_amount
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable
from factwatch.sources.workspace import cached
from factwatch.streaming.job import StreamJob, batch_marker, is_batch_committed

_GROUP_KEY = ["source_id", "data", "plataforma"]
_LINE_SCHEMA = "source_id bigint, data date, plataforma string, amount decimal(18,6)"
_LINE_VERSIONS_SCHEMA = f"""
    line_id bigint, id_block bigint, loaded_at timestamp_ntz, {_LINE_SCHEMA}, replaced struct<{_LINE_SCHEMA}>
"""

# Ranges of 2 ** 18 consecutive line IDs are assigned round-robin to the versions table partitions.
_RUN_BITS = 18
_ID_BLOCKS = 1024


def live_monitor(costs_df: DataFrame, live_log: LiveLog, job_dir: str) -> StreamJob:
    """Build a job that updates a table's log as cost rows arrive, including late data.

    The streaming state is one running total per day and platform.
    """
    summary = StoredTable(
        costs_df.sparkSession, f"{job_dir}/summary", DAILY_SUMMARY_SCHEMA
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:

            def upsert_changes(target_df: DataFrame) -> DataFrame:
                join_condition = [
                    target_df[key].eqNullSafe(updates_df[key])
                    for key in ("data", "plataforma")
                ]
                return target_df.join(
                    updates_df, join_condition, "left_anti"
                ).unionByName(updates_df)

            summary.rewrite(None, upsert_changes)
            live_log.update(summary.read(), updates_df, format_log_timestamp())

    return StreamJob(daily_summary(costs_df), apply_batch, job_dir, live_log.log)


def live_totals(costs_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that sums the latest version of each line by table, day and platform.

    Totals are incremental: a new version is added to its group and the superseded version is
    subtracted from its own, so old lines are never re-aggregated. Each micro-batch reads only its
    `id_block` partitions of the versions table and rewrites totals only for the affected days.
    """
    versions = StoredTable(
        costs_df.sparkSession, f"{job_dir}/versions", _LINE_VERSIONS_SCHEMA, "id_block"
    )
    totals = StoredTable(
        costs_df.sparkSession,
        f"{job_dir}/totals",
        TABLE_TOTALS_SCHEMA,
        DAY_PARTITION_COLUMN,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the versions last, so a replayed batch finds the same replacements.
        with versions.update() as txn:
            txn.add(_find_replacements(with_amount(batch_df), versions), gathered=True)
            if not is_batch_committed(totals, batch_id):
                deltas_df = _compute_total_deltas(txn.added())
                totals.rewrite(
                    totals.partitions_of(deltas_df),
                    lambda existing_df: _sum_totals(existing_df.unionByName(deltas_df)),
                    batch_marker(batch_id),
                )

    id_block = pmod(shiftright("line_id", _RUN_BITS), lit(_ID_BLOCKS)).alias("id_block")
    stream_df = costs_df.select("line_id", id_block, "loaded_at", *_GROUP_KEY, "custo")
    return StreamJob(stream_df, apply_batch, job_dir, totals)


def _find_replacements(batch_df: DataFrame, versions: StoredTable) -> DataFrame:
    """Return the latest version of each new or updated line, with its prior version in `replaced`.

    The result is range-partitioned by `id_block`, so it can be written without another shuffle.
    """
    incoming_df = batch_df.drop("custo")
    skew = measure_line_skew(batch_df)
    partitions = versions.partitions_of(batch_df)
    if not partitions:
        null_struct = lit(None).cast(f"struct<{_LINE_SCHEMA}>")
        return get_latest_range_partitioned(incoming_df, "id_block", skew).withColumn(
            "replaced", null_struct
        )
    candidates_df = versions.read(partitions)
    history_df = candidates_df.join(
        batch_df.select("line_id").distinct(), "line_id", "left_semi"
    )
    current_df = get_latest_records(history_df).select(
        "id_block",
        "line_id",
        col("loaded_at").alias("stored_at"),
        struct(*_GROUP_KEY, "amount").alias("replaced"),
    )
    is_newer = col("stored_at").isNull() | (col("loaded_at") > col("stored_at"))
    return (
        get_latest_range_partitioned(incoming_df, "id_block", skew, current_df)
        .filter(is_newer)
        .drop("stored_at")
    )


def _compute_total_deltas(replacements_df: DataFrame) -> DataFrame:
    """Return deltas in the totals schema: positive for new versions, negative for replaced ones."""

    def to_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
        return filter_by_period(lines_df.filter(is_listed(col("plataforma")))).select(
            *_GROUP_KEY,
            lit(sign).alias("n_lines"),
            nvl2("amount", lit(sign), lit(0)).alias("n_amounts"),
            (col("amount") if sign > 0 else -col("amount")).alias("total_custo"),
        )

    return to_deltas(replacements_df, 1).union(
        to_deltas(replacements_df.select("replaced.*"), -1)
    )


def _sum_totals(totals_df: DataFrame) -> DataFrame:
    aggregated_df = totals_df.groupBy(*_GROUP_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_amounts").alias("n_amounts"),
        when(F.sum("n_amounts") > 0, total("total_custo")).alias("total_custo"),
    )
    return aggregated_df.filter(col("n_lines") > 0)
