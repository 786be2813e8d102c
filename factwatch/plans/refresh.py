"""Incremental log refresh that processes only new and late-arriving cost rows."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from factwatch.functions.amounts import total
from factwatch.functions.dates import timestamp_ntz_literal
from factwatch.functions.periods import (
    LOOKBACK_DAYS,
    Period,
    format_log_timestamp,
    parse_timestamp,
)
from factwatch.operators.log_merge import changed_rows
from factwatch.operators.log_rows import build_backfill_rows
from factwatch.operators.totals import daily_summary
from factwatch.plans.log_table import merge_results
from factwatch.sources.stored import Progress, StoredTable
from factwatch.sources.workspace import cached

DAILY_SUMMARY_SCHEMA = "data date, plataforma string, total_custo decimal(28,6)"

# Allowed lateness: how long after its `loaded_at` a row may arrive, e.g. from an in-progress load.
LOAD_LAG = timedelta(days=1)


@dataclass(frozen=True)
class LiveLog:
    """The subset of a log that tracks one cost table, optionally limited to a period."""

    log: StoredTable
    dataset: str
    table: str
    period: Period | None = None

    def update(
        self,
        summary: DataFrame,
        changes: DataFrame,
        created_at: str,
        progress: Progress | None = None,
    ) -> None:
        """Update the log rows affected by the changed days in a `daily_summary`.

        A change affects its own day, the next day's comparison, and the missing-date check of every
        day whose lookback window includes it. Rows with unchanged results keep their `created_at`.
        """
        date_range = sequence("data", date_add("data", LOOKBACK_DAYS)).cast(
            "array<string>"
        )
        affected_days = (
            changes.select("data").distinct().select(explode(date_range).alias("data"))
        )
        table_id_cols = {"dataset": lit(self.dataset), "tabela": lit(self.table)}
        rows = build_backfill_rows(
            summary.withColumns(table_id_cols), self.period, created_at
        )
        table_filter = (col("dataset") == self.dataset) & (col("tabela") == self.table)
        existing = self.log.read(self.log.partitions_of(affected_days)).filter(
            table_filter
        )
        updates = changed_rows(existing, rows.join(affected_days, "data", "left_semi"))
        merge_results(self.log, updates, progress)


def refresh_log(
    costs: DataFrame,
    live_log: LiveLog,
    summary_path: str,
    run_time: datetime | str | None = None,
    loaded_before: datetime | str | None = None,
    lag: timedelta = LOAD_LAG,
) -> None:
    """Update the log from stored daily totals and the rows loaded since their watermark.

    Stored totals cover rows loaded strictly before the watermark, which trails both the run time
    and the latest load by `lag`. Rows at or after it are re-aggregated on every refresh, so
    late-arriving rows with an equal or slightly earlier `loaded_at` are still counted.
    """
    summary = StoredTable(live_log.log.spark, summary_path, DAILY_SUMMARY_SCHEMA)
    checkpoint_key = f"loads of {live_log.dataset}.{live_log.table} totalled before"
    watermark = parse_timestamp(summary.progress.get(checkpoint_key, datetime.min))
    loaded_at = col("loaded_at")
    new_rows = costs.filter(loaded_at >= timestamp_ntz_literal(watermark))
    if loaded_before is not None:
        new_rows = new_rows.filter(
            loaded_at < timestamp_ntz_literal(parse_timestamp(loaded_before))
        )
    max_loaded_at = new_rows.agg(F.max(loaded_at)).first()[0]
    if max_loaded_at is None:
        return
    next_watermark = max(watermark, min(max_loaded_at, parse_timestamp(run_time)) - lag)
    progress = {checkpoint_key: str(next_watermark)}

    flagged = new_rows.withColumn(
        "is_settled", loaded_at < timestamp_ntz_literal(next_watermark)
    )
    with cached(daily_summary(flagged, ["is_settled"])) as deltas:
        totals = _merge_totals(summary.read(), deltas)
        is_in_sync = live_log.log.progress.get(checkpoint_key, "") >= str(watermark)
        # Advance the watermark last, so retrying an interrupted refresh finds the same changes.
        live_log.update(
            totals,
            deltas if is_in_sync else totals,
            format_log_timestamp(run_time),
            progress,
        )
        if next_watermark > watermark:
            summary.overwrite(
                _merge_totals(summary.read(), deltas.filter("is_settled")), progress
            )


def _merge_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    combined = totals.unionByName(deltas.select(*totals.columns))
    return combined.groupBy("data", "plataforma").agg(
        total("total_custo").alias("total_custo")
    )
