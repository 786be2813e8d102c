"""Streaming jobs over intraday spend ticks: hourly spend, feed silences and overruns.

Ticks are delivered at least once and may arrive out of order. Duplicates share a timestamp, so an
incoming tick is deduplicated only against the stored ticks in its own partition.
"""

import hashlib
import uuid
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, hour, lag, lit, pmod, unix_date, window

from factwatch.functions.amounts import total
from factwatch.functions.dates import hour_start, local_date
from factwatch.functions.periods import ONE_DAY
from factwatch.functions.status import STANDARD_LIMITS
from factwatch.operators.cost_checks import compute_campaign_totals
from factwatch.operators.intraday import find_first_overruns
from factwatch.operators.totals import with_previous_day, with_status
from factwatch.plans.repeatable import filter_new_rows
from factwatch.sources.facts import filter_valid_ticks
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable, TableUpdate
from factwatch.sources.workspace import cached
from factwatch.streaming.job import (
    StreamJob,
    batch_marker,
    collect_distinct_dates,
    is_batch_committed,
)

_HOURLY_SPEND_SCHEMA = """
    plataforma string, hour_start timestamp_ntz, n_ticks bigint,
    total_custo decimal(28,6), previous_total decimal(28,6), status string
"""
_SILENCES_SCHEMA = """
    plataforma string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_seconds bigint
"""
_CAMPAIGN_TICKS_SCHEMA = """
    tick_id bigint, campaign_id bigint, data date, ts timestamp_ntz, amount decimal(18,6), slot int
"""
_CAMPAIGN_TOTALS_SCHEMA = "campaign_id bigint, data date, total_custo decimal(28,6)"
_OVERRUNS_SCHEMA = """
    campaign_id bigint, data date, crossed_at timestamp_ntz,
    running_total decimal(28,6), previous_total decimal(28,6)
"""

_CAMPAIGN_DAY_KEY = ["campaign_id", "data"]

# Each day's stored ticks are hash-partitioned by campaign into this many slots.
_SLOTS_PER_DAY = 8


def hourly_spend(ticks: DataFrame, folder: str) -> StreamJob:
    """Maintain spend per platform and UTC hour, compared with the same hour of the previous day."""
    seen_ticks = StoredTable(
        ticks.sparkSession, f"{folder}/seen", "tick_id bigint, hour int", "hour"
    )
    hourly_totals = StoredTable(
        ticks.sparkSession, f"{folder}/hours", _HOURLY_SPEND_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the tick ids last, so a retried batch identifies the same ticks as new.
        with seen_ticks.update() as update, cached(batch_df.distinct()) as batch_ticks:
            with cached(
                filter_new_rows(seen_ticks, batch_ticks, ["tick_id"])
            ) as new_ticks:
                update.add(new_ticks)
                if not is_batch_committed(hourly_totals, batch_id):
                    hourly_totals.overwrite(
                        _add_ticks_to_hourly_totals(hourly_totals.read(), new_ticks),
                        batch_marker(batch_id),
                    )

    event_time = col("ts")
    stream = filter_valid_ticks(ticks).select(
        "tick_id",
        "plataforma",
        (24 * unix_date(event_time.cast("date")) + hour(event_time)).alias("hour"),
        hour_start(event_time).alias("hour_start"),
        "amount",
    )
    return StreamJob(stream, process_batch, folder, hourly_totals)


def feed_silences(
    ticks: DataFrame, folder: str, longer_than: timedelta = timedelta(hours=2)
) -> StreamJob:
    """Track gaps between a platform's consecutive ticks that exceed `longer_than`.

    Such a gap cannot fit inside a tumbling window of that duration, so the only state needed is
    the first and last tick of each window. A late tick can shorten, split or remove a gap.
    """
    silences = StoredTable(ticks.sparkSession, f"{folder}/silences", _SILENCES_SCHEMA)
    window_bounds = (
        filter_valid_ticks(ticks)
        .groupBy("plataforma", window("ts", f"{longer_than.total_seconds()} seconds"))
        .agg(F.min("ts").alias("first_tick"), F.max("ts").alias("last_tick"))
    )

    def process_batch(all_windows: DataFrame, batch_id: int) -> None:
        platform_window = Window.partitionBy("plataforma").orderBy("first_tick")
        gaps = all_windows.select(
            "plataforma",
            lag("last_tick").over(platform_window).alias("silent_from"),
            col("first_tick").alias("silent_until"),
        )
        duration = col("silent_until") - col("silent_from")
        silences.overwrite(
            gaps.filter(duration > longer_than).withColumn(
                "silent_seconds", duration.cast("long")
            )
        )

    return StreamJob(
        window_bounds, process_batch, folder, silences, output_mode="complete"
    )


def intraday_overruns(
    ticks: DataFrame,
    read_costs: Callable[[], DataFrame],
    folder: str,
    high_percent: int | Decimal = STANDARD_LIMITS.high_percent,
) -> StreamJob:
    """Maintain an alert for each campaign and local day whose running spend exceeded the high limit.

    The limit is relative to the campaign's previous-day total in the table that `read_costs`
    reloads for each micro-batch. These totals are persisted and recomputed only when the table's
    files change. A late tick or refund can shift or cancel an overrun, so each batch re-evaluates
    the campaign days it has ticks for, plus any on the batch's dates whose limit has changed.
    """
    spark = ticks.sparkSession
    seen_ticks = StoredTable(spark, f"{folder}/seen", _CAMPAIGN_TICKS_SCHEMA, "slot")
    limits = StoredTable(
        spark, f"{folder}/limits", _CAMPAIGN_TOTALS_SCHEMA, DAY_PARTITION_COLUMN
    )
    overruns = StoredTable(
        spark, f"{folder}/overruns", _OVERRUNS_SCHEMA, DAY_PARTITION_COLUMN
    )

    def recompute_overruns(
        affected_keys: DataFrame, days: set[date], totals: DataFrame
    ) -> None:
        partition_ticks = seen_ticks.read(
            seen_ticks.partitions_of(affected_keys.withColumn("slot", _time_slot()))
        )
        new_overruns = find_first_overruns(
            partition_ticks.join(affected_keys, _CAMPAIGN_DAY_KEY, "semi"),
            totals,
            high_percent,
        )
        overruns.rewrite(
            days,
            lambda existing: existing.join(
                affected_keys, _CAMPAIGN_DAY_KEY, "anti"
            ).unionByName(new_overruns),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as batch_ticks:
            seen_ticks.append(filter_new_rows(seen_ticks, batch_ticks, ["tick_id"]))
            days = collect_distinct_dates(batch_ticks)
            costs = read_costs()
            costs_digest = _files_digest(costs)
            stored_digests = limits.progress
            previous_days = {day - ONE_DAY for day in days}
            stale_days = {
                day
                for day in previous_days
                if stored_digests.get(str(day)) != costs_digest
            }
            # Commit the totals last, so a retried batch detects the same limit changes.
            with limits.update(
                {str(day): costs_digest for day in stale_days}
            ) as update:
                changed_keys = _refresh_campaign_totals(update, costs, stale_days)
                with cached(
                    batch_ticks.select(_CAMPAIGN_DAY_KEY).union(changed_keys).distinct()
                ) as affected_keys:
                    recompute_overruns(
                        affected_keys,
                        days,
                        update.added().union(update.stored(previous_days - stale_days)),
                    )

    stream = (
        filter_valid_ticks(ticks)
        .filter(col("campaign_id").isNotNull() & col("amount").isNotNull())
        .withColumn("data", local_date(col("ts")))
        .withColumn("slot", _time_slot())
        .select(*seen_ticks.schema.names)
    )
    return StreamJob(stream, process_batch, folder, overruns)


def _time_slot() -> Column:
    campaign_bucket = pmod(F.hash("campaign_id"), lit(_SLOTS_PER_DAY))
    return unix_date("data") * _SLOTS_PER_DAY + campaign_bucket


def _files_digest(df: DataFrame) -> str:
    """Hash the input file paths, or return a random digest if Spark cannot list any."""
    files = sorted(df.inputFiles()) or [uuid.uuid4().hex]
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def _refresh_campaign_totals(
    limits_update: TableUpdate, costs: DataFrame, days: set[date]
) -> DataFrame:
    """Replace the campaign totals for `days` and return the campaign days whose limit changed."""
    if days:
        limits_update.replace(
            days, compute_campaign_totals(costs.filter(col("data").isin(days)))
        )
    old = limits_update.stored(days)
    new = limits_update.added()
    return (
        old.subtract(new)
        .union(new.subtract(old))
        .select("campaign_id", date_add("data", 1))
    )


def _add_ticks_to_hourly_totals(
    hourly_totals: DataFrame, new_ticks: DataFrame
) -> DataFrame:
    """Return the hourly totals updated with ticks that have not been counted yet."""
    group_keys = ["plataforma", "hour_start"]
    increments = new_ticks.select(
        *group_keys, lit(1).alias("n_ticks"), col("amount").alias("total_custo")
    )
    totals = (
        hourly_totals.select(*increments.columns)
        .union(increments)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_ticks").alias("n_ticks"), total("total_custo").alias("total_custo")
        )
        .withColumns(
            {"data": col("hour_start").cast("date"), "hour": hour("hour_start")}
        )
    )
    return with_status(with_previous_day(totals, ["plataforma", "hour"]))
