"""Process raw run requests into gap records, log rows and a reprocessing plan.

Facts are aggregated once per table, regardless of how many requests reference it. A single table
may account for a large share of the requests, so their joins are salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    trim,
    when,
)

from factwatch.functions.dates import local_date, moment_text, real_date
from factwatch.functions.fences import select_without_pushdown
from factwatch.functions.periods import LOOKBACK_DAYS
from factwatch.operators.calendars import GAP_COLUMNS, build_calendars, with_gap_columns
from factwatch.operators.log_rows import as_log_rows, with_cost_columns
from factwatch.operators.skew import KeySalting
from factwatch.operators.totals import daily_totals, with_previous_row
from factwatch.sources.facts import checked_lines, filter_by_period
from factwatch.sources.schemas import TABLE_NAME_COLUMNS

# Each request fans out into many rows, so the hot-key threshold is much lower for requests.
MIN_HOT_REQUESTS = 5_000


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and validate each request; `problem` is null for valid requests.

    Blank dates default to `run_date`, the local day before the request. Invalid requests have
    null `start_date`, `end_date` and `adjusted_start`.
    """
    run_date = date_sub(local_date(col("requested_at")), 1)

    def parse_date_or_default(col_name: str) -> Column:
        date_str = trim(col_name)
        return (
            when(date_str != "", real_date(date_str))
            .otherwise(run_date)
            .alias(col_name)
        )

    parsed = select_without_pushdown(
        requests,
        "request_id",
        "source_id",
        "requested_at",
        run_date.alias("run_date"),
        parse_date_or_default("start_date"),
        parse_date_or_default("end_date"),
        coalesce("lookback_days", lit(LOOKBACK_DAYS)).alias("days"),
        coalesce("reprocessamento", lit(False)).alias("reprocessamento"),
    )
    start = col("start_date")
    end = col("end_date")
    lookback = col("days")
    problem = (
        when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "start_after_end")
        .when(~lookback.between(0, datediff(start, lit(str(date.min)))), "bad_lookback")
    )
    lookback_start = when(col("reprocessamento"), start).otherwise(
        date_sub(start, lookback)
    )
    dates = {"start_date": start, "end_date": end, "adjusted_start": lookback_start}
    validated_dates = {
        name: when(problem.isNull(), value) for name, value in dates.items()
    }
    return parsed.withColumns({**validated_dates, "problem": problem})


def valid_requests(requests: DataFrame) -> DataFrame:
    """Resolve requests and return those that pass validation."""
    return resolve_requests(requests).filter(col("problem").isNull()).drop("problem")


@dataclass(frozen=True)
class RequestQueue:
    """Resolved requests, the table registry and the cost rows in the date range they need."""

    requests: DataFrame
    register: DataFrame
    costs: DataFrame
    spread: KeySalting

    @classmethod
    def of(
        cls, requests: DataFrame, register: DataFrame, costs: DataFrame
    ) -> RequestQueue:
        """Build a queue from raw requests, computing its date range and detecting hot tables."""
        earliest = F.min(date_sub("start_date", greatest("days", lit(1))))
        bounds = earliest.cast("string"), F.max("end_date").cast("string")
        # Use the bounds as literals so that predicate pushdown skips all other history.
        date_range = valid_requests(requests).agg(*bounds).first()
        start_date, end_date = (lit(bound).cast("date") for bound in date_range)
        return cls(
            resolve_requests(requests),
            register.select("source_id", *TABLE_NAME_COLUMNS),
            costs.filter(col("data").between(start_date, end_date)),
            KeySalting.measure(requests, ["source_id"], MIN_HOT_REQUESTS),
        )

    def refusals(self) -> DataFrame:
        """Return rejected requests; `reason` is the validation problem or `unknown_source`."""
        joined = self.spread.join(self.requests, self.register, ["source_id"], "left")
        reason = coalesce("problem", when(col("tabela").isNull(), "unknown_source"))
        validated = joined.select(
            "request_id", "source_id", "requested_at", reason.alias("reason")
        )
        return validated.filter(col("reason").isNotNull())

    def gap_records(self) -> DataFrame:
        """Build the missing-dates record for each accepted request."""
        records = with_gap_columns(
            self._servable(), col("adjusted_start"), col("end_date")
        )
        day = when(col("reprocessamento"), col("start_date")).otherwise(col("run_date"))
        return records.select(
            "request_id",
            day.cast("string").alias("data"),
            *TABLE_NAME_COLUMNS,
            *GAP_COLUMNS,
        )

    def log_rows(self) -> DataFrame:
        """Build the log rows for each accepted request, with its ID and timestamp.

        A reprocessing request is one single-day run for each day in its range. A regular request
        is one run over the whole range that logs only its `run_date`.
        """
        start = col("start_date")
        end = col("end_date")
        reprocess = col("reprocessamento")
        log_start = greatest(start, when(~reprocess, col("run_date")))
        log_end = least(end, when(~reprocess, col("run_date")))
        requests = (
            self._servable()
            .filter(col("present").isNotNull())
            .withColumns({"first": log_start, "last": log_end})
        )

        series_keys = ["source_id", "plataforma"]
        totals = daily_totals(checked_lines(self.costs), series_keys)
        # The fan-out is the expensive step, so salt a hot table's requests by request ID.
        requests, totals = self.spread.salted(requests, totals, F.hash("request_id"))
        # Repartition once for both the previous-total window and the join. A request joins to
        # one total per day and platform, regardless of how many lines its table has.
        join_keys = ["source_id", "_salt"]
        totals = with_previous_row(
            totals.repartition(*join_keys), [*join_keys, "plataforma"]
        )
        joined = requests.join(totals.hint("merge"), join_keys).filter(
            col("data").between(col("first"), col("last"))
        )

        run_start = when(reprocess, col("data")).otherwise(start)
        run_end = when(reprocess, col("data")).otherwise(end)
        runs = with_gap_columns(joined, date_sub(run_start, "days"), run_end)
        prev_in_range = col("previous_date") >= date_sub(run_start, 1)
        results = runs.withColumn(
            "previous_total", when(prev_in_range, col("previous_total"))
        )
        created_at = moment_text(col("requested_at"))
        return as_log_rows(
            with_cost_columns(results), created_at, "request_id", "requested_at"
        )

    def _servable(self) -> DataFrame:
        """Return valid requests for registered tables, each with its table's name and calendar."""
        calendars = build_calendars(filter_by_period(self.costs), ["source_id"])
        tables = self.register.join(calendars, "source_id", "left")
        valid = self.requests.filter(col("problem").isNull())
        return self.spread.join(valid, tables, ["source_id"])


def reprocessing_ranges(requests: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges of each table's valid reprocessing requests."""
    # One row per table and start date, so the window size is bounded by the number of dates.
    intervals = (
        valid_requests(requests.filter("reprocessamento"))
        .groupBy("source_id", "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            count("*").alias("n_requests"),
            F.sum(datediff("end_date", "start_date") + 1).alias("days_requested"),
        )
    )
    window = Window.partitionBy("source_id").orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_range = prev_max_end.isNull() | (datediff("start_date", prev_max_end) > 1)
    ranges = intervals.withColumn(
        "opening", when(is_new_range, col("start_date"))
    ).withColumn("range_start", F.max("opening").over(window))
    n_days = datediff(F.max("end_date"), "range_start") + 1
    return ranges.groupBy("source_id", "range_start").agg(
        F.max("end_date").alias("range_end"),
        n_days.alias("n_days"),
        F.sum("n_requests").alias("n_requests"),
        (F.sum("days_requested") - n_days).alias("days_saved"),
    )
