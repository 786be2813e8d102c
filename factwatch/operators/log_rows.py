"""Build log rows that combine each day's cost check and missing-dates check.

Both checks use a *summary* of the facts, with one `total_custo` per table, day and checked
platform. A row with a null platform only marks its date as present.

A day with no checked lines produces no log row. It appears in the missing dates of later days.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    concat_ws,
    count_if,
    date_sub,
    datediff,
    explode_outer,
    greatest,
    lit,
    octet_length,
    size,
)

from factwatch.functions.amounts import total
from factwatch.functions.periods import (
    LOOKBACK_DAYS,
    ONE_DAY,
    Period,
    local_yesterday,
    format_log_timestamp,
)
from factwatch.functions.platforms import LISTED_PLATFORMS
from factwatch.functions.status import STANDARD_LIMITS, Limits, rounded_percent_change
from factwatch.operators.calendars import build_calendars, with_gap_columns
from factwatch.operators.skew import can_broadcast
from factwatch.operators.totals import (
    daily_totals,
    with_previous_day,
    with_previous_row,
    with_status,
)
from factwatch.sources.facts import FactTable, filter_by_period, with_amount
from factwatch.sources.schemas import LOG_COLUMNS, TABLE_NAME_COLUMNS

_SERIES = (*TABLE_NAME_COLUMNS, "plataforma")
_SOURCE_SERIES = ["source_id", "plataforma"]


def cost_qa(
    facts: FactTable, period: Period, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Run the cost check, comparing each platform's daily total with its previous total.

    The previous total may be several days old, but no earlier than the day before the period.
    """
    totals = daily_totals(facts.checked_lines(period.looking_back(1)), ["plataforma"])
    with_previous = filter_by_period(with_previous_row(totals, ["plataforma"]), period)
    labelled = with_previous.select(
        "data", *facts.labels(), "plataforma", "total_custo", "previous_total"
    )
    return with_cost_columns(labelled, limits)


def run_summary(
    facts: FactTable, period: Period | None = None, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the summary for runs over a period, or over all history, in a single pass.

    `n_unreadable` counts checked lines with an unparseable cost. Only dates are read from the
    part of the lookback window that is used solely for gap detection.
    """
    cost_period = period and period.looking_back(1)
    lines = facts.lines(cost_period)
    if period and lookback_days > 1:
        lookback = Period(
            period.looking_back(lookback_days).start, cost_period.start - ONE_DAY
        )
        lines = lines.unionByName(facts.dates(lookback), allowMissingColumns=True)
    is_unparseable = (
        F.col("plataforma").isNotNull() & F.col("has_cost") & F.col("amount").isNull()
    )
    return (
        lines.groupBy("data", "plataforma")
        .agg(
            total().alias("total_custo"), count_if(is_unparseable).alias("n_unreadable")
        )
        .select(*facts.labels(), "*")
    )


def build_run_rows(
    summary: DataFrame,
    period: Period,
    run_time: datetime | str,
    lookback_days: int = LOOKBACK_DAYS,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Build log rows for yesterday (local time), with dates missing from the period and lookback.

    Totals are compared as in `cost_qa`. Returns no rows if yesterday is outside the period.
    """
    totals = filter_by_period(_platform_totals(summary), period.looking_back(1))
    with_previous = filter_by_period(with_previous_row(totals, _SERIES), period)
    yesterday_rows = with_previous.filter(F.col("data") == local_yesterday(run_time))
    gap_period = period.looking_back(lookback_days)
    bounds = lit(gap_period.start), lit(gap_period.end)
    results = _with_missing_dates(
        with_cost_columns(yesterday_rows, limits), summary, *bounds
    )
    return as_log_rows(results, format_log_timestamp(run_time))


def build_backfill_rows(
    summary: DataFrame,
    period: Period | None,
    created_at: str,
    lookback_days: int = LOOKBACK_DAYS,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Build the log rows a daily run would produce for each day of the period, or all history."""
    with_previous = filter_by_period(
        with_previous_day(_platform_totals(summary), _SERIES), period
    )
    bounds = date_sub("data", lookback_days), F.col("data")
    results = _with_missing_dates(
        with_cost_columns(with_previous, limits), summary, *bounds
    )
    return as_log_rows(results, created_at)


def build_registry_rows(
    costs: DataFrame, register: DataFrame, period: Period, created_at: str
) -> DataFrame:
    """Build rows as in `build_backfill_rows` for every enabled table, using per-table settings."""
    settings = _enabled_settings(register)
    totals, dates = _monitored_totals_and_dates(costs, settings, period)
    # Repartition by table once for both the previous-day comparison and the calendar join.
    by_table = totals.repartition("source_id")
    with_previous = filter_by_period(
        with_previous_day(by_table, _SOURCE_SERIES), period
    )
    tables = settings.join(build_calendars(dates, ["source_id"]), "source_id")
    limits = Limits(F.col("low_percent"), F.col("high_percent"))
    results = with_cost_columns(
        with_previous.join(tables.hint("merge"), "source_id"), limits
    )
    lookback_start = date_sub("data", greatest("lookback_days", lit(-1)))
    return as_log_rows(
        with_gap_columns(results, lookback_start, F.col("data")), created_at
    )


def with_cost_columns(totals: DataFrame, limits: Limits = STANDARD_LIMITS) -> DataFrame:
    """Derive the log's four cost columns from `total_custo` and `previous_total`.

    The status is computed from the exact totals; only the output values are rounded.
    """
    current = F.col("total_custo")
    previous = F.col("previous_total")
    rounded = {
        "total_custo": F.round(current, 2),
        "total_custo_dia_anterior": F.round(previous, 2),
        "diferenca_percentual": rounded_percent_change(current, previous),
    }
    other_cols = [
        name for name in totals.columns if name not in ("total_custo", "previous_total")
    ]
    return with_status(totals, limits).select(
        *other_cols,
        *(col.cast("double").alias(name) for name, col in rounded.items()),
        "status"
    )


def as_log_rows(
    results: DataFrame, created_at: Column | str, *extra_cols: str
) -> DataFrame:
    """Convert results to the log schema, with any extra columns first."""
    timestamped = results.withColumns(
        {"data": F.col("data").cast("string"), "created_at": lit(created_at)}
    )
    return timestamped.select(*extra_cols, *LOG_COLUMNS)


def _platform_totals(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("plataforma").isNotNull()).select(
        *_SERIES, "data", "total_custo"
    )


def _with_missing_dates(
    df: DataFrame, summary: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Add the gap columns, computed once per table and day and shared by all platforms."""
    days = build_calendars(summary, TABLE_NAME_COLUMNS).withColumn(
        "data", explode_outer("present")
    )
    return df.join(
        with_gap_columns(days, start_date, end_date), [*TABLE_NAME_COLUMNS, "data"]
    )


def _monitored_totals_and_dates(
    costs: DataFrame, settings: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return daily totals for each table's configured platforms, and dates for gap detection.

    A small enough registry is broadcast to filter out unwanted lines before they are parsed or
    shuffled. A larger one is joined after aggregation.
    """
    entry_bytes = (
        octet_length(concat_ws("", "plataformas")) + 16 * size("plataformas") + 64
    )
    max_lookback, n_bytes = settings.agg(
        F.max("lookback_days"), F.sum(entry_bytes)
    ).first()
    # Use the maximum lookback as a literal so that predicate pushdown skips older history.
    gap_period = period.looking_back(
        min(max(max_lookback or 0, 0), period.start.toordinal() - 1)
    )
    costs = costs.select(*_SOURCE_SERIES, "data", "custo")
    lines = filter_by_period(costs, period.looking_back(1))
    dates = filter_by_period(costs, gap_period)

    entries = settings.select(
        F.col("source_id").alias("entry_id"), "plataformas", "lookback_days"
    )
    same_source = F.col("source_id") == F.col("entry_id")
    is_monitored = same_source & array_contains("plataformas", F.col("plataforma"))
    if not can_broadcast(n_bytes or 0):
        totals = daily_totals(with_amount(lines), _SOURCE_SERIES)
        return totals.join(entries, is_monitored, "left_semi"), dates
    in_lookback = datediff(lit(period.start), "data") <= greatest(
        "lookback_days", lit(0)
    )
    lines = lines.join(broadcast(entries), is_monitored, "left_semi")
    dates = dates.join(broadcast(entries), same_source & in_lookback, "left_semi")
    return daily_totals(with_amount(lines), _SOURCE_SERIES), dates


def _enabled_settings(register: DataFrame) -> DataFrame:
    defaults = {
        "plataformas": list(LISTED_PLATFORMS),
        "lookback_days": LOOKBACK_DAYS,
        "low_percent": STANDARD_LIMITS.low_percent,
        "high_percent": STANDARD_LIMITS.high_percent,
    }
    settings = (
        coalesce(name, lit(default)).alias(name) for name, default in defaults.items()
    )
    return register.filter("enabled").select(
        "source_id", *TABLE_NAME_COLUMNS, *settings
    )
