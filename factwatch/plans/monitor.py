"""Monitoring jobs that check one table, all registered tables or a request queue and log results."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from factwatch.functions.periods import (
    LOOKBACK_DAYS,
    Period,
    local_yesterday,
    format_log_timestamp,
    parse_timestamp,
)
from factwatch.functions.status import STANDARD_LIMITS, Limits
from factwatch.operators.log_merge import get_latest_range_partitioned
from factwatch.operators.log_rows import (
    build_backfill_rows,
    build_run_rows,
    build_registry_rows,
    run_summary,
)
from factwatch.operators.requests import RequestQueue
from factwatch.plans.gates import require_no_alerts, require_parseable_costs
from factwatch.plans.log_table import Log, merge_results, merge_unless_stale
from factwatch.plans.repeatable import overwrite_days, filter_new_rows
from factwatch.sources.facts import FactTable
from factwatch.sources.stored import DAY_PARTITION_COLUMN, Progress, StoredTable
from factwatch.sources.workspace import cached, materialize

UNPARSEABLE_LINES_SCHEMA = """
    data date, dataset string, tabela string, plataforma string, custo string, source_row string
"""
REJECTED_REQUESTS_SCHEMA = (
    "request_id bigint, source_id bigint, requested_at timestamp_ntz, reason string"
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Parameters for a single monitor run.

    A regular run checks the period and its lookback window for missing dates, but logs only
    yesterday (local time). With `reprocess`, each day in the period is logged as its own daily run.
    With `strict`, an unparseable cost fails the run instead of being quarantined.
    """

    period: Period
    run_time: datetime
    reprocess: bool = False
    strict: bool = False
    lookback_days: int = LOOKBACK_DAYS
    limits: Limits = STANDARD_LIMITS

    @classmethod
    def of(
        cls,
        start: date | str | None = None,
        end: date | str | None = None,
        run_time: datetime | str | None = None,
        **options,
    ) -> Run:
        """Parse raw parameters. `run_time` defaults to now and blank dates to local yesterday."""
        run_ts = parse_timestamp(run_time)
        bounds = (
            str(bound or "").strip(" ") or local_yesterday(run_ts)
            for bound in (start, end)
        )
        return cls(Period.of(*bounds), run_ts, **options)

    @property
    def run_date(self) -> date:
        """The date that a regular run logs and checks for alerts."""
        return local_yesterday(self.run_time)


def run_monitor(
    facts: FactTable,
    run: Run,
    log: Log,
    quarantine_path: str,
    evidence_path: str | None = None,
) -> None:
    """Run the scheduled job: log the results, then raise if yesterday's rows contain an alert.

    Reprocessing skips the gate, because historical alerts are already known.
    """
    record_run(facts, run, log, quarantine_path)
    if not run.reprocess:
        gate_run(run, log, evidence_path)


def record_run(
    facts: FactTable,
    run: Run,
    log: Log,
    quarantine_path: str,
    progress: Progress | None = None,
) -> DataFrame:
    """Check the table, merge the results into the log, and return the new log rows.

    Lines with an unparseable cost are treated as having no cost and are copied to quarantine.
    """
    settings = run.lookback_days, run.limits
    with cached(run_summary(facts, run.period, run.lookback_days)) as summary:
        error_days = _days_with_unparseable_costs(facts, summary)
        if run.strict and error_days:
            require_parseable_costs(facts, Period.of(error_days[0]))
        quarantine_unparseable_lines(
            facts, run.period.looking_back(1), error_days, quarantine_path
        )
        if run.reprocess:
            rows = build_backfill_rows(
                summary, run.period, format_log_timestamp(run.run_time), *settings
            )
        else:
            rows = build_run_rows(summary, run.period, run.run_time, *settings)
        return merge_results(log, rows, progress)


def gate_run(run: Run, log: Log, evidence_path: str | None = None) -> None:
    """Persist the run date's log rows for all tables and raise if any is an alert."""
    require_no_alerts(log.read([run.run_date]), run.run_date, evidence_path)


def quarantine_unparseable_lines(
    facts: FactTable, period: Period, error_days: list[date], quarantine_path: str
) -> None:
    """Replace the table's quarantined rows for the period with its current unparseable lines.

    Full rows are read only for `error_days`, the days known to contain such lines.
    """
    quarantine = StoredTable(
        facts.rows.sparkSession,
        quarantine_path,
        UNPARSEABLE_LINES_SCHEMA,
        DAY_PARTITION_COLUMN,
    )
    lines = facts.unreadable_lines(period).filter(col("data").isin(error_days))
    table_filter = (col("dataset") == facts.dataset) & (col("tabela") == facts.table)
    overwrite_days(quarantine, period.days(), lines, table_filter)


def monitor_registered_tables(
    costs: DataFrame,
    registry: DataFrame,
    period: Period,
    log: Log,
    run_time: datetime | str | None = None,
) -> DataFrame:
    """Log every day of the period for all enabled tables at once, and return the new rows.

    A single-day period is the daily run for the entire registry.
    """
    return merge_results(
        log,
        build_registry_rows(costs, registry, period, format_log_timestamp(run_time)),
    )


def process_requests(queue: RequestQueue, log: Log, rejected_path: str) -> DataFrame:
    """Process a queue of run requests in one pass and return each request's log rows.

    Rejected requests are stored with a reason and do not block the others. When requests overlap,
    the latest one is logged, with ties broken by highest ID. A request that is processed late
    does not overwrite a newer result already in the log.
    """
    rejected = StoredTable(log.spark, rejected_path, REJECTED_REQUESTS_SCHEMA)
    rejected.append(filter_new_rows(rejected, queue.refusals(), ["request_id"]))
    rows = materialize(queue.log_rows(), "request-rows")
    # Log timestamps only have second precision, so order by the request timestamp instead.
    latest_rows = get_latest_range_partitioned(rows, ["requested_at", "request_id"])
    merge_unless_stale(log, latest_rows, gathered=True)
    return rows.drop("requested_at")


def _days_with_unparseable_costs(facts: FactTable, summary: DataFrame) -> list[date]:
    errors = summary.filter("n_unreadable > 0")
    n_lines, days = errors.agg(
        F.sum("n_unreadable"), sort_array(collect_set("data"))
    ).first()
    if days:
        date_range = Period(days[0], days[-1])
        _logger.warning(
            "%s has %d unreadable costs in %s", facts.name, n_lines, date_range
        )
    return days
