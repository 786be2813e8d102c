"""Commands that check fact tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from factwatch.cli.options import (
    COSTS,
    EVIDENCE,
    LOG,
    OUTPUT,
    PERIOD,
    REGISTER,
    REQUESTS,
    RUN_TIME,
    STORED_LOG,
    TABLE_NAME,
    Command,
    Option,
    date_option,
    output_result,
    get_evidence_path,
    log_of,
    path_option,
    percent,
    open_stored_log,
)
from factwatch.errors import ParameterError
from factwatch.functions.periods import LOOKBACK_DAYS, local_yesterday, parse_timestamp
from factwatch.functions.platforms import LISTED_PLATFORMS
from factwatch.functions.status import STANDARD_LIMITS, Limits
from factwatch.operators.gaps import gap_record
from factwatch.operators.log_rows import cost_qa
from factwatch.operators.requests import RequestQueue
from factwatch.plans.backfill import CHUNK_DAYS, resumable_backfill
from factwatch.plans.gates import require_healthy_tables, require_parseable_costs
from factwatch.plans.monitor import (
    Run,
    gate_run,
    monitor_registered_tables,
    run_monitor,
    process_requests,
)
from factwatch.plans.refresh import LiveLog, refresh_log
from factwatch.sources.facts import FactTable
from factwatch.sources.tables import is_path, read_location

_FACTS = (
    *TABLE_NAME,
    Option(
        "--facts",
        "the rows to check (default: DATASET.TABLE in the catalog)",
        metavar="TABLE",
    ),
    Option("--date-column", "a date or timestamp column", default="data"),
    Option("--entity-column", "the column to total by", default="plataforma"),
    Option("--metric-column", "the column to total, text or numeric", default="custo"),
    Option(
        "--entities",
        "the values to check; all if empty",
        nargs="*",
        default=LISTED_PLATFORMS,
    ),
)
_RANGE = (
    date_option("--start", "the first day (default: local yesterday)"),
    date_option("--end", "the last day (default: local yesterday)"),
)
_LOOKBACK = Option(
    "--lookback-days", "days searched for gaps", type=int, default=LOOKBACK_DAYS
)
_LIMITS = (
    Option(
        "--low-percent",
        "alert below",
        type=percent,
        default=STANDARD_LIMITS.low_percent,
    ),
    Option(
        "--high-percent",
        "alert above",
        type=percent,
        default=STANDARD_LIMITS.high_percent,
    ),
)
_RULES = (
    _LOOKBACK,
    *_LIMITS,
    Option(
        "--strict", "fail before any write if a cost is unreadable", action="store_true"
    ),
    Option(
        "--quarantine", "for unreadable lines (default: LOG-unreadable)", metavar="PATH"
    ),
)


def _load_fact_table(spark: SparkSession, args: Namespace) -> FactTable:
    df = read_location(spark, args.facts or f"{args.dataset}.{args.table}")
    columns = args.date_column, args.entity_column, args.metric_column
    return FactTable(
        df, args.dataset, args.table, *columns, entities=args.entities or None
    )


def _build_run(args: Namespace, reprocess: bool) -> Run:
    return Run.of(
        args.start,
        args.end,
        args.run_time,
        reprocess=reprocess,
        strict=args.strict,
        lookback_days=args.lookback_days,
        limits=Limits(args.low_percent, args.high_percent),
    )


def _get_quarantine_path(args: Namespace) -> str:
    if not args.quarantine and not is_path(args.log):
        raise ParameterError("a log in the catalog needs --quarantine")
    return args.quarantine or f"{args.log.rstrip('/')}-unreadable"


def check_dates(spark: SparkSession, args: Namespace) -> None:
    """List a table's missing dates without writing to the log."""
    run_time = parse_timestamp(args.run_time)
    facts = _load_fact_table(spark, args)
    period = Run.of(args.start, args.end, run_time).period
    output_result(
        gap_record(facts, period, run_time, args.reprocess, args.lookback_days), args
    )


def check_costs(spark: SparkSession, args: Namespace) -> None:
    """Check a table's daily totals over a date range without writing to the log."""
    period = Run.of(args.start, args.end, args.run_time).period
    results = cost_qa(
        _load_fact_table(spark, args),
        period,
        Limits(args.low_percent, args.high_percent),
    )
    output_result(results.orderBy("data", "plataforma"), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Check one table, merge the results into the log, and fail on an alert."""
    run_config = _build_run(args, args.reprocess)
    facts = _load_fact_table(spark, args)
    run_monitor(
        facts,
        run_config,
        log_of(spark, args),
        _get_quarantine_path(args),
        get_evidence_path(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in chunks; rerun the same command to resume after an interruption."""
    run_config = _build_run(args, reprocess=True)
    log = open_stored_log(spark, args)
    job_args = (
        _load_fact_table(spark, args),
        run_config,
        log,
        _get_quarantine_path(args),
    )
    for chunk in resumable_backfill(*job_args, args.chunk_days, args.stop_after):
        print(f"stored {chunk}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the log from cost rows loaded since the last refresh."""
    live_log = LiveLog(open_stored_log(spark, args), args.dataset, args.table)
    costs = read_location(spark, args.costs)
    refresh_log(costs, live_log, args.summary, args.run_time, args.loaded_before)


def run_register(spark: SparkSession, args: Namespace) -> None:
    """Check every enabled table in the registry using its own configuration."""
    run_config = Run.of(args.start, args.end, args.run_time)
    costs = read_location(spark, args.costs)
    registry = read_location(spark, args.register)
    log = log_of(spark, args)
    monitor_registered_tables(
        costs, registry, run_config.period, log, run_config.run_time
    )
    if args.gate:
        gate_run(run_config, log, get_evidence_path(args))


def run_requests(spark: SparkSession, args: Namespace) -> None:
    """Process a queue of run requests."""
    tables = (
        read_location(spark, name)
        for name in (args.requests, args.register, args.costs)
    )
    process_requests(RequestQueue.of(*tables), log_of(spark, args), args.refusals)


def gate_tables(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every enabled table has data for the day, no cost alert and no recent gap."""
    costs = read_location(spark, args.costs)
    registry = read_location(spark, args.register)
    day = args.date or local_yesterday()
    require_healthy_tables(costs, registry, day, args.watched_since, args.evidence)


def gate_costs(spark: SparkSession, args: Namespace) -> None:
    """Fail if any checked line has an unparseable cost, reporting an example value."""
    require_parseable_costs(_load_fact_table(spark, args))


COMMANDS = (
    Command(
        "run",
        run,
        *_FACTS,
        LOG,
        *_RANGE,
        RUN_TIME,
        Option(
            "--reprocess",
            "log every day of the range, without a gate",
            action="store_true",
        ),
        EVIDENCE,
        *_RULES,
    ),
    Command(
        "check-dates",
        check_dates,
        *_FACTS,
        *_RANGE,
        RUN_TIME,
        Option(
            "--reprocess",
            "search the range alone, without a look-back",
            action="store_true",
        ),
        _LOOKBACK,
        *OUTPUT,
    ),
    Command("check-costs", check_costs, *_FACTS, *_RANGE, RUN_TIME, *_LIMITS, *OUTPUT),
    Command(
        "backfill",
        backfill,
        *_FACTS,
        STORED_LOG,
        *PERIOD,
        date_option("--stop-after", "pause once this day is stored"),
        Option("--chunk-days", "days stored at a time", type=int, default=CHUNK_DAYS),
        RUN_TIME,
        *_RULES,
    ),
    Command(
        "refresh",
        refresh,
        COSTS,
        *TABLE_NAME,
        STORED_LOG,
        path_option("--summary", "the daily totals that refreshes keep"),
        Option(
            "--loaded-before",
            "leave rows loaded from this time on for later",
            metavar="TIME",
        ),
        RUN_TIME,
    ),
    Command(
        "run-register",
        run_register,
        COSTS,
        REGISTER,
        LOG,
        *_RANGE,
        RUN_TIME,
        Option(
            "--gate", "then fail if local yesterday has an alert", action="store_true"
        ),
        EVIDENCE,
    ),
    Command(
        "run-requests",
        run_requests,
        REQUESTS,
        COSTS,
        REGISTER,
        LOG,
        path_option("--refusals", "the table of requests that cannot be served"),
    ),
    Command(
        "gate-tables",
        gate_tables,
        COSTS,
        REGISTER,
        date_option("--date", "the day to judge (default: local yesterday)"),
        date_option("--watched-since", "earlier dates do not count as gaps"),
        EVIDENCE,
    ),
    Command("gate-costs", gate_costs, *_FACTS),
)
