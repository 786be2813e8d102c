"""Commands that read and maintain the log table."""

from argparse import Namespace

from pyspark.sql import SparkSession

from factwatch.cli.options import (
    EVIDENCE,
    LOG,
    OUTPUT,
    READ_LOG,
    STAGED,
    STORED_LOG,
    Command,
    Option,
    date_option,
    output_result,
    get_evidence_path,
    log_of,
    path_option,
    open_stored_log,
    table_option,
)
from factwatch.operators.alerts import filter_by_day
from factwatch.operators.log_merge import preview_merge
from factwatch.plans.gates import require_no_alerts
from factwatch.plans.log_table import compact_log, import_history, merge_staged
from factwatch.sources.tables import read_location


def gate(spark: SparkSession, args: Namespace) -> None:
    """Save a day's log rows as evidence and fail if any status is not OK."""
    require_no_alerts(
        read_location(spark, args.log), args.date, get_evidence_path(args)
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Read the log, optionally filtered to one day."""
    log_df = read_location(spark, args.log)
    output_result(
        log_df if args.date is None else filter_by_day(log_df, args.date), args
    )


def import_log(spark: SparkSession, args: Namespace) -> None:
    """Initialize the stored log from existing history."""
    import_history(open_stored_log(spark, args), read_location(spark, args.history))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged run results into the log."""
    log = log_of(spark, args)
    staged_df = read_location(spark, args.staged)
    if args.dry_run:
        output_result(preview_merge(log.read(), staged_df), args)
    else:
        merge_staged(log, staged_df)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep the latest log row per key and archive the rest."""
    compact_log(open_stored_log(spark, args), args.archive)


def publish_log(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored log as a catalog view that always reflects its latest state."""
    print(f"the log is published as {open_stored_log(spark, args).publish(args.name)}")


COMMANDS = (
    Command(
        "gate",
        gate,
        READ_LOG,
        date_option("--date", "the day (default: latest)"),
        EVIDENCE,
    ),
    Command(
        "report", report, READ_LOG, date_option("--date", "only this day"), *OUTPUT
    ),
    Command(
        "import-log",
        import_log,
        table_option("--history", "the earlier log"),
        STORED_LOG,
    ),
    Command(
        "merge",
        merge,
        STAGED,
        LOG,
        Option("--dry-run", "only tell per key what would happen", action="store_true"),
        *OUTPUT,
    ),
    Command(
        "compact",
        compact,
        STORED_LOG,
        path_option("--archive", "the table of removed rows"),
    ),
    Command(
        "publish-log",
        publish_log,
        STORED_LOG,
        Option(
            "--name", "the name of the view (default: the one that the log had before)"
        ),
    ),
)
