"""Commands that prepare tables for the monitor."""

from argparse import Namespace

from pyspark.sql import SparkSession

from factwatch.cli.options import (
    CAMPAIGNS,
    COSTS,
    Command,
    Option,
    date_option,
    path_option,
    table_option,
)
from factwatch.functions.periods import Period
from factwatch.plans import loads
from factwatch.sources.exports import read_export_files
from factwatch.sources.tables import read_location

_TARGET = path_option("--target", "the stored table to write")


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load export lines into a typed fact table and quarantine the unparseable ones."""
    reader = read_export_files if args.text else read_location
    loads.load_exports(reader(spark, args.lines), args.target, args.quarantine)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Apply the validation rules to split cost rows into valid and invalid rows."""
    costs = read_location(spark, args.costs)
    campaigns = read_location(spark, args.campaigns)
    loads.validate_lines(costs, campaigns, args.target)


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish cost rows for days that pass the checks and withhold those with an alert."""
    loads.release_costs(read_location(spark, args.costs), args.target)


def latest_lines(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the deduplicated fact table, keeping the latest version of each line."""
    loads.store_latest_lines(read_location(spark, args.costs), args.target)


def totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored totals per table, day and platform, optionally for a date range."""
    start = args.start or args.end
    end = args.end or args.start
    period = Period.of(start, end) if start else None
    loads.store_totals(read_location(spark, args.costs), args.target, period)


COMMANDS = (
    Command(
        "load-exports",
        load_exports,
        table_option("--lines", "the export lines"),
        Option(
            "--text",
            "--lines is a folder of the export files themselves",
            action="store_true",
        ),
        _TARGET,
        path_option("--quarantine", "the table of refused lines"),
    ),
    Command("validate", validate, COSTS, CAMPAIGNS, _TARGET),
    Command("release", release, COSTS, _TARGET),
    Command("latest-lines", latest_lines, COSTS, _TARGET),
    Command(
        "totals",
        totals,
        COSTS,
        _TARGET,
        date_option("--start", "the first day to recompute"),
        date_option("--end", "the last day to recompute"),
    ),
)
