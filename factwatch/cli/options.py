"""Helpers for declaring CLI commands, and their shared options."""

import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from factwatch.errors import ParameterError
from factwatch.functions.periods import Period
from factwatch.plans.log_table import Log, open_log
from factwatch.sources.catalog_log import CatalogLog
from factwatch.sources.stored_log import StoredLog
from factwatch.sources.tables import is_path
from factwatch.sources.workspace import cached


class Option:
    """A flag and its argparse settings. `name` is its attribute in the parsed namespace."""

    def __init__(self, flag: str, description: str, **settings) -> None:
        self.flag = flag
        self.name = flag.removeprefix("--").replace("-", "_")
        self.settings = {"help": description, **settings}


class Command:
    """A subcommand that uses its action's docstring as help text."""

    def __init__(
        self,
        name: str,
        action: Callable[[SparkSession, Namespace], None],
        *options: Option,
    ) -> None:
        self.name = name
        self.action = action
        self.options = options

    def add_to(self, subparsers) -> None:
        """Register the command with argparse."""
        description = self.action.__doc__
        summary = description.partition("\n")[0].replace("%", "%%")
        parser = subparsers.add_parser(self.name, help=summary, description=description)
        for option in self.options:
            parser.add_argument(option.flag, **option.settings)
        parser.set_defaults(action=self.action)


@dataclass(frozen=True)
class CommandGroup:
    """A subcommand with nested subcommands."""

    name: str
    summary: str
    commands: Sequence[Command]

    def add_to(self, subparsers) -> None:
        """Register the group and its commands with argparse."""
        parser = subparsers.add_parser(
            self.name, help=self.summary, description=self.summary
        )
        group_subparsers = parser.add_subparsers(required=True, metavar="NAME")
        for command in self.commands:
            command.add_to(group_subparsers)


def table_option(flag: str, description: str) -> Option:
    """Create a required input table option."""
    return Option(flag, description, required=True, metavar="TABLE")


def path_option(flag: str, description: str) -> Option:
    """Create a required path option."""
    return Option(flag, description, required=True, metavar="PATH")


def date_option(flag: str, description: str, required: bool = False) -> Option:
    """Create a date option."""
    return Option(flag, description, required=required, metavar="YYYY-MM-DD")


def percent(text: str) -> Decimal:
    """Parse a percentage threshold as an exact decimal."""
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    return Decimal(text)


COSTS = table_option("--costs", "the cost lines")
REGISTER = table_option("--register", "the register of monitored tables")
CAMPAIGNS = table_option("--campaigns", "the campaigns")
REVIEWS = table_option("--reviews", "the analysts' verdicts")
REQUESTS = table_option("--requests", "the queue of run requests")
STAGED = table_option("--staged", "the handed-over run results")
READ_LOG = table_option("--log", "the log")
PERIOD = (
    date_option("--start", "the first day", required=True),
    date_option("--end", "the last day", required=True),
)
RUN_TIME = Option(
    "--run-time", "the time of the run in UTC (default: now)", metavar="TIME"
)
TABLE_NAME = (
    Option("--dataset", "the dataset under which results are logged", required=True),
    Option("--table", "the table name under which results are logged", required=True),
)
LOG = table_option("--log", "a stored log, created if absent, or a catalog table")
STORED_LOG = path_option("--log", "the stored log, created if absent")
EVIDENCE = Option(
    "--evidence", "where a gate stores all rows that it judged", metavar="PATH"
)
OUTPUT = (
    Option(
        "--output", "write the whole result to this new Parquet folder", metavar="PATH"
    ),
    Option("--rows", "how many rows to print without --output", type=int, default=40),
)


def get_period(args: Namespace) -> Period:
    """Return the period specified by the `PERIOD` options."""
    return Period.of(args.start, args.end)


def log_of(spark: SparkSession, args: Namespace) -> Log:
    """Open the stored or catalog log specified by the `LOG` option."""
    return (
        open_stored_log(spark, args)
        if is_path(args.log)
        else CatalogLog(spark, args.log)
    )


def open_stored_log(spark: SparkSession, args: Namespace) -> StoredLog:
    """Open the log at the path specified by the `STORED_LOG` option."""
    if not is_path(args.log):
        raise ParameterError(
            f"this command needs the path of a stored log, not {args.log}"
        )
    return open_log(spark, args.log)


def get_evidence_path(args: Namespace) -> str | None:
    """Return the quality gate's evidence path, by default next to the log if it is path-based."""
    return args.evidence or (
        f"{args.log.rstrip('/')}-evidence" if is_path(args.log) else None
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write a result to Parquet or print a preview and row count, per the `OUTPUT` options."""
    if args.output:
        df.write.parquet(args.output)
        return
    with cached(df):
        n_rows = df.count()
        df.show(args.rows, truncate=False)
    print(
        f"{n_rows} rows in all"
        + ("; --output writes them all" if n_rows > args.rows else "")
    )
