"""Command-line interface for running jobs manually or from a scheduler."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from factwatch.cli import analysis, loads, logs, monitoring, reports, streams
from factwatch.errors import AlertError, MonitorError
from factwatch.sources.workspace import temporary_tables

# Python exits with 1 on an unhandled exception, and argparse with 2 on invalid arguments.
EXIT_REFUSED = 2
EXIT_ALERT = 3

# Unattended jobs don't need the Spark UI or Python call site capture for every expression.
# Jobs exceed Spark's default codegen cache of 100 classes, which streams reuse in every batch.
# Date-partitioned tables have many small directories: list with few tasks, write on all cores.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="factwatch",
        description="Monitor the quality of daily fact tables.",
        epilog="A TABLE is a catalog name, or the path of a stored table or of Parquet data.",
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (monitoring, logs, loads, streams, reports, analysis):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 3 on an alert, 2 if the job rejected its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("factwatch").setLevel(logging.INFO)
    spark_conf = SESSION_SETTINGS | dict(args.conf or [])
    spark = (
        SparkSession.builder.appName("factwatch").config(map=spark_conf).getOrCreate()
    )
    try:
        with temporary_tables():
            args.action(spark, args)
    except MonitorError as error:
        print(error, file=sys.stderr)
        return EXIT_ALERT if isinstance(error, AlertError) else EXIT_REFUSED
    return 0


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not written as KEY=VALUE")
    return key, value
