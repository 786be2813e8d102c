"""Commands that stream Parquet files from a landing directory."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factwatch.cli.options import (
    COSTS,
    STORED_LOG,
    TABLE_NAME,
    Command,
    Option,
    path_option,
    open_stored_log,
)
from factwatch.plans.refresh import LiveLog
from factwatch.sources import schemas
from factwatch.sources.tables import read_afresh, read_stream
from factwatch.streaming import costs, exports, results, ticks
from factwatch.streaming.job import StreamJob

_STREAM = (
    path_option("--input", "the folder to follow"),
    path_option("--state", "the job's checkpoint and tables; reuse it to resume"),
    Option(
        "--every",
        'keep running at this interval, e.g. "1 minute" (default: catch up and end)',
    ),
    Option("--files-per-batch", "the most files that one micro-batch reads", type=int),
)


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return read_stream(spark, args.input, schema, args.files_per_batch)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(args.every).awaitTermination()
    print(f"results are in {job.result.path}")


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Update the log as cost rows arrive."""
    live_log = LiveLog(open_stored_log(spark, args), args.dataset, args.table)
    _run_streaming_job(
        costs.live_monitor(
            _read_input_stream(spark, args, schemas.COSTS_SCHEMA), live_log, args.state
        ),
        args,
    )


def totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily totals using the latest version of each line."""
    _run_streaming_job(
        costs.live_totals(
            _read_input_stream(spark, args, schemas.COSTS_SCHEMA), args.state
        ),
        args,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming run results into the log, keeping the latest per key."""
    staged_df = _read_input_stream(spark, args, schemas.LOG_SCHEMA)
    _run_streaming_job(
        results.live_log_merge(staged_df, open_stored_log(spark, args), args.state),
        args,
    )


def outbox(spark: SparkSession, args: Namespace) -> None:
    """Generate chat messages from incoming run results, emitting each alert once."""
    _run_streaming_job(
        results.alert_outbox(
            _read_input_stream(spark, args, schemas.LOG_SCHEMA), args.state
        ),
        args,
    )


def hourly(spark: SparkSession, args: Namespace) -> None:
    """Check live spend per platform and hour against the previous day."""
    _run_streaming_job(
        ticks.hourly_spend(
            _read_input_stream(spark, args, schemas.TICKS_SCHEMA), args.state
        ),
        args,
    )


def silences(spark: SparkSession, args: Namespace) -> None:
    """Detect inactivity gaps in each platform's live feed."""
    _run_streaming_job(
        ticks.feed_silences(
            _read_input_stream(spark, args, schemas.TICKS_SCHEMA), args.state
        ),
        args,
    )


def overruns(spark: SparkSession, args: Namespace) -> None:
    """Warn when a campaign's cumulative intraday spend exceeds the upper threshold."""
    stream = _read_input_stream(spark, args, schemas.TICKS_SCHEMA)
    read_costs = partial(read_afresh, spark, args.costs)
    _run_streaming_job(ticks.intraday_overruns(stream, read_costs, args.state), args)


def export_check(spark: SparkSession, args: Namespace) -> None:
    """Validate export lines as they arrive."""
    _run_streaming_job(
        exports.live_export_check(
            _read_input_stream(spark, args, schemas.EXPORT_LINES_SCHEMA), args.state
        ),
        args,
    )


COMMANDS = (
    Command("stream-monitor", monitor, *_STREAM, *TABLE_NAME, STORED_LOG),
    Command("stream-totals", totals, *_STREAM),
    Command("stream-merge", merge, *_STREAM, STORED_LOG),
    Command("stream-outbox", outbox, *_STREAM),
    Command("stream-hourly", hourly, *_STREAM),
    Command("stream-silences", silences, *_STREAM),
    Command("stream-overruns", overruns, *_STREAM, COSTS),
    Command("stream-exports", export_check, *_STREAM),
)
