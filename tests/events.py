"""Helpers for reading task metrics and query plans from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Log the block's Spark events to `log_dir` and yield a list populated with them on exit."""
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    events = []
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    attempt_id = jvm.scala.Option.empty()
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "events").read_bytes().splitlines())


def peak_task_memory(events: list[dict]) -> int:
    """Return the peak execution memory (sorts, aggregations and joins) of any task, in bytes."""
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def shuffled_bytes(events: list[dict]) -> int:
    """Return the total shuffle bytes written by all tasks."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def rows_received(events: list[dict]) -> list[int]:
    """Return the number of shuffle records read by each task."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def executed_plans(events: list[dict]) -> list[str]:
    """Return the initial physical plan of each action. Unlike `explain`, this includes writes."""
    return [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("ExecutionStart")
    ]
