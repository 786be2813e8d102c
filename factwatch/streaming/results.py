"""Streaming jobs that merge staged run results into the log and populate the alert outbox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, format_string, lit

from factwatch.operators.alerts import filter_alerts
from factwatch.operators.log_merge import invalid_key_reason, get_latest_per_key
from factwatch.plans.log_table import merge_unless_stale
from factwatch.plans.repeatable import filter_new_rows
from factwatch.sources.schemas import LOG_SCHEMA, LOG_KEY, conform_to_schema
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable
from factwatch.sources.workspace import cached
from factwatch.streaming.job import StreamJob, batch_marker, is_batch_committed

_ALERT_KEY = (*LOG_KEY, "status")
_MESSAGE_TEMPLATE = "%s: %s.%s (%s) on %s"
_OUTBOX_SCHEMA = """
    data string, dataset string, tabela string, plataforma string, status string, message string
"""


def live_log_merge(staged_df: DataFrame, log: StoredTable, job_dir: str) -> StreamJob:
    """Build a job that upserts incoming results into the log, ignoring stale ones.

    Ties on `created_at` are resolved in favor of the incoming row. Rows with an invalid key go to
    `<job_dir>/quarantine` with the rejection reason.
    """
    quarantine = StoredTable(
        log.spark, f"{job_dir}/quarantine", f"{LOG_SCHEMA}, reason string"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_valid_key = invalid_key_reason().isNull()
        if not is_batch_committed(quarantine, batch_id):
            rejected_df = batch_df.filter(~has_valid_key).withColumn(
                "reason", invalid_key_reason()
            )
            quarantine.append(rejected_df, batch_marker(batch_id))
        with cached(get_latest_per_key(batch_df.filter(has_valid_key))) as updates_df:
            merge_unless_stale(log, updates_df)

    return StreamJob(
        conform_to_schema(staged_df, LOG_SCHEMA), apply_batch, job_dir, log
    )


def alert_outbox(staged_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that appends chat alerts to the outbox, deduplicated by log key and status.

    Outbox consumers are responsible for sending. A later OK status does not retract an alert.
    """
    outbox = StoredTable(
        staged_df.sparkSession,
        f"{job_dir}/outbox",
        _OUTBOX_SCHEMA,
        DAY_PARTITION_COLUMN,
    )
    platform = coalesce("plataforma", lit("no platform"))
    message = format_string(
        _MESSAGE_TEMPLATE, "status", "dataset", "tabela", platform, "data"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as alerts_df:
            outbox.append(
                filter_new_rows(outbox, alerts_df, _ALERT_KEY).withColumn(
                    "message", message
                )
            )

    return StreamJob(
        filter_alerts(staged_df).select(*_ALERT_KEY), apply_batch, job_dir, outbox
    )
