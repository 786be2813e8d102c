"""Queries on the stored QA log: reporting, alert gates, upserts and compaction."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factwatch.errors import AlertError
from factwatch.functions.status import is_alert
from factwatch.operators.alerts import filter_alerts, filter_by_day
from factwatch.operators.log_merge import preview_merge
from factwatch.plans.gates import read_evidence, require_no_alerts
from factwatch.plans.log_table import compact_log, merge_staged
from factwatch.queries import sql
from factwatch.queries.season import create_log_with_history
from factwatch.sources.tables import read_table, read_tables
from factwatch.sources.workspace import materialize, work_folder

_NEWEST_STAGED = f"""
    staged AS (
        SELECT *, count(*) OVER (PARTITION BY {sql.LOG_KEY}) AS n_staged FROM qa_log_staged
        QUALIFY row_number() OVER (PARTITION BY {sql.LOG_KEY} ORDER BY created_at DESC) = 1
    )"""


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stored log from the existing history and return all of its rows."""
    return create_log_with_history(spark, data_dir).read()


LOG_REPORT_SQL = f"SELECT {sql.LOG_COLUMNS} FROM qa_log"


def alert_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert gate for 2024-12-10 and return any failing rows."""
    log = read_table(spark, data_dir, "qa_log")
    day = "2024-12-10"
    with suppress(AlertError):
        require_no_alerts(log, day)
    return filter_alerts(filter_by_day(log, day))


ALERT_GATE_SQL = "SELECT * FROM qa_log WHERE data = '2024-12-10' AND status <> 'OK'"


def gate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert gate for 2024-12-10 and return its stored evidence, even if the gate fails."""
    evidence_path = work_folder(spark, "evidence")
    day = "2024-12-10"
    with suppress(AlertError):
        require_no_alerts(read_table(spark, data_dir, "qa_log"), day, evidence_path)
    return read_evidence(spark, evidence_path, day)


GATE_EVIDENCE_SQL = f"""
    SELECT {sql.LOG_COLUMNS}, coalesce(status <> 'OK', false) AS is_alert,
        count(*) OVER () AS n_rows, count(*) FILTER (status <> 'OK') OVER () AS n_alerts
    FROM qa_log WHERE data = '2024-12-10'
"""


def latest_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows for the latest date (the gate's default), with an `is_alert` flag."""
    latest_df = filter_by_day(read_table(spark, data_dir, "qa_log"))
    return latest_df.withColumn("is_alert", is_alert(col("status")))


LATEST_LOG_ROWS_SQL = """
    SELECT *, coalesce(status <> 'OK', false) AS is_alert
    FROM qa_log QUALIFY rank() OVER (ORDER BY data DESC) = 1
"""


def log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged results into the existing log and return the full log."""
    log = create_log_with_history(spark, data_dir)
    merge_staged(log, read_table(spark, data_dir, "qa_log_staged"))
    return log.read()


LOG_UPSERT_SQL = f"WITH {_NEWEST_STAGED} {sql.merged_log('staged')}"


def named_log_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily statistics through the log's SQL view, after the import and after a merge."""
    log = create_log_with_history(spark, data_dir)
    view_name = log.publish(f"qa_log_{uuid.uuid4().hex}")

    def query_daily_stats(stage: str) -> DataFrame:
        return spark.sql(f"""
            SELECT '{stage}' AS stage, data, count(*) AS n_rows,
                count_if(status <> 'OK') AS n_alerts, max(created_at) AS last_created_at
            FROM {view_name} GROUP BY data
        """)

    try:
        imported_stats_df = materialize(query_daily_stats("imported"), "reading")
        merge_staged(log, read_table(spark, data_dir, "qa_log_staged"))
        return imported_stats_df.union(query_daily_stats("merged"))
    finally:
        spark.sql(f"DROP VIEW {view_name}")


NAMED_LOG_SQL_SQL = f"""
    SELECT stage, data, count(*) AS n_rows, count(*) FILTER (status <> 'OK') AS n_alerts,
        max(created_at) AS last_created_at
    FROM (
        SELECT 'imported' AS stage, * FROM qa_log
        UNION ALL BY NAME SELECT 'merged' AS stage, * FROM ({LOG_UPSERT_SQL})
    )
    GROUP BY ALL
"""


def log_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the merge would insert, update or leave unchanged each staged key."""
    return preview_merge(*read_tables(spark, data_dir, "qa_log", "qa_log_staged"))


LOG_UPSERT_PREVIEW_SQL = f"""
    WITH {_NEWEST_STAGED}
    SELECT {sql.LOG_KEY}, n_staged, count(l.created_at) AS n_matched,
        CASE WHEN count(l.created_at) = 0 THEN 'insert'
            WHEN bool_and(l.results IS NOT DISTINCT FROM s.results) THEN 'unchanged'
            ELSE 'update' END AS action,
        coalesce(bool_or(l.created_at > s.created_at), false) AS overwrites_newer
    FROM (SELECT *, row({sql.LOG_RESULTS}) AS results FROM staged) s
    LEFT JOIN (SELECT *, row({sql.LOG_RESULTS}) AS results FROM qa_log) l USING ({sql.LOG_KEY})
    GROUP BY ALL
"""


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the log to the latest row per key and return the result."""
    log = create_log_with_history(spark, data_dir)
    compact_log(log, work_folder(spark, "archive"))
    return log.read()


LOG_COMPACTION_SQL = (
    f"WITH {sql.CURRENT_LOG_CTE} SELECT {sql.LOG_COLUMNS} FROM current_log"
)
