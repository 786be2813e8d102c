"""Queries on the run request queue."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.operators.requests import (
    RequestQueue,
    reprocessing_ranges,
    resolve_requests,
)
from factwatch.plans.monitor import process_requests
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, create_empty_log
from factwatch.sources.tables import read_table, read_tables
from factwatch.sources.workspace import work_folder

_REQUESTS = f"""
    given AS (
        SELECT request_id, source_id, requested_at,
            {sql.local_date("requested_at")} - 1 AS run_date,
            nullif(trim(start_date, ' '), '') AS start_text,
            nullif(trim(end_date, ' '), '') AS end_text,
            coalesce(lookback_days, 30) AS days, coalesce(reprocessamento, false) AS reprocessamento
        FROM run_requests
    ),
    parsed AS (
        SELECT *, if(start_text IS NULL, run_date, {sql.strict_date("start_text")}) AS start_date,
            if(end_text IS NULL, run_date, {sql.strict_date("end_text")}) AS end_date
        FROM given
    ),
    requests AS (
        SELECT *, CASE
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN start_date > end_date THEN 'start_after_end'
            WHEN days < 0 OR days > start_date - DATE '0001-01-01' THEN 'bad_lookback'
            END AS problem
        FROM parsed
    ),
    valid AS (
        SELECT *, if(reprocessamento, start_date, start_date - days) AS adjusted_start
        FROM requests WHERE problem IS NULL
    )"""


def _queue(spark: SparkSession, data_dir: str) -> RequestQueue:
    tables = read_tables(
        spark, data_dir, "run_requests", "monitored_tables", COST_TABLE
    )
    return RequestQueue.of(*tables)


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parameters with defaults applied, or its validation error."""
    return resolve_requests(read_table(spark, data_dir, "run_requests")).drop(
        "source_id", "requested_at"
    )


RUN_PARAMETERS_SQL = f"""
    WITH {_REQUESTS}
    SELECT request_id, r.run_date, v.start_date, v.end_date, r.days, r.reprocessamento,
        v.adjusted_start, r.problem
    FROM requests r LEFT JOIN valid v USING (request_id)
"""


def requested_gap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing dates for each runnable request, even if its run would log no rows."""
    return _queue(spark, data_dir).gap_records()


REQUESTED_GAP_RECORDS_SQL = f"""
    WITH {_REQUESTS}, {sql.CALENDARS_CTE}
    SELECT request_id, CAST(if(reprocessamento, start_date, run_date) AS VARCHAR) AS data,
        dataset, tabela, {sql.gap_columns("adjusted_start", "end_date")}
    FROM valid JOIN monitored_tables USING (source_id) LEFT JOIN calendars USING (source_id)
"""


def requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued requests into a new log and return each request's log rows."""
    return process_requests(
        _queue(spark, data_dir), create_empty_log(spark), work_folder(spark, "refused")
    )


REQUESTED_RUNS_SQL = f"""
    WITH {_REQUESTS}, {sql.CALENDARS_CTE}, {sql.CHECKED_CTE},
    totals AS (SELECT source_id, plataforma, data, sum(amount) AS total FROM checked GROUP BY ALL),
    logged AS (
        SELECT *, if(reprocessamento, data, start_date) AS first_day,
            if(reprocessamento, data, end_date) AS last_day
        FROM valid JOIN totals USING (source_id)
        WHERE data BETWEEN start_date AND end_date AND (reprocessamento OR data = run_date)
    ),
    compared AS (
        SELECT l.*, if(p.data >= l.first_day - 1, p.total, NULL) AS previous
        FROM logged l ASOF LEFT JOIN totals p
            ON l.source_id = p.source_id AND l.plataforma = p.plataforma AND l.data > p.data
    )
    SELECT request_id, {sql.LOG_COLUMNS} FROM (
        SELECT request_id, CAST(data AS VARCHAR) AS data, dataset, tabela, plataforma,
            {sql.cost_columns()}, {sql.gap_columns("first_day - days", "last_day")},
            strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS created_at
        FROM compared JOIN monitored_tables USING (source_id) JOIN calendars USING (source_id)
    )
"""


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid reprocessing requests into the fewest date ranges per table."""
    return reprocessing_ranges(read_table(spark, data_dir, "run_requests"))


BACKFILL_PLAN_SQL = f"""
    WITH {_REQUESTS},
    wanted AS (
        SELECT source_id, request_id, unnest({sql.dates("start_date", "end_date")}) AS day
        FROM valid WHERE reprocessamento
    ),
    numbered AS (
        SELECT *, day - CAST(dense_rank() OVER (PARTITION BY source_id ORDER BY day) AS INT) AS run
        FROM wanted
    )
    SELECT source_id, min(day) AS range_start, max(day) AS range_end,
        CAST(count(DISTINCT day) AS INT) AS n_days, count(DISTINCT request_id) AS n_requests,
        count(*) - count(DISTINCT day) AS days_saved
    FROM numbered GROUP BY source_id, run
"""
