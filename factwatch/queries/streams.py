"""Streaming queries, each run until it has processed all available input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.operators.log_merge import current_log
from factwatch.plans.log_table import import_history
from factwatch.plans.refresh import LiveLog
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, DATASET, SEASON, create_empty_log
from factwatch.sources import schemas
from factwatch.sources.tables import read_stream, read_table, table_path
from factwatch.sources.workspace import work_folder
from factwatch.streaming.costs import live_monitor, live_totals
from factwatch.streaming.exports import live_export_check
from factwatch.streaming.results import alert_outbox, live_log_merge
from factwatch.streaming.ticks import feed_silences, hourly_spend, intraday_overruns


def _read_costs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, COST_TABLE), schemas.COSTS_SCHEMA)


def _read_staged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "qa_log_staged"), schemas.LOG_SCHEMA)


def _read_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "spend_ticks"), schemas.TICKS_SCHEMA)


def stream_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor over the season and return the resulting log."""
    live_log = LiveLog(create_empty_log(spark), DATASET, COST_TABLE, SEASON)
    return live_monitor(
        _read_costs_stream(spark, data_dir), live_log, work_folder(spark, "monitor")
    ).catch_up()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed costs per table, day and platform, using each line's latest version."""
    job = live_totals(_read_costs_stream(spark, data_dir), work_folder(spark, "totals"))
    return cast_decimals_to_double(job.catch_up().drop("n_amounts"))


STREAM_DAILY_TOTALS_SQL = f"""
    WITH latest AS (SELECT DISTINCT ON (line_id) * FROM ad_costs ORDER BY loaded_at DESC)
    SELECT source_id, data, plataforma, count(*) AS n_lines,
        CAST(sum({sql.amount("custo")}) AS DOUBLE) AS total_custo
    FROM latest WHERE data IS NOT NULL AND {sql.IS_LISTED} GROUP BY ALL
"""


def stream_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged results into the current log as they arrive, keeping the latest row per key."""
    log = create_empty_log(spark)
    import_history(log, current_log(read_table(spark, data_dir, "qa_log")))
    return live_log_merge(
        _read_staged_stream(spark, data_dir), log, work_folder(spark, "merge")
    ).catch_up()


STREAM_LOG_UPSERT_SQL = f"""
    SELECT {sql.LOG_COLUMNS}
    FROM (
        SELECT *, 0 AS is_new FROM qa_log UNION ALL BY NAME SELECT *, 1 AS is_new FROM qa_log_staged
    )
    WHERE plataforma IS NOT NULL AND {sql.strict_date("data")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.LOG_KEY} ORDER BY created_at DESC, is_new DESC) = 1
"""


def stream_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one chat message per distinct alert in the staged results."""
    return alert_outbox(
        _read_staged_stream(spark, data_dir), work_folder(spark, "outbox")
    ).catch_up()


STREAM_ALERT_OUTBOX_SQL = f"""
    SELECT DISTINCT {sql.LOG_KEY}, status, printf(
        '%s: %s.%s (%s) on %s', status, dataset, tabela, coalesce(plataforma, 'no platform'), data
    ) AS message
    FROM qa_log_staged WHERE status <> 'OK'
"""


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's streamed hourly spend with the same hour of the previous day."""
    job = hourly_spend(
        _read_ticks_stream(spark, data_dir), work_folder(spark, "hourly")
    )
    return cast_decimals_to_double(job.catch_up())


STREAM_HOURLY_SPEND_SQL = f"""
    WITH {sql.TICKS_CTE},
    hours AS (
        SELECT plataforma, date_trunc('hour', ts) AS hour_start, count(*) AS n_ticks,
            sum(amount) AS total
        FROM ticks GROUP BY ALL
    )
    SELECT h.* EXCLUDE total, CAST(h.total AS DOUBLE) AS total_custo,
        CAST(p.total AS DOUBLE) AS previous_total, {sql.status("h.total", "p.total")} AS status
    FROM hours h LEFT JOIN hours p
        ON p.plataforma = h.plataforma AND p.hour_start = h.hour_start - INTERVAL 24 HOUR
"""


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours between consecutive ticks in each platform's feed."""
    return feed_silences(
        _read_ticks_stream(spark, data_dir), work_folder(spark, "silences")
    ).catch_up()


STREAM_FEED_SILENCES_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT plataforma, lag(ts) OVER (PARTITION BY plataforma ORDER BY ts) AS silent_from,
        ts AS silent_until, (epoch_us(ts) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM ticks QUALIFY ts - silent_from > INTERVAL 2 HOUR
"""


def stream_intraday_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when a campaign's running daily spend first exceeds 150% of the previous day's total."""
    read_costs = partial(read_table, spark, data_dir, COST_TABLE)
    job = intraday_overruns(
        _read_ticks_stream(spark, data_dir), read_costs, work_folder(spark, "overruns")
    )
    return cast_decimals_to_double(job.catch_up())


STREAM_INTRADAY_OVERRUN_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.TICKS_CTE},
    running AS (
        SELECT campaign_id, {sql.local_date("ts")} AS data, ts,
            sum(amount) OVER (PARTITION BY campaign_id, data ORDER BY ts) AS so_far
        FROM ticks WHERE amount IS NOT NULL
    ),
    limits AS (
        SELECT campaign_id, data + 1 AS data, sum(amount) AS total FROM checked GROUP BY 1, 2
    )
    SELECT campaign_id, data, min(ts) AS crossed_at,
        CAST(arg_min(so_far, ts) AS DOUBLE) AS running_total,
        CAST(total AS DOUBLE) AS previous_total
    FROM running JOIN limits USING (campaign_id, data)
    WHERE total > 0 AND so_far > 1.5 * total GROUP BY ALL
"""


def stream_export_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost statuses for export lines before they are loaded into the fact table."""
    lines_df = read_stream(
        spark, table_path(data_dir, "export_lines"), schemas.EXPORT_LINES_SCHEMA
    )
    return cast_decimals_to_double(
        live_export_check(lines_df, work_folder(spark, "export-check")).catch_up()
    )


_FILE_COUNTS = "count(*) AS n_lines, count(DISTINCT file_name) AS n_files"
STREAM_EXPORT_QA_SQL = f"""
    WITH {sql.EXPORTS_CTE},
    accepted AS (FROM exports WHERE outcome = 'loaded' AND {sql.IS_LISTED}),
    {sql.day_over_day("plataforma", "accepted", _FILE_COUNTS)}
    SELECT data, plataforma, n_lines, n_files, CAST(total AS DOUBLE) AS total_custo,
        CAST(previous AS DOUBLE) AS previous_total, status
    FROM compared
"""
