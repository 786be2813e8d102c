"""Monitor runs: daily, date-range and backfill runs, and runs against other tables."""

from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from factwatch.errors import AlertError
from factwatch.functions.periods import Period, format_log_timestamp
from factwatch.operators.log_rows import build_backfill_rows, run_summary
from factwatch.plans.backfill import resumable_backfill
from factwatch.plans.monitor import (
    Run,
    gate_run,
    monitor_registered_tables,
    record_run,
    run_monitor,
)
from factwatch.plans.refresh import LiveLog, refresh_log
from factwatch.queries import sql
from factwatch.queries.season import (
    CLOSING_RUN,
    COST_TABLE,
    DATASET,
    SEASON,
    cost_facts,
    create_empty_log,
    create_log_with_history,
)
from factwatch.sources.facts import FactTable
from factwatch.sources.tables import read_table
from factwatch.sources.workspace import materialize, work_folder

_PRESENT = (
    "(SELECT list(DISTINCT data) AS present FROM ad_costs WHERE data IS NOT NULL)"
)


def _season_rows_sql(created_at: str, costs: str = "ad_costs") -> str:
    """Build a subquery for the log rows produced by one run per day of the season."""
    return f"""(
    WITH lines AS (SELECT *, {sql.amount("custo")} AS amount FROM {costs} WHERE {sql.IS_LISTED}),
    {sql.day_over_day("plataforma", "lines")}
    SELECT {sql.LOG_COLUMNS} FROM (
        SELECT CAST(data AS VARCHAR) AS data, 'midia' AS dataset, 'ad_costs' AS tabela, plataforma,
            {sql.cost_columns()}, {sql.gap_columns("data - 30", "data")}, {created_at} AS created_at
        FROM compared, (SELECT list(DISTINCT data) AS present FROM {costs} WHERE data IS NOT NULL)
        WHERE data {sql.IN_SEASON}
    ))"""


def daily_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor as scheduled on 2024-12-11. Return the full log, even if the gate fails."""
    log = create_log_with_history(spark, data_dir)
    run = Run.of(run_time="2024-12-11 09:00:00")
    with suppress(AlertError):
        run_monitor(
            cost_facts(spark, data_dir), run, log, work_folder(spark, "unreadable")
        )
    return log.read()


DAILY_MONITOR_RUN_SQL = f"""
    WITH new_rows AS (FROM {_season_rows_sql("'2024-12-11 09:00:00'")} WHERE data = '2024-12-10')
    {sql.merged_log("new_rows")}
"""


def range_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows logged by a regular run over seven weeks, late in the evening local time."""
    log = create_log_with_history(spark, data_dir)
    run = Run.of("2024-12-01", "2025-01-20", run_time="2025-01-22 01:30:00")
    logged_df = record_run(
        cost_facts(spark, data_dir), run, log, work_folder(spark, "unreadable")
    )
    with suppress(AlertError):
        gate_run(run, log)
    return logged_df


RANGE_MONITOR_RUN_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (
        SELECT data, plataforma, sum(amount) AS total,
            lag(sum(amount)) OVER (PARTITION BY plataforma ORDER BY data) AS previous
        FROM checked WHERE data >= DATE '2024-11-30' GROUP BY data, plataforma
    )
    SELECT {sql.LOG_COLUMNS} FROM (
        SELECT CAST(data AS VARCHAR) AS data, 'midia' AS dataset, 'ad_costs' AS tabela, plataforma,
            {sql.cost_columns()}, {sql.gap_columns("DATE '2024-11-01'", "DATE '2025-01-20'")},
            '2025-01-22 01:30:00' AS created_at
        FROM totals, {_PRESENT} WHERE data = DATE '2025-01-20'
    )
"""


def backfill_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day of the season into the existing log and return the full log."""
    log = create_log_with_history(spark, data_dir)
    run = Run(SEASON, CLOSING_RUN, reprocess=True)
    run_monitor(cost_facts(spark, data_dir), run, log, work_folder(spark, "unreadable"))
    return log.read()


BACKFILL_MONITOR_RUN_SQL = f"""
    WITH new_rows AS {_season_rows_sql("'2025-04-01 09:00:00'")}
    {sql.merged_log("new_rows")}
"""


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the season, stopping after 2024-12-31 and resuming an hour later."""
    facts = cost_facts(spark, data_dir)
    log = create_empty_log(spark)
    quarantine_path = work_folder(spark, "unreadable")
    resumable_backfill(
        facts, Run(SEASON, CLOSING_RUN), log, quarantine_path, stop_after="2024-12-31"
    )
    resumable_backfill(
        facts, Run(SEASON, CLOSING_RUN + timedelta(hours=1)), log, quarantine_path
    )
    return log.read()


_ATTEMPT = "if(data <= DATE '2024-12-31', '2025-04-01 09:00:00', '2025-04-01 10:00:00')"
BACKFILL_RESUME_SQL = f"SELECT * FROM {_season_rows_sql(_ATTEMPT)}"


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log as of 2025-03-01, then refresh it on 2025-06-01 with the rows loaded since."""
    costs_df = read_table(spark, data_dir, COST_TABLE)
    live_log = LiveLog(create_empty_log(spark), DATASET, COST_TABLE, SEASON)
    summary_path = work_folder(spark, "summary")
    refresh_log(
        costs_df, live_log, summary_path, "2025-03-01", loaded_before="2025-03-01"
    )
    refresh_log(costs_df, live_log, summary_path, "2025-06-01")
    return live_log.log.read()


_LOADED_BY_MARCH = "(FROM ad_costs WHERE loaded_at < TIMESTAMP '2025-03-01')"
LATE_ROWS_REFRESH_SQL = f"""
    WITH early AS (SELECT * EXCLUDE created_at FROM {_season_rows_sql("''", _LOADED_BY_MARCH)}),
    late AS (SELECT * EXCLUDE created_at FROM {_season_rows_sql("''")})
    SELECT *, '2025-03-01 00:00:00' AS created_at FROM (FROM late INTERSECT FROM early)
    UNION ALL
    SELECT *, '2025-06-01 00:00:00' FROM (FROM late EXCEPT FROM early)
"""


def all_tables_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the season for each enabled table using its own config and return the new rows."""
    costs_df = read_table(spark, data_dir, COST_TABLE)
    registry_df = read_table(spark, data_dir, "monitored_tables")
    return monitor_registered_tables(
        costs_df,
        registry_df,
        SEASON,
        create_log_with_history(spark, data_dir),
        CLOSING_RUN,
    )


ALL_TABLES_BACKFILL_SQL = f"""
    WITH {sql.CALENDARS_CTE},
    lines AS (SELECT *, {sql.amount("custo")} AS amount FROM ad_costs),
    {sql.day_over_day("source_id, plataforma", "lines")}
    SELECT {sql.LOG_COLUMNS} FROM (
        SELECT CAST(data AS VARCHAR) AS data, dataset, tabela, plataforma,
            {sql.cost_columns("coalesce(low_percent, 5)", "coalesce(high_percent, 150)")},
            {sql.gap_columns("data - coalesce(lookback_days, 30)", "data")},
            '2025-04-01 09:00:00' AS created_at
        FROM compared JOIN monitored_tables USING (source_id) JOIN calendars USING (source_id)
        WHERE enabled AND data {sql.IN_SEASON}
            AND list_contains(coalesce(plataformas, {sql.PLATFORMS}), plataforma)
    )
"""


def timestamp_table_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build March 2025 log rows for the intraday feed, dated by `ts`, with `created_at` as now."""
    ticks_df = read_table(spark, data_dir, "spend_ticks")
    facts = FactTable(ticks_df, DATASET, "spend_ticks", date_column="ts")
    period = Period.of("2025-03-01", "2025-03-31")
    return build_backfill_rows(
        materialize(run_summary(facts, period), "summary"),
        period,
        format_log_timestamp(),
    )


# Excludes `created_at`, which depends on when the query runs.
TIMESTAMP_TABLE_RESULTS_SQL = f"""
    WITH facts AS (
        SELECT CAST(ts AS DATE) AS data, plataforma, {sql.amount("custo")} AS amount
        FROM spend_ticks WHERE ts IS NOT NULL
    ),
    {sql.day_over_day("plataforma", "facts")}
    SELECT {sql.LOG_KEY}, {sql.LOG_RESULTS} FROM (
        SELECT CAST(data AS VARCHAR) AS data, 'midia' AS dataset, 'spend_ticks' AS tabela,
            plataforma, {sql.cost_columns()}, {sql.gap_columns("data - 30", "data")}
        FROM compared, (SELECT list(DISTINCT data) AS present FROM facts)
        WHERE {sql.IS_LISTED} AND data BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    )
"""

# Expected log rows once the full season has been processed, excluding `created_at`.
SEASON_RESULTS_SQL = f"""SELECT * EXCLUDE created_at FROM {_season_rows_sql("''")}"""


def mixed_schema_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log rows for every date and entity in three tables with different schemas."""
    columns_by_table = {
        "orders": ("o_orderdate", "o_orderpriority", "o_totalprice"),
        "lineitem": ("l_shipdate", "l_returnflag", "l_extendedprice"),
        "events": ("ts", "event_type", "value"),
    }
    fact_tables = [
        FactTable(
            read_table(spark, data_dir, name), "shared", name, *columns, entities=None
        )
        for name, columns in columns_by_table.items()
    ]
    summary_df = reduce(DataFrame.union, map(run_summary, fact_tables))
    return build_backfill_rows(
        materialize(summary_df, "summary"), None, format_log_timestamp(CLOSING_RUN)
    )


MIXED_SCHEMA_MONITOR_SQL = f"""
    WITH sources (tabela, moment, plataforma, custo) AS (
        SELECT 'orders', o_orderdate, o_orderpriority, o_totalprice FROM orders
        UNION ALL SELECT 'lineitem', l_shipdate, l_returnflag, l_extendedprice FROM lineitem
        UNION ALL SELECT 'events', ts, event_type, value FROM events
    ),
    facts AS (
        SELECT tabela, CAST(moment AS DATE) AS data, plataforma, {sql.amount("custo")} AS amount
        FROM sources WHERE moment IS NOT NULL
    ),
    calendars AS (SELECT tabela, list(DISTINCT data) AS present FROM facts GROUP BY ALL),
    {sql.day_over_day("tabela, plataforma", "facts")}
    SELECT {sql.LOG_COLUMNS} FROM (
        SELECT CAST(data AS VARCHAR) AS data, 'shared' AS dataset, tabela, plataforma,
            {sql.cost_columns()}, {sql.gap_columns("data - 30", "data")},
            '2025-04-01 09:00:00' AS created_at
        FROM compared JOIN calendars USING (tabela) WHERE plataforma IS NOT NULL
    )
"""
