"""Reports and audits based on the QA log history."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import Period
from factwatch.operators.log_audit import (
    contradictions,
    reconcile_with_facts,
    revisions,
    unlogged,
)
from factwatch.operators.log_history import (
    gap_outcomes,
    platform_incidents,
    scorecard,
    streaks,
)
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE
from factwatch.sources.tables import read_table, read_tables


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert days into incidents per table and platform, with recovery dates."""
    return streaks(read_table(spark, data_dir, "qa_log"))


ALERT_STREAKS_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE},
    alerts AS (
        SELECT *, day - CAST(row_number() OVER series AS INT) AS run FROM current_log WHERE is_alert
        WINDOW series AS (PARTITION BY dataset, tabela, plataforma ORDER BY day)
    ),
    streaks AS (
        SELECT dataset, tabela, plataforma, min(day) AS first_day, max(day) AS last_day,
            CAST(count(*) AS INT) AS n_days, first(status ORDER BY day) AS first_status,
            list_sort(list(DISTINCT status)) AS statuses
        FROM alerts GROUP BY dataset, tabela, plataforma, run
    )
    SELECT *, (
        SELECT min(day) FROM current_log c
        WHERE (c.dataset, c.tabela, c.plataforma) = (s.dataset, s.tabela, s.plataforma)
            AND c.status = 'OK' AND c.day > s.last_day
    ) AS recovered_on
    FROM streaks s
"""


def gap_healing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table's reported missing dates as backfilled, open or aged out."""
    return gap_outcomes(read_table(spark, data_dir, "qa_log"))


GAP_HEALING_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE},
    entries AS (SELECT dataset, tabela, day, unnest(datas_faltantes) AS entry FROM current_log),
    reports AS (
        SELECT dataset, tabela, {sql.strict_date("entry")} AS missing_date,
            min(day) AS first_reported, max(day) AS last_reported,
            CAST(count(DISTINCT day) AS INT) AS n_reports
        FROM entries GROUP BY ALL
    ),
    followed AS (
        SELECT *, (
            SELECT min(day) FROM current_log c
            WHERE c.dataset = r.dataset AND c.tabela = r.tabela AND c.day > r.last_reported
        ) AS next_run
        FROM reports r WHERE missing_date IS NOT NULL
    )
    SELECT * EXCLUDE next_run,
        CASE WHEN next_run IS NULL THEN 'open' WHEN next_run - missing_date <= 30 THEN 'healed'
            ELSE 'aged_out' END AS outcome,
        if(next_run - missing_date <= 30, next_run, NULL) AS healed_on
    FROM followed
"""


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality per table and month: clean days, gap days and alerts by type."""
    return scorecard(read_table(spark, data_dir, "qa_log"))


MONTHLY_SCORECARD_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE}
    SELECT dataset, tabela, CAST(date_trunc('month', day) AS DATE) AS month_start,
        CAST(count(DISTINCT day) AS INT) AS n_days,
        CAST(count(DISTINCT day) FILTER (is_alert) AS INT) AS n_alert_days,
        CAST(count(DISTINCT day) FILTER (status_date = 'ERROR') AS INT) AS n_gap_days,
        (n_days - count(DISTINCT day) FILTER (is_alert OR status_date = 'ERROR')) / n_days
            AS clean_share,
        count(*) FILTER (status = 'VALOR ZERADO') AS n_zero,
        count(*) FILTER (status = 'VALOR NEGATIVO (ERRO)') AS n_negative,
        count(*) FILTER (status = 'ABAIXO DE 5%') AS n_low,
        count(*) FILTER (status = 'CRESCIMENTO ANORMAL >150%') AS n_high,
        count(*) FILTER (is_alert) - n_zero - n_negative - n_low - n_high AS n_other
    FROM current_log GROUP BY 1, 2, 3
"""


def platform_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts per day and platform, flagging incidents that affect most tables."""
    return platform_incidents(read_table(spark, data_dir, "qa_log"))


PLATFORM_WIDE_INCIDENTS_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE},
    judged AS (
        SELECT *, count(*) OVER (PARTITION BY day, plataforma, status) AS frequency
        FROM current_log WHERE status IS NOT NULL
    )
    SELECT day AS data, plataforma, count(*) AS n_tables, count(*) FILTER (is_alert) AS n_alerting,
        first(status ORDER BY frequency DESC, status) FILTER (is_alert) AS main_status,
        n_alerting >= 2 AND n_alerting > n_tables / 2 AS is_platform_wide
    FROM judged GROUP BY day, plataforma HAVING bool_or(is_alert)
"""


def log_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internally inconsistent log rows, such as those with a manually edited status."""
    return contradictions(read_table(spark, data_dir, "qa_log"))


LOG_CONSISTENCY_AUDIT_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE},
    stored AS (
        SELECT *, CAST({sql.amount("total_custo")} AS DECIMAL(19, 6)) AS total,
            CAST({sql.amount("total_custo_dia_anterior")} AS DECIMAL(19, 6)) AS previous,
            {sql.amount("diferenca_percentual")} AS stated
        FROM current_log
    ),
    tested AS (
        SELECT *, unnest([
            if(status IS DISTINCT FROM {sql.status("total", "previous")}, 'status', NULL),
            if((stated IS NULL) <> ({sql.percent_change("total", "previous")} IS NULL)
                OR round(abs(stated - {sql.percent_change("total", "previous")}), 9) > 0.5,
                'percent', NULL),
            if(qtd = len(datas_faltantes), NULL, 'count'),
            if(qtd IS NULL OR status_date = if(qtd = 0, 'SUCESS', 'ERROR'), NULL, 'status_date')
        ]) AS problem
        FROM stored
    )
    SELECT {sql.LOG_KEY}, problem, created_at FROM tested WHERE problem IS NOT NULL
"""


def status_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses changed by a rerun so that sent alerts can be retracted or followed up."""
    return revisions(*read_tables(spark, data_dir, "qa_log", "qa_log_staged"))


STATUS_REVISIONS_SQL = f"""
    WITH runs AS (
        SELECT *, 0 AS source FROM qa_log UNION ALL BY NAME SELECT *, 1 AS source FROM qa_log_staged
    ),
    steps AS (
        SELECT {sql.LOG_KEY}, lag(status) OVER key AS earlier_status, status AS later_status,
            lag(created_at) OVER key AS earlier_run, created_at AS later_run
        FROM runs WHERE plataforma IS NOT NULL AND {sql.strict_date("data")} IS NOT NULL
        WINDOW key AS (PARTITION BY {sql.LOG_KEY} ORDER BY created_at, source)
    )
    SELECT *, CASE WHEN earlier_status <> 'OK' AND later_status = 'OK' THEN 'withdrawn'
        WHEN coalesce(earlier_status, 'OK') = 'OK' AND later_status <> 'OK' THEN 'raised'
        ELSE 'changed' END AS revision
    FROM steps WHERE earlier_run IS NOT NULL AND earlier_status IS DISTINCT FROM later_status
"""


def log_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged results with the current fact table to find stale log rows."""
    tables = read_tables(spark, data_dir, "qa_log", "monitored_tables", COST_TABLE)
    return cast_decimals_to_double(reconcile_with_facts(*tables))


LOG_FACT_RECONCILIATION_SQL = f"""
    WITH {sql.CURRENT_LOG_CTE}, {sql.CHECKED_CTE}, {sql.day_over_day("source_id, plataforma")},
    facts AS (
        SELECT source_id, plataforma, data AS day, round(total, 2) AS total, status AS fact_status
        FROM compared
    )
    SELECT {sql.LOG_KEY}, total_custo AS logged_total, status AS logged_status,
        CAST(total AS DOUBLE) AS fact_total, fact_status,
        CASE WHEN fact_status IS NULL THEN 'facts_gone'
            WHEN status IS DISTINCT FROM fact_status THEN 'status_changed'
            WHEN (total_custo IS NULL) <> (total IS NULL) OR isnan(total_custo)
                OR round(abs(total_custo - total), 8) > 0.05 * abs(total) THEN 'total_changed'
            ELSE 'close' END AS outcome
    FROM current_log JOIN monitored_tables USING (dataset, tabela)
    LEFT JOIN facts USING (source_id, plataforma, day)
"""


def unlogged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days through 2024-12-20 on which a table has costs with no matching QA log entry."""
    tables = read_tables(spark, data_dir, COST_TABLE, "monitored_tables", "qa_log")
    return unlogged(*tables, Period.of("2024-10-01", "2024-12-20"))


UNLOGGED_DAYS_SQL = f"""
    WITH {sql.CHECKED_CTE},
    due AS (
        SELECT DISTINCT source_id, data AS day, CAST(data AS VARCHAR) AS data,
            dataset, tabela, plataforma
        FROM checked JOIN monitored_tables USING (source_id)
        WHERE enabled AND data BETWEEN DATE '2024-10-01' AND DATE '2024-12-20'
    )
    SELECT source_id, day AS data, list(plataforma ORDER BY plataforma) AS plataformas,
        bool_and(was_run IS NULL) AS whole_day
    FROM due ANTI JOIN qa_log USING ({sql.LOG_KEY})
    LEFT JOIN (SELECT DISTINCT data, dataset, tabela, true AS was_run FROM qa_log)
        USING (data, dataset, tabela)
    GROUP BY source_id, day
"""
