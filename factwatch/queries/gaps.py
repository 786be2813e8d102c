"""Queries that detect missing data by table, platform and campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import Period
from factwatch.operators import coverage, gaps
from factwatch.queries import sql
from factwatch.queries.season import CLOSING_RUN, COST_TABLE, SEASON, cost_facts
from factwatch.sources.tables import read_table, read_tables


def gap_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost table's missing dates from 2024-10-25 in normal and reprocessing modes."""
    facts = cost_facts(spark, data_dir)
    period = Period.of("2024-10-25", SEASON.end)
    normal_run_gaps = gaps.gap_record(facts, period, CLOSING_RUN)
    return normal_run_gaps.union(
        gaps.gap_record(facts, period, CLOSING_RUN, reprocess=True)
    )


GAP_RECORD_SQL = f"""
    SELECT data, 'midia' AS dataset, 'ad_costs' AS tabela, {sql.gap_columns("start", sql.LAST_DAY)}
    FROM (VALUES ('2025-03-31', DATE '2024-09-25'), ('2024-10-25', DATE '2024-10-25'))
            AS calls (data, start),
        (SELECT list(DISTINCT data) AS present FROM ad_costs WHERE data IS NOT NULL)
"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date in the season with no cost data, for use in a backfill."""
    return gaps.missing_dates(cost_facts(spark, data_dir), SEASON)


MISSING_DATES_SQL = f"""
    SELECT data, 'midia' AS dataset, 'ad_costs' AS tabela
    FROM ({sql.SEASON_DAYS} EXCEPT SELECT data FROM ad_costs)
"""


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered table's outages in the season as date ranges to backfill."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return coverage.outage_ranges(costs, registry, SEASON)


GAP_RANGES_SQL = f"""
    WITH missing AS (
        SELECT source_id, data,
            data - CAST(row_number() OVER (PARTITION BY source_id ORDER BY data) AS INT) AS run
        FROM (FROM monitored_tables, {sql.SEASON_DAYS}) ANTI JOIN ad_costs USING (source_id, data)
    )
    SELECT source_id, min(data) AS gap_start, max(data) AS gap_end, CAST(count(*) AS INT) AS n_days,
        max(data) = {sql.LAST_DAY} AS is_open
    FROM missing GROUP BY source_id, run
"""


def reload_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season's outages sorted by estimated missing spend, highest first."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    outages = coverage.outage_costs(costs, registry, SEASON)
    return cast_decimals_to_double(outages).orderBy(
        desc("estimated_cost"), "source_id", "gap_start"
    )


RELOAD_PRIORITIES_SQL = f"""
    WITH days AS (
        SELECT source_id, data,
            coalesce(sum({sql.amount("custo")}) FILTER ({sql.IS_LISTED}), 0) AS total
        FROM ad_costs WHERE data BETWEEN {sql.FIRST_DAY} - 30 AND {sql.LAST_DAY} GROUP BY ALL
    ),
    baselines AS (
        FROM ({GAP_RANGES_SQL}) LEFT JOIN days USING (source_id)
        QUALIFY rank() OVER (PARTITION BY source_id, gap_start ORDER BY data > gap_start) = 1
            AND row_number() OVER (
                PARTITION BY source_id, gap_start ORDER BY data > gap_start, abs(data - gap_start)
            ) <= 7
    )
    SELECT *, if(usual_total < 0, 0, usual_total) * n_days AS estimated_cost FROM (
        SELECT source_id, gap_start, gap_end, n_days, is_open,
            CAST(median(CAST(total AS DECIMAL(30, 7))) AS DOUBLE) AS usual_total
        FROM baselines GROUP BY ALL
    )
    ORDER BY estimated_cost DESC, source_id, gap_start
"""


def silent_platform_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the season when a table has rows but a recently active platform is missing."""
    return cast_decimals_to_double(
        coverage.silent_platforms(read_table(spark, data_dir, COST_TABLE), SEASON)
    )


SILENT_PLATFORM_DAYS_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (
        SELECT source_id, plataforma, data AS seen, sum(amount) AS total FROM checked GROUP BY ALL
    )
    SELECT source_id, plataforma, data, max(seen) AS last_seen,
        CAST(data - max(seen) AS INT) AS days_silent,
        CAST(arg_max_null(total, seen) AS DOUBLE) AS last_total
    FROM (SELECT DISTINCT source_id, data FROM ad_costs WHERE data {sql.IN_SEASON})
    JOIN totals USING (source_id)
    WHERE seen BETWEEN data - 30 AND data
    GROUP BY source_id, plataforma, data HAVING max(seen) < data
"""


def campaign_gap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's missing dates within its scheduled date range in the season."""
    costs, campaigns = read_tables(spark, data_dir, COST_TABLE, "campaigns")
    return coverage.campaign_gaps(costs, campaigns, SEASON)


CAMPAIGN_GAP_RECORDS_SQL = f"""
    WITH plans AS (
        SELECT campaign_id, greatest(start_date, {sql.FIRST_DAY}) AS first_day,
            least(end_date, {sql.LAST_DAY}) AS last_day
        FROM campaigns
    ),
    calendars AS (
        SELECT campaign_id, list(DISTINCT data) AS present
        FROM ad_costs WHERE data {sql.IN_SEASON} GROUP BY ALL
    )
    SELECT campaign_id, CAST(len({sql.dates("first_day", "last_day")}) AS INT) AS n_expected,
        {sql.gap_columns("first_day", "last_day")},
        CAST(coalesce(len([d FOR d IN present IF d NOT BETWEEN first_day AND last_day]), 0) AS INT)
            AS n_unplanned
    FROM plans LEFT JOIN calendars USING (campaign_id)
"""


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered table's freshness as of the morning after the season ends."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return coverage.compute_freshness(costs, registry, CLOSING_RUN)


TABLE_FRESHNESS_SQL = f"""
    SELECT source_id, max(loaded_at) AS last_loaded_at,
        max(data) FILTER (data <= {sql.LAST_DAY}) AS last_date,
        CAST({sql.LAST_DAY} - last_date AS INT) AS days_behind,
        days_behind IS DISTINCT FROM 0 AS is_stale
    FROM monitored_tables
    LEFT JOIN (FROM ad_costs WHERE loaded_at <= TIMESTAMP '2025-04-01 09:00:00') USING (source_id)
    GROUP BY source_id
"""


def gap_aware_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate per enabled table and day of the season; missing days also fail it."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return coverage.table_verdicts(costs, registry, SEASON)


GAP_AWARE_GATE_SQL = f"""
    WITH {sql.CALENDARS_CTE}, {sql.CHECKED_CTE}, {sql.day_over_day("source_id, plataforma")},
    alerts AS (
        SELECT source_id, data, count(*) AS alerts FROM compared WHERE status <> 'OK' GROUP BY ALL
    ),
    days AS (
        SELECT source_id, data, {sql.gap_columns(f"greatest(data - 30, {sql.FIRST_DAY})", "data")}
        FROM (FROM monitored_tables, {sql.SEASON_DAYS} WHERE enabled)
        LEFT JOIN calendars USING (source_id)
    )
    SELECT source_id, data, CAST(coalesce(alerts, 0) AS INT) AS n_alerts, qtd AS n_missing,
        CASE WHEN list_contains(datas_faltantes, CAST(data AS VARCHAR)) THEN 'day_missing'
            WHEN alerts > 0 THEN 'cost_alert' WHEN qtd > 0 THEN 'recent_gap' ELSE 'pass'
        END AS verdict
    FROM days LEFT JOIN alerts USING (source_id, data)
"""
