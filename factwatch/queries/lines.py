"""Queries that load, validate, deduplicate and profile individual cost lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.operators.deliveries import delay_profile
from factwatch.operators.line_checks import (
    cost_text_report,
    file_overlaps,
    summarize_rule_failures,
    unlisted_spend,
    unplanned_spend,
)
from factwatch.plans.loads import (
    load_exports,
    release_costs,
    store_latest_lines,
    validate_lines,
)
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, SEASON
from factwatch.sources.exports import LINE_KEY, LOADED
from factwatch.sources.tables import read_table, read_tables
from factwatch.sources.workspace import work_folder


def export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export lines into fact and quarantine tables and return each line's outcome."""
    lines = read_table(spark, data_dir, "export_lines")
    output_dir = work_folder(spark, "exports")
    fact_table, quarantine_table = load_exports(
        lines, f"{output_dir}/facts", f"{output_dir}/quarantine"
    )
    loaded = cast_decimals_to_double(fact_table.read()).withColumn(
        "outcome", lit(LOADED)
    )
    rejected = quarantine_table.read().select(*LINE_KEY, col("reason").alias("outcome"))
    return rejected.unionByName(loaded, allowMissingColumns=True)


EXPORT_LOAD_SQL = f"""
    WITH {sql.EXPORTS_CTE}
    SELECT file_name, line_no, outcome, if(outcome = 'loaded', data, NULL) AS data,
        if(outcome = 'loaded', plataforma, NULL) AS plataforma,
        if(outcome = 'loaded', CAST(amount AS DOUBLE), NULL) AS custo
    FROM exports
"""


def export_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's within-file and cross-file duplicates, which inflate a load."""
    return file_overlaps(read_table(spark, data_dir, "export_lines"))


EXPORT_FILE_OVERLAP_SQL = """
    WITH ranked AS (
        SELECT file_name, dense_rank() OVER (PARTITION BY raw_line ORDER BY file_name) AS sending,
            row_number() OVER (PARTITION BY raw_line, file_name) AS copy
        FROM export_lines WHERE raw_line <> ''
    )
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (copy = 1 AND sending = 1) AS n_new,
        count(*) FILTER (copy = 1 AND sending > 1) AS n_resent,
        count(*) FILTER (copy > 1) AS n_repeated
    FROM ranked GROUP BY ALL
"""


def cost_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-numeric cost strings and the daily runs they would fail in strict mode."""
    return cost_text_report(read_table(spark, data_dir, COST_TABLE))


COST_TEXT_CHECK_SQL = f"""
    WITH {sql.CHECKED_CTE},
    days AS (
        SELECT data, plataforma, count(*) AS n_lines, count(*) - count(custo) AS n_null,
            count(custo) - count(amount) AS n_unreadable,
            min(custo) FILTER (amount IS NULL) AS first_unreadable
        FROM checked GROUP BY ALL
    )
    SELECT *, EXISTS (
        FROM days o WHERE o.plataforma = d.plataforma AND d.data - o.data IN (0, 1)
            AND o.n_unreadable > 0
    ) AS breaks_strict_run
    FROM days d
"""


def unlisted_platform_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend excluded by the platform allowlist and identify likely misspellings."""
    return cast_decimals_to_double(
        unlisted_spend(read_table(spark, data_dir, COST_TABLE))
    )


UNLISTED_PLATFORM_SPEND_SQL = f"""
    WITH unlisted AS (
        SELECT *, trim(plataforma, ' ' || chr(9) || chr(160)) AS bare
        FROM ad_costs WHERE NOT {sql.IS_LISTED}
    )
    SELECT plataforma,
        if(strlen(bare) = length(bare) AND list_contains({sql.PLATFORMS}, lower(bare)),
            lower(bare), NULL) AS likely_platform,
        count(*) AS n_lines, count(DISTINCT source_id) AS n_sources,
        CAST(sum({sql.amount("custo")}) AS DOUBLE) AS total_custo,
        min(data) AS first_date, max(data) AS last_date
    FROM unlisted GROUP BY ALL
"""


def off_plan_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend from unregistered campaigns or outside a campaign's scheduled dates."""
    return cast_decimals_to_double(
        unplanned_spend(*read_tables(spark, data_dir, COST_TABLE, "campaigns"))
    )


OFF_PLAN_SPEND_SQL = f"""
    WITH {sql.CHECKED_CTE}
    SELECT l.campaign_id,
        CASE WHEN c.campaign_id IS NULL THEN 'unregistered'
            WHEN data < start_date THEN 'before_start' ELSE 'after_end' END AS reason,
        count(DISTINCT data) AS n_days, count(*) AS n_lines,
        CAST(sum(amount) AS DOUBLE) AS total_custo, min(data) AS first_date, max(data) AS last_date
    FROM campaign_lines l LEFT JOIN campaigns c ON l.campaign_id = c.campaign_id
    WHERE c.campaign_id IS NULL OR data < start_date OR data > end_date GROUP BY ALL
"""


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cost rows into valid and invalid sets and return failure counts per table and rule."""
    costs, campaigns = read_tables(spark, data_dir, COST_TABLE, "campaigns")
    return summarize_rule_failures(
        validate_lines(costs, campaigns, work_folder(spark, "validated")).read()
    )


LINE_VALIDATION_SQL = f"""
    WITH tested AS (
        SELECT source_id, line_id, count(*) OVER (PARTITION BY source_id) AS n_lines, [
            if(data IS NULL, 'null_date', NULL),
            if(data > CAST(loaded_at AS DATE), 'future_date', NULL),
            if({sql.IS_LISTED}, NULL, 'unlisted_platform'),
            if(custo IS NULL, 'null_cost', NULL),
            if(custo IS NOT NULL AND {sql.amount("custo")} IS NULL, 'unreadable_cost', NULL),
            if({sql.amount("custo")} < 0, 'negative_cost', NULL),
            if(campaign_id IN (SELECT campaign_id FROM campaigns), NULL, 'unknown_campaign')
        ] AS rules
        FROM ad_costs
    )
    SELECT source_id, rule_name, count(*) AS n_failed, n_lines, min(line_id) AS first_line_id
    FROM (SELECT *, unnest(rules) AS rule_name FROM tested) WHERE rule_name IS NOT NULL GROUP BY ALL
"""


def gated_cost_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cost rows that pass the daily check, withhold the rest and return all stored rows."""
    costs = read_table(spark, data_dir, COST_TABLE)
    return release_costs(costs, work_folder(spark, "gated")).read()


GATED_COST_RELEASE_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("source_id, plataforma")}
    SELECT ad_costs.*, status,
        CASE WHEN status = 'OK' THEN 'released' WHEN status <> 'OK' THEN 'held'
            ELSE 'unchecked' END AS outcome
    FROM ad_costs LEFT JOIN compared USING (source_id, plataforma, data)
"""


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table to the latest version of each line, then write and return it."""
    costs = read_table(spark, data_dir, COST_TABLE)
    return store_latest_lines(costs, work_folder(spark, "latest-lines")).read()


LATEST_LINE_VERSIONS_SQL = """
    SELECT *, count(*) OVER line AS n_rows, count(DISTINCT loaded_at) OVER line AS n_versions
    FROM ad_costs WINDOW line AS (PARTITION BY line_id)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
"""


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's data completeness for the season by load delay in days."""
    return cast_decimals_to_double(
        delay_profile(read_table(spark, data_dir, COST_TABLE), SEASON)
    )


LOAD_DELAY_PROFILE_SQL = f"""
    WITH {sql.CHECKED_CTE},
    firsts AS (
        SELECT *, CAST(loaded_at AS DATE) - data AS delay FROM checked WHERE data {sql.IN_SEASON}
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
    )
    SELECT plataforma, within_days, count(*) AS n_lines,
        count(*) FILTER (delay <= within_days) AS n_arrived, n_arrived / n_lines AS share_arrived,
        CAST(sum(amount) FILTER (delay > within_days) AS DOUBLE) AS cost_outstanding
    FROM firsts, unnest([1, 2, 3, 7, 15, 30]) horizons(within_days) GROUP BY 1, 2
"""
