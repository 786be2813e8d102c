"""Cost check queries across different grains, metrics and baselines."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import Period
from factwatch.operators.baselines import (
    clipped_bands,
    last_good_check,
    weekday_median_check,
)
from factwatch.operators.cost_checks import campaign_check, monthly_check, volume_check
from factwatch.operators.log_rows import cost_qa
from factwatch.plans.loads import store_totals
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, SEASON, cost_facts
from factwatch.sources.tables import read_table, read_tables
from factwatch.sources.workspace import work_folder


def daily_cost_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's daily total with its previous one over the season, sorted by date."""
    results = cost_qa(cost_facts(spark, data_dir), Period.of("2024-10-02", SEASON.end))
    return results.orderBy("data", "plataforma")


DAILY_COST_QA_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (
        SELECT data, plataforma, sum(amount) AS total
        FROM checked WHERE data {sql.IN_SEASON} GROUP BY ALL
    ),
    compared AS (
        SELECT t.*, p.total AS previous
        FROM totals t ASOF LEFT JOIN totals p ON t.plataforma = p.plataforma AND t.data > p.data
    )
    SELECT data, 'midia' AS dataset, 'ad_costs' AS tabela, plataforma, {sql.cost_columns()}
    FROM compared WHERE data > {sql.FIRST_DAY} ORDER BY data, plataforma
"""


def daily_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cost totals per table, day and platform for downstream checks and read them back."""
    totals_table = store_totals(
        read_table(spark, data_dir, COST_TABLE), work_folder(spark, "totals")
    )
    return cast_decimals_to_double(totals_table.read())


DAILY_COST_TOTALS_SQL = f"""
    WITH {sql.CHECKED_CTE}
    SELECT source_id, data, plataforma, count(*) AS n_lines, count(amount) AS n_amounts,
        CAST(sum(amount) AS DOUBLE) AS total_custo
    FROM checked GROUP BY ALL
"""


def campaign_cost_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost check per campaign to detect anomalies masked by platform-level totals."""
    return cast_decimals_to_double(
        campaign_check(read_table(spark, data_dir, COST_TABLE))
    )


CAMPAIGN_COST_QA_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (SELECT campaign_id, data, sum(amount) AS total FROM campaign_lines GROUP BY ALL)
    SELECT t.campaign_id, t.data, CAST(t.total AS DOUBLE) AS total_custo, p.data AS previous_date,
        CAST(p.total AS DOUBLE) AS previous_total,
        {sql.percent_change("t.total", "p.total")} AS diferenca_percentual,
        {sql.status("t.total", "p.total")} AS status
    FROM totals t ASOF LEFT JOIN totals p ON t.campaign_id = p.campaign_id AND t.data > p.data
"""


def volume_metrics_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day-over-day check on line counts, impressions and clicks."""
    return volume_check(read_table(spark, data_dir, COST_TABLE))


VOLUME_METRICS_QA_SQL = f"""
    WITH {sql.CHECKED_CTE},
    readings AS (
        SELECT source_id, plataforma, data, unnest([1, impressions, click_count]) AS amount,
            unnest(['lines', 'impressions', 'click_count']) AS metric
        FROM checked
    ),
    {sql.day_over_day("source_id, plataforma, metric", "readings")}
    SELECT source_id, plataforma, data, metric, CAST(total AS BIGINT) AS day_value,
        CAST(previous AS BIGINT) AS previous_value,
        {sql.percent_change("total", "previous")} AS diferenca_percentual, status
    FROM compared
"""


def monthly_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare costs month over month at four grains to catch drift that daily thresholds miss."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return cast_decimals_to_double(monthly_check(costs, registry))


MONTHLY_COST_ROLLUP_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (
        SELECT CAST(date_trunc('month', data) AS DATE) AS month_start, grain,
            if(grain LIKE 'dataset%', dataset, NULL) AS dataset,
            if(grain LIKE '%platform', plataforma, NULL) AS plataforma, sum(amount) AS total
        FROM checked JOIN monitored_tables USING (source_id),
            unnest(['dataset_platform', 'dataset', 'platform', 'all']) grains(grain)
        GROUP BY 1, 2, 3, 4
    )
    SELECT t.* EXCLUDE total, CAST(t.total AS DOUBLE) AS total_custo,
        CAST(p.total AS DOUBLE) AS previous_total, {sql.status("t.total", "p.total")} AS status
    FROM totals t LEFT JOIN totals p
        ON p.month_start + INTERVAL 1 MONTH = t.month_start AND p.grain = t.grain
        AND p.dataset IS NOT DISTINCT FROM t.dataset
        AND p.plataforma IS NOT DISTINCT FROM t.plataforma
"""


def weekday_median_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily costs with the median for the same weekday over the previous four weeks."""
    return cast_decimals_to_double(
        weekday_median_check(read_table(spark, data_dir, COST_TABLE))
    )


WEEKDAY_MEDIAN_QA_SQL = f"""
    WITH {sql.CHECKED_CTE},
    totals AS (SELECT source_id, plataforma, data, sum(amount) AS total FROM checked GROUP BY ALL),
    medians AS (
        SELECT t.*, count(p.total) AS n, median(CAST(p.total AS DECIMAL(30, 7))) AS middle
        FROM totals t LEFT JOIN totals p ON t.source_id = p.source_id
            AND t.plataforma = p.plataforma AND t.data - p.data IN (7, 14, 21, 28)
        GROUP BY ALL
    )
    SELECT source_id, plataforma, data, CAST(total AS DOUBLE) AS total_custo,
        CAST(n AS INT) AS n_weeks, CAST(middle AS DOUBLE) AS baseline,
        {sql.status("total", "middle")} AS status
    FROM medians
"""


def last_good_baseline_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's daily cost with its last passing day in the previous seven days."""
    return cast_decimals_to_double(
        last_good_check(read_table(spark, data_dir, COST_TABLE))
    )


LAST_GOOD_BASELINE_QA_SQL = f"""
    WITH RECURSIVE {sql.CHECKED_CTE},
    totals AS MATERIALIZED (
        SELECT campaign_id, data, sum(amount) AS total,
            row_number() OVER (PARTITION BY campaign_id ORDER BY data) AS position
        FROM campaign_lines GROUP BY campaign_id, data
    ),
    walk AS (
        SELECT *, CAST(NULL AS STRUCT(day DATE, total DECIMAL(38, 6))) AS good
        FROM totals WHERE position = 1
        UNION ALL
        SELECT t.*, if(t.data - latest.day <= 7, latest, NULL)
        FROM (
            SELECT *, if({sql.status("total", "good.total")} = 'OK',
                struct_pack(day := data, total := total), good) AS latest
            FROM walk
        ) w
        JOIN totals t ON t.campaign_id = w.campaign_id AND t.position = w.position + 1
    )
    SELECT campaign_id, data, CAST(total AS DOUBLE) AS total_custo, good.day AS baseline_date,
        CAST(good.total AS DOUBLE) AS baseline, {sql.status("total", "good.total")} AS status
    FROM walk
"""


def clipped_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's baseline daily cost for the season after sigma-clipping outliers."""
    return clipped_bands(read_table(spark, data_dir, COST_TABLE), SEASON)


CLIPPED_COST_BANDS_SQL = f"""
    WITH RECURSIVE {sql.CHECKED_CTE},
    totals AS (
        SELECT campaign_id, data, CAST(sum(amount) AS DOUBLE) AS total
        FROM campaign_lines WHERE data {sql.IN_SEASON} GROUP BY ALL
    ),
    passes AS (
        SELECT campaign_id, CAST(count(*) AS INT) AS n_days, 0 AS n_rounds, list(total) AS kept
        FROM totals WHERE total > 0 GROUP BY campaign_id HAVING count(*) >= 7
        UNION ALL
        SELECT campaign_id, n_days, n_rounds + 1, near FROM (
            SELECT *, [x FOR x IN kept IF sd = 0 OR abs(x - mean) <= 3 * sd] AS near
            FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sd FROM passes)
        )
        WHERE len(near) < len(kept)
    )
    SELECT campaign_id, n_days, CAST(len(kept) AS INT) AS n_kept, n_rounds,
        list_avg(kept) AS mean_cost, list_stddev_samp(kept) AS sd_cost
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY campaign_id)
"""
