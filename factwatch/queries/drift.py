"""Data drift queries: null rate spikes and shifts in the line cost distribution."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.operators.drift import cost_drift, null_surges
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE
from factwatch.sources.tables import read_table


def column_null_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect null rate spikes per table, day and column relative to the previous four weeks."""
    return null_surges(read_table(spark, data_dir, COST_TABLE))


COLUMN_NULL_SURGES_SQL = """
    WITH cells AS (
        SELECT source_id, data,
            unnest(['plataforma', 'custo', 'campaign_id', 'ad_name', 'impressions', 'click_count'])
                AS column_name,
            unnest([plataforma IS NULL, custo IS NULL, campaign_id IS NULL, ad_name IS NULL,
                impressions IS NULL, click_count IS NULL]) AS is_null
        FROM ad_costs WHERE data IS NOT NULL
    ),
    days AS (
        SELECT source_id, data, count(*) AS n_lines, column_name,
            count(*) FILTER (is_null) AS n_null
        FROM cells GROUP BY ALL
    ),
    compared AS (
        SELECT d.*,
            (coalesce(sum(p.n_null), 0) + 1) / (coalesce(sum(p.n_lines), 0) + 2) AS usual_share
        FROM days d LEFT JOIN days p ON d.source_id = p.source_id
            AND d.column_name = p.column_name AND d.data - p.data BETWEEN 1 AND 28
        WHERE d.n_null > 0 GROUP BY ALL
    )
    SELECT *, (n_null / n_lines - usual_share) / sqrt(usual_share * (1 - usual_share) / n_lines)
            AS z_score,
        z_score > 4 AND n_null >= 3 AND n_null / n_lines - usual_share >= 0.1 AS is_surge
    FROM compared
"""


def line_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each platform's daily line cost distribution against the previous week."""
    return cost_drift(read_table(spark, data_dir, COST_TABLE))


LINE_COST_DRIFT_SQL = f"""
    WITH {sql.CHECKED_CTE},
    sized AS (
        SELECT plataforma, data, floor(4 * log2(amount + 0.0000005)) AS bin
        FROM checked WHERE amount > 0
    ),
    bins AS (
        SELECT d.plataforma, d.data, bin, count(*) FILTER (s.data = d.data) AS own,
            count(*) FILTER (s.data < d.data) AS earlier
        FROM (SELECT DISTINCT plataforma, data FROM sized) d
        JOIN sized s ON s.plataforma = d.plataforma AND d.data - s.data BETWEEN 0 AND 7
        GROUP BY ALL
    ),
    shares AS (
        SELECT *, sum(earlier) OVER up_to / sum(earlier) OVER whole
            - sum(own) OVER up_to / sum(own) OVER whole AS gap
        FROM bins WINDOW whole AS (PARTITION BY plataforma, data), up_to AS (whole ORDER BY bin)
    )
    SELECT plataforma, data, CAST(sum(own) AS BIGINT) AS n_lines,
        CAST(sum(earlier) AS BIGINT) AS n_earlier, max(abs(gap)) AS distance,
        CASE sign(max(gap) + min(gap)) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction,
        distance > greatest(1.95 * sqrt(1 / n_lines + 1 / n_earlier), 0.1) AS is_drifted
    FROM shares GROUP BY plataforma, data HAVING sum(earlier) > 0
"""
