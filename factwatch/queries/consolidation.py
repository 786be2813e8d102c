"""Registry and lineage queries: consolidated costs, upstream failures and invalid entries."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.operators.consolidation import (
    alert_origins,
    consolidated_check,
    downstream_gaps,
)
from factwatch.operators.register_audit import register_problems
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, SEASON
from factwatch.sources.tables import read_tables

_PATHS = """
    paths (member, target, visited) AS (
        SELECT source_id, source_id, [source_id] FROM monitored_tables
        UNION ALL
        SELECT member, parent.source_id, list_append(visited, parent.source_id)
        FROM paths
        JOIN monitored_tables child ON child.source_id = target
        JOIN monitored_tables parent ON parent.source_id = child.parent_id
        WHERE NOT list_contains(visited, parent.source_id)
    )"""


def consolidated_cost_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost check on each registered table, rolled up with all of its upstream tables."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return cast_decimals_to_double(consolidated_check(costs, registry))


CONSOLIDATED_COST_QA_SQL = f"""
    WITH RECURSIVE {_PATHS}, {sql.CHECKED_CTE},
    lines AS (SELECT * FROM checked JOIN paths ON member = source_id),
    {sql.day_over_day("target, plataforma", "lines", "count(DISTINCT member) AS n_tables")}
    SELECT target AS source_id, data, plataforma, n_tables, CAST(total AS DOUBLE) AS total_custo,
        CAST(previous AS DOUBLE) AS previous_total, status
    FROM compared
"""


def consolidated_alert_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each alert on a consolidated table to the member table that caused it, for triage."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return cast_decimals_to_double(alert_origins(costs, registry))


CONSOLIDATED_ALERT_ORIGINS_SQL = f"""
    WITH RECURSIVE {_PATHS}, {sql.CHECKED_CTE},
    lines AS (SELECT * FROM checked JOIN paths ON member = source_id),
    {sql.day_over_day("target, plataforma", "lines")},
    moves AS (
        SELECT target, data + age AS data, plataforma, member, len(visited) - 1 AS steps,
            coalesce(sum(if(age = 0, amount, -amount)), 0) AS change
        FROM lines, unnest([0, 1]) ages(age) GROUP BY 1, 2, 3, 4, 5
    )
    SELECT target AS source_id, data, plataforma, CAST(total AS DOUBLE) AS total_custo,
        CAST(previous AS DOUBLE) AS previous_total, member AS origin_id,
        CAST(steps AS INT) AS distance, CAST(change AS DOUBLE) AS origin_change, status
    FROM compared JOIN moves USING (target, data, plataforma)
    WHERE status <> 'OK' AND target IN (SELECT target FROM paths WHERE member <> target)
    QUALIFY row_number() OVER (
        PARTITION BY target, data, plataforma
        ORDER BY if(status = 'CRESCIMENTO ANORMAL >150%', -change, change), steps, member
    ) = 1
"""


def gap_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's `SEASON` days with missing upstream data and the nearest such source."""
    costs, registry = read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    return downstream_gaps(costs, registry, SEASON)


GAP_DOWNSTREAM_IMPACT_SQL = f"""
    WITH RECURSIVE {_PATHS},
    starts AS (
        SELECT source_id, min(data) AS first_day
        FROM ad_costs WHERE data {sql.IN_SEASON} GROUP BY ALL
    ),
    missed AS (
        FROM (FROM starts, {sql.SEASON_DAYS} WHERE data > first_day)
        ANTI JOIN ad_costs USING (source_id, data)
    )
    SELECT target AS source_id, data, count(*) AS n_feeders,
        first(member ORDER BY len(visited), member) AS nearest_feeder,
        CAST(min(len(visited)) - 1 AS INT) AS distance
    FROM missed JOIN paths ON member = missed.source_id AND member <> target
    GROUP BY target, data
"""


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the registry for broken lineage, invalid settings and unmonitored costs."""
    return register_problems(
        *read_tables(spark, data_dir, COST_TABLE, "monitored_tables")
    )


REGISTER_AUDIT_SQL = f"""
    WITH RECURSIVE {_PATHS}
    SELECT source_id, 'unregistered' AS problem
    FROM ad_costs ANTI JOIN monitored_tables USING (source_id)
    UNION SELECT source_id, 'no_rows'
    FROM monitored_tables ANTI JOIN ad_costs USING (source_id) WHERE enabled
    UNION SELECT source_id, 'unknown_parent'
    FROM monitored_tables WHERE parent_id NOT IN (SELECT source_id FROM monitored_tables)
    UNION SELECT source_id, 'feeds_itself'
    FROM monitored_tables JOIN paths ON member = parent_id AND target = source_id
    UNION SELECT source_id, 'name_differs_only_in_case'
    FROM monitored_tables QUALIFY count(*) OVER (PARTITION BY lower(dataset), lower(tabela)) > 1
    UNION SELECT source_id, 'empty_platform_list'
    FROM monitored_tables WHERE list_count(plataformas) = 0
    UNION SELECT source_id, 'list_omits_delivered_platform'
    FROM monitored_tables JOIN ad_costs USING (source_id)
    WHERE {sql.IS_LISTED} AND NOT list_contains(plataformas, plataforma)
    UNION SELECT source_id, 'negative_lookback' FROM monitored_tables WHERE lookback_days < 0
    UNION SELECT source_id, 'limits_reject_steady_cost'
    FROM monitored_tables WHERE low_percent > 100 OR high_percent < 100
"""
