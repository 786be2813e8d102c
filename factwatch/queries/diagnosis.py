"""Queries for alert root cause analysis and threshold evaluation."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import Period
from factwatch.operators.deliveries import repeat_effects, replay_mornings, restatements
from factwatch.operators.diagnosis import (
    cost_bridge,
    echoes,
    line_sample,
    sweep_limits,
    top_campaigns,
)
from factwatch.operators.intraday import reconcile_ticks
from factwatch.queries import sql
from factwatch.queries.season import COST_TABLE, SEASON
from factwatch.sources.tables import read_table, read_tables


def alert_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by absolute cost change for each platform alert."""
    return cast_decimals_to_double(
        top_campaigns(read_table(spark, data_dir, COST_TABLE))
    )


ALERT_TOP_CAMPAIGNS_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("plataforma")},
    candidates AS (
        SELECT a.data, a.plataforma, a.status, campaign_id,
            coalesce(sum(amount) FILTER (c.data = a.data), 0) AS total,
            coalesce(sum(amount) FILTER (c.data < a.data), 0) AS earlier
        FROM compared a JOIN checked c ON c.plataforma = a.plataforma AND a.data - c.data IN (0, 1)
        WHERE a.status <> 'OK' GROUP BY ALL
    )
    SELECT data, plataforma, CAST(row_number() OVER movers AS INT) AS place, status, campaign_id,
        CAST(total AS DOUBLE) AS day_total, CAST(earlier AS DOUBLE) AS previous_total,
        CAST(total - earlier AS DOUBLE) AS cost_change
    FROM candidates
    WINDOW movers AS (
        PARTITION BY data, plataforma ORDER BY abs(total - earlier) DESC, campaign_id NULLS LAST
    )
    QUALIFY place <= 5
"""


def alert_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each platform alert's change to campaign starts, stops, volume and price."""
    return cast_decimals_to_double(cost_bridge(read_table(spark, data_dir, COST_TABLE)))


ALERT_COST_BRIDGE_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("plataforma")},
    spend AS (
        SELECT data, plataforma, campaign_id, coalesce(sum(amount), 0) AS cost,
            CAST(sum(impressions) AS DOUBLE) AS shown
        FROM checked GROUP BY ALL
    ),
    moves AS (
        SELECT coalesce(t.data, p.data + 1) AS data,
            coalesce(t.plataforma, p.plataforma) AS plataforma,
            if(p.data IS NULL, t.cost, 0) AS started, if(t.data IS NULL, -p.cost, 0) AS stopped,
            if(p.shown > 0, (t.shown - p.shown) / p.shown, NULL) AS growth,
            coalesce(CAST(round_even(p.cost * growth * 100, 0) AS BIGINT), 0) * 0.01 AS volume,
            coalesce(t.cost - p.cost - volume, 0) AS price
        FROM spend t FULL JOIN spend p ON t.plataforma = p.plataforma AND t.data = p.data + 1
            AND t.campaign_id IS NOT DISTINCT FROM p.campaign_id
    ),
    effects AS (
        SELECT data, plataforma, status, sum(started) AS a, sum(stopped) AS b, sum(volume) AS c,
            sum(price) AS d, if(status = 'CRESCIMENTO ANORMAL >150%', 1, -1) AS way
        FROM moves JOIN compared USING (data, plataforma) WHERE status <> 'OK' GROUP BY ALL
    )
    SELECT data, plataforma, status, CAST(a + b + c + d AS DOUBLE) AS cost_change,
        CAST(a AS DOUBLE) AS started_effect, CAST(b AS DOUBLE) AS stopped_effect,
        CAST(c AS DOUBLE) AS volume_effect, CAST(d AS DOUBLE) AS price_effect,
        CASE WHEN greatest(a * way, b * way, c * way, d * way) <= 0 THEN NULL
            WHEN a * way >= greatest(b * way, c * way, d * way) THEN 'started'
            WHEN b * way >= greatest(c * way, d * way) THEN 'stopped'
            WHEN c * way >= d * way THEN 'volume' ELSE 'price' END AS main_cause
    FROM effects
"""


def echo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's alerts, flagging those caused only by recovery from an anomaly."""
    return cast_decimals_to_double(echoes(read_table(spark, data_dir, COST_TABLE)))


ECHO_ALERTS_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("source_id, plataforma")}
    SELECT t.source_id, t.plataforma, t.data, CAST(t.total AS DOUBLE) AS total_custo,
        CAST(p.total AS DOUBLE) AS previous_total, t.status, p.status AS previous_status,
        CAST(p.previous AS DOUBLE) AS total_before,
        coalesce(p.status <> 'OK' AND p.previous > 0
            AND {sql.status("t.total", "p.previous")} = 'OK', false) AS is_echo
    FROM compared t LEFT JOIN compared p
        ON t.source_id = p.source_id AND t.plataforma = p.plataforma AND t.data = p.data + 1
    WHERE t.status <> 'OK'
"""


def audit_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 line IDs for each platform alert."""
    return line_sample(read_table(spark, data_dir, COST_TABLE))


def repeat_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are caused, masked or changed by duplicate loads."""
    return cast_decimals_to_double(
        repeat_effects(read_table(spark, data_dir, COST_TABLE))
    )


REPEAT_DRIVEN_ALERTS_SQL = f"""
    WITH {sql.CHECKED_CTE},
    lines AS (
        SELECT *, 'raw' AS kind FROM checked
        UNION ALL
        SELECT *, 'clean' FROM checked QUALIFY row_number() OVER (
            PARTITION BY source_id, plataforma, data, line_id ORDER BY loaded_at DESC
        ) = 1
    ),
    {sql.day_over_day("kind, source_id, plataforma", "lines")}
    SELECT source_id, plataforma, data, CAST(r.total AS DOUBLE) AS raw_total,
        CAST(c.total AS DOUBLE) AS clean_total, r.status AS raw_status, c.status AS clean_status,
        CASE 'OK' WHEN c.status THEN 'false_alert' WHEN r.status THEN 'hidden_alert'
            ELSE 'other_alert' END AS effect
    FROM compared r JOIN compared c USING (source_id, plataforma, data)
    WHERE r.kind = 'raw' AND c.kind = 'clean' AND r.status <> c.status
"""


def cost_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose costs were restated after the initial load, with the size of the change."""
    return cast_decimals_to_double(
        restatements(read_table(spark, data_dir, COST_TABLE))
    )


COST_RESTATEMENTS_SQL = f"""
    WITH {sql.CHECKED_CTE},
    lines AS (
        SELECT source_id, plataforma, data, max(loaded_at) AS last_load,
            list(amount ORDER BY loaded_at) AS amounts,
            amounts[1] IS DISTINCT FROM amounts[-1] AS is_restated
        FROM checked GROUP BY source_id, plataforma, data, line_id
    )
    SELECT source_id, plataforma, data, count(*) AS n_lines,
        count(*) FILTER (is_restated) AS n_restated,
        CAST(sum(amounts[1]) AS DOUBLE) AS first_total,
        CAST(sum(amounts[-1]) AS DOUBLE) AS latest_total,
        max(last_load) FILTER (is_restated) AS settled_at,
        {sql.percent_change("sum(amounts[-1])", "sum(amounts[1])")} AS diferenca_percentual
    FROM lines GROUP BY source_id, plataforma, data HAVING bool_or(is_restated)
"""


def as_seen_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the season's point-in-time morning results with results including late rows."""
    return cast_decimals_to_double(
        replay_mornings(read_table(spark, data_dir, COST_TABLE), SEASON)
    )


AS_SEEN_REPLAY_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("source_id, plataforma")},
    seen AS (
        SELECT source_id, plataforma, data + age AS data, count(*) FILTER (age = 0) AS n_seen,
            sum(amount) FILTER (age = 0) AS own, sum(amount) FILTER (age = 1) AS earlier
        FROM checked, unnest([0, 1]) ages(age)
        WHERE loaded_at <= checked.data + age + 1 + INTERVAL 9 HOUR GROUP BY 1, 2, 3
    )
    SELECT source_id, plataforma, data, CAST(own AS DOUBLE) AS seen_total,
        CAST(earlier AS DOUBLE) AS seen_previous,
        if(n_seen > 0, {sql.status("own", "earlier")}, NULL) AS seen_status,
        CAST(total AS DOUBLE) AS final_total, status AS final_status,
        n_lines - coalesce(n_seen, 0) AS n_late
    FROM compared LEFT JOIN seen USING (source_id, plataforma, data) WHERE data {sql.IN_SEASON}
"""


def tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily costs with the intraday feed by campaign and local date for March 2025."""
    costs, ticks = read_tables(spark, data_dir, COST_TABLE, "spend_ticks")
    return cast_decimals_to_double(
        reconcile_ticks(costs, ticks, Period.of("2025-03-01", "2025-03-31"))
    )


TICK_RECONCILIATION_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.TICKS_CTE},
    d AS (SELECT campaign_id, data, sum(amount) AS total FROM campaign_lines GROUP BY ALL),
    t AS (
        SELECT campaign_id, {sql.local_date("ts")} AS data, sum(amount) AS total
        FROM ticks WHERE campaign_id IS NOT NULL GROUP BY ALL
    )
    SELECT campaign_id, data, CAST(d.total AS DOUBLE) AS daily_total,
        CAST(t.total AS DOUBLE) AS tick_total,
        CASE WHEN t.data IS NULL THEN 'only_daily' WHEN d.data IS NULL THEN 'only_ticks'
            WHEN 20 * abs(coalesce(d.total, 0) - coalesce(t.total, 0))
                <= greatest(abs(d.total), abs(t.total), 0) THEN 'agree'
            ELSE 'differ' END AS outcome
    FROM d FULL JOIN t USING (campaign_id, data)
    WHERE data BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate campaign alerts against analyst labels for 20 threshold pairs."""
    return sweep_limits(*read_tables(spark, data_dir, COST_TABLE, "spend_reviews"))


THRESHOLD_SWEEP_SQL = f"""
    WITH {sql.CHECKED_CTE}, {sql.day_over_day("campaign_id", "campaign_lines")},
    verdicts AS (
        SELECT campaign_id, data, last(is_incident ORDER BY reviewed_at, review_id) AS verdict
        FROM spend_reviews WHERE is_incident IS NOT NULL GROUP BY ALL
    ),
    limits AS (
        FROM unnest([1, 5, 10, 25, 50]) l(low_percent), unnest([125, 150, 200, 300]) h(high_percent)
    ),
    replayed AS (
        SELECT *, {sql.status("total", "previous", "low_percent", "high_percent")} <> 'OK' AS alerts
        FROM compared LEFT JOIN verdicts USING (campaign_id, data), limits
    )
    SELECT low_percent, high_percent, count(*) FILTER (alerts) AS n_alerts,
        count(*) FILTER (alerts AND verdict) AS n_caught,
        count(*) FILTER (alerts AND NOT verdict) AS n_false,
        count(*) FILTER (verdict AND NOT alerts) AS n_missed
    FROM limits LEFT JOIN replayed USING (low_percent, high_percent) GROUP BY ALL
"""
