"""Coverage and freshness checks: table, platform and campaign outages, and stale tables."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)

from factwatch.functions.amounts import middle_of, coalesce_zero
from factwatch.functions.dates import timestamp_ntz_literal
from factwatch.functions.fences import let
from factwatch.functions.periods import LOOKBACK_DAYS, Period, local_yesterday
from factwatch.functions.platforms import is_listed
from factwatch.functions.status import is_alert
from factwatch.operators.calendars import (
    GAP_COLUMNS,
    build_calendars,
    missing_dates_between,
    outages_within,
    with_gap_columns,
)
from factwatch.operators.totals import (
    daily_totals,
    daily_summary,
    with_previous_day,
    with_status,
)
from factwatch.sources.facts import checked_lines, filter_by_period, with_amount

PASS = "pass"


def outage_ranges(costs: DataFrame, register: DataFrame, period: Period) -> DataFrame:
    """Return each registered table's maximal ranges of consecutive missing dates in the period."""
    outages = inline(outages_within(lit(period.start), lit(period.end)))
    return (
        register.join(
            build_calendars(filter_by_period(costs, period), ["source_id"]),
            "source_id",
            "left",
        )
        .select("source_id", outages)
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .withColumn("is_open", col("gap_end") == period.end)
    )


def outage_costs(
    costs: DataFrame, register: DataFrame, period: Period, baseline_days: int = 7
) -> DataFrame:
    """Estimate the unreported spend for each outage of a registered table.

    `usual_total` is the median total of the last `baseline_days` loaded days before the outage,
    within the period or its lookback. If there are none, it falls back to the first loaded days
    after the outage, then to null. An outage with `is_open` set may indicate a retired table.
    """
    checked_amount = when(is_listed(col("plataforma")), col("amount"))
    lines = with_amount(filter_by_period(costs, period.looking_back(LOOKBACK_DAYS)))
    day_struct = struct("data", coalesce_zero("total_custo").alias("total"))
    histories = (
        daily_totals(lines.withColumn("amount", checked_amount), ["source_id"])
        .groupBy("source_id")
        .agg(sort_array(collect_list(day_struct)).alias("days"))
    )
    prior_days = reverse(F.filter("days", lambda day: day["data"] < col("gap_start")))
    nearest_days = when(
        col("days")[0]["data"] < col("gap_start"), prior_days
    ).otherwise(col("days"))
    baseline = sort_array(F.slice(nearest_days["total"], 1, baseline_days))
    median = col("usual_total").cast("double")
    return (
        outage_ranges(costs, register, period)
        .join(histories, "source_id", "left")
        .withColumn("usual_total", let(baseline, middle_of))
        .withColumn(
            "estimated_cost", when(median < 0, 0.0).otherwise(median) * col("n_days")
        )
        .drop("days")
    )


def silent_platforms(
    costs: DataFrame, period: Period, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find the dates on which a table has rows but lacks a platform seen in its lookback.

    Neither standard check detects this: the date is not missing, and there is no total to check.
    """
    series_keys = ["source_id", "plataforma"]
    totals = daily_totals(
        checked_lines(costs, period.looking_back(lookback_days)), series_keys
    )
    next_seen = lead("data").over(Window.partitionBy(*series_keys).orderBy("data"))
    gap_end = least(
        date_sub(next_seen, 1), date_add("data", lookback_days), lit(period.end)
    )
    gaps = totals.select(
        *series_keys,
        col("data").alias("last_seen"),
        col("total_custo").alias("last_total"),
        greatest(date_add("data", 1), lit(period.start)).alias("first"),
        gap_end.alias("last"),
    )
    first, last = col("first"), col("last")
    loaded_days = array_except(
        sequence(first, last), missing_dates_between(first, last)
    )
    days_silent = datediff("data", "last_seen").alias("days_silent")
    return (
        gaps.filter(first <= last)
        .join(
            build_calendars(filter_by_period(costs, period), ["source_id"]), "source_id"
        )
        .withColumn("data", explode(loaded_days))
        .select(*series_keys, "data", "last_seen", days_silent, "last_total")
    )


def campaign_gaps(costs: DataFrame, campaigns: DataFrame, period: Period) -> DataFrame:
    """Find the planned dates in the period on which each campaign has no rows.

    `n_unplanned` counts the dates with rows outside the campaign's planned range.
    """
    start = greatest("start_date", lit(period.start))
    end = least("end_date", lit(period.end))
    calendars = build_calendars(filter_by_period(costs, period), ["campaign_id"])
    coverage = campaigns.join(calendars, "campaign_id", "left").withColumns(
        {
            "n_expected": greatest(datediff(end, start) + 1, lit(0)),
            "n_present": coalesce_zero(array_size("present")),
        }
    )
    n_unplanned = col("n_present") - (col("n_expected") - col("qtd"))
    return with_gap_columns(coverage, start, end).select(
        "campaign_id", "n_expected", *GAP_COLUMNS, n_unplanned.alias("n_unplanned")
    )


def compute_freshness(
    costs: DataFrame, register: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute how many days each registered table lags local yesterday at the given UTC time.

    Null and future dates do not count toward freshness.
    """
    expected_date = local_yesterday(as_of)
    latest = (
        costs.filter(col("loaded_at") <= timestamp_ntz_literal(as_of))
        .groupBy("source_id")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.max(when(col("data") <= expected_date, col("data"))).alias("last_date"),
        )
    )
    return (
        register.select("source_id")
        .join(latest, "source_id", "left")
        .withColumn("days_behind", datediff(lit(expected_date), "last_date"))
        .withColumn("is_stale", ~col("days_behind").eqNullSafe(0))
    )


def table_verdicts(
    costs: DataFrame,
    register: DataFrame,
    period: Period,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return a verdict for every enabled table and date in the period, with or without rows.

    The order of precedence is `day_missing`, `cost_alert`, `recent_gap`, `pass`. Dates before the
    period do not count as missing, and the default platforms and thresholds apply.
    """
    summary = daily_summary(
        filter_by_period(costs, period.looking_back(1)), ["source_id"]
    )
    # Repartition by table once so the comparison and the alert count share a shuffle.
    by_table = summary.repartition("source_id")
    statuses = with_status(with_previous_day(by_table, ["source_id", "plataforma"]))
    has_alert = col("plataforma").isNotNull() & is_alert(col("status"))
    alert_counts = statuses.groupBy("source_id", "data").agg(
        count_if(has_alert).alias("n_alerts")
    )

    date_spine = explode(sequence(lit(period.start), lit(period.end))).alias("data")
    expected = register.filter("enabled").select("source_id", date_spine)
    is_missing = col("n_alerts").isNull()
    lookback_window = (
        Window.partitionBy("source_id").orderBy("data").rowsBetween(-lookback_days, 0)
    )
    n_missing = count_if(is_missing).over(lookback_window)
    verdict = (
        when(is_missing, "day_missing")
        .when(col("n_alerts") > 0, "cost_alert")
        .when(col("n_missing") > 0, "recent_gap")
        .otherwise(PASS)
    )
    return (
        expected.join(alert_counts, ["source_id", "data"], "left")
        .withColumn("n_missing", n_missing.cast("int"))
        .withColumns(
            {"n_alerts": coalesce_zero("n_alerts").cast("int"), "verdict": verdict}
        )
    )
