"""Log history reports: incidents, gap resolution and monthly scorecards.

All reports use the latest row for each log key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    lead,
    max_by,
    min_by,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from factwatch.functions.dates import real_date
from factwatch.functions.periods import LOOKBACK_DAYS
from factwatch.functions.status import (
    DATES_MISSING,
    HIGH,
    LOW,
    NEGATIVE,
    OK,
    ZERO,
    is_alert,
)
from factwatch.operators.log_merge import current_log
from factwatch.sources.schemas import TABLE_NAME_COLUMNS


def streaks(log: DataFrame) -> DataFrame:
    """Find each streak of consecutive alert days per table and platform, and its next OK day."""
    series_keys = [*TABLE_NAME_COLUMNS, "plataforma"]
    # Sort by date descending so that both columns are running aggregates.
    window = Window.partitionBy(*series_keys).orderBy(desc("data"))
    is_alerting = is_alert(col("status"))
    daily_log = _current_log_with_dates(log).withColumns(
        {
            # Gaps and islands: date plus running alert count is constant within a streak.
            "streak": unix_date("data") + count_if(is_alerting).over(window),
            "next_ok": F.min(when(col("status") == OK, col("data"))).over(window),
        }
    )
    return (
        daily_log.filter(is_alerting)
        .groupBy(*series_keys, "streak")
        .agg(
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            min_by("status", "data").alias("first_status"),
            sort_array(collect_set("status")).alias("statuses"),
            F.min("next_ok").alias("recovered_on"),
        )
        .drop("streak")
    )


def gap_outcomes(log: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Classify the outcome of each date that a table reported missing.

    A date is `healed` if a later run stopped reporting it while it was still in the lookback
    window, `aged_out` if it had left the window by then, and `open` if there is no later run.
    """
    reported_dates = collect_set(real_date(col("entry"))).alias("reported")
    next_run = lead("data").over(
        Window.partitionBy(*TABLE_NAME_COLUMNS).orderBy("data")
    )
    runs = (
        _current_log_with_dates(log)
        .withColumn("entry", explode_outer("datas_faltantes"))
        .groupBy(*TABLE_NAME_COLUMNS, "data")
        .agg(reported_dates)
        .withColumn("next_run", next_run)
    )
    cleared_on = max_by("next_run", "data")
    is_resolved = datediff(cleared_on, "missing_date") <= lookback_days
    outcome = (
        when(cleared_on.isNull(), "open")
        .when(is_resolved, "healed")
        .otherwise("aged_out")
    )
    return (
        runs.withColumn("missing_date", explode("reported"))
        .groupBy(*TABLE_NAME_COLUMNS, "missing_date")
        .agg(
            F.min("data").alias("first_reported"),
            F.max("data").alias("last_reported"),
            count("*").cast("int").alias("n_reports"),
            outcome.alias("outcome"),
            when(is_resolved, cleared_on).alias("healed_on"),
        )
    )


def scorecard(log: DataFrame) -> DataFrame:
    """Summarize each table by month: share of logged days with no alert or gap, alerts by type."""
    status = col("status")
    alert_types = {
        "n_zero": status == ZERO,
        "n_negative": status == NEGATIVE,
        "n_low": status == LOW,
        "n_high": status == HIGH,
        "n_other": ~status.isin(OK, ZERO, NEGATIVE, LOW, HIGH),
    }
    daily = (
        _current_log_with_dates(log)
        .groupBy(*TABLE_NAME_COLUMNS, "data")
        .agg(
            bool_or(is_alert(status)).alias("has_alert"),
            bool_or(col("status_date").eqNullSafe(DATES_MISSING)).alias("has_gap"),
            *(
                count_if(condition).alias(name)
                for name, condition in alert_types.items()
            ),
        )
    )
    is_clean = ~col("has_alert") & ~col("has_gap")
    return daily.groupBy(
        *TABLE_NAME_COLUMNS, trunc("data", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_days"),
        count_if("has_alert").cast("int").alias("n_alert_days"),
        count_if("has_gap").cast("int").alias("n_gap_days"),
        (count_if(is_clean) / count("*")).alias("clean_share"),
        *(F.sum(name).alias(name) for name in alert_types),
    )


def platform_incidents(log: DataFrame) -> DataFrame:
    """Count alerting tables and find their most common status, per day and platform with alerts.

    An incident is platform-wide if at least two of the platform's tables, and more than half of
    them, are alerting.
    """
    counts = (
        _current_log_with_dates(log)
        .dropna(subset="status")
        .groupBy("data", "plataforma", "status")
        .count()
    )
    is_alerting = is_alert(col("status"))
    most_frequent_first = struct(-col("count"), "status")
    n_alerting = col("n_alerting")
    return (
        counts.groupBy("data", "plataforma")
        .agg(
            F.sum("count").alias("n_tables"),
            F.sum(when(is_alerting, col("count"))).alias("n_alerting"),
            F.min(when(is_alerting, most_frequent_first))["status"].alias(
                "main_status"
            ),
        )
        .filter(n_alerting > 0)
        .withColumn(
            "is_platform_wide", (n_alerting >= 2) & (n_alerting * 2 > col("n_tables"))
        )
    )


def _current_log_with_dates(log: DataFrame) -> DataFrame:
    return current_log(log).withColumn("data", col("data").try_cast("date"))
