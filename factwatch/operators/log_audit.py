"""Log audits: completeness, internal consistency and reconciliation with the fact data."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_sub,
    explode,
    getbit,
    lag,
    lit,
    struct,
    when,
)

from factwatch.functions.amounts import numeric_amount, coalesce_zero
from factwatch.functions.periods import Period
from factwatch.functions.platforms import LISTED_PLATFORMS
from factwatch.functions.status import OK, date_status, is_alert, status
from factwatch.operators.log_merge import current_log, invalid_key_reason
from factwatch.operators.totals import day_over_day
from factwatch.sources.facts import checked_lines
from factwatch.sources.schemas import LOG_KEY, TABLE_NAME_COLUMNS


def unlogged(
    costs: DataFrame, register: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Find platforms that have checked lines but no log row, per enabled table and day.

    `whole_day` is true if the table has no log rows at all for that day.
    """
    platforms = lit(sorted(LISTED_PLATFORMS))
    # Encode each day's platforms as a bitmask; all unlisted platforms share bit 0.
    bit_index = coalesce_zero(array_position(platforms, col("plataforma"))).cast("int")
    platform_mask = bit_or(call_function("shiftleft", lit(1), bit_index))
    logged = (
        log.filter(col("data").between(str(period.start), str(period.end)))
        .groupBy(*TABLE_NAME_COLUMNS, col("data").alias("day_text"))
        .agg(platform_mask.alias("logged"))
    )
    loaded = (
        checked_lines(costs, period)
        .groupBy("source_id", "data")
        .agg(platform_mask.alias("loaded"))
        .join(
            register.filter("enabled").select("source_id", *TABLE_NAME_COLUMNS),
            "source_id",
        )
        .withColumn("day_text", col("data").cast("string"))
    )
    missing_mask = col("loaded").bitwiseAND(bitwise_not(coalesce_zero("logged")))
    missing = F.filter(platforms, lambda _, index: getbit(missing_mask, index + 1) == 1)
    is_whole_day = col("logged").isNull()
    return (
        loaded.join(logged, [*TABLE_NAME_COLUMNS, "day_text"], "left")
        .filter(missing_mask != 0)
        .select(
            "source_id",
            "data",
            missing.alias("plataformas"),
            is_whole_day.alias("whole_day"),
        )
    )


def contradictions(log: DataFrame, tolerance: Decimal = Decimal("0.5")) -> DataFrame:
    """Find inconsistent columns in the current log, returning one row per log row and `problem`.

    Stored totals are rounded, so the percent change may be off by `tolerance` percentage points.
    """
    current, previous, percent = (
        numeric_amount(col(name))
        for name in ("total_custo", "total_custo_dia_anterior", "diferenca_percentual")
    )
    expects_percent = current.isNotNull() & (previous != 0).eqNullSafe(True)
    # Multiply through by the previous total to avoid division rounding errors at the threshold.
    mismatch = (
        F.abs(percent * previous - (current - previous) * 100)
        > F.abs(previous) * tolerance
    )
    n_missing = col("qtd")
    status_date_matches = col("status_date").eqNullSafe(date_status(n_missing))
    checks = {
        "status": ~col("status").eqNullSafe(status(current, previous)),
        "percent": (percent.isNotNull() != expects_percent)
        | (expects_percent & mismatch),
        "count": ~(n_missing == array_size("datas_faltantes")).eqNullSafe(True),
        "status_date": n_missing.isNotNull() & ~status_date_matches,
    }
    problems = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        current_log(log)
        .select(*LOG_KEY, explode(problems).alias("problem"), "created_at")
        .filter(col("problem").isNotNull())
    )


def revisions(log: DataFrame, staged: DataFrame) -> DataFrame:
    """Find status changes between consecutive runs for each valid log key.

    `revision` is `withdrawn` if an alert became OK, `raised` if a non-alert became an alert, and
    `changed` otherwise. A staged row sorts after a log row with the same timestamp.
    """
    runs = log.withColumn("is_staged", lit(False)).unionByName(
        staged.withColumn("is_staged", lit(True))
    )
    run_cols = ["created_at", "is_staged", "status"]
    previous_run = lag(struct(*run_cols)).over(
        Window.partitionBy(*LOG_KEY).orderBy(*run_cols)
    )
    previous_status = col("before.status")
    current_status = col("status")
    revision = (
        when(is_alert(previous_status) & (current_status == OK), "withdrawn")
        .when(~is_alert(previous_status) & is_alert(current_status), "raised")
        .otherwise("changed")
    )
    # Deduplicate before the shuffle so that each key's window has one row per run.
    return (
        runs.filter(invalid_key_reason().isNull())
        .select(*LOG_KEY, *run_cols)
        .distinct()
        .withColumn("before", previous_run)
        .filter(col("before").isNotNull() & ~previous_status.eqNullSafe(current_status))
        .select(
            *LOG_KEY,
            previous_status.alias("earlier_status"),
            current_status.alias("later_status"),
            col("before.created_at").alias("earlier_run"),
            col("created_at").alias("later_run"),
            revision.alias("revision"),
        )
    )


def reconcile_with_facts(
    log: DataFrame,
    register: DataFrame,
    costs: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Compare the current log rows of registered tables with results recomputed from the facts.

    `outcome` is the first match among `facts_gone`, `status_changed`, `total_changed` and
    `close`.
    """
    # Only the logged date range and the day before it need to be aggregated.
    logged_date = col("data").try_cast("date")
    start_date, end_date = log.agg(
        date_sub(F.min(logged_date), 1).cast("string"),
        F.max(logged_date).cast("string"),
    ).first()
    lines = checked_lines(costs).filter(col("data").between(start_date, end_date))
    facts = day_over_day(lines, ["source_id", "plataforma"]).select(
        "source_id",
        col("data").cast("string"),
        "plataforma",
        F.round("total_custo", 2).alias("fact_total"),
        col("status").alias("fact_status"),
    )
    joined = (
        current_log(log)
        .withColumnsRenamed({"total_custo": "logged_total", "status": "logged_status"})
        .join(
            register.select("source_id", *TABLE_NAME_COLUMNS), list(TABLE_NAME_COLUMNS)
        )
        .join(facts, ["source_id", "data", "plataforma"], "left")
    )
    logged = col("logged_total")
    fact = col("fact_total")
    within_tolerance = (
        F.abs(logged.try_cast("decimal(36,12)") - fact) <= F.abs(fact) * tolerance
    )
    outcome = (
        when(col("fact_status").isNull(), "facts_gone")
        .when(~col("logged_status").eqNullSafe(col("fact_status")), "status_changed")
        .when(within_tolerance | (logged.isNull() & fact.isNull()), "close")
        .otherwise("total_changed")
    )
    result_cols = "logged_total", "logged_status", "fact_total", "fact_status"
    return joined.select(*LOG_KEY, *result_cols, outcome.alias("outcome"))
