"""The missing-dates check: find calendar dates with no rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from factwatch.functions.periods import (
    LOOKBACK_DAYS,
    Period,
    get_lookback_start,
    local_yesterday,
)
from factwatch.operators.calendars import build_calendars, with_gap_columns
from factwatch.sources.facts import FactTable


def expected_dates(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per date in the period, in a `data` column."""
    offsets = spark.range((period.end - period.start).days + 1)
    return offsets.select(
        date_add(lit(period.start), col("id").cast("int")).alias("data")
    )


def missing_dates(facts: FactTable, period: Period) -> DataFrame:
    """Return one row per date in the period on which the table has no rows."""
    expected = expected_dates(facts.rows.sparkSession, period)
    observed = facts.dates(period).distinct()
    return expected.join(observed, "data", "left_anti").select("data", *facts.labels())


def gap_record(
    facts: FactTable,
    period: Period,
    run_time: datetime | str | None = None,
    reprocess: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize a table's missing dates in a single record, even if the table is empty.

    A regular run checks the period and its lookback, and dates the record yesterday in local time.
    A reprocessing run checks only the period, and uses its start as the record date.
    """
    check_period = Period(
        get_lookback_start(period.start, lookback_days, reprocess), period.end
    )
    record_date = period.start if reprocess else local_yesterday(run_time)
    record = build_calendars(facts.dates(check_period), []).select(
        lit(str(record_date)).alias("data"), *facts.labels(), "outages"
    )
    return with_gap_columns(record, lit(check_period.start), lit(check_period.end))
