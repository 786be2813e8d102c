"""Filters for selecting alerts from the check log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factwatch.functions.periods import parse_date
from factwatch.functions.status import is_alert


def filter_by_day(log: DataFrame, day: date | str | None = None) -> DataFrame:
    """Return the log rows for `day`, defaulting to the latest `data` in the entire log."""
    target_date = (
        log.select(F.max("data")).scalar() if day is None else str(parse_date(day))
    )
    return log.filter(col("data") == target_date)


def filter_alerts(log: DataFrame) -> DataFrame:
    """Return the rows with an alert status. Missing dates alone do not trigger an alert."""
    return log.filter(is_alert(col("status")))
