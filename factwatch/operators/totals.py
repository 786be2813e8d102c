"""Daily aggregation and previous-value lookups, the first two steps of most checks.

Lines are partially aggregated before any shuffle. Each window partition over the totals then has
one row per calendar day, regardless of how many lines its key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_add, datediff, explode, lag, lit, when

from factwatch.functions.amounts import text_amount, total
from factwatch.functions.platforms import listed_or_null
from factwatch.functions.status import STANDARD_LIMITS, Limits, status
from factwatch.sources.facts import filter_by_period

PREVIOUS_TOTAL = {"previous_total": "total_custo"}


def daily_totals(
    lines: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `total_custo` and any additional aggregates per key and `data`."""
    return lines.groupBy(*keys, "data").agg(*agg_exprs, total().alias("total_custo"))


def daily_summary(
    costs: DataFrame, keys: Sequence[str] = (), *agg_exprs: Column
) -> DataFrame:
    """Aggregate costs per key, day and listed platform, grouping the rest under a null platform.

    One scan serves both standard checks: a day is present if it has any row in the summary.
    """
    platform = listed_or_null(col("plataforma")).alias("plataforma")
    total_cost = total(text_amount(col("custo"))).alias("total_custo")
    return (
        filter_by_period(costs)
        .groupBy(*keys, "data", platform)
        .agg(total_cost, *agg_exprs)
    )


def with_previous_row(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous_date` and `previous_total` from each key's preceding row in date order."""
    window = Window.partitionBy(*keys).orderBy("data")
    return totals.withColumns(
        {
            "previous_date": lag("data").over(window),
            "previous_total": lag("total_custo").over(window),
        }
    )


def with_previous_day(
    totals: DataFrame, keys: Sequence[str], columns: Mapping[str, str] = PREVIOUS_TOTAL
) -> DataFrame:
    """Add values from the previous calendar day, or null if the key has no row for that day.

    `columns` maps each new column name to the source column to lag.
    """
    window = Window.partitionBy(*keys).orderBy("data")
    is_consecutive = datediff("data", lag("data").over(window)) == 1
    return totals.withColumns(
        {
            name: when(is_consecutive, lag(src).over(window))
            for name, src in columns.items()
        }
    )


def explode_day_offsets(rows: DataFrame) -> DataFrame:
    """Emit each row for its own date (`days_later` = 0) and for the next day (`days_later` = 1).

    Unlike a lag, this lets day-over-day comparisons include keys that have just disappeared.
    """
    exploded = rows.withColumn("days_later", explode(lit([0, 1])))
    return exploded.withColumn("data", date_add("data", "days_later"))


def value_at_day_offset(day_offset: int, value: Column) -> Column:
    """Select the current (0) or previous (1) day's value from `explode_day_offsets` output."""
    return when(col("days_later") == day_offset, value)


def with_status(totals: DataFrame, limits: Limits = STANDARD_LIMITS) -> DataFrame:
    """Add a `status` column by comparing `total_custo` with `previous_total`."""
    status_expr = status(col("total_custo"), col("previous_total"), limits)
    return totals.withColumn("status", status_expr)


def day_over_day(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's daily total, previous-day total and comparison status."""
    return with_status(with_previous_day(daily_totals(lines, keys), keys))
