"""Checks that compare the intraday feed of spend ticks to the daily cost table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    date_add,
    greatest,
    lit,
    min_by,
    when,
)

from factwatch.functions.amounts import TOTAL, coalesce_zero, total
from factwatch.functions.dates import local_date
from factwatch.functions.periods import Period
from factwatch.functions.status import is_above
from factwatch.operators.cost_checks import campaign_lines
from factwatch.sources.facts import filter_valid_ticks


def reconcile_ticks(
    costs: DataFrame,
    ticks: DataFrame,
    period: Period,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Reconcile each campaign's daily total with the sum of its intraday ticks on that local date.

    A change in both feeds is real. A change only in the daily table indicates a bad load.
    """
    # A coarse filter on the stored column enables file skipping; the exact date filter follows.
    in_scan_range = (
        col("ts").cast("date").between(period.start, date_add(lit(period.end), 1))
    )
    tick_rows = (
        filter_valid_ticks(ticks.filter(in_scan_range & col("campaign_id").isNotNull()))
        .select("tick_id", "campaign_id", local_date(col("ts")).alias("data"), "amount")
        .filter(period.holds(col("data")))
        .distinct()
        .select("campaign_id", "data", "amount", lit(True).alias("is_tick"))
    )
    daily_rows = campaign_lines(costs, period).select(
        "campaign_id", "data", "amount", lit(False).alias("is_tick")
    )
    daily_total = total(when(~col("is_tick"), col("amount")))
    tick_total = total(when(col("is_tick"), col("amount")))
    daily = coalesce_zero(daily_total)
    intraday = coalesce_zero(tick_total)
    is_close = (
        F.abs(daily - intraday) <= greatest(F.abs(daily), F.abs(intraday)) * tolerance
    )
    outcome = (
        when(~bool_or("is_tick"), "only_daily")
        .when(bool_and("is_tick"), "only_ticks")
        .when(is_close, "agree")
        .otherwise("differ")
    )
    return (
        daily_rows.union(tick_rows)
        .groupBy("campaign_id", "data")
        .agg(
            daily_total.alias("daily_total"),
            tick_total.alias("tick_total"),
            outcome.alias("outcome"),
        )
    )


def find_first_overruns(
    ticks: DataFrame, totals: DataFrame, high_percent: int | Decimal
) -> DataFrame:
    """Find when each campaign's daily running total first exceeds its threshold.

    Expects deduplicated ticks. A single running sum per day would put all of the busiest
    campaign's ticks for that day in one task. To avoid this skew, the sum runs over the day's
    86,400 one-second buckets, then over individual timestamps (at most a million per second) only
    in the buckets where the threshold could be crossed.
    """
    keys = ["campaign_id", "data"]
    previous_totals = totals.filter(col("total_custo") > 0).select(
        "campaign_id",
        date_add("data", 1).alias("data"),
        col("total_custo").alias("previous_total"),
    )
    since_midnight = col("ts") - col("data").cast("timestamp_ntz")
    ticks = ticks.withColumn("second", since_midnight.cast("long"))

    def exceeds_threshold(running_total: Column) -> Column:
        return is_above(running_total, col("previous_total"), high_percent)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        ticks.groupBy(*keys, "second")
        .agg(total().alias("net"), total(greatest("amount", lit(0))).alias("gross"))
        .join(previous_totals, keys)
        .withColumn(
            "opening", coalesce_zero(F.sum("net").over(preceding_window)).cast(TOTAL)
        )
        .withColumn(
            "peak",
            coalesce_zero(F.max(col("opening") + col("net")).over(preceding_window)),
        )
        .filter(
            exceeds_threshold(col("opening") + col("gross"))
            & ~exceeds_threshold(col("peak"))
        )
    )
    running_sum = F.sum("amount").over(
        Window.partitionBy(*keys, "second").orderBy("ts")
    )
    return (
        ticks.groupBy(*keys, "second", "ts")
        .agg(total().alias("amount"))
        .join(candidates, [*keys, "second"])
        .withColumn("running_total", (col("opening") + running_sum).cast(TOTAL))
        .filter(exceeds_threshold(col("running_total")))
        .groupBy(*keys, "previous_total")
        .agg(
            F.min("ts").alias("crossed_at"),
            min_by("running_total", "ts").alias("running_total"),
        )
    )
