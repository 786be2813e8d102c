"""Checks over the register's consolidation hierarchy, in which each table feeds its parent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    date_add,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from factwatch.functions.amounts import coalesce_zero
from factwatch.functions.periods import Period
from factwatch.functions.status import HIGH, is_alert
from factwatch.operators.calendars import build_calendars, missing_dates_between
from factwatch.operators.chains import find_cycles, get_parent_links, roll_up
from factwatch.operators.totals import daily_totals, with_previous_day, with_status
from factwatch.sources.facts import checked_lines, filter_by_period

_SERIES_KEYS = ["source_id", "plataforma"]


def consolidated_check(costs: DataFrame, register: DataFrame) -> DataFrame:
    """Run the cost check on each registered table, rolled up with all of its descendants."""
    table_totals = daily_totals(checked_lines(costs), _SERIES_KEYS).select(
        "source_id",
        "data",
        "plataforma",
        lit(1).cast("long").alias("n_tables"),
        "total_custo",
    )
    totals = roll_up(
        table_totals, register, find_cycles(register), ["n_tables", "total_custo"]
    )
    return with_status(with_previous_day(totals, _SERIES_KEYS))


def alert_origins(costs: DataFrame, register: DataFrame) -> DataFrame:
    """Attribute each alert on a parent table to the top contributor in its rollup.

    This is the member with the largest increase in its own cost for abnormal growth, and the
    largest decrease for any other alert. A member with no rows is treated as dropping to zero.
    Ties are broken by shortest distance, then smallest id.
    """
    change = coalesce_zero("total_custo") - coalesce_zero("previous_total")

    def build_candidate(rank: Column) -> Column:
        member = col("source_id").alias("member")
        return struct(rank.alias("rank"), lit(0).alias("distance"), member)

    changes = _compute_table_daily_changes(costs).withColumns(
        {"riser": build_candidate(-change), "faller": build_candidate(change)}
    )
    sum_cols = ["total_custo", "previous_total", "n_tables"]
    totals = roll_up(
        changes, register, find_cycles(register), sum_cols, ["riser", "faller"]
    )
    parents = (
        register.filter(col("parent_id") != col("source_id"))
        .select("parent_id")
        .distinct()
    )
    is_high = col("status") == HIGH
    origin = when(is_high, col("riser")).otherwise(col("faller"))
    return (
        with_status(totals.filter(col("n_tables") > 0))
        .filter(is_alert(col("status")))
        .join(parents.toDF("source_id"), "source_id")
        .select(
            "source_id",
            "data",
            "plataforma",
            "total_custo",
            "previous_total",
            origin["member"].alias("origin_id"),
            origin["distance"].alias("distance"),
            when(is_high, -origin["rank"])
            .otherwise(origin["rank"])
            .alias("origin_change"),
            "status",
        )
    )


def downstream_gaps(costs: DataFrame, register: DataFrame, period: Period) -> DataFrame:
    """Find the dates on which a table is incomplete because an upstream table has no rows.

    Each row names the nearest such upstream table. An upstream table is expected to have data
    every day, starting from its first date with rows in the period.
    """
    cycles = find_cycles(register)
    missing_dates = explode(
        missing_dates_between(array_min("present"), lit(period.end))
    )
    gaps = (
        build_calendars(filter_by_period(costs, period), ["source_id"])
        .join(get_parent_links(register), "source_id")
        .join(cycles, "source_id", "left")
        .withColumn("data", missing_dates)
    )
    # In a cycle, a table's own gap propagates back to it. It ranks after gaps from the rest of the
    # cycle, but may rank before gaps from outside it, so the two kinds are tracked separately.
    in_cycle = col("head").isNotNull()
    upstream = struct(lit(1).alias("distance"), col("source_id").alias("member"))
    parent_gaps = gaps.select(
        col("parent_id").alias("source_id"),
        "data",
        lit(1).cast("long").alias("n_gaps"),
        when(in_cycle, upstream).alias("inside"),
        when(~in_cycle, upstream).alias("outside"),
    )
    own_gaps = gaps.filter(in_cycle).select("source_id", "data", lit(1).alias("n_own"))
    cycle_peer = when(col("inside.member") != col("source_id"), col("inside"))
    nearest = least(cycle_peer, col("outside"))
    return (
        roll_up(parent_gaps, register, cycles, ["n_gaps"], ["inside", "outside"])
        .join(own_gaps, ["source_id", "data"], "left")
        .select(
            "source_id",
            "data",
            (col("n_gaps") - coalesce_zero("n_own")).alias("n_feeders"),
            nearest["member"].alias("nearest_feeder"),
            nearest["distance"].alias("distance"),
        )
        .filter(col("n_feeders") > 0)
    )


def _compute_table_daily_changes(costs: DataFrame) -> DataFrame:
    """Return each table's own current and previous-day totals per platform.

    Also emits a row for the first day without data, with `n_tables` set to 0 instead of 1.
    """

    def build_row(
        day: Column, current: Column, previous: Column, n_tables: int
    ) -> Column:
        totals = current.alias("total_custo"), previous.alias("previous_total")
        return struct(
            day.alias("data"), *totals, lit(n_tables).cast("long").alias("n_tables")
        )

    day = col("data")
    next_day = date_add("data", 1)
    cost = col("total_custo")
    loaded_row = build_row(day, cost, col("previous_total"), 1)
    gap_row = build_row(next_day, lit(None), cost, 0)
    rows = when(col("goes_on"), array(loaded_row)).otherwise(array(loaded_row, gap_row))
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("data")
    return (
        with_previous_day(
            daily_totals(checked_lines(costs), _SERIES_KEYS), _SERIES_KEYS
        )
        .withColumn("goes_on", lead("data").over(series_window) == next_day)
        .select(*_SERIES_KEYS, inline(rows))
    )
