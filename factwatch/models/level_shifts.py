"""Detection of sustained level shifts in daily campaign cost, as opposed to one-day faults."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from factwatch.functions.amounts import middle_of, coalesce_zero
from factwatch.functions.fences import select_without_pushdown
from factwatch.models.forecast import with_weekday_effect
from factwatch.operators.cost_checks import compute_campaign_totals
from factwatch.sources.workspace import materialize

# Minimum average agreement (0 to 1) between the days on each side of a shift and that side's level.
_MIN_AGREEMENT = 0.75


def level_shifts(
    costs: DataFrame, min_factor: float = 1.4, min_days: int = 7, window_days: int = 14
) -> DataFrame:
    """Return the start date of each level shift, with the typical daily cost before and after.

    After removing weekly seasonality, the median of up to `window_days` positive totals starting
    at each day is compared with the median of up to `window_days` before it. Each side requires
    `min_days`. Medians are robust to single faulty days. Several days around a true shift reach
    `min_factor`, so only the one that best separates the two levels is reported.

    A run of at least `min_days` consecutive loaded days with no cost is a zero level. The factor is
    0 for a shift to zero and null for a shift from zero.
    """
    daily_level = struct("data", "level")
    series = (
        with_weekday_effect(
            _get_positive_days(compute_campaign_totals(costs), min_days), date.max
        )
        .groupBy("campaign_id", "zero_before", "zero_after")
        .agg(sort_array(collect_list(daily_level)).alias("days"))
        .filter(size("days") >= min_days)
        .withColumns({"dates": col("days.data"), "levels": col("days.level")})
    )
    series = materialize(series.drop("days"), "levels")
    return _detect_positive_shifts(
        series, min_factor, min_days, window_days
    ).unionByName(_detect_zero_shifts(series, window_days))


def _get_positive_days(totals: DataFrame, min_days: int) -> DataFrame:
    """Return days with a positive `cost`, each with the nearest sustained-zero date on each side."""
    asc_window = Window.partitionBy("campaign_id").orderBy("data")
    desc_window = Window.partitionBy("campaign_id").orderBy(desc("data"))
    is_zero = coalesce_zero("total_custo") == 0
    runs = totals.withColumn("run", count_if(~is_zero).over(asc_window))
    is_sustained = (
        count_if(is_zero).over(Window.partitionBy("campaign_id", "run")) >= min_days
    )
    flagged = runs.withColumn("zero_day", when(is_zero & is_sustained, col("data")))
    return flagged.select(
        "campaign_id",
        "data",
        col("total_custo").cast("double").alias("cost"),
        F.max("zero_day").over(asc_window).alias("zero_before"),
        F.min("zero_day").over(desc_window).alias("zero_after"),
    ).filter(col("cost") > 0)


def _detect_zero_shifts(series: DataFrame, window_days: int) -> DataFrame:
    """Detect shifts from zero at the start of a positive series and to zero at its end."""

    def estimate_level(levels: Column) -> Column:
        return exp(middle_of(sort_array(F.slice(levels, 1, window_days))))

    def build_shift(
        shift_date: Column, level_before: Column, level_after: Column, direction: str
    ) -> Column:
        return struct(
            shift_date.alias("shift_date"),
            level_before.alias("level_before"),
            level_after.alias("level_after"),
            try_divide(level_after, level_before).alias("factor"),
            lit(direction).alias("direction"),
        )

    resume_date = when(col("zero_before").isNotNull(), get("dates", 0))
    shift_up = build_shift(resume_date, lit(0.0), estimate_level(col("levels")), "up")
    shift_down = build_shift(
        col("zero_after"), estimate_level(reverse("levels")), lit(0.0), "down"
    )
    return series.select("campaign_id", inline(array(shift_up, shift_down))).dropna(
        subset="shift_date"
    )


def _detect_positive_shifts(
    series: DataFrame, min_factor: float, min_days: int, window_days: int
) -> DataFrame:
    position = col("position")
    n_preceding = least(position, lit(window_days))
    daily_windows = select_without_pushdown(
        series.select("*", posexplode("dates").alias("position", "data")),
        "campaign_id",
        "data",
        "position",
        sort_array(F.slice("levels", position - n_preceding + 1, n_preceding)).alias(
            "earlier"
        ),
        sort_array(F.slice("levels", position + 1, window_days)).alias("later"),
    )
    level_delta = col("after") - col("before")

    def mean_normalized_level(levels_col: str) -> Column:
        """Average the levels after scaling and clamping them to 0 (old level) to 1 (new level)."""

        def add_normalized(acc: Column, level: Column) -> Column:
            normalized = try_divide(level - col("before"), level_delta)
            return acc + least(greatest(normalized, lit(0.0)), lit(1.0))

        return aggregate(levels_col, lit(0.0), add_normalized) / greatest(
            size(levels_col), lit(1)
        )

    large_shifts = (
        daily_windows.filter(least(size("earlier"), size("later")) >= min_days)
        .withColumns(
            {"before": middle_of(col("earlier")), "after": middle_of(col("later"))}
        )
        .filter(F.abs(level_delta) >= math.log(min_factor))
    )
    fit_scores = (1 - mean_normalized_level("earlier")).alias(
        "old_fit"
    ), mean_normalized_level("later").alias("new_fit")
    candidates = select_without_pushdown(
        large_shifts, "campaign_id", "data", "position", "before", "after", *fit_scores
    )
    separation = F.abs(level_delta) * (col("old_fit") + col("new_fit") - 1)
    neighbor_window = (
        Window.partitionBy("campaign_id")
        .orderBy("position")
        .rangeBetween(-min_days, min_days)
    )
    best_date = max_by("data", struct(separation, "data")).over(neighbor_window)
    return (
        candidates.filter(least("old_fit", "new_fit") >= _MIN_AGREEMENT)
        .withColumn("shift_date", best_date)
        .filter(col("data") == col("shift_date"))
        .select(
            "campaign_id",
            "shift_date",
            exp("before").alias("level_before"),
            exp("after").alias("level_after"),
            exp(level_delta).alias("factor"),
            when(level_delta > 0, "up").otherwise("down").alias("direction"),
        )
    )
