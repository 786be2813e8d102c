"""Cost baselines that are more robust than the previous day's total.

The last-good check and sigma clipping are inherently sequential. They fold over an array of each
campaign's daily totals, with one entry per day regardless of line count, entirely in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    datediff,
    forall,
    get,
    greatest,
    inline_outer,
    last,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from factwatch.functions.amounts import TOTAL, middle_of
from factwatch.functions.fences import let
from factwatch.functions.periods import Period
from factwatch.functions.status import OK, status
from factwatch.operators.cost_checks import compute_campaign_totals
from factwatch.operators.totals import daily_totals
from factwatch.sources.facts import checked_lines

# Prevents floating-point error from dropping a total that is exactly on the clipping threshold.
_CLIP_TOLERANCE = 1 + 1e-12


def weekday_median_check(costs: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Check daily totals per table and platform against the same weekday's recent median."""
    group_keys = ["source_id", "plataforma"]
    weekday_window = (
        Window.partitionBy(*group_keys, weekday("data"))
        .orderBy(unix_date("data"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    previous_totals = sort_array(collect_list("total_custo").over(weekday_window))
    return (
        daily_totals(checked_lines(costs), group_keys)
        .withColumn("earlier", previous_totals)
        .withColumns(
            {"n_weeks": size("earlier"), "baseline": middle_of(col("earlier"))}
        )
        .withColumn("status", status(col("total_custo"), col("baseline")))
        .drop("earlier")
    )


def last_good_check(costs: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Check each campaign day against the most recent passing day within `max_age_days`.

    A failing day never becomes the baseline, and a sustained level shift is accepted once the
    previous baseline expires.
    """

    def null_if_expired(
        value: Column, baseline_date: Column, check_date: Column
    ) -> Column:
        return when(datediff(check_date, baseline_date) <= max_age_days, value)

    def build_state(last_good: Column, failed_dates: Column) -> Column:
        return struct(last_good.alias("good"), failed_dates.alias("failed"))

    def update_state(acc: Column, day: Column) -> Column:
        last_good = acc["good"]
        failed_dates = acc["failed"]
        baseline = null_if_expired(
            last_good["total_custo"], last_good["data"], day["data"]
        )
        return when(
            status(day["total_custo"], baseline) == OK, build_state(day, failed_dates)
        ).otherwise(build_state(last_good, array_append(failed_dates, day["data"])))

    entry = struct("data", "total_custo")
    null_entry = lit(None).cast(
        f"struct<data date, total_custo {TOTAL.simpleString()}>"
    )
    empty_dates = array().cast("array<date>")
    campaign_days = (
        compute_campaign_totals(costs)
        .groupBy("campaign_id")
        .agg(sort_array(collect_list(entry)).alias("days"))
        .withColumn(
            "failed",
            aggregate("days", build_state(null_entry, empty_dates), update_state)[
                "failed"
            ],
        )
        .select("campaign_id", inline_outer("days"), "failed")
        .withColumn("passed", when(~array_contains("failed", col("data")), entry))
    )
    preceding_window = (
        Window.partitionBy("campaign_id")
        .orderBy("data")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_good = col("good")
    check_date = col("data")
    return (
        campaign_days.withColumn(
            "good", last("passed", ignorenulls=True).over(preceding_window)
        )
        .select(
            "campaign_id",
            "data",
            "total_custo",
            null_if_expired(last_good["data"], last_good["data"], check_date).alias(
                "baseline_date"
            ),
            null_if_expired(
                last_good["total_custo"], last_good["data"], check_date
            ).alias("baseline"),
        )
        .withColumn("status", status(col("total_custo"), col("baseline")))
    )


def clipped_bands(
    costs: DataFrame, period: Period, n_sigma: float = 3.0, min_days: int = 7
) -> DataFrame:
    """Compute each campaign's sigma-clipped mean and standard deviation of positive daily totals.

    Totals more than `n_sigma` sample standard deviations from the mean are removed iteratively
    until no outliers remain. `n_rounds` counts the iterations that removed at least one total.
    """

    def build_state(inliers: Column, n_passes: Column, has_converged: Column) -> Column:
        return struct(
            inliers.alias("kept"),
            n_passes.alias("n_passes"),
            has_converged.alias("is_final"),
        )

    def clip_once(acc: Column, _: Column) -> Column:
        inliers, n_passes = acc["kept"], acc["n_passes"]

        def remove_outliers(stats: Column) -> Column:
            def is_inlier(value: Column) -> Column:
                return (
                    F.abs(value - stats["mean"])
                    <= stats["sd"] * n_sigma * _CLIP_TOLERANCE
                )

            return when(
                forall(inliers, is_inlier), build_state(inliers, n_passes, lit(True))
            ).otherwise(
                build_state(F.filter(inliers, is_inlier), n_passes + 1, lit(False))
            )

        return when(acc["is_final"], acc).otherwise(
            let(_mean_and_stddev(inliers), remove_outliers)
        )

    totals = (
        compute_campaign_totals(costs, period)
        .filter(col("total_custo") > 0)
        .groupBy("campaign_id")
        .agg(
            sort_array(collect_list(col("total_custo").cast("double"))).alias("totals")
        )
        .filter(size("totals") >= min_days)
    )
    # Every iteration but the last removes a total, so one iteration per total ensures convergence.
    final_state = aggregate(
        "totals", build_state(col("totals"), lit(0), lit(False)), clip_once
    )
    bands = totals.withColumn("band", final_state).withColumn(
        "spread", _mean_and_stddev(col("band.kept"))
    )
    return bands.select(
        "campaign_id",
        size("totals").alias("n_days"),
        size("band.kept").alias("n_kept"),
        col("band.n_passes").alias("n_rounds"),
        col("spread.mean").alias("mean_cost"),
        col("spread.sd").alias("sd_cost"),
    )


def _mean_and_stddev(values: Column) -> Column:
    """Return the `mean` and sample `sd` of a sorted array. `sd` is exactly 0 for equal values."""
    pivot = get(values, shiftright(size(values), 1))
    n_values = size(values)
    shifted_sum = aggregate(values, lit(0.0), lambda acc, x: acc + (x - pivot))

    def build_stats(mean: Column) -> Column:
        sum_of_squares = aggregate(
            values, lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2)
        )
        sd = sqrt(sum_of_squares / greatest(n_values - 1, lit(1)))
        return struct(mean.alias("mean"), sd.alias("sd"))

    return let(pivot + try_divide(shifted_sum, n_values), build_stats)
