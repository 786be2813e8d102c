"""Data profiling with mergeable sketches: tasks shuffle a small summary per group, not raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
)

from factwatch.functions.periods import LOOKBACK_DAYS, Period
from factwatch.operators.cost_checks import campaign_lines
from factwatch.operators.totals import daily_totals, with_previous_day
from factwatch.sources.facts import checked_lines

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_COST_ACCURACY = 1_000
_RATIO_ACCURACY = 10_000

# With this many counters, a campaign's count error is below 0.4% of its group's line count.
_TRACKED_CAMPAIGNS = 1_000


def active_campaigns(
    costs: DataFrame, period: Period, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct campaigns per platform for each day and its lookback window."""
    sketches = (
        checked_lines(costs, period.looking_back(lookback_days))
        .groupBy("plataforma", "data")
        .agg(hll_sketch_agg("campaign_id", _HLL_BITS).alias("sketch"))
    )
    window = Window.partitionBy("plataforma").orderBy(unix_date("data"))
    lookback = window.rangeBetween(-lookback_days, 0)
    return sketches.select(
        "plataforma",
        "data",
        hll_sketch_estimate("sketch").alias("day_campaigns"),
        hll_sketch_estimate(hll_union_agg("sketch").over(lookback)).alias(
            "window_campaigns"
        ),
    ).filter(period.holds(col("data")))


def line_cost_quantiles(costs: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of line costs per day and platform.

    An incorrect unit or currency shifts all three together.
    """
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    amount = col("amount").cast("double")
    quantiles = percentile_approx(amount, list(percentiles.values()), _COST_ACCURACY)
    return (
        checked_lines(costs)
        .groupBy("data", "plataforma")
        .agg(
            count("amount").alias("n_amounts"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
        .filter(col("n_amounts") > 0)
    )


def ratio_limits(costs: DataFrame, tail_fraction: float = 0.01) -> DataFrame:
    """Estimate lower and upper bounds for campaigns' day-over-day cost ratios, per platform.

    About `tail_fraction` of the ratios fall beyond each bound. A ratio is included only if both
    totals are positive.
    """
    series_keys = ["plataforma", "campaign_id"]
    current = col("total_custo")
    previous = col("previous_total")
    ratio = current.cast("double") / previous.cast("double")
    bounds = percentile_approx(
        ratio, [tail_fraction, 1 - tail_fraction], _RATIO_ACCURACY
    )
    return (
        with_previous_day(daily_totals(campaign_lines(costs), series_keys), series_keys)
        .filter((current > 0) & (previous > 0))
        .groupBy("plataforma")
        .agg(
            count("*").alias("n_ratios"),
            bounds[0].alias("low_factor"),
            bounds[1].alias("high_factor"),
        )
    )


def heavy_campaigns(costs: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Find campaigns with at least `min_share` of a platform's daily lines, and their line counts.

    Counts are approximate, so campaigns less than one percentage point below the threshold may
    also be reported.
    """
    share_threshold = min_share - 0.005
    top_k = call_function(
        "approx_top_k",
        col("campaign_id"),
        lit(min(int(2 / share_threshold), _TRACKED_CAMPAIGNS)),
        lit(_TRACKED_CAMPAIGNS),
    )
    return (
        campaign_lines(costs)
        .groupBy("data", "plataforma")
        .agg(top_k.alias("top"), count("*").alias("n_lines"))
        .select(
            "data",
            "plataforma",
            inline("top").alias("campaign_id", "est_lines"),
            "n_lines",
        )
        .filter(col("est_lines") >= col("n_lines") * share_threshold)
    )
