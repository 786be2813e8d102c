"""Daily cost forecasts per campaign, with prediction intervals.

The log daily total is modeled as the campaign's current level plus a weekday effect. Both are
medians, so they are robust to faulty days. The interval is calibrated by backtesting the previous
week's level on the last observed week.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    get,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from factwatch.functions.amounts import middle_of, coalesce_zero
from factwatch.functions.fences import let
from factwatch.functions.periods import Period
from factwatch.models.metrics import binned_quantiles
from factwatch.operators.cost_checks import compute_campaign_totals
from factwatch.sources.workspace import cached, materialize

# Minimum positive daily totals needed to forecast a campaign. One must be in the last week.
MIN_HISTORY_DAYS = 14

_WEEK = 7

# Number of most recent daily totals used for the median level.
_LEVEL_DAYS = 14

# An effect observed in n weeks is scaled by n / (n + this) to shrink small-sample estimates.
_SHRINKAGE_WEEKS = 0.5

# Fallback interval when there are no backtest errors: half to twice the forecast.
_UNCALIBRATED_BAND = (-math.log(2), math.log(2))


@dataclass(frozen=True)
class ForecastQuality:
    """Forecast accuracy metrics over days with a positive actual total."""

    n_days: int
    median_error: float | None
    band_coverage: float | None


def compute_positive_totals(
    costs: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return each campaign's positive daily totals in a `cost` column of type double."""
    totals = compute_campaign_totals(costs, period).filter(col("total_custo") > 0)
    return totals.select(
        "campaign_id", "data", col("total_custo").cast("double").alias("cost")
    )


def with_weekday_effect(totals: DataFrame, end_date: date) -> DataFrame:
    """Decompose each log cost into the campaign's weekday `effect` and a deseasonalized `level`.

    Effects are measured against each week's median, with weeks counted back from `end_date`, so
    level shifts do not bias them.
    """
    week_window = Window.partitionBy(
        "campaign_id", floor(datediff(lit(end_date), "data") / _WEEK)
    )
    weekday_window = Window.partitionBy("campaign_id", weekday("data"))
    n_weeks = count("*").over(weekday_window)
    effect = (
        F.median("offset").over(weekday_window) * n_weeks / (n_weeks + _SHRINKAGE_WEEKS)
    )
    return (
        totals.repartition("campaign_id")
        .withColumn("offset", log("cost") - F.median(log("cost")).over(week_window))
        .withColumn("effect", effect)
        .select(*totals.columns, "effect", (log("cost") - col("effect")).alias("level"))
    )


def fit_campaigns(totals: DataFrame, train_end_date: date) -> DataFrame:
    """Fit each active campaign's `level` and weekday `effects` on data through `train_end_date`.

    `totals` is the output of `compute_positive_totals`. The `errors` column holds the residuals of
    the last observed week against the level as of the previous week.
    """
    training_data = with_weekday_effect(
        totals.filter(col("data") <= train_end_date), train_end_date
    )
    age = datediff(lit(train_end_date), "data").alias("age")
    weekday_effects = (
        when(weekday("data") == day, col("effect")) for day in range(_WEEK)
    )
    campaigns = training_data.groupBy("campaign_id").agg(
        sort_array(collect_list(struct(age, "level"))).alias("days"),
        array(*(coalesce_zero(F.max(effect)) for effect in weekday_effects)).alias(
            "effects"
        ),
    )
    levels = col("days.level")
    n_recent = size(
        F.filter(F.slice("days.age", 1, _WEEK), lambda age_days: age_days < _WEEK)
    )

    def estimate_level(n_skipped: Column | int) -> Column:
        return middle_of(sort_array(F.slice(levels, n_skipped + 1, _LEVEL_DAYS)))

    def compute_residuals(level: Column) -> Column:
        return transform(F.slice(levels, 1, n_recent), lambda actual: actual - level)

    return campaigns.filter((size("days") >= MIN_HISTORY_DAYS) & (n_recent > 0)).select(
        "campaign_id",
        estimate_level(0).alias("level"),
        "effects",
        let(estimate_level(n_recent), compute_residuals).alias("errors"),
    )


def forecast_week(
    costs: DataFrame, history: Period, coverage: float = 0.9
) -> DataFrame:
    """Forecast `expected_cost`, `band_low` and `band_high` for the seven days after `history`."""
    fitted = fit_campaigns(compute_positive_totals(costs, history), history.end)
    campaigns = materialize(fitted, "campaign-levels")
    tail_prob = (1 - coverage) / 2
    errors = campaigns.select(explode("errors").alias("error"))
    low, high = (
        binned_quantiles(errors, col("error"), [tail_prob, 1 - tail_prob])
        or _UNCALIBRATED_BAND
    )
    end_date = lit(history.end)
    forecast_dates = sequence(date_add(end_date, 1), date_add(end_date, _WEEK))
    expected = exp(col("level") + get("effects", weekday("data")))
    return campaigns.withColumn("data", explode(forecast_dates)).select(
        "campaign_id",
        "data",
        expected.alias("expected_cost"),
        (expected * math.exp(min(low, 0))).alias("band_low"),
        (expected * math.exp(max(high, 0))).alias("band_high"),
    )


def evaluate_forecast(forecast: DataFrame, actuals: DataFrame) -> ForecastQuality:
    """Evaluate a forecast against actuals from `compute_positive_totals` for the same days."""
    cost = col("cost")
    is_covered = cost.between(col("band_low"), col("band_high"))
    with cached(forecast.join(actuals, ["campaign_id", "data"])) as joined:
        n_days, coverage = joined.agg(count("*"), avg(is_covered.cast("int"))).first()
        median = binned_quantiles(
            joined, F.abs(col("expected_cost") - cost) / cost, [0.5]
        )
    return ForecastQuality(n_days, median and median[0], coverage)
