"""Detect null rate spikes and distribution drift that a plausible total can hide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from factwatch.functions.amounts import coalesce_zero
from factwatch.sources.facts import checked_lines, filter_by_period

COMPLETENESS_COLUMNS = (
    "plataforma",
    "custo",
    "campaign_id",
    "ad_name",
    "impressions",
    "click_count",
)

# Require both significance and a minimum effect size: on a large table any change is significant.
_SPIKE_MIN_Z_SCORE = 4.0
_SPIKE_MIN_SHARE = 0.1
_SPIKE_MIN_LINES = 3
_DRIFT_DISTANCE = 0.1

# Kolmogorov-Smirnov coefficient for a significance level of 0.001.
_DRIFT_COEFFICIENT = 1.95

_BINS_PER_DOUBLING = 4

# Half the smallest amount, added so round costs do not fall on bin boundaries.
_EPSILON = 5e-7


def null_surges(
    costs: DataFrame,
    columns: Sequence[str] = COMPLETENESS_COLUMNS,
    baseline_days: int = 28,
) -> DataFrame:
    """Compare daily null rates to a trailing baseline, for each table's columns that have nulls.

    `usual_share` uses Laplace smoothing (one extra null and one extra non-null line), so a table
    with little history is not flagged.
    """
    null_counts = (
        filter_by_period(costs)
        .groupBy("source_id", "data")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(isnull(c)).alias(c) for c in columns)
        )
    )
    table_window = Window.partitionBy("source_id").orderBy(unix_date("data"))
    baseline_window = table_window.rangeBetween(-baseline_days, -1)
    n_baseline = coalesce_zero(F.sum("n_lines").over(baseline_window))
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("n_null"),
            (
                (coalesce_zero(F.sum(name).over(baseline_window)) + 1)
                / (n_baseline + 2)
            ).alias("usual_share"),
        )
        for name in columns
    )
    n_lines = col("n_lines")
    n_null = col("n_null")
    baseline_rate = col("usual_share")
    excess_rate = n_null / n_lines - baseline_rate
    is_large = (excess_rate >= _SPIKE_MIN_SHARE) & (n_null >= _SPIKE_MIN_LINES)
    return (
        null_counts.withColumn("readings", array(*column_stats))
        .select("source_id", "data", "n_lines", inline("readings"))
        .filter(n_null > 0)
        .withColumn(
            "z_score", excess_rate / sqrt(baseline_rate * (1 - baseline_rate) / n_lines)
        )
        .withColumn("is_surge", is_large & (col("z_score") > _SPIKE_MIN_Z_SCORE))
    )


def cost_drift(costs: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each platform's daily distribution of positive line costs to a trailing baseline.

    `distance` is the Kolmogorov-Smirnov statistic, the maximum difference between the two
    empirical CDFs. It is computed on at most 240 logarithmic bins to avoid sorting the lines.
    """
    bin_index = floor(
        log2(col("amount").cast("double") + _EPSILON) * _BINS_PER_DOUBLING
    )
    histogram = (
        checked_lines(costs)
        .groupBy("plataforma", "data", when(col("amount") > 0, bin_index).alias("bin"))
        .agg(count_if(col("amount") > 0).alias("lines"))
    )
    keys = ["plataforma", "data"]
    is_current = col("days_later") == 0
    bin_counts = (
        histogram.withColumn(
            "days_later", explode(sequence(lit(0), lit(baseline_days)))
        )
        .withColumn("data", date_add("data", "days_later"))
        .withColumn("own", when(is_current, col("lines")))
        .withColumn("earlier", when(~is_current, col("lines")))
    )
    day_window = Window.partitionBy(*keys)
    cdf_window = Window.partitionBy(*keys).orderBy("bin")
    current_cdf, baseline_cdf = (
        try_divide(
            coalesce_zero(F.sum(name).over(cdf_window)), F.sum(name).over(day_window)
        )
        for name in ("own", "earlier")
    )
    shift_up = F.max("lead")
    shift_down = -F.min("lead")
    critical_value = _DRIFT_COEFFICIENT * sqrt(
        1 / col("n_lines") + 1 / col("n_earlier")
    )
    return (
        bin_counts.withColumn("lead", baseline_cdf - current_cdf)
        .filter(col("lead").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("own").alias("n_lines"),
            F.sum("earlier").alias("n_earlier"),
            greatest(shift_up, shift_down).alias("distance"),
            when(shift_up > shift_down, "up")
            .when(shift_up < shift_down, "down")
            .alias("direction"),
        )
        .withColumn(
            "is_drifted",
            col("distance") > greatest(critical_value, lit(_DRIFT_DISTANCE)),
        )
    )
