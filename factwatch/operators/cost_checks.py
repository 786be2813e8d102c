"""Variants of the daily per-platform cost check for other grains and metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    get,
    grouping_id,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from factwatch.functions.amounts import TOTAL, total
from factwatch.functions.periods import Period
from factwatch.functions.status import percent_change, status
from factwatch.operators.totals import (
    daily_totals,
    with_previous_day,
    with_previous_row,
    with_status,
)
from factwatch.sources.facts import checked_lines


def campaign_lines(costs: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the checked lines with a non-null `campaign_id`, registered or not."""
    return checked_lines(costs, period).filter(col("campaign_id").isNotNull())


def compute_campaign_totals(
    costs: DataFrame, period: Period | None = None
) -> DataFrame:
    """Compute each campaign's daily total across tables and platforms."""
    return daily_totals(campaign_lines(costs, period), ["campaign_id"])


def compute_table_totals(costs: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute the line count, parseable cost count and total per table, day and platform."""
    return (
        checked_lines(costs, period)
        .groupBy("source_id", "data", "plataforma")
        .agg(
            count("*").alias("n_lines"),
            count("amount").alias("n_amounts"),
            total().alias("total_custo"),
        )
    )


def campaign_check(costs: DataFrame) -> DataFrame:
    """Compare each campaign's daily total to its previous day with data, however far back."""
    compared = with_previous_row(compute_campaign_totals(costs), ["campaign_id"])
    change = percent_change(col("total_custo"), col("previous_total"))
    return with_status(compared.withColumn("diferenca_percentual", change))


def volume_check(costs: DataFrame) -> DataFrame:
    """Apply the status rule to line, impression and click counts per table, platform and day.

    This detects partial or duplicate loads even when the cost looks normal.
    """
    series_keys = ["source_id", "plataforma"]
    metrics = {
        "lines": count("*"),
        "impressions": F.sum("impressions"),
        "click_count": F.sum("click_count"),
    }
    grouped = checked_lines(costs).groupBy(*series_keys, "data")
    compared = with_previous_day(
        grouped.agg(*(expr.alias(name) for name, expr in metrics.items())),
        series_keys,
        {f"previous_{name}": name for name in metrics},
    )
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            col(name).alias("day_value"),
            col(f"previous_{name}").alias("previous_value"),
        )
        for name in metrics
    ]
    values = col("day_value").cast(TOTAL), col("previous_value").cast(TOTAL)
    return compared.select(
        *series_keys, "data", inline(array(*metric_structs))
    ).withColumns(
        {"diferenca_percentual": percent_change(*values), "status": status(*values)}
    )


def monthly_check(costs: DataFrame, register: DataFrame) -> DataFrame:
    """Compare totals month over month by dataset and platform, by each alone, and overall."""
    month = trunc("data", "month").alias("month_start")
    # Pre-aggregate per table so the join and the four grouping sets do not run on the fact rows.
    table_totals = (
        checked_lines(costs)
        .groupBy("source_id", month, "plataforma")
        .agg(total().alias("amount"))
        .join(register.select("source_id", "dataset"), "source_id")
    )
    grains = {
        "dataset_platform": ["dataset", "plataforma"],
        "dataset": ["dataset"],
        "platform": ["plataforma"],
        "all": [],
    }
    grouping_sets = [["month_start", *columns] for columns in grains.values()]
    totals = table_totals.groupingSets(
        grouping_sets, "month_start", "dataset", "plataforma"
    ).agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        total().alias("total_custo"),
    )
    window = Window.partitionBy("dataset", "plataforma").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    previous = when(is_consecutive, lag("total_custo").over(window)).alias(
        "previous_total"
    )
    return with_status(
        totals.select(
            "month_start", "grain", "dataset", "plataforma", "total_custo", previous
        )
    )
