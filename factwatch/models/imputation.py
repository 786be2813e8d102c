"""Imputation of null or unparseable line costs, to estimate the spend missing from totals.

A line's cost is imputed as its impressions times the campaign's median price, or as the typical
line cost if impressions are unknown. New campaigns fall back to their platform's average rates,
and new platforms to the average across platforms.
"""

from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    rint,
    when,
)

from factwatch.functions.amounts import coalesce_zero
from factwatch.functions.periods import Period
from factwatch.models.metrics import binned_quantiles
from factwatch.operators.deliveries import get_latest_records
from factwatch.operators.skew import skew_aware_join
from factwatch.sources.facts import checked_lines
from factwatch.sources.workspace import materialize

MISSING = "missing"
HELD_OUT = "held_out"

_CAMPAIGN_KEYS = ["campaign_id", "plataforma"]
_RATES = ("log_price", "log_line_cost")

# Prices within about 4% of each other share a bin.
_PRICE_BIN_WIDTH = 0.04


@dataclass(frozen=True)
class ImputationQuality:
    """Relative error on held-out lines with positive cost and impressions."""

    n_lines: int
    median_error: float | None


def impute_costs(costs: DataFrame, period: Period, train_end_date: date) -> DataFrame:
    """Return the period's missing-cost and held-out lines with an `estimated_cost`.

    Only the latest version of each checked line is used. `kind` is `missing` if the amount is null,
    or `held_out` if it is known but excluded from training because the line is dated after
    `train_end_date`.
    """
    projected = costs.select(
        "line_id", "loaded_at", "data", "custo", "impressions", *_CAMPAIGN_KEYS
    )
    latest = checked_lines(get_latest_records(projected), period).drop(
        "loaded_at", "custo"
    )
    lines = materialize(latest, "latest-lines")
    rates = materialize(
        _compute_campaign_rates(lines.filter(col("data") <= train_end_date)),
        "cost-rates",
    )

    kind = when(col("amount").isNull(), MISSING).when(
        col("data") > train_end_date, HELD_OUT
    )
    target_lines = lines.withColumn("kind", kind).filter(col("kind").isNotNull())
    fallbacks = _compute_fallback_rates(rates)
    price, line_cost = (exp(coalesce(name, *fallbacks[name])) for name in _RATES)
    impressions = when(col("impressions") >= 0, col("impressions"))
    estimate = coalesce_zero(coalesce(impressions * price, line_cost)).alias(
        "estimated_cost"
    )
    return skew_aware_join(target_lines, rates, _CAMPAIGN_KEYS, "left").select(
        *target_lines.columns, estimate
    )


def evaluate_imputation(estimates: DataFrame) -> ImputationQuality:
    """Evaluate the held-out estimates against the actual amounts."""
    amount = col("amount").cast("double")
    held_out = estimates.filter((amount > 0) & (col("impressions") > 0))
    median = binned_quantiles(
        held_out, F.abs(col("estimated_cost") - amount) / amount, [0.5]
    )
    return ImputationQuality(held_out.count(), median and median[0])


def _compute_campaign_rates(lines: DataFrame) -> DataFrame:
    """Compute each campaign's median log price per impression and mean log cost per line.

    Prices are bucketed into narrow bins, so the median needs only the campaign's bin counts.
    """
    log_cost = log(col("amount").cast("double"))
    log_price = log_cost - log("impressions")
    bins = (
        lines.filter(col("amount") > 0)
        .groupBy(
            *_CAMPAIGN_KEYS,
            (rint(log_price / _PRICE_BIN_WIDTH) * _PRICE_BIN_WIDTH).alias("bin")
        )
        .agg(count("*").alias("lines"), F.sum(log_cost).alias("log_costs"))
    )
    return bins.groupBy(*_CAMPAIGN_KEYS).agg(
        percentile("bin", 0.5, col("lines")).alias("log_price"),
        (F.sum("log_costs") / F.sum("lines")).alias("log_line_cost"),
    )


def _compute_fallback_rates(rates: DataFrame) -> dict[str, list[Column]]:
    """Return each rate's fallbacks: its platform mean, then the mean across platforms (up to 10)."""
    means = (
        rates.groupBy("plataforma")
        .agg(*(avg(name).alias(name) for name in _RATES))
        .collect()
    )
    fallbacks = {}
    for name in _RATES:
        platform_means = {
            row.plataforma: row[name] for row in means if row[name] is not None
        }
        global_mean = lit(
            fmean(platform_means.values()) if platform_means else None
        ).cast("double")
        platform_fallbacks = [
            when(col("plataforma") == platform, mean)
            for platform, mean in platform_means.items()
        ]
        fallbacks[name] = [*platform_fallbacks, global_mean]
    return fallbacks
