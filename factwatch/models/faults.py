"""Supervised and unsupervised models that distinguish data faults from real spend changes.

A real change in spend comes with a change in impressions. A fault breaks that correlation or
shows up in the cost lines: duplicates, and costs that are missing, unparseable, negative, or zero
even though the ad was served.
"""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    posexplode,
    rint,
    when,
)

from factwatch.functions.amounts import coalesce_zero, total
from factwatch.functions.periods import Period
from factwatch.models.metrics import report_quality
from factwatch.operators.cost_checks import campaign_lines
from factwatch.operators.skew import skew_aware_join
from factwatch.sources.facts import filter_by_period, with_amount
from factwatch.sources.workspace import materialize

# Each signal ranges from 0 (normal) to 1.
SIGNALS = ("repeated", "missing", "unreadable", "negative", "unpaid", "price_shift")

_CAMPAIGN_DAY = ["campaign_id", "data"]

# `price_shift` saturates at 1 when the price is above or below the median by this factor.
_PRICE_SHIFT_SATURATION = 5.0

_SIGNAL_STEPS = 50


@dataclass(frozen=True)
class ClassifierQuality:
    """Ranking metrics on labeled reviews. ROC AUC is None unless both classes are present."""

    n_verdicts: int
    area_under_roc: float | None


def compute_fault_signals(costs: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute `total_custo` and the `SIGNALS` per campaign and day. Signals are never null."""
    campaign_days = _aggregate_campaign_days(campaign_lines(costs, period))
    median_price = median("price").over(Window.partitionBy("campaign_id"))
    return _with_price_shift(campaign_days.withColumn("usual_price", median_price))


def compute_reviewed_signals(costs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute fault signals for the reviewed campaign days, using lines from all platforms.

    Only reviewed days get line-level checks. Other days contribute only to the median price.
    """
    lines = with_amount(filter_by_period(costs))
    reviewed_keys = reviews.select(*_CAMPAIGN_DAY).distinct()
    median_prices = (
        lines.groupBy(*_CAMPAIGN_DAY)
        .agg(_log_cost_per_impression())
        .repartition("campaign_id")
        .groupBy("campaign_id")
        .agg(median("price").alias("usual_price"))
    )
    campaign_days = _aggregate_campaign_days(
        skew_aware_join(lines, reviewed_keys, _CAMPAIGN_DAY, "left_semi")
    )
    return _with_price_shift(campaign_days.join(median_prices, "campaign_id"))


def compute_anomaly_scores(costs: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute an unsupervised anomaly score per campaign day from `compute_fault_signals`.

    Each signal is weighted by its surprisal: the negative log of the fraction of campaign days
    with an equal or higher value. Signals that are common in the data therefore contribute little.
    """
    signals = materialize(compute_fault_signals(costs, period), "signals")
    bin_cols = [rint(col(name) * _SIGNAL_STEPS).cast("int") for name in SIGNALS]
    joint_counts = signals.groupBy(
        *(bin_col.alias(name) for bin_col, name in zip(bin_cols, SIGNALS))
    ).count()
    # Safe to collect: one row per signal and bin, regardless of the number of days.
    histogram = (
        joint_counts.select(
            posexplode(array(*SIGNALS)).alias("signal", "step"), "count"
        )
        .groupBy("signal", "step")
        .sum("count")
    )
    counts = Counter(
        {(signal_idx, bin_idx): n for signal_idx, bin_idx, n in histogram.collect()}
    )

    def compute_surprisal(signal_idx: int) -> Column:
        reversed_counts = (
            counts[signal_idx, bin_idx] for bin_idx in range(_SIGNAL_STEPS, -1, -1)
        )
        tail_counts = list(accumulate(reversed_counts))[::-1]
        surprisal_by_bin = [
            math.log((tail_counts[0] + 1) / (n + 1)) for n in tail_counts
        ]
        return get(lit(surprisal_by_bin), bin_cols[signal_idx])

    score = sum(
        col(name) * compute_surprisal(signal_idx)
        for signal_idx, name in enumerate(SIGNALS)
    )
    return signals.select(*_CAMPAIGN_DAY, "total_custo", score.alias("anomaly_score"))


def train_and_store(
    costs: DataFrame, reviews: DataFrame, train_end_date: date, model_path: str
) -> DataFrame:
    """Train on reviews through `train_end_date`, save the model, and report held-out metrics.

    Returns the held-out reviews, dated after `train_end_date`, with their scores.
    """
    signals = materialize(compute_reviewed_signals(costs, reviews), "signals")
    is_training = col("data") <= train_end_date
    model = train_classifier(reviews.filter(is_training), signals)
    model.save(model_path)
    predictions = score_reviews(model, reviews.filter(~is_training), signals)
    report_quality(evaluate_classifier(predictions))
    return predictions


def train_classifier(reviews: DataFrame, signals: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on labeled reviews, including those with conflicting labels."""
    label_counts = (
        reviews.filter(col("is_incident").isNotNull())
        .groupBy(*_CAMPAIGN_DAY, col("is_incident").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit finite when a class has no examples yet.
    prior = reviews.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    examples = label_counts.join(signals, _CAMPAIGN_DAY, "left")
    examples = examples.unionByName(prior, allowMissingColumns=True)
    training_data = materialize(
        examples.select("label", "weight", _build_features()), "examples"
    )
    return LogisticRegression(weightCol="weight", regParam=0.002, tol=1e-5).fit(
        training_data
    )


def score_reviews(
    model: LogisticRegressionModel, reviews: DataFrame, signals: DataFrame
) -> DataFrame:
    """Add `incident_probability` and `is_predicted` to rows keyed by campaign and day."""
    examples = skew_aware_join(reviews, signals, _CAMPAIGN_DAY, "left")
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples.select(*reviews.columns, _build_features())).select(
        *reviews.columns,
        probability.alias("incident_probability"),
        (probability >= 0.5).alias("is_predicted"),
    )


def evaluate_classifier(predictions: DataFrame) -> ClassifierQuality:
    """Compute ROC AUC for scored reviews. Probabilities equal to four decimal places are ties."""
    is_incident = col("is_incident")
    # Safe to collect: at most 10,001 rows, regardless of the number of reviews.
    bins = predictions.groupBy(F.round("incident_probability", 4)).agg(
        count_if(is_incident), count_if(~is_incident)
    )
    n_positives = n_negatives = n_concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        n_concordant_pairs += bin_positives * (n_negatives + bin_negatives / 2)
        n_positives = n_positives + bin_positives
        n_negatives = n_negatives + bin_negatives
    n_pairs = n_positives * n_negatives
    return ClassifierQuality(
        n_positives + n_negatives, n_concordant_pairs / n_pairs if n_pairs else None
    )


def _aggregate_campaign_days(lines: DataFrame) -> DataFrame:
    """Compute the total cost, log price and rate of each line fault per campaign and day."""
    # A line redelivered with a different cost is a correction; with the same cost, a duplicate.
    distinct_lines = lines.groupBy(*_CAMPAIGN_DAY, "line_id", "amount").agg(
        count("*").alias("copies"),
        bool_or(col("custo").isNotNull()).alias("has_cost"),
        F.max("impressions").alias("impressions"),
        F.max(greatest("impressions", "click_count") > 0).alias("was_shown"),
    )

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    amount = col("amount")
    return distinct_lines.groupBy(*_CAMPAIGN_DAY).agg(
        total(amount * col("copies")).alias("total_custo"),
        fraction_where(col("copies") > 1).alias("repeated"),
        fraction_where(~col("has_cost")).alias("missing"),
        fraction_where(col("has_cost") & amount.isNull()).alias("unreadable"),
        fraction_where(amount < 0).alias("negative"),
        fraction_where((amount == 0) & col("was_shown")).alias("unpaid"),
        _log_cost_per_impression(),
    )


def _log_cost_per_impression() -> Column:
    """Aggregate the log cost per impression over lines with positive cost and impressions."""
    amount = col("amount").cast("double")
    impressions = col("impressions").cast("double")
    is_priced = (amount > 0) & (impressions > 0)
    return log(
        F.sum(when(is_priced, amount)) / F.sum(when(is_priced, impressions))
    ).alias("price")


def _with_price_shift(campaign_days: DataFrame) -> DataFrame:
    shift = coalesce_zero(F.abs(col("price") - col("usual_price"))) / math.log(
        _PRICE_SHIFT_SATURATION
    )
    return campaign_days.withColumn("price_shift", least(shift, lit(1.0))).drop(
        "price", "usual_price"
    )


def _build_features() -> Column:
    """Vectorize the signals and their squares, which separate day-wide from isolated faults."""
    signals = [coalesce_zero(name) for name in SIGNALS]
    squares = [value * value for value in signals]
    return array_to_vector(array(*signals, *squares)).alias("features")
