"""Checks trained on historical data. Those with a holdout set print evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.functions.periods import ONE_DAY, Period
from factwatch.models import faults, forecast, imputation, rhythms
from factwatch.models.level_shifts import level_shifts
from factwatch.models.metrics import report_quality
from factwatch.queries.season import COST_TABLE, SEASON
from factwatch.sources.tables import read_table, read_tables
from factwatch.sources.workspace import materialize, work_folder

# Inclusive training cutoff dates; later data is held out for evaluation.
COSTS_KNOWN_THROUGH = date(2025, 3, 24)
VERDICTS_KNOWN_THROUGH = date(2025, 2, 14)


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active campaign's cost, with a 90% interval, for the season's last week."""
    costs = read_table(spark, data_dir, COST_TABLE)
    predictions = forecast.forecast_week(
        costs, Period(SEASON.start, COSTS_KNOWN_THROUGH)
    )
    holdout = forecast.compute_positive_totals(
        costs, Period(COSTS_KNOWN_THROUGH + ONE_DAY, SEASON.end)
    )
    report_quality(forecast.evaluate_forecast(predictions, holdout))
    return predictions


def spend_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained level shifts in each campaign's daily cost."""
    return level_shifts(read_table(spark, data_dir, COST_TABLE))


def incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labels up to the cutoff, save the model, and score the reviews of later days."""
    costs, reviews = read_tables(spark, data_dir, COST_TABLE, "spend_reviews")
    model_path = work_folder(spark, "incident-model")
    predictions = faults.train_and_store(
        costs, reviews, VERDICTS_KNOWN_THROUGH, model_path
    )
    return predictions.drop("is_incident", "reviewed_at")


def unlabelled_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each campaign and day of the season."""
    return cast_decimals_to_double(
        faults.compute_anomaly_scores(read_table(spark, data_dir, COST_TABLE), SEASON)
    )


def missing_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the season's missing line costs and predict costs for its held-out last week."""
    costs = read_table(spark, data_dir, COST_TABLE)
    estimates = imputation.impute_costs(costs, SEASON, COSTS_KNOWN_THROUGH)
    estimates = materialize(estimates, "estimates")
    report_quality(imputation.evaluate_imputation(estimates))
    return estimates.select("line_id", "kind", "estimated_cost")


def campaign_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each campaign to one of four clusters by its weekly spend profile in the season."""
    clustered = rhythms.cluster_weekly_profiles(
        read_table(spark, data_dir, COST_TABLE), SEASON
    )
    rhythms.store_clusters(clustered, work_folder(spark, "clusters"))
    return clustered
