"""Commands for predefined queries and for models trained on historical data."""

from argparse import Namespace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from factwatch.cli.options import (
    COSTS,
    OUTPUT,
    PERIOD,
    REVIEWS,
    Command,
    Option,
    date_option,
    output_result,
    path_option,
    get_period,
    table_option,
)
from factwatch.functions.periods import parse_date
from factwatch.models.faults import (
    compute_anomaly_scores,
    compute_reviewed_signals,
    score_reviews,
    train_and_store,
)
from factwatch.models.forecast import forecast_week
from factwatch.models.imputation import impute_costs
from factwatch.models.rhythms import cluster_weekly_profiles, store_clusters
from factwatch.queries.catalog import all_queries
from factwatch.sources.tables import read_location


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    output_result(all_queries()[args.name](spark, args.data_dir), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a data fault classifier on analyst-labeled campaign days and save the model."""
    costs = read_location(spark, args.costs)
    reviews = read_location(spark, args.reviews)
    train_and_store(costs, reviews, parse_date(args.learn_through), args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score campaign days with a saved model."""
    costs = read_location(spark, args.costs)
    days = read_location(spark, args.days)
    model = LogisticRegressionModel.load(args.model)
    output_result(
        score_reviews(model, days, compute_reviewed_signals(costs, days)), args
    )


def score_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Compute an unsupervised anomaly score for every campaign day in a period."""
    output_result(
        compute_anomaly_scores(read_location(spark, args.costs), get_period(args)), args
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Train on a period and forecast each campaign's cost for the following week."""
    output_result(
        forecast_week(read_location(spark, args.costs), get_period(args)), args
    )


def impute(spark: SparkSession, args: Namespace) -> None:
    """Impute null or unparseable costs for the lines in a period."""
    period = get_period(args)
    output_result(
        impute_costs(read_location(spark, args.costs), period, period.end), args
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster campaigns by weekly spend profile and save the centroids."""
    clustered_df = cluster_weekly_profiles(
        read_location(spark, args.costs), get_period(args)
    )
    store_clusters(clustered_df, args.clusters)
    output_result(clustered_df, args)


COMMANDS = (
    Command(
        "query",
        query,
        Option(
            "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
        ),
        path_option(
            "--data-dir", "the folder that holds <table>.parquet for each table"
        ),
        *OUTPUT,
    ),
    Command(
        "train",
        train,
        COSTS,
        REVIEWS,
        date_option(
            "--learn-through", "later verdicts only judge the model", required=True
        ),
        path_option("--model", "a new folder for the model"),
    ),
    Command(
        "score",
        score,
        COSTS,
        table_option("--days", "rows with campaign_id and data"),
        path_option("--model", "the stored model"),
        *OUTPUT,
    ),
    Command("score-anomalies", score_anomalies, COSTS, *PERIOD, *OUTPUT),
    Command("forecast", forecast, COSTS, *PERIOD, *OUTPUT),
    Command("impute", impute, COSTS, *PERIOD, *OUTPUT),
    Command(
        "cluster",
        cluster,
        COSTS,
        *PERIOD,
        path_option("--clusters", "the stored table of mean profiles"),
        *OUTPUT,
    ),
)
