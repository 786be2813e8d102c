"""Clustering of campaigns by their weekly spend profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, least, lit, weekday, when

from factwatch.functions.periods import Period
from factwatch.models.forecast import compute_positive_totals
from factwatch.sources.stored import StoredTable
from factwatch.sources.workspace import materialize

CLUSTERS_SCHEMA = "cluster_id int, n_campaigns bigint, mean_profile array<double>"

_WEEKDAYS = range(7)


def build_weekly_profiles(
    costs: DataFrame, period: Period, min_weeks: int = 3
) -> DataFrame:
    """Build each campaign's `profile`: its median positive total per weekday, scaled to sum to 1.

    Profiles start on Monday. A campaign needs at least `min_weeks` positive totals per weekday.
    """
    weekday_costs = [when(weekday("data") == day, col("cost")) for day in _WEEKDAYS]
    campaigns = (
        compute_positive_totals(costs, period)
        .repartition("campaign_id")
        .groupBy("campaign_id")
        .agg(
            array(*map(F.median, weekday_costs)).alias("medians"),
            least(*map(count, weekday_costs)).alias("n_weeks"),
        )
        .filter(col("n_weeks") >= min_weeks)
    )
    medians = [col("medians")[day] for day in _WEEKDAYS]
    profile = array(*(median / col("week_cost") for median in medians)).alias("profile")
    return campaigns.withColumn("week_cost", sum(medians)).select(
        "campaign_id", profile
    )


def cluster_weekly_profiles(
    costs: DataFrame, period: Period, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return weekly profiles with a `cluster_id` from the lowest-cost of `n_init` k-means runs."""
    profiles = materialize(build_weekly_profiles(costs, period), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    training_data = profiles.withColumn("features", array_to_vector(col("profile")))
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster_id").fit(
            training_data
        )
        for seed in range(n_init)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )


def store_clusters(clustered: DataFrame, path: str) -> StoredTable:
    """Store each cluster's size and mean profile."""
    mean_profile = array(*(avg(col("profile")[day]) for day in _WEEKDAYS))
    clusters = StoredTable(clustered.sparkSession, path, CLUSTERS_SCHEMA)
    clusters.overwrite(
        clustered.groupBy("cluster_id").agg(
            count("*").alias("n_campaigns"), mean_profile.alias("mean_profile")
        )
    )
    return clusters
