"""Approximate profiling queries on the cost table."""

from pyspark.sql import DataFrame, SparkSession

from factwatch.operators import sketches
from factwatch.queries.season import COST_TABLE, SEASON
from factwatch.sources.tables import read_table


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct campaigns per platform and day of the season to detect coverage drops."""
    return sketches.active_campaigns(read_table(spark, data_dir, COST_TABLE), SEASON)


def approx_line_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line cost quantiles per day and platform to detect unit and currency errors."""
    return sketches.line_cost_quantiles(read_table(spark, data_dir, COST_TABLE))


def approx_ratio_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-platform low and high ratios covering 98% of day-over-day campaign changes."""
    return sketches.ratio_limits(read_table(spark, data_dir, COST_TABLE))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with at least 5% of a platform's daily lines, a sign of a runaway load."""
    return sketches.heavy_campaigns(read_table(spark, data_dir, COST_TABLE))
