"""Helpers for computing and reporting model evaluation metrics."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, percentile, rint, signum, when

_BINS_PER_UNIT = 1_000
_LINEAR_BIN_LIMIT = 50.0


def binned_quantiles(
    df: DataFrame, value: Column, probabilities: Sequence[float]
) -> list[float] | None:
    """Compute quantiles of a relative error or log ratio to three decimals; None if no values.

    Uses a histogram, which unlike a quantile sketch is deterministic. Above an absolute value of
    50, bin width is 0.1% of the value, so a bounded number of bins covers all doubles.
    """

    def round_to_bin(number: Column) -> Column:
        return rint(number * _BINS_PER_UNIT) / _BINS_PER_UNIT

    log_scale_bin = signum(value) * exp(round_to_bin(log(F.abs(value))))
    nearest_bin = when(
        F.abs(value) <= _LINEAR_BIN_LIMIT, round_to_bin(value)
    ).otherwise(log_scale_bin)
    bins = df.filter(value.isNotNull()).groupBy(nearest_bin.alias("bin")).count()
    return bins.agg(percentile("bin", list(probabilities), col("count"))).first()[0]


def report_quality(quality: object) -> None:
    """Write a model's held-out metrics to the job log (stderr)."""
    print(f"held-out quality: {quality}", file=sys.stderr)
