"""Optimization barriers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns while blocking predicate pushdown through the projection.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not do so through a generator, such as the single-row one used here.
    """
    return df.select(inline(array(struct(*columns))))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`; inside a lambda Spark would recompute it per element."""
    return transform(array(value), func)[0]
