"""Top-N selection per key that is safe for skewed keys.

Spark applies a rank limit within each input partition before the shuffle, so a key's task
receives at most N rows from each partition rather than all rows for that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with a 1-based rank in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given order; null key values are grouped together."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")
