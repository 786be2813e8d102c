"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so high-degree nodes are partially aggregated
before the shuffle and split by Spark's skew join handling after it. The edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from factwatch.llm.tables import prepare_for_skew_join, settle


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges_df = settle(edges_df.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = settle(_small_star(_large_star(edges_df)).distinct(), "links")
    return edges_df


def _get_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges_df.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "root"), "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "node"), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees_df.filter((col("side") == 0) & (col("links") > 1)).count() == 0
