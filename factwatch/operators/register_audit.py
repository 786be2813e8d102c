"""Detect registry misconfigurations that prevent a table from being checked as intended."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    struct,
    when,
)

from factwatch.functions.platforms import listed_or_null
from factwatch.operators.chains import find_cycles
from factwatch.operators.skew import skew_aware_join


def register_problems(costs: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per table and `problem`, including unregistered tables with cost rows."""
    parents = register.select(
        col("source_id").alias("parent_id"), lit(True).alias("is_known")
    )
    name_key = struct(lower("dataset"), lower("tabela"))
    name_counts = register.groupBy(name_key.alias("name")).agg(
        count("*").alias("n_namesakes")
    )
    loaded_platforms = (
        costs.select("source_id", listed_or_null(col("plataforma")).alias("plataforma"))
        .distinct()
        .groupBy("source_id")
        .agg(collect_list("plataforma").alias("delivered"))
    )
    tables = (
        skew_aware_join(register, parents, ["parent_id"], "left")
        .join(find_cycles(register), "source_id", "left")
        .withColumn("name", name_key)
        .join(name_counts, "name")
        .join(loaded_platforms, "source_id", "full")
    )
    allowlist = array_compact("plataformas")
    checks = {
        "unregistered": col("name").isNull(),
        "no_rows": col("enabled") & col("delivered").isNull(),
        "unknown_parent": col("parent_id").isNotNull() & col("is_known").isNull(),
        "feeds_itself": col("head").isNotNull(),
        "name_differs_only_in_case": col("n_namesakes") > 1,
        "empty_platform_list": array_size(allowlist) == 0,
        "list_omits_delivered_platform": array_size(
            array_except("delivered", allowlist)
        )
        > 0,
        "negative_lookback": col("lookback_days") < 0,
        "limits_reject_steady_cost": (col("low_percent") > 100)
        | (col("high_percent") < 100),
    }
    problems = array(*(when(condition, name) for name, condition in checks.items()))
    return tables.select("source_id", explode(problems).alias("problem")).dropna(
        subset="problem"
    )
