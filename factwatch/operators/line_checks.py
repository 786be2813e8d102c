"""Line-level checks: unparseable costs, unlisted platforms, plans, duplicates and rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nvl2,
    sha2,
    split,
    unhex,
    when,
)

from factwatch.functions.amounts import is_unparseable, coalesce_zero, total
from factwatch.functions.platforms import is_listed, likely_platform
from factwatch.operators.cost_checks import campaign_lines
from factwatch.operators.ranks import first_row_per_key
from factwatch.operators.skew import skew_aware_join
from factwatch.operators.totals import daily_totals, with_previous_day
from factwatch.sources.facts import checked_lines, with_amount


def cost_text_report(costs: DataFrame) -> DataFrame:
    """Count null and unparseable costs per day and platform.

    A daily run also reads the previous day, so one unparseable cost fails two strict runs.
    """
    raw_cost = col("custo")
    unparseable = when(is_unparseable(raw_cost, col("amount")), raw_cost).alias(
        "unreadable"
    )
    # Grouping by the rare unparseable values keeps this a hash aggregate; min(raw_cost) would sort.
    value_counts = (
        checked_lines(costs)
        .groupBy("data", "plataforma", unparseable)
        .agg(count("*").alias("lines"), count_if(raw_cost.isNull()).alias("nulls"))
    )
    daily_counts = value_counts.groupBy("data", "plataforma").agg(
        F.sum("lines").alias("n_lines"),
        F.sum("nulls").alias("n_null"),
        F.sum(nvl2("unreadable", "lines", lit(0))).alias("n_unreadable"),
        F.min("unreadable").alias("first_unreadable"),
    )
    fails_strict_run = col("n_unreadable") + coalesce_zero("n_before") > 0
    with_previous = with_previous_day(
        daily_counts, ["plataforma"], {"n_before": "n_unreadable"}
    )
    return with_previous.select(
        *daily_counts.columns, fails_strict_run.alias("breaks_strict_run")
    )


def unlisted_spend(costs: DataFrame) -> DataFrame:
    """Summarize the rows and cost excluded by the platform list, per raw platform value."""
    platform = col("plataforma")
    return (
        with_amount(costs.filter(platform.isNull() | ~is_listed(platform)))
        .groupBy("plataforma")
        .agg(
            likely_platform(platform).alias("likely_platform"),
            count("*").alias("n_lines"),
            count_distinct("source_id").alias("n_sources"),
            total().alias("total_custo"),
            F.min("data").alias("first_date"),
            F.max("data").alias("last_date"),
        )
    )


def unplanned_spend(costs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarize checked lines not covered by a campaign plan, per campaign and `reason`.

    The reason is the first match among `unregistered`, `before_start` and `after_end`.
    """
    totals = daily_totals(
        campaign_lines(costs), ["campaign_id"], count("*").alias("lines")
    )
    plans = campaigns.select(
        "campaign_id", "start_date", "end_date", lit(True).alias("is_known")
    )
    reason = (
        when(col("is_known").isNull(), "unregistered")
        .when(col("data") < col("start_date"), "before_start")
        .when(col("data") > col("end_date"), "after_end")
    )
    return (
        totals.join(plans, "campaign_id", "left")
        .filter(reason.isNotNull())
        .groupBy("campaign_id", reason.alias("reason"))
        .agg(
            count("*").alias("n_days"),
            F.sum("lines").alias("n_lines"),
            total("total_custo").alias("total_custo"),
            F.min("data").alias("first_date"),
            F.max("data").alias("last_date"),
        )
    )


def file_overlaps(export_lines: DataFrame) -> DataFrame:
    """Count new and duplicate non-empty lines per export file.

    A distinct line counts as `n_new` in the first file (by name) that contains it and as
    `n_resent` in every other one. Duplicates within a file count as `n_repeated`. Whole lines are
    compared by their SHA-256 digest.
    """
    digest = unhex(sha2("raw_line", 256)).alias("digest")
    counts = (
        export_lines.filter(col("raw_line") != "").groupBy("file_name", digest).count()
    )
    first_seen = first_row_per_key(counts, ["digest"], "file_name").withColumnRenamed(
        "count", "new"
    )
    n_lines = F.sum("count")
    n_distinct = count("count")
    n_new = count("new")
    return (
        counts.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            n_lines.alias("n_lines"),
            n_new.alias("n_new"),
            (n_distinct - n_new).alias("n_resent"),
            (n_lines - n_distinct).alias("n_repeated"),
        )
    )


def with_failed_rules(costs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add a `rules` column listing the validation rules that each cost row fails."""
    known_campaigns = campaigns.select("campaign_id", lit(True).alias("is_known"))
    joined = with_amount(
        skew_aware_join(costs, known_campaigns, ["campaign_id"], "left")
    )
    day, platform, cost, amount = map(col, ("data", "plataforma", "custo", "amount"))
    rules = {
        "null_date": day.isNull(),
        "future_date": day > col("loaded_at").cast("date"),
        "unlisted_platform": platform.isNull() | ~is_listed(platform),
        "null_cost": cost.isNull(),
        "unreadable_cost": is_unparseable(cost, amount),
        "negative_cost": amount < 0,
        "unknown_campaign": col("is_known").isNull(),
    }
    # concat_ws skips the nulls from passing rules and, unlike an array filter, supports codegen.
    failed = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return joined.select(
        *costs.columns, array_remove(split(failed, ","), "").alias("rules")
    )


def summarize_rule_failures(validated: DataFrame) -> DataFrame:
    """Return the failure count, total row count and first failing line per table and rule."""
    rule_sets = validated.groupBy("source_id", "rules").agg(
        count("*").alias("lines"), F.min("line_id").alias("line_id")
    )
    # The window is bounded: a table has at most one row per subset of the rules.
    counts = rule_sets.withColumn(
        "n_lines", F.sum("lines").over(Window.partitionBy("source_id"))
    )
    return (
        counts.withColumn("rule_name", explode("rules"))
        .groupBy("source_id", "rule_name")
        .agg(
            F.sum("lines").alias("n_failed"),
            F.max("n_lines").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
        )
    )
