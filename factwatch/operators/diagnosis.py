"""Root cause analysis for alerts and evaluation of alert thresholds."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    rint,
    struct,
    when,
    xxhash64,
)

from factwatch.functions.amounts import TOTAL, coalesce_zero, total
from factwatch.functions.status import HIGH, OK, is_above, is_alert, is_below, status
from factwatch.operators.cost_checks import compute_campaign_totals
from factwatch.operators.ranks import top_n_per_key
from factwatch.operators.totals import (
    daily_totals,
    day_over_day,
    value_at_day_offset,
    explode_day_offsets,
    with_previous_day,
)
from factwatch.sources.facts import checked_lines

_PLATFORM_DAY = ["data", "plataforma"]


def top_campaigns(costs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the campaigns with the largest absolute day-over-day cost change per platform alert.

    Lines without a campaign are ranked as one group. Ties are broken by ascending id, nulls last.
    """
    # The alerts and the candidates both reuse this shuffle, so the fact table is scanned once.
    totals = daily_totals(checked_lines(costs), ["plataforma", "campaign_id"])
    candidates = (
        _filter_to_alert_days(
            explode_day_offsets(totals),
            totals.withColumnRenamed("total_custo", "amount"),
        )
        .groupBy(*_PLATFORM_DAY, "status", "campaign_id")
        .agg(*_current_and_previous_totals("total_custo"))
        .withColumn("cost_change", col("day_total") - col("previous_total"))
    )
    order_by = F.abs("cost_change").desc(), col("campaign_id").asc_nulls_last()
    change_cols = "campaign_id", "day_total", "previous_total", "cost_change"
    ranked = top_n_per_key(candidates, _PLATFORM_DAY, order_by, top_n)
    return ranked.select(*_PLATFORM_DAY, "place", "status", *change_cols)


def cost_bridge(costs: DataFrame) -> DataFrame:
    """Decompose each platform alert's day-over-day change into four additive effects.

    `started` and `stopped` cover campaigns present on only one of the two days. For the others,
    `volume` is the change in impressions at the previous price, and `price` is the remainder.
    Stopped campaigns suggest a partial load and price suggests incorrect costs, whereas volume is
    usually real. `main_cause` is the largest effect in the alert's direction: upward for abnormal
    growth, otherwise downward.
    """
    impressions = F.sum(col("impressions").cast("double")).alias("impressions")
    totals = daily_totals(
        checked_lines(costs), ["plataforma", "campaign_id"], impressions
    )
    campaigns = (
        explode_day_offsets(totals)
        .groupBy(*_PLATFORM_DAY, "campaign_id")
        .agg(
            *_current_and_previous_totals("total_custo"),
            F.sum(value_at_day_offset(0, col("impressions"))).alias("shown"),
            F.sum(value_at_day_offset(1, col("impressions"))).alias("shown_before"),
            total(value_at_day_offset(1, col("total_custo"))).alias("compared_total"),
            (F.max("days_later") == 0).alias("has_started"),
            (F.min("days_later") == 1).alias("has_stopped"),
        )
    )
    prev_total = col("previous_total")
    prev_impressions = col("shown_before")
    change = col("day_total") - prev_total
    growth = when(
        prev_impressions > 0, (col("shown") - prev_impressions) / prev_impressions
    )
    # Round to whole cents so the sum is exact and therefore deterministic.
    volume = rint(prev_total.cast("double") * growth * 100).try_cast(TOTAL) * Decimal(
        "0.01"
    )
    effects = {
        "started": when(col("has_started"), change),
        "stopped": when(col("has_stopped"), change),
        "volume": volume,
        "price": when(
            ~col("has_started") & ~col("has_stopped"), change - coalesce_zero(volume)
        ),
    }
    direction = when(col("status") == HIGH, 1).otherwise(-1)
    impacts = {name: col(f"{name}_effect") * direction for name in effects}
    largest = greatest(*impacts.values())
    main_cause = coalesce(
        *(when(impact == largest, name) for name, impact in impacts.items())
    )
    day_status = status(total("day_total"), total("compared_total"))
    return (
        campaigns.groupBy(*_PLATFORM_DAY)
        .agg(
            when(~bool_and("has_stopped"), day_status).alias("status"),
            total(change).alias("cost_change"),
            *(
                coalesce_zero(total(effect)).alias(f"{name}_effect")
                for name, effect in effects.items()
            ),
        )
        .filter(is_alert(col("status")))
        .withColumn("main_cause", when(largest > 0, main_cause))
    )


def echoes(costs: DataFrame) -> DataFrame:
    """Return all alerts per table and platform, flagging recoveries from a previous-day anomaly.

    One anomalous day raises two alerts: its own, and one when the total returns to normal. The
    second is flagged `is_echo` if it would pass against `total_before`, the total of the day
    before the anomaly.
    """
    keys = ["source_id", "plataforma"]
    lag_cols = {"previous_status": "status", "total_before": "previous_total"}
    statuses = with_previous_day(
        day_over_day(checked_lines(costs), keys), keys, lag_cols
    )
    baseline = col("total_before")
    has_recovered = (baseline > 0).eqNullSafe(True) & (
        status(col("total_custo"), baseline) == OK
    )
    is_echo = is_alert(col("previous_status")) & has_recovered
    return statuses.filter(is_alert(col("status"))).withColumn("is_echo", is_echo)


def line_sample(costs: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of the distinct line ids for each platform alert.

    The ids with the smallest seeded hashes are selected, so the sample is independent of row
    order and duplicates.
    """
    lines = checked_lines(costs)
    ids = (
        _filter_to_alert_days(lines, lines)
        .select(*_PLATFORM_DAY, "line_id", "status")
        .distinct()
    )
    alert_keys = [*_PLATFORM_DAY, "status"]
    counts = ids.groupBy(*alert_keys).agg(count("*").alias("n_line_ids"))
    order_by = xxhash64(lit(seed), *_PLATFORM_DAY, "line_id"), col("line_id")
    sampled = top_n_per_key(ids, _PLATFORM_DAY, order_by, size)
    return sampled.join(counts, alert_keys).select(*ids.columns, "n_line_ids")


def sweep_limits(
    costs: DataFrame,
    reviews: DataFrame,
    low_percents: Sequence[int] = (1, 5, 10, 25, 50),
    high_percents: Sequence[int] = (125, 150, 200, 300),
) -> DataFrame:
    """Count the campaign-day alerts for each threshold pair and score them against analyst labels.

    Each day is labeled by its latest review with a non-null `is_incident`.
    """
    labels = (
        reviews.filter(col("is_incident").isNotNull())
        .groupBy("campaign_id", "data")
        .agg(
            max_by("is_incident", struct("reviewed_at", "review_id")).alias(
                "is_incident"
            )
        )
    )
    current = col("total_custo")
    previous = col("previous_total")
    # Breaching a threshold implies breaching every tighter one, so only the widest is needed.
    lows = (when(is_below(current, previous, low), low) for low in sorted(low_percents))
    highs = (
        when(is_above(current, previous, high), high)
        for high in sorted(high_percents)[::-1]
    )
    breach_counts = (
        with_previous_day(compute_campaign_totals(costs), ["campaign_id"])
        .join(labels, ["campaign_id", "data"], "left")
        .groupBy(
            "is_incident",
            (coalesce_zero(current) <= 0).alias("not_positive"),
            coalesce(*lows).alias("widest_low"),
            coalesce(*highs).alias("widest_high"),
        )
        .agg(count("*").alias("days"))
    )
    # A zero-count placeholder ensures every threshold pair gets a row, even with no campaign days.
    placeholder = costs.sparkSession.range(1, numPartitions=1).toDF("days")
    has_alert = (
        col("not_positive")
        | (col("low_percent") >= col("widest_low"))
        | (col("high_percent") <= col("widest_high"))
    ).eqNullSafe(True)
    is_incident = col("is_incident")
    outcomes = {
        "n_alerts": has_alert,
        "n_caught": has_alert & is_incident,
        "n_false": has_alert & ~is_incident,
        "n_missed": ~has_alert & is_incident,
    }
    days = col("days")
    return (
        breach_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("low_percent", explode(lit(sorted(set(low_percents)))))
        .withColumn("high_percent", explode(lit(sorted(set(high_percents)))))
        .groupBy("low_percent", "high_percent")
        .agg(
            *(
                coalesce_zero(F.sum(when(condition, days))).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )


def _current_and_previous_totals(amount_col: str) -> list[Column]:
    """Build `day_total` and `previous_total` aggregates for `explode_day_offsets`, 0 if missing."""
    return [
        coalesce_zero(total(value_at_day_offset(day_offset, col(amount_col)))).alias(
            name
        )
        for day_offset, name in enumerate(("day_total", "previous_total"))
    ]


def _filter_to_alert_days(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter `df` to the platform days on which the checked lines alert, adding their `status`."""
    statuses = day_over_day(lines, ["plataforma"])
    alerts = statuses.filter(is_alert(col("status"))).select(*_PLATFORM_DAY, "status")
    # Safe to broadcast: at most one row per listed platform and date, regardless of table size.
    return df.join(broadcast(alerts), _PLATFORM_DAY)
