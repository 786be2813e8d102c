"""Deduplicate cost lines and measure how duplicate and late-arriving data affect the checks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    first,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from factwatch.functions.amounts import coalesce_zero, total
from factwatch.functions.periods import Period
from factwatch.functions.status import OK, percent_change, status
from factwatch.operators import skew
from factwatch.operators.ranks import first_row_per_key
from factwatch.operators.skew import KeySalting
from factwatch.operators.totals import with_previous_day
from factwatch.sources.facts import checked_lines
from factwatch.sources.schemas import quoted
from factwatch.sources.workspace import materialize

_SERIES_KEYS = ["source_id", "plataforma"]
_COUNT_COLUMNS = ["n_rows", "n_versions"]


def get_latest_records(costs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the most recently loaded row for each `line_id`, keeping all columns.

    Rows that differ in any of `extra_keys` are deduplicated separately.
    """
    return first_row_per_key(costs, [*extra_keys, "line_id"], desc("loaded_at"))


def measure_line_skew(costs: DataFrame) -> KeySalting:
    """Find hot `line_id` keys with too many rows for a single task. Triggers a Spark job."""
    return KeySalting.measure(costs, ["line_id"], skew.MIN_HOT_ROWS)


def get_latest_range_partitioned(
    costs: DataFrame,
    partition_col: str,
    salting: KeySalting,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return the latest record per `partition_col` and `line_id`, left-joined to `lookup` if given.

    Those two columns are the join keys. The result is evenly range-partitioned and sorted by them,
    so it can be written to a table partitioned by `partition_col` without another shuffle. Hot
    keys are deduplicated before repartitioning.
    """
    hot_rows, cold_rows = salting.split(costs)
    rows = cold_rows.union(get_latest_records(hot_rows, partition_col))
    keys = [partition_col, "line_id"]
    if lookup is None:
        return get_latest_records(rows.repartitionByRange(*keys), partition_col)
    return get_latest_records(
        _left_join_range_partitioned(rows, lookup, keys), partition_col
    )


def get_latest_with_version_counts(costs: DataFrame) -> DataFrame:
    """Return each line's latest record, with its row count and number of distinct load times.

    The result is range-partitioned and sorted by `data`. Full rows are shuffled only for that;
    values that depend on a line's other dates are computed on a narrow three-column projection.
    """
    salting = measure_line_skew(costs)
    # Rows with a null id collapse to one row, but are not counted as duplicates of each other.
    is_duplicate = col("n_rows").isNotNull() & col("line_id").isNotNull()
    counts = (
        when(is_duplicate, col(name)).otherwise(1).alias(name)
        for name in _COUNT_COLUMNS
    )
    return (
        get_latest_range_partitioned(
            costs, "data", salting, _summarize_duplicate_lines(costs, salting)
        )
        .filter(col("n_rows").isNull() | col("data").eqNullSafe(col("_latest_day")))
        .select("line_id", *map(quoted, costs.drop("line_id").columns), *counts)
    )


def repeat_effects(costs: DataFrame) -> DataFrame:
    """Find the days, per table and platform, whose status changes after deduplicating lines."""
    lines = (
        checked_lines(costs)
        .groupBy(*_SERIES_KEYS, "data", "line_id")
        .agg(total().alias("raw"), max_by("amount", "loaded_at").alias("clean"))
    )
    totals = lines.groupBy(*_SERIES_KEYS, "data").agg(
        total("raw").alias("raw_total"), total("clean").alias("clean_total")
    )
    lag_cols = {"raw_previous": "raw_total", "clean_previous": "clean_total"}
    statuses = with_previous_day(totals, _SERIES_KEYS, lag_cols).select(
        *totals.columns,
        status(col("raw_total"), col("raw_previous")).alias("raw_status"),
        status(col("clean_total"), col("clean_previous")).alias("clean_status"),
    )
    effect = (
        when(col("clean_status") == OK, "false_alert")
        .when(col("raw_status") == OK, "hidden_alert")
        .otherwise("other_alert")
    )
    return statuses.filter(col("raw_status") != col("clean_status")).withColumn(
        "effect", effect
    )


def restatements(costs: DataFrame) -> DataFrame:
    """Find the days, per table and platform, on which a line's latest cost differs from its first.

    Both totals count each line once. `settled_at` is the latest load time of any restated line.
    """
    lines = (
        checked_lines(costs)
        .groupBy(*_SERIES_KEYS, "data", "line_id")
        .agg(
            min_by("amount", "loaded_at").alias("first"),
            max_by("amount", "loaded_at").alias("latest"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    is_restated = ~col("first").eqNullSafe(col("latest"))
    change = percent_change(col("latest_total"), col("first_total"))
    return (
        lines.groupBy(*_SERIES_KEYS, "data")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_restated).alias("n_restated"),
            total("first").alias("first_total"),
            total("latest").alias("latest_total"),
            F.max(when(is_restated, col("loaded_at"))).alias("settled_at"),
        )
        .filter(col("n_restated") > 0)
        .withColumn("diferenca_percentual", change)
    )


def replay_mornings(
    costs: DataFrame, period: Period, run_at: timedelta = timedelta(hours=9)
) -> DataFrame:
    """Compare each day's result as of `run_at` UTC the next day to its result on all lines."""

    def is_loaded_by_run(day_offset: int) -> Column:
        return col("load_delay") <= timedelta(days=day_offset) + run_at

    # Each date is read by two runs: its own, and the next, which uses it as the previous day.
    totals = (
        checked_lines(costs, period.looking_back(1))
        .withColumn("load_delay", col("loaded_at") - col("data").cast("timestamp_ntz"))
        .groupBy(*_SERIES_KEYS, "data")
        .agg(
            total(when(is_loaded_by_run(1), col("amount"))).alias("seen_total"),
            total(when(is_loaded_by_run(2), col("amount"))).alias("seen_by_next"),
            total().alias("final_total"),
            bool_or(is_loaded_by_run(1)).alias("is_seen"),
            count_if(~is_loaded_by_run(1)).alias("n_late"),
        )
    )
    lag_cols = {"seen_previous": "seen_by_next", "final_previous": "final_total"}
    seen_status = when(col("is_seen"), status(col("seen_total"), col("seen_previous")))
    return (
        with_previous_day(totals, _SERIES_KEYS, lag_cols)
        .filter(period.holds(col("data")))
        .select(
            *_SERIES_KEYS,
            "data",
            "seen_total",
            "seen_previous",
            seen_status.alias("seen_status"),
            "final_total",
            status(col("final_total"), col("final_previous")).alias("final_status"),
            "n_late",
        )
    )


def delay_profile(
    costs: DataFrame, period: Period, within_days: Sequence[int] = (1, 2, 3, 7, 15, 30)
) -> DataFrame:
    """Compute the share of each platform's lines first loaded within `within_days` of their date."""
    delay = datediff(col("loaded_at").cast("date"), "data").alias("delay")
    delays = (
        first_row_per_key(checked_lines(costs, period), ["line_id"], "loaded_at")
        .groupBy("plataforma", delay)
        .agg(count("*").alias("lines"), total().alias("amount"))
    )
    has_arrived = col("delay") <= col("within_days")
    n_arrived = coalesce_zero(F.sum(when(has_arrived, col("lines"))))
    return (
        delays.withColumn("within_days", explode(lit(sorted(set(within_days)))))
        .groupBy("plataforma", "within_days")
        .agg(
            F.sum("lines").alias("n_lines"),
            n_arrived.alias("n_arrived"),
            (n_arrived / F.sum("lines")).alias("share_arrived"),
            total(when(~has_arrived, col("amount"))).alias("cost_outstanding"),
        )
    )


def _left_join_range_partitioned(
    costs: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup with at most one row per key, range-partitioning the result by the keys.

    The join is null-safe. Spark's shuffle joins hash-partition rows, so this uses a union and a
    window instead.
    """
    entries = lookup.select(
        *join_keys, struct(*lookup.drop(*join_keys).columns).alias("_entry")
    )
    # Spark samples the input to choose range bounds, so materialize the lookup to compute it once.
    combined = costs.unionByName(
        materialize(entries, "line-lookup"), allowMissingColumns=True
    )
    # Match the ordering of `get_latest_records` so both windows share one sort.
    key_window = Window.partitionBy(*join_keys).orderBy(desc("loaded_at"))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        combined.repartitionByRange(*join_keys)
        .withColumn("_match", first("_entry", ignorenulls=True).over(unbounded_window))
        .filter(col("_entry").isNull())
        .select(*map(quoted, costs.columns), "_match.*")
    )


def _summarize_duplicate_lines(costs: DataFrame, salting: KeySalting) -> DataFrame:
    """Return a row per duplicated line and `data`, with the line's counts and latest row's date."""
    hot_rows, cold_rows = salting.split(costs.select("line_id", "data", "loaded_at"))

    def summarize(df: DataFrame) -> DataFrame:
        # Wrap values in a struct so the aggregates do not skip null dates or timestamps.
        return df.groupBy("line_id").agg(
            count("*").alias("n_rows"),
            count_distinct("loaded_at").alias("n_versions"),
            F.max(struct("loaded_at", "data"))["data"].alias("_latest_day"),
            collect_set(struct("data")).alias("days"),
        )

    # A distinct count takes two shuffles. Keys that fit in one task need only the window's shuffle.
    is_duplicate = col("n_rows") > 1
    counted = cold_rows.withColumn(
        "n_rows", count("*").over(Window.partitionBy("line_id"))
    )
    lines = summarize(counted.filter(is_duplicate)).union(
        summarize(hot_rows).filter(is_duplicate)
    )
    return lines.select("*", inline("days")).drop("days")
