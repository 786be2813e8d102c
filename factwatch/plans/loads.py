"""Jobs that prepare cost tables: loading, validating, releasing, deduplicating and aggregating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from factwatch.functions.periods import Period
from factwatch.functions.status import OK
from factwatch.operators.cost_checks import compute_table_totals
from factwatch.operators.deliveries import get_latest_with_version_counts
from factwatch.operators.line_checks import with_failed_rules
from factwatch.operators.skew import skew_aware_join, ensure_parallelism
from factwatch.operators.totals import day_over_day
from factwatch.plans.repeatable import overwrite_days, filter_new_rows
from factwatch.sources.exports import (
    LINE_KEY,
    loaded_lines,
    parse_export_lines,
    rejected_lines,
)
from factwatch.sources.facts import checked_lines
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable
from factwatch.sources.workspace import cached, temporary_tables

EXPORT_FACTS_SCHEMA = "file_name string, line_no bigint, data date, plataforma string, custo decimal(18,6)"
REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, raw_line string, reason string"
)
TABLE_TOTALS_SCHEMA = """
    source_id bigint, data date, plataforma string,
    n_lines bigint, n_amounts bigint, total_custo decimal(28,6)
"""

# The two partitions of a validated table.
CLEAN = "clean"
QUARANTINE = "quarantine"

# The three partitions of a gated table.
RELEASED = "released"
HELD = "held"
UNCHECKED = "unchecked"


def open_export_quarantine(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table for rejected export lines."""
    return StoredTable(spark, path, REJECTED_LINES_SCHEMA)


def load_exports(
    lines: DataFrame, facts_path: str, quarantine_path: str
) -> tuple[StoredTable, StoredTable]:
    """Append parseable export lines to a fact table, quarantine the rest, and return both tables.

    Lines are keyed by file name and line number, so reloading a file adds only missing lines.
    """
    facts = StoredTable(
        lines.sparkSession, facts_path, EXPORT_FACTS_SCHEMA, DAY_PARTITION_COLUMN
    )
    quarantine = open_export_quarantine(lines.sparkSession, quarantine_path)
    with cached(parse_export_lines(ensure_parallelism(lines))) as parsed:
        facts.append(filter_new_rows(facts, loaded_lines(parsed), LINE_KEY))
        quarantine.append(filter_new_rows(quarantine, rejected_lines(parsed), LINE_KEY))
    return facts, quarantine


def validate_lines(costs: DataFrame, campaigns: DataFrame, path: str) -> StoredTable:
    """Split cost rows into `CLEAN` and `QUARANTINE`, recording each row's failed `rules`.

    Both are partitions of the returned table. They are written in one pass and committed
    atomically, so together they always contain every input row.
    """
    verdict = when(size("rules") == 0, CLEAN).otherwise(QUARANTINE)
    rows = with_failed_rules(costs, campaigns).withColumn("verdict", verdict)
    table = StoredTable(
        costs.sparkSession, path, rows.schema, "verdict", few_values=True
    )
    table.overwrite(rows)
    return table


def release_costs(costs: DataFrame, path: str) -> StoredTable:
    """Partition cost rows by `outcome`, based on the `status` of their table, platform and day.

    Consumers read the `RELEASED` partition, which contains passing groups. Groups with an alert are
    `HELD`, and rows without a date or a listed platform are `UNCHECKED`. The commit is atomic, so
    an interrupted run exposes no partial output. A rerun on corrected facts moves whole groups.
    """
    series_keys = ["source_id", "plataforma"]
    statuses = day_over_day(checked_lines(costs), series_keys).select(
        *series_keys, "data", "status"
    )
    joined = skew_aware_join(costs, statuses, [*series_keys, "data"], "left")
    status = col("status")
    outcome = when(status == OK, RELEASED).when(status != OK, HELD).otherwise(UNCHECKED)
    rows = joined.select(*costs.columns, status, outcome.alias("outcome"))
    table = StoredTable(
        costs.sparkSession, path, rows.schema, "outcome", few_values=True
    )
    table.overwrite(rows)
    return table


def store_latest_lines(costs: DataFrame, path: str) -> StoredTable:
    """Rebuild the deduplicated fact table, keeping the latest version of each line."""
    with temporary_tables():
        rows = get_latest_with_version_counts(costs)
        table = StoredTable(costs.sparkSession, path, rows.schema, DAY_PARTITION_COLUMN)
        table.overwrite(rows, gathered=True)
    return table


def store_totals(
    costs: DataFrame, path: str, period: Period | None = None
) -> StoredTable:
    """Recompute stored totals per table, day and platform for `period` (all days by default)."""
    totals = StoredTable(
        costs.sparkSession, path, TABLE_TOTALS_SCHEMA, DAY_PARTITION_COLUMN
    )
    if period is None:
        totals.overwrite(compute_table_totals(costs))
    else:
        overwrite_days(totals, period.days(), compute_table_totals(costs, period))
    return totals
