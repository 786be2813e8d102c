"""Idempotent write helpers that let jobs be rerun without creating duplicates."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from factwatch.sources.stored import DEFAULT_PARTITION, StoredTable


def filter_new_rows(
    table: StoredTable, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not yet in their target partition, using null-safe equality."""
    existing = table.read(table.partitions_of(rows)).select(*keys)
    return rows.join(
        existing, [rows[key].eqNullSafe(existing[key]) for key in keys], "left_anti"
    )


def overwrite_days(
    table: StoredTable,
    days: Collection[date | str],
    rows: DataFrame,
    predicate: Column | None = None,
) -> None:
    """Overwrite the given days, clearing any that have no new rows.

    If `predicate` is given, only existing rows that match it are replaced.
    """
    should_replace = col("data").cast("string").isin([str(day) for day in days])
    should_replace = should_replace if predicate is None else should_replace & predicate
    with table.update() as update:
        partitions = table.partitions_of(
            update.stored([*days, DEFAULT_PARTITION]).filter(should_replace)
        )
        retained_rows = update.stored(partitions).filter(
            ~should_replace.eqNullSafe(True)
        )
        update.replace(partitions, retained_rows.unionByName(rows))
