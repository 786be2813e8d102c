"""Log table maintenance: initialization, upserts and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, xxhash64

from factwatch.errors import ParameterError
from factwatch.operators.log_merge import (
    current_log,
    matching_keys,
    get_latest_per_key,
    get_merge_remainder,
    get_rows_to_archive,
    drop_stale_rows,
)
from factwatch.operators.skew import estimate_text_bytes
from factwatch.sources.catalog_log import CatalogLog
from factwatch.sources.schemas import (
    LOG_SCHEMA,
    LOG_KEY,
    conform_to_schema,
    with_log_names,
)
from factwatch.sources.stored import Progress, StoredTable, TableUpdate
from factwatch.sources.stored_log import StoredLog
from factwatch.sources.workspace import cached, materialize

Log = StoredLog | CatalogLog

ARCHIVE_SCHEMA = f"{LOG_SCHEMA}, reason string, compaction int"


def open_log(spark: SparkSession, path: str) -> StoredLog:
    """Open the log at `path`. A missing log reads as empty and is created on first write."""
    return StoredLog(spark, path)


def import_history(log: StoredTable, history: DataFrame) -> None:
    """Import historical log rows into the stored log, unchanged and only once.

    The history may use `table` instead of `tabela` as the column name. Reimporting the same rows
    is a no-op, and importing different rows raises `ParameterError`.
    """
    history = conform_to_schema(with_log_names(history), LOG_SCHEMA)
    checksum = F.sum(xxhash64(*history.columns).cast("decimal(20,0)"))
    fingerprint = "{} rows with checksum {}".format(
        *history.agg(count("*"), checksum).first()
    )
    stored_fingerprint = log.progress.get("history")
    if stored_fingerprint is None:
        log.append(history, {"history": fingerprint})
    elif stored_fingerprint != fingerprint:
        raise ParameterError(
            f"{log.path} has another history; merge these rows instead"
        )


def merge_results(
    log: Log,
    results: DataFrame,
    progress: Progress | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Upsert log rows with unique keys and return them without recomputation.

    Each row overwrites all log rows with the same key, or is inserted if none match. A stored log
    commits the rows and any `progress` atomically. Only days with matching keys are rewritten,
    so a run for a new day just appends a file. Set `gathered` if the rows are already
    range-partitioned by day, to skip the shuffle on write.
    """
    if isinstance(log, CatalogLog):
        rows = materialize(results, "log-rows")
        log.merge(rows)
        return rows
    with log.update(progress) as update:
        update.add(results, gathered)
        rows = update.added()
        if update.extended_partitions:
            _overwrite_matches(log, update, rows)
    return rows


def merge_unless_stale(log: Log, results: DataFrame, gathered: bool = False) -> None:
    """Upsert log rows with unique keys, skipping those for which the log has a newer result."""
    days = None if isinstance(log, CatalogLog) else log.partitions_of(results)
    # Comparing against already logged days requires a join, which loses the range partitioning.
    merge_results(
        log, drop_stale_rows(log.read(days), results), gathered=gathered and not days
    )


def merge_staged(log: Log, staged: DataFrame) -> None:
    """Upsert the latest staged row for each key, matching columns by name."""
    merge_results(log, get_latest_per_key(conform_to_schema(staged, LOG_SCHEMA)))


def compact_log(log: StoredTable, archive_path: str) -> StoredTable:
    """Keep the latest row for each valid key, archive all other rows, and return the archive.

    The archive is written first, so an interruption loses no rows. Each compaction has its own
    archive partition, which a retry overwrites, so no rows are duplicated either.
    """
    archive = StoredTable(
        log.spark, archive_path, ARCHIVE_SCHEMA, "compaction", few_values=True
    )
    compaction_id = log.progress.get("compactions", 0) + 1
    with log.update({"compactions": compaction_id}) as update:
        existing = update.stored()
        to_archive = get_rows_to_archive(existing).withColumn(
            "compaction", lit(compaction_id)
        )
        archive.rewrite([compaction_id], lambda _: to_archive)
        update.replace(None, current_log(existing))
    return archive


def _overwrite_matches(log: StoredTable, update: TableUpdate, rows: DataFrame) -> None:
    """Rewrite the stored partitions that contain keys matching the added rows."""
    with cached(
        matching_keys(update.stored(update.extended_partitions), rows)
    ) as matches:
        partitions, match_bytes, n_duplicates = matches.agg(
            collect_set(log.partition()),
            estimate_text_bytes(LOG_KEY),
            F.sum(col("n_matched") - 1),
        ).first()
        if partitions:
            remainder = get_merge_remainder(
                update.stored(partitions), rows, matches, match_bytes, n_duplicates
            )
            update.replace(partitions, remainder)
