"""Streaming cost checks on export lines before they are loaded into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from factwatch.functions.amounts import total
from factwatch.functions.platforms import is_listed
from factwatch.operators.skew import ensure_parallelism
from factwatch.operators.totals import with_previous_day, with_status
from factwatch.plans.loads import open_export_quarantine
from factwatch.sources.exports import loaded_lines, parse_export_lines, rejected_lines
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable
from factwatch.sources.workspace import cached
from factwatch.streaming.job import StreamJob, batch_marker, is_batch_committed

_FILE_TOTALS_SCHEMA = (
    "data date, plataforma string, file_name string, lines bigint, amount decimal(28,6)"
)
_STATUSES_SCHEMA = """
    data date, plataforma string, n_lines bigint, n_files bigint,
    total_custo decimal(28,6), previous_total decimal(28,6), status string
"""


def live_export_check(lines_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job that updates the status per day and platform as export files arrive.

    Lines are grouped by their own date field. Rejected lines go to `<job_dir>/quarantine`. Totals
    are stored per file, so a file that spans micro-batches is counted only once.
    """
    spark = lines_df.sparkSession
    quarantine = open_export_quarantine(spark, f"{job_dir}/quarantine")
    file_totals = StoredTable(
        spark, f"{job_dir}/file_totals", _FILE_TOTALS_SCHEMA, DAY_PARTITION_COLUMN
    )
    statuses = StoredTable(spark, f"{job_dir}/statuses", _STATUSES_SCHEMA)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_export_lines(ensure_parallelism(batch_df))) as parsed_df:
            if not is_batch_committed(quarantine, batch_id):
                quarantine.append(rejected_lines(parsed_df), batch_marker(batch_id))
            valid_df = loaded_lines(parsed_df).filter(is_listed(col("plataforma")))
            if not is_batch_committed(file_totals, batch_id):
                file_totals.append(_totals_per_file(valid_df), batch_marker(batch_id))
            affected_df = file_totals.read(file_totals.partitions_of(valid_df))
        statuses.rewrite(
            None, lambda existing_df: _recompute_statuses(existing_df, affected_df)
        )

    return StreamJob(lines_df, apply_batch, job_dir, statuses)


def _totals_per_file(valid_df: DataFrame) -> DataFrame:
    return valid_df.groupBy("data", "plataforma", "file_name").agg(
        count("*").alias("lines"), total("custo").alias("amount")
    )


def _recompute_statuses(statuses_df: DataFrame, file_totals_df: DataFrame) -> DataFrame:
    """Upsert the daily totals aggregated from `file_totals_df`, then recompute all statuses."""
    daily_df = file_totals_df.groupBy("data", "plataforma").agg(
        F.sum("lines").alias("n_lines"),
        count_distinct("file_name").alias("n_files"),
        total().alias("total_custo"),
    )
    unchanged_df = statuses_df.join(
        daily_df, ["data", "plataforma"], "left_anti"
    ).select(*daily_df.columns)
    return with_status(with_previous_day(unchanged_df.union(daily_df), ["plataforma"]))
