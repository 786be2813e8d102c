"""Helpers for running streaming queries that maintain a stored table with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factwatch.sources.stored import Progress, StoredTable
from factwatch.sources.workspace import temporary_tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and its result table.

    Spark may replay the last micro-batch after a restart, so `apply_batch` must be idempotent.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    folder: str
    result: StoredTable
    output_mode: str = "update"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or `availableNow` if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.apply_batch(batch_df, batch_id)


def batch_marker(batch_id: int) -> Progress:
    """Return the progress metadata to commit with a write that must be skipped on replay."""
    return {"last_batch": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this micro-batch has already been committed to the table."""
    return table.progress.get("last_batch", -1) >= batch_id


def collect_distinct_dates(df: DataFrame) -> set[date]:
    """Collect the distinct dates in a micro-batch to the driver."""
    return {row.data for row in df.select("data").distinct().collect()}
