"""The stored log table and the catalog view that exposes it to SQL queries."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from factwatch.errors import ParameterError
from factwatch.sources.schemas import LOG_SCHEMA, LOG_COLUMNS, quoted
from factwatch.sources.stored import (
    DAY_PARTITION_COLUMN,
    DEFAULT_PARTITION,
    Progress,
    StoredTable,
    TableUpdate,
)

_PUBLISHED_NAME_KEY = "published as"


class StoredLog(StoredTable):
    """A log table partitioned by day. Once published, its view is refreshed on every commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LOG_SCHEMA, DAY_PARTITION_COLUMN)

    def publish(self, view_name: str | None = None) -> str:
        """Register the log as a catalog view and return the view name.

        The name is persisted with the log, so a session using another catalog can omit it.
        """
        view_name = view_name or self.progress.get(_PUBLISHED_NAME_KEY)
        if not view_name or not re.fullmatch(r"\w+(\.\w+){0,2}", view_name):
            raise ParameterError(
                f"the log at {self.path} needs a name such as midia.qa_log"
            )
        # Persist the name only after the view has been created successfully.
        with super().update():
            pass
        self._define_view(view_name)
        with super().update({_PUBLISHED_NAME_KEY: view_name}):
            return view_name

    @contextmanager
    def update(self, progress: Progress | None = None) -> Iterator[TableUpdate]:
        """Run a transaction, then refresh the view. A crash in between leaves the view stale."""
        with super().update(progress) as txn:
            yield txn
        if view_name := self.progress.get(_PUBLISHED_NAME_KEY):
            self._define_view(view_name)

    def _define_view(self, view_name: str) -> None:
        folders = ", ".join(f"'{folder}'" for folder in self.pointer().folders)
        date_expr = "CAST(by_data AS STRING)"
        common_sql = f"""
            {", ".join(LOG_COLUMNS[1:])} FROM parquet.{quoted(self.folder.address("rows"))}
            WHERE concat('write=', write, '/by_data=', coalesce({date_expr}, '{DEFAULT_PARTITION}')) IN ({folders})
        """
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view_name} AS
            SELECT {date_expr} AS data, {common_sql} AND by_data IS NOT NULL
            UNION ALL SELECT data, {common_sql} AND by_data IS NULL
        """)
