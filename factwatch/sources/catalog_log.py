"""A log backed by a catalog table, which dashboards and SQL users can query by name."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import and_

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factwatch.errors import ParameterError
from factwatch.sources.schemas import (
    LOG_SCHEMA,
    LOG_KEY,
    conform_to_schema,
    with_log_names,
)
from factwatch.sources.tables import read_location


class CatalogLog:
    """An existing catalog table in a format that supports MERGE, such as Delta Lake or Iceberg.

    The table must contain all log columns, though `tabela` may be named `table`. Jobs that
    commit their progress together with their rows, such as streams, need a stored log instead.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        columns = read_location(spark, name).columns
        self._table_column = "tabela" if "tabela" in columns else "table"
        self.schema = self.read().schema

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table conformed to the log schema, optionally filtered to the given days."""
        df = conform_to_schema(with_log_names(self.spark.table(self.name)), LOG_SCHEMA)
        return (
            df
            if days is None
            else df.filter(col("data").isin([str(day) for day in days]))
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert log rows in one transaction. `df` must have unique keys and is evaluated twice."""
        min_date, max_date = df.agg(F.min("data"), F.max("data")).first()
        if min_date is None:
            return
        keys = [self._table_column if key == "tabela" else key for key in LOG_KEY]
        key_conditions = (
            col(f"{self.name}.`{key}`") == col(f"new_rows.`{key}`") for key in keys
        )
        # Literal date bounds enable file skipping for dates outside the range.
        merge_condition = reduce(
            and_, key_conditions, col(f"{self.name}.data").between(min_date, max_date)
        )
        source_df = conform_to_schema(df, self.schema).withColumnRenamed(
            "tabela", self._table_column
        )
        assignments = {
            f"`{name}`": col(f"new_rows.`{name}`") for name in source_df.columns
        }
        writer = source_df.alias("new_rows").mergeInto(self.name, merge_condition)
        try:
            writer.whenMatched().update(assignments).whenNotMatched().insert(
                assignments
            ).merge()
        except UnsupportedOperationException as error:
            raise ParameterError(
                f"the format of {self.name} does not support MERGE; use a stored log instead"
            ) from error
