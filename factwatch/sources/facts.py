"""Readers that normalize monitored fact tables to the columns shared by all checks.

A *line* is a fact row with `data` (date), `plataforma` (string) and `amount` (decimal). It is
*checked* if its date is not null and its platform is in the allowlist.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from factwatch.functions.amounts import is_unparseable, numeric_amount, text_amount
from factwatch.functions.periods import Period
from factwatch.functions.platforms import LISTED_PLATFORMS, is_listed
from factwatch.sources.schemas import quoted, require_column

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class FactTable:
    """A daily fact table, with the name used in the log and its column mapping.

    Timestamps are truncated to their UTC date. `entities=None` checks every non-null entity.
    """

    rows: DataFrame
    dataset: str
    table: str
    date_column: str = "data"
    entity_column: str = "plataforma"
    metric_column: str = "custo"
    entities: Sequence[str] | None = LISTED_PLATFORMS

    def __post_init__(self) -> None:
        require = partial(require_column, self.rows, self.name)
        require(self.date_column, DateType, TimestampNTZType, TimestampType)
        require(self.entity_column, StringType)
        require(self.metric_column, StringType, NumericType)

    @property
    def name(self) -> str:
        """The qualified table name."""
        return f"{self.dataset}.{self.table}"

    def labels(self) -> list[Column]:
        """Return the `dataset` and `tabela` literals that identify this table in the log."""
        return [lit(self.dataset).alias("dataset"), lit(self.table).alias("tabela")]

    def dates(self, period: Period | None = None) -> DataFrame:
        """Return each row's date as `data`, regardless of entity or cost."""
        return self._within(period).select(self._day().alias("data"))

    def lines(self, period: Period | None = None) -> DataFrame:
        """Return all dated rows as lines, with a null `plataforma` for unchecked entities.

        `has_cost` distinguishes a missing cost from one that could not be parsed.
        """
        return self._within(period).select(
            self._day().alias("data"),
            when(self._is_checked(), self._column(self.entity_column)).alias(
                "plataforma"
            ),
            self._column(self.metric_column).isNotNull().alias("has_cost"),
            self._amount().alias("amount"),
        )

    def checked_lines(self, period: Period | None = None) -> DataFrame:
        """Return only the checked lines, allowing predicate pushdown on the entity column."""
        checked_df = self._within(period).filter(self._is_checked())
        return checked_df.select(
            self._day().alias("data"),
            self._column(self.entity_column).alias("plataforma"),
            self._amount().alias("amount"),
        )

    def unreadable_lines(self, period: Period | None = None) -> DataFrame:
        """Return checked lines with an unparseable cost, including the source row as JSON."""
        cost = self._column(self.metric_column)
        return (
            self._within(period)
            .filter(self._is_checked() & is_unparseable(cost, self._amount()))
            .select(
                self._day().alias("data"),
                *self.labels(),
                self._column(self.entity_column).alias("plataforma"),
                cost.cast("string").alias("custo"),
                to_json(struct("*")).alias("source_row"),
            )
        )

    def _is_checked(self) -> Column:
        entity = self._column(self.entity_column)
        return (
            entity.isNotNull() if self.entities is None else entity.isin(*self.entities)
        )

    def _within(self, period: Period | None) -> DataFrame:
        """Filter on the date column without casting it, so predicate pushdown can skip files."""
        date_col = self._column(self.date_column)
        dtype = self.rows.schema[self.date_column].dataType
        if period is None:
            return self.rows.filter(date_col.isNotNull())
        if isinstance(dtype, DateType):
            return self.rows.filter(period.holds(date_col))
        start = f"{period.start} 00:00:00Z"
        end = f"{period.end} 23:59:59.999999Z"
        return self.rows.filter(
            date_col.between(lit(start).cast(dtype), lit(end).cast(dtype))
        )

    def _day(self) -> Column:
        date_col = self._column(self.date_column)
        if isinstance(self.rows.schema[self.date_column].dataType, TimestampType):
            return date_from_unix_date(floor(unix_seconds(date_col) / _SECONDS_PER_DAY))
        return date_col.cast("date")

    def _amount(self) -> Column:
        is_string = isinstance(
            self.rows.schema[self.metric_column].dataType, StringType
        )
        return (text_amount if is_string else numeric_amount)(
            self._column(self.metric_column)
        )

    @staticmethod
    def _column(name: str) -> Column:
        return col(quoted(name))


def filter_by_period(costs_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the cost rows within `period`, or all dated rows if no period is given."""
    date_col = col("data")
    return costs_df.filter(
        date_col.isNotNull() if period is None else period.holds(date_col)
    )


def with_amount(costs_df: DataFrame) -> DataFrame:
    """Add an `amount` column parsed from the `custo` string."""
    return costs_df.withColumn("amount", text_amount(col("custo")))


def checked_lines(costs_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the checked lines of the advertising cost table, keeping all columns."""
    return with_amount(
        filter_by_period(costs_df, period).filter(is_listed(col("plataforma")))
    )


def filter_valid_ticks(ticks_df: DataFrame) -> DataFrame:
    """Return intraday ticks with a timestamp and a listed platform, without deduplicating."""
    return ticks_df.filter(col("ts").isNotNull() & is_listed(col("plataforma"))).select(
        "tick_id",
        "ts",
        "plataforma",
        "campaign_id",
        numeric_amount(col("custo")).alias("amount"),
    )
