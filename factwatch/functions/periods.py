"""Date and time helpers for job parameters: parsing, date ranges and lookback windows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column

from factwatch.errors import ParameterError
from factwatch.functions.dates import LOCAL_ZONE

# Number of days before the checked date to search for missing dates.
LOOKBACK_DAYS = 30

ONE_DAY = timedelta(days=1)


def parse_date(value: date | str) -> date:
    """Parse a date or a YYYY-MM-DD string, ignoring leading and trailing spaces."""
    text = str(value).strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ParameterError(f"{value!r} is not a date written as YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ParameterError(f"{value!r} is not a calendar date") from error


def parse_timestamp(value: datetime | str | None = None) -> datetime:
    """Parse a timestamp (default: now) into a naive UTC datetime. Naive input is treated as UTC."""
    try:
        parsed = (
            datetime.now(UTC) if value is None else datetime.fromisoformat(str(value))
        )
    except ValueError as error:
        raise ParameterError(
            f"{value!r} is not a time written as YYYY-MM-DD HH:MM:SS"
        ) from error
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def format_log_timestamp(value: datetime | str | None = None) -> str:
    """Format a timestamp (default: now) for the log's `created_at` column."""
    return parse_timestamp(value).isoformat(sep=" ", timespec="seconds")


def local_yesterday(run_time: datetime | str | None = None) -> date:
    """Return the last complete day in the local time zone as of `run_time`."""
    run_time_utc = parse_timestamp(run_time).replace(tzinfo=UTC)
    return run_time_utc.astimezone(ZoneInfo(LOCAL_ZONE)).date() - ONE_DAY


def get_lookback_start(
    start: date | str, days: int = LOOKBACK_DAYS, reprocess: bool = False
) -> date:
    """Return the first date to check for gaps: `days` before `start`, or `start` if reprocessing."""
    start = parse_date(start)
    if not 0 <= days < start.toordinal():
        raise ParameterError(f"cannot look back {days} days from {start}")
    return start if reprocess else start - timedelta(days=days)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ParameterError(f"start {self.start} is after end {self.end}")

    @classmethod
    def of(cls, start: date | str, end: date | str | None = None) -> Period:
        """Create a period from dates or date strings. Omit `end` for a single day."""
        return cls(parse_date(start), parse_date(start if end is None else end))

    def looking_back(self, days: int) -> Period:
        """Return this period with its start moved back by `days` days."""
        return Period(get_lookback_start(self.start, days), self.end)

    def holds(self, date_col: Column) -> Column:
        """Return whether the date column falls within the period."""
        return date_col.between(self.start, self.end)

    def days(self) -> list[date]:
        """Return every date in the period in ascending order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def chunks(self, max_days: int) -> Iterator[Period]:
        """Split the period into consecutive chunks of at most `max_days` days."""
        if max_days < 1:
            raise ParameterError(f"a chunk needs at least one day, not {max_days}")
        last = self.end.toordinal()
        for first in range(self.start.toordinal(), last + 1, max_days):
            yield Period(
                date.fromordinal(first),
                date.fromordinal(min(first + max_days - 1, last)),
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"
