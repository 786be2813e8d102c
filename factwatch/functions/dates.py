"""Date expressions that are independent of the session time zone.

Timestamps without a time zone are treated as UTC throughout the library.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    when,
)

# Time zone that defines business day boundaries.
LOCAL_ZONE = "America/Sao_Paulo"


def real_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def local_date(ts: Column) -> Column:
    """Convert a UTC timestamp to its local business date."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), ts).cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate a UTC timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def moment_text(ts: Column) -> Column:
    """Format a UTC timestamp as YYYY-MM-DD HH:MM:SS."""
    return substring_index(ts.cast("string"), ".", 1)


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
