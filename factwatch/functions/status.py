"""Status rules for comparing a total with an earlier total.

Totals are decimals, so a total exactly at a threshold passes.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_mod, when

# Values of the log's `status` and `status_date` columns. Dashboards and stored history
# depend on their exact spelling.
ZERO = "VALOR ZERADO"
NEGATIVE = "VALOR NEGATIVO (ERRO)"
LOW = "ABAIXO DE 5%"
HIGH = "CRESCIMENTO ANORMAL >150%"
OK = "OK"
DATES_COMPLETE = "SUCESS"
DATES_MISSING = "ERROR"


@dataclass(frozen=True)
class Limits:
    """Inclusive lower and upper thresholds for a total, as percentages of the earlier total.

    Each threshold is either a constant or a column of per-table values.
    """

    low_percent: int | Decimal | Column = 5
    high_percent: int | Decimal | Column = 150


STANDARD_LIMITS = Limits()


def is_below(
    current: Column, earlier: Column, percent: int | Decimal | Column
) -> Column:
    """Return whether `current` is below the given percentage of `earlier`."""
    return current * 100 < earlier * percent


def is_above(
    current: Column, earlier: Column, percent: int | Decimal | Column
) -> Column:
    """Return whether `current` is above the given percentage of `earlier`."""
    return current * 100 > earlier * percent


def status(
    current: Column, earlier: Column, limits: Limits = STANDARD_LIMITS
) -> Column:
    """Return the status of the current total. If `earlier` is null, any positive total is OK."""
    threshold_status = (
        when(is_below(current, earlier, limits.low_percent), LOW)
        .when(is_above(current, earlier, limits.high_percent), HIGH)
        .otherwise(OK)
    )
    return (
        when(current > 0, threshold_status).when(current < 0, NEGATIVE).otherwise(ZERO)
    )


def is_alert(status_col: Column) -> Column:
    """Return whether the status is non-null and not exactly OK. The result is never null."""
    return status_col.isNotNull() & (status_col != OK)


def date_status(n_missing: Column) -> Column:
    """Return the `status_date` value for a count of missing dates, or null for a null count."""
    return when(n_missing == 0, DATES_COMPLETE).when(n_missing != 0, DATES_MISSING)


def percent_change(current: Column, earlier: Column) -> Column:
    """Return the percent change, or null if `earlier` is zero or either total is null."""
    return try_divide((current - earlier).cast("double") * 100, earlier.cast("double"))


def rounded_percent_change(current: Column, earlier: Column) -> Column:
    """Return the percent change to two decimal places, rounding half away from zero.

    Decimal division rounds its own result, which would turn 1.0049996 into 1.005 and then
    1.01. Subtracting the remainder first makes the division exact and avoids double rounding.
    """
    scaled_diff = (current - earlier) * 100_000
    thousandths = try_divide(scaled_diff - try_mod(scaled_diff, earlier), earlier)
    return F.round(thousandths / 1000, 2)
