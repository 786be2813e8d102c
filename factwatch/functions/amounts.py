"""Parse and aggregate costs as exact decimal amounts.

Floating-point sums depend on task completion order, so a total right at a threshold could change
status between runs. Amounts are therefore decimals with scale 6 from the scan through status
evaluation, and are cast to double only for output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    octet_length,
    shiftright,
    substring,
    when,
)
from pyspark.sql.types import DecimalType

# 12 integer digits for a single cost, 22 for a sum of costs.
AMOUNT = DecimalType(18, 6)
TOTAL = DecimalType(28, 6)

_NUMBER = r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_ROUNDS_TO_ZERO = 1e-7


def text_amount(text: Column) -> Column:
    """Parse a cost string as a decimal amount, returning null if it is null or unparseable.

    Valid input is a decimal number in ASCII digits below 10^12, with optional sign, exponent and
    surrounding spaces. `12,30`, `R$ 5.00`, `NaN` and the empty string are unparseable.
    """
    amount = text.try_cast(AMOUNT)
    # Rescaling a value such as 1e-999999999 as a decimal would stall the task.
    rounds_to_zero = F.abs(text.try_cast("double")) < _ROUNDS_TO_ZERO
    validated_amount = when(
        text.rlike(_NUMBER), when(rounds_to_zero, 0).otherwise(amount)
    )
    return coalesce(when(_is_safe_to_cast(text), amount), validated_amount)


def numeric_amount(cost: Column) -> Column:
    """Cast a numeric cost to a decimal amount; null for NaN, infinities and magnitudes >= 10^12."""
    return cost.try_cast(AMOUNT)


def is_unparseable(cost: Column, amount: Column) -> Column:
    """Return whether a non-null cost failed to parse."""
    return cost.isNotNull() & amount.isNull()


def total(amounts: Column | str = "amount") -> Column:
    """Aggregate amounts or totals into an exact sum, or null if all inputs are null."""
    return F.sum(amounts).cast(TOTAL)


def middle_of(sorted_values: Column) -> Column:
    """Return a sorted array's median (mean of the middle two for even sizes), or null if empty."""
    size = F.size(sorted_values)
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (size - 1, size))
    return (lower + upper) * Decimal("0.5")


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null total or count with zero."""
    return coalesce(value, lit(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def _is_safe_to_cast(text: Column) -> Column:
    """Return whether a string can be cast directly, letting most rows skip the regex.

    Spark's cast also accepts surrounding tabs and line breaks, non-ASCII digits and any exponent.
    """
    starts_with_digit = (text >= "0") & (text < ":")
    is_ascii = length(text) == octet_length(text)
    return (
        starts_with_digit
        & is_ascii
        & (substring(text, -1, 1) > " ")
        & ~text.contains("-")
    )
