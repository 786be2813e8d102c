"""Date coverage calendars that track present and missing dates per table or campaign.

A calendar has one row per key. Its `outages` array stays small even for a long history, so the
missing dates in any range can be derived from that row without joining to a date spine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    flatten,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    zip_with,
)

from factwatch.functions.status import date_status

GAP_COLUMNS = ("qtd", "status_date", "datas_faltantes")

_DAYS_PER_MASK = 64


def build_calendars(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each key's sorted `present` dates and `outages` from rows that have a `data` value.

    An outage is a maximal range of dates without rows, from `gap_start` to `gap_end`. The first
    has a null start and the last a null end. Dates are packed into bitmasks, so each is shuffled
    as a single bit regardless of its row count.
    """
    epoch_day = unix_date("data")
    bit_index = pmod(epoch_day, lit(_DAYS_PER_MASK))
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    masks = df.groupBy(*keys, (epoch_day - bit_index).alias("origin")).agg(
        bit_or(bit).alias("mask")
    )
    return (
        masks.groupBy(*keys)
        .agg(sort_array(collect_list(struct("origin", "mask"))).alias("masks"))
        .select(
            *keys, flatten(transform("masks", _decode_date_bitmask)).alias("present")
        )
        .withColumn("outages", _find_outages(col("present")))
    )


def outages_within(start_date: Column, end_date: Column) -> Column:
    """Clip outages to an inclusive date range. A key with no calendar is missing every date."""

    def clip_to_range(outage: Column) -> Column:
        return _outage_struct(
            greatest(outage["gap_start"], start_date),
            least(outage["gap_end"], end_date),
        )

    def overlaps(outage: Column) -> Column:
        return greatest(outage["gap_start"], start_date) <= least(
            outage["gap_end"], end_date
        )

    null_date = lit(None).cast("date")
    outages = coalesce("outages", array(_outage_struct(null_date, null_date)))
    return transform(F.filter(outages, overlaps), clip_to_range)


def missing_dates_between(start_date: Column, end_date: Column) -> Column:
    """Return a calendar's missing dates within an inclusive date range, in ascending order."""

    def expand_to_dates(outage: Column) -> Column:
        return sequence(outage["gap_start"], outage["gap_end"])

    return flatten(transform(outages_within(start_date, end_date), expand_to_dates))


def with_gap_columns(df: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Replace the calendar columns with the log's `GAP_COLUMNS` for an inclusive date range."""
    missing_dates = missing_dates_between(start_date, end_date).cast("array<string>")
    n_missing = size("datas_faltantes")
    return df.withColumn("datas_faltantes", missing_dates).select(
        *(name for name in df.columns if name not in ("present", "outages")),
        n_missing.alias("qtd"),
        date_status(n_missing).alias("status_date"),
        "datas_faltantes",
    )


def _decode_date_bitmask(block: Column) -> Column:
    start_date = date_from_unix_date(block["origin"])
    dates = sequence(start_date, date_add(start_date, _DAYS_PER_MASK - 1))
    return F.filter(dates, lambda _, bit_index: getbit(block["mask"], bit_index) == 1)


def _find_outages(present_dates: Column) -> Column:
    candidate_gaps = zip_with(
        array_prepend(present_dates, lit(None).cast("date")),
        present_dates,
        lambda prev_date, next_date: _outage_struct(
            date_add(prev_date, 1), date_sub(next_date, 1)
        ),
    )
    return F.filter(
        candidate_gaps,
        lambda gap: ~(gap["gap_start"] > gap["gap_end"]).eqNullSafe(True),
    )


def _outage_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("gap_start"), end.alias("gap_end"))
