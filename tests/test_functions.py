"""Tests for the amount, date, period and status functions."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from factwatch.errors import ParameterError
from factwatch.functions.amounts import numeric_amount, text_amount, total
from factwatch.functions.dates import hour_start, local_date, moment_text, real_date
from factwatch.functions.periods import (
    Period,
    get_lookback_start,
    local_yesterday,
    format_log_timestamp,
)
from factwatch.functions.platforms import likely_platform
from factwatch.functions.status import (
    HIGH,
    LOW,
    NEGATIVE,
    OK,
    ZERO,
    Limits,
    rounded_percent_change,
    status,
)
from tests.tables import make_df


def evaluate(spark, function, data_type: str, inputs) -> list:
    df = make_df(spark, f"value {data_type}", [{"value": value} for value in inputs])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def evaluate_pairs(spark, function, pairs) -> list:
    rows = [{"a": a and str(a), "b": b and str(b)} for a, b in pairs]
    a, b = (col(name).cast("decimal(28,6)") for name in "ab")
    df = make_df(spark, "a string, b string", rows)
    return [row[0] for row in df.select(function(a, b)).collect()]


def test_text_amount_parses_valid_strings(spark):
    cases = {
        "12.30": "12.3",
        "  -7 ": "-7",
        "+12": "12",
        "1.": "1",
        ".5": "0.5",
        "1.2E3": "1200",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999": "0",
        "5e-7": "0.000001",
        "0e50": "0",
        "1e-999999999": "0",
        "999999999999.999999": "999999999999.999999",
        "0" * 50 + "1": "1",
    }
    assert evaluate(spark, text_amount, "string", cases) == [
        Decimal(x) for x in cases.values()
    ]


def test_text_amount_returns_null_for_invalid_strings(spark):
    # Synthetic examples of corrupted values.
    inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "12,30",
        "R$ 5.00",
        "NaN",
        "Infinity",
        "1.2.3",
        "1 2",
        "1e",
    ]
    inputs += [
        "1e12",
        "-1000000000000",
        "1e999999999",
        "\t1",
        "1\n",
        "1d",
        "0x10",
        "١٢",
    ]
    assert evaluate(spark, text_amount, "string", inputs) == [None] * len(inputs)


def test_numeric_amount_converts_doubles_to_decimal_or_null(spark):
    numbers = [0.1, 5e-7, math.nan, math.inf, 1e12, None]
    expected = [Decimal("0.1"), Decimal("0.000001"), None, None, None, None]
    assert evaluate(spark, numeric_amount, "double", numbers) == expected


def test_total_is_exact_beyond_64_bits(spark):
    amounts = spark.range(100_000).select(
        text_amount(lit("999999999999.999999")).alias("amount")
    )
    assert amounts.agg(total()).first()[0] == Decimal("999999999999.999999") * 100_000


def test_status_with_default_limits(spark):
    cases = {
        ("0", "100"): ZERO,
        (None, "100"): ZERO,
        ("-1", "100"): NEGATIVE,
        ("4.999999", "100"): LOW,
        ("5", "100"): OK,
        ("0.015", "0.3"): OK,
        ("150", "100"): OK,
        ("0.45", "0.3"): OK,
        ("150.000001", "100"): HIGH,
        ("10", "0"): HIGH,
        ("10", "-100"): HIGH,
        ("10", None): OK,
    }
    assert evaluate_pairs(spark, status, cases) == list(cases.values())


def test_status_with_custom_limits(spark):
    limits = Limits(Decimal("2.5"), 300)
    pairs = [("2.49", "100"), ("2.5", "100"), ("300", "100"), ("301", "100")]
    assert evaluate_pairs(spark, lambda a, b: status(a, b, limits), pairs) == [
        LOW,
        OK,
        OK,
        HIGH,
    ]


def test_percent_change_rounds_once_half_away_from_zero(spark):
    rng = Random(1)
    pairs = [
        ("101.005", "100"),
        ("98.995", "100"),
        ("1010049.999999", "1000000"),
        ("1", "-3"),
    ]
    pairs += [("999999999999999", "0.000001"), ("99.999999", "100")]
    for _ in range(2000):
        tenths = rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 15))
        previous = Decimal(tenths) / 10
        rounding_tie = previous * (
            1 + Decimal(rng.randrange(-30_005, 30_005, 10)) / 100_000
        )
        pairs.append(
            (
                f"{rounding_tie + rng.choice([-1, 0, 1]) * Decimal('0.000001'):f}",
                previous,
            )
        )

    def compute_expected(current, previous) -> float:
        basis_points = (
            (Fraction(current) - Fraction(previous)) / Fraction(previous) * 10_000
        )
        return math.copysign(
            math.floor(abs(basis_points) + Fraction(1, 2)) / 100, basis_points
        )

    actual = evaluate_pairs(spark, rounded_percent_change, pairs)
    assert [float(value) for value in actual] == [
        compute_expected(*pair) for pair in pairs
    ]


def test_percent_change_is_null_for_zero_baseline_or_null_input(spark):
    pairs = [("1", "0"), ("1", None), (None, "1")]
    assert evaluate_pairs(spark, rounded_percent_change, pairs) == [None] * 3


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        None,
    ]
    inputs = ["2024-02-29", *invalid]
    assert (
        evaluate(spark, real_date, "string", inputs) == [date(2024, 2, 29)] + [None] * 6
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    # The 02:00 hour falls in a daylight saving gap in the session time zone.
    timestamps = [datetime(2025, 3, 9, 2, 59, 59, 999_999), datetime(2025, 3, 9, 3)]
    expected_dates = [date(2025, 3, 8), date(2025, 3, 9)]
    assert evaluate(spark, local_date, "timestamp_ntz", timestamps) == expected_dates
    assert evaluate(spark, hour_start, "timestamp_ntz", timestamps)[0] == datetime(
        2025, 3, 9, 2
    )
    assert (
        evaluate(spark, moment_text, "timestamp_ntz", timestamps)[0]
        == "2025-03-09 02:59:59"
    )


def test_likely_platform_normalizes_known_platforms(spark):
    spellings = ["\tBING\xa0 ", "bing\n", "ti\N{KELVIN SIGN}tok", "radio", None]
    assert evaluate(spark, likely_platform, "string", spellings) == [
        "bing",
        None,
        None,
        None,
        None,
    ]


def test_lookback_applies_unless_reprocessing():
    assert get_lookback_start("2025-01-01") == date(2024, 12, 2)
    assert get_lookback_start("2025-01-01", 15) == date(2024, 12, 17)
    assert get_lookback_start("2025-01-01", 15, reprocess=True) == date(2025, 1, 1)


@pytest.mark.parametrize("days", [-1, 10**6])
def test_rejects_out_of_range_lookback(days):
    with pytest.raises(ParameterError):
        get_lookback_start("2025-01-01", days)


def test_yesterday_uses_local_time_and_log_timestamp_uses_utc():
    assert local_yesterday("2025-01-22 02:59:59") == date(2025, 1, 20)
    assert local_yesterday("2025-01-22 03:00:00") == date(2025, 1, 21)
    assert format_log_timestamp("2025-01-22T00:00:00.5-03:00") == "2025-01-22 03:00:00"


@pytest.mark.parametrize(
    "start", ["01/12/2024", "20241201", "2024-02-30", "2024-12-1", "2025-01-02"]
)
def test_rejects_invalid_period(start):
    with pytest.raises(ParameterError):
        Period.of(start, "2025-01-01")


@pytest.mark.parametrize("length", [1, 7, 31, 400])
def test_chunks_cover_period_without_overlap(length):
    period = Period.of("2024-12-20", "2025-01-19")
    chunks = [chunk.days() for chunk in period.chunks(length)]
    assert sum(chunks, []) == period.days()
    assert max(map(len, chunks)) <= length
