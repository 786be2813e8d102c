"""Test the cost and missing-dates checks against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from factwatch import FactTable, Period, cost_qa, gap_record
from factwatch.errors import SchemaError
from factwatch.functions.periods import ONE_DAY
from factwatch.functions.status import HIGH, LOW, NEGATIVE, OK, ZERO
from factwatch.operators.baselines import clipped_bands, last_good_check
from factwatch.operators.log_rows import (
    build_backfill_rows,
    build_run_rows,
    run_summary,
)
from factwatch.queries.season import SEASON, cost_facts
from tests.compare import assert_same_rows, values
from tests.tables import cost_row, make_df

RESULT_COLUMNS = (
    "plataforma",
    "total_custo",
    "total_custo_dia_anterior",
    "diferenca_percentual",
    "status",
)


@pytest.fixture
def facts(spark) -> FactTable:
    daily_costs_by_platform = {
        "amazon": (100, 4.99),
        "bing": (100, 50),
        "dv": (100, 5),
        "facebook": (100, -1),
        "pinterest": (100, 0),
        "tiktok": (100, 150.01),
        "twitch": (100, 150),
        "twitter": (0, 10),
        "youtube": (100, None),
        "linkedin": (100, 10),
    }
    rows = [
        cost_row(day, cost, platform)
        for platform, costs in daily_costs_by_platform.items()
        for day, cost in zip(("2025-01-01", "2025-01-02"), costs)
    ]
    rows += [cost_row("2025-01-02", 60, "bing")]
    rows += [
        cost_row("2024-12-31", 100, "google_ads"),
        cost_row("2025-01-02", 200, "google_ads"),
    ]
    return FactTable(make_df(spark, "ad_costs", rows), "midia", "ad_costs")


def test_cost_statuses_and_threshold_boundaries(facts):
    assert values(cost_qa(facts, Period.of("2025-01-02")), *RESULT_COLUMNS) == [
        ("amazon", 4.99, 100.0, -95.01, LOW),
        ("bing", 110.0, 100.0, 10.0, OK),
        ("dv", 5.0, 100.0, -95.0, OK),
        ("facebook", -1.0, 100.0, -101.0, NEGATIVE),
        ("google_ads", 200.0, None, None, OK),
        ("pinterest", 0.0, 100.0, -100.0, ZERO),
        ("tiktok", 150.01, 100.0, 50.01, HIGH),
        ("twitch", 150.0, 100.0, 50.0, OK),
        ("twitter", 10.0, 0.0, None, HIGH),
        ("youtube", None, 100.0, None, ZERO),
    ]


def test_range_compares_across_a_gap_but_backfill_does_not(facts):
    period = Period.of("2025-01-01", "2025-01-02")
    platform_filter = "plataforma = 'google_ads'"
    range_df = cost_qa(facts, period).filter(platform_filter)
    backfill_df = build_backfill_rows(run_summary(facts, period), period, "").filter(
        platform_filter
    )
    assert values(range_df, *RESULT_COLUMNS) == [
        ("google_ads", 200.0, 100.0, 100.0, HIGH)
    ]
    assert values(backfill_df, *RESULT_COLUMNS) == [
        ("google_ads", 200.0, None, None, OK)
    ]


def test_gap_record_with_and_without_reprocessing(facts):
    period = Period.of("2025-01-01", "2025-01-02")
    run_time = "2025-01-05 09:00:00"
    columns = "data", "qtd", "status_date", "datas_faltantes"
    assert values(gap_record(facts, period, run_time, lookback_days=3), *columns) == [
        ("2025-01-04", 2, "ERROR", ["2024-12-29", "2024-12-30"])
    ]
    assert values(gap_record(facts, period, run_time, reprocess=True), *columns) == [
        ("2025-01-01", 0, "SUCESS", [])
    ]


def test_backfill_matches_daily_runs(spark, awkward_dir):
    facts = cost_facts(spark, awkward_dir)
    period = Period.of("2024-12-04", "2024-12-07")
    daily_rows = []
    for day in period.chunks(1):
        run_df = build_run_rows(
            run_summary(facts, day), day, f"{day.end + ONE_DAY} 09:00"
        )
        daily_rows += run_df.drop("created_at").collect()
    assert {row[0] for row in daily_rows} == {"2024-12-04", "2024-12-06", "2024-12-07"}
    backfill_df = build_backfill_rows(run_summary(facts, period), period, "")
    assert_same_rows(backfill_df.drop("created_at"), daily_rows)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_timestamp_maps_to_utc_date(spark, kind):
    timestamps = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01 00:00:00",
        "2025-01-01 23:59:59.999999",
    ]
    df = make_df(
        spark, "text string", [{"text": f"{ts}Z"} for ts in timestamps]
    ).select(
        col("text").cast(kind).alias("spent.at"),
        lit("x").alias("shop"),
        lit(2).alias("sum"),
    )
    table = FactTable(df, "d", "t", "spent.at", "shop", "sum", entities=None)
    result = table.checked_lines(Period.of("2025-01-01"))
    assert values(result, "data", "amount") == [(date(2025, 1, 1), 2)] * 2


@pytest.mark.parametrize(
    "columns",
    [
        {"date_column": "dia"},
        {"date_column": "custo"},
        {"entity_column": "line_id"},
        {"metric_column": "data"},
    ],
)
def test_invalid_source_column_raises_schema_error(spark, columns):
    with pytest.raises(SchemaError, match=next(iter(columns.values()))):
        FactTable(make_df(spark, "ad_costs", []), "midia", "ad_costs", **columns)


def make_campaign_costs(spark, totals: list):
    return make_df(
        spark,
        "ad_costs",
        [cost_row(day, cost) for day, cost in zip(SEASON.days(), totals)],
    )


def test_failed_day_is_not_used_as_baseline(spark):
    result = last_good_check(make_campaign_costs(spark, [100, 0, 100] + [500] * 9))
    statuses = [status for _, status in values(result, "data", "status")]
    assert statuses == [OK, ZERO, OK] + [HIGH] * 7 + [OK, OK]


@pytest.mark.parametrize(
    ("totals", "band"),
    [
        ([0.1] * 20 + [10, 10_000, 0, -5], [(22, 20, 2, 0.1, 0.0)]),
        ([10.3] * 17 + [10.0, 10.6], [(19, 19, 0, 10.3, 0.1)]),
        ([5] * 6, []),
    ],
    ids=["outliers", "exactly three deviations", "too few days"],
)
def test_sigma_clipping(spark, totals, band):
    assert_same_rows(
        clipped_bands(make_campaign_costs(spark, totals), SEASON).drop("campaign_id"),
        band,
    )
