"""Test the reports that diagnose and rank data quality issues against hand-computed results."""

from datetime import date, datetime
from random import Random

import pytest

from factwatch import Period
from factwatch.functions.status import HIGH, LOW, OK, ZERO
from factwatch.operators.consolidation import alert_origins
from factwatch.operators.coverage import outage_costs
from factwatch.operators.deliveries import restatements
from factwatch.operators.diagnosis import cost_bridge, echoes
from factwatch.operators.drift import cost_drift, null_surges
from factwatch.operators.line_checks import file_overlaps, unplanned_spend
from factwatch.operators.log_audit import revisions
from factwatch.operators.register_audit import register_problems
from tests.compare import assert_same_rows, values
from tests.tables import cost_row, make_df, log_row


def january(day: int) -> date:
    return date(2025, 1, day)


def make_daily_costs(spark, totals: dict[int, float]):
    return make_df(
        spark,
        "ad_costs",
        [cost_row(january(day), cost) for day, cost in totals.items()],
    )


def test_cost_bridge_decomposes_change_into_effects(spark):
    rows = [
        cost_row(january(1), 100, impressions=1000),
        cost_row(january(2), 900, impressions=1500),
        cost_row(january(1), 30, campaign_id=2),
        cost_row(january(2), 70, campaign_id=None),
    ]
    bridge_df = cost_bridge(make_df(spark, "ad_costs", rows))
    assert_same_rows(
        bridge_df, [(january(2), "bing", HIGH, 840, 70, -30, 50, 750, "price")]
    )


def test_is_echo_flags_return_to_baseline_but_not_level_shift(spark):
    alerts_df = echoes(make_daily_costs(spark, {1: 100, 2: 0, 3: 110, 4: 1, 5: 900}))
    assert values(alerts_df, "data", "status", "is_echo") == [
        (january(2), ZERO, False),
        (january(3), HIGH, True),
        (january(4), LOW, False),
        (january(5), HIGH, False),
    ]


def test_restatements_count_corrections_but_not_redeliveries(spark):
    corrected = cost_row(january(1), 100)
    redelivered = cost_row(january(1), 100)
    corrected_at = datetime(2025, 1, 9)
    later_rows = [
        {**corrected, "custo": "50", "loaded_at": corrected_at},
        {**redelivered, "custo": "100.00", "loaded_at": datetime(2025, 1, 20)},
    ]
    restatements_df = restatements(
        make_df(spark, "ad_costs", [corrected, redelivered, *later_rows])
    )
    assert_same_rows(
        restatements_df, [(1, "bing", january(1), 2, 1, 200, 150, corrected_at, -25.0)]
    )


def make_registry(spark, parents: dict[int, int | None]):
    rows = [
        {"source_id": source_id, "parent_id": parent_id}
        for source_id, parent_id in parents.items()
    ]
    return make_df(spark, "monitored_tables", rows)


def test_outage_cost_uses_preceding_days_and_falls_back_to_following_days(spark):
    costs_df = make_daily_costs(spark, {2: 100, 3: 9000, 4: 120, 7: 80})
    registry_df = make_registry(spark, {1: None, 2: None})
    assert_same_rows(
        outage_costs(costs_df, registry_df, Period(january(1), january(10))),
        [
            (1, january(1), january(1), 1, False, 110, 110),
            (1, january(5), january(6), 2, False, 120, 240),
            (1, january(8), january(10), 3, True, 110, 330),
            (2, january(1), january(10), 10, True, None, None),
        ],
    )


def test_outage_at_period_start_preserves_precision_of_prior_median(spark):
    costs_df = make_daily_costs(spark, {1: 1, 2: 1.000001, 4: 500})
    outages_df = outage_costs(
        costs_df, make_registry(spark, {1: None}), Period(january(3), january(4))
    )
    assert values(outages_df, "estimated_cost") == [1.0000005]


def test_campaign_date_range_is_inclusive(spark):
    campaign = {"campaign_id": 1, "start_date": january(2), "end_date": january(3)}
    costs_df = make_daily_costs(spark, {day: day for day in range(1, 6)})
    unplanned_df = unplanned_spend(costs_df, make_df(spark, "campaigns", [campaign]))
    assert values(unplanned_df, "reason", "total_custo") == [
        ("after_end", 9),
        ("before_start", 1),
    ]


def test_file_overlaps_compares_full_lines_within_and_across_files(spark):
    # These export lines are synthetic test data.
    files = {
        "a": ["x" * 5000 + "1", "y", "y", ""],
        "b": ["x" * 5000 + "2", "y", "y", "y"],
    }
    rows = [
        {"file_name": name, "raw_line": line} for name in files for line in files[name]
    ]
    overlaps_df = file_overlaps(make_df(spark, "export_lines", rows))
    assert_same_rows(overlaps_df, [("a", 3, 2, 0, 1), ("b", 4, 1, 1, 2)])


def test_rerun_withdraws_raises_or_changes_alert(spark):
    statuses = {
        "bing": (HIGH, OK),
        "dv": (None, LOW),
        "tiktok": (LOW, ZERO),
        "twitch": (LOW, LOW),
    }

    def make_run_df(run_index: int):
        rows = [
            log_row("2025-01-01", platform, status=runs[run_index])
            for platform, runs in statuses.items()
        ]
        return make_df(spark, "qa_log", rows)

    changes = values(
        revisions(make_run_df(0), make_run_df(1)), "plataforma", "revision"
    )
    assert changes == [("bing", "withdrawn"), ("dv", "raised"), ("tiktok", "changed")]


def test_alert_between_two_ok_runs_is_raised_and_withdrawn(spark):
    runs = [
        log_row("2025-01-01", status=status, created_at=f"2025-01-0{day} 09:00:00")
        for day, status in enumerate([OK, HIGH, HIGH, OK], 2)
    ]
    revisions_df = revisions(
        make_df(spark, "qa_log", runs[:2] * 2), make_df(spark, "qa_log", runs[2:])
    )
    changes = [
        (run[:10], revision)
        for run, revision in values(revisions_df, "later_run", "revision")
    ]
    assert changes == [("2025-01-03", "raised"), ("2025-01-05", "withdrawn")]


def test_cost_increase_is_not_attributed_to_negative_contributors(spark):
    rows = [
        cost_row(january(1), 100, source_id=2, campaign_id=2),
        cost_row(january(2), 90, source_id=3, campaign_id=3),
        cost_row(january(1), 1, source_id=4, campaign_id=4),
        cost_row(january(2), 81, source_id=4, campaign_id=4),
    ]
    costs_df = make_df(spark, "ad_costs", rows)
    registry_df = make_registry(spark, {1: 1, 2: 1, 3: 1, 4: 1})
    assert values(alert_origins(costs_df, registry_df), "status", "origin_id") == [
        (HIGH, 3)
    ]
    assert values(cost_bridge(costs_df), "status", "main_cause") == [(HIGH, "started")]


def test_alert_origin_can_have_no_rows_on_alert_date(spark):
    registry_rows = [
        {"source_id": source_id, "parent_id": source_id - 1} for source_id in (1, 2, 3)
    ]
    cost_rows = [
        cost_row(january(1), 10),
        cost_row(january(2), 12),
        cost_row(january(1), 990, source_id=3),
    ]
    input_dfs = make_df(spark, "ad_costs", cost_rows), make_df(
        spark, "monitored_tables", registry_rows
    )
    assert_same_rows(
        alert_origins(*input_dfs), [(1, january(2), "bing", 12, 1000, 3, 2, -990, LOW)]
    )


def test_detects_all_registry_problems(spark):
    cases = [
        ("feeds_itself", {"parent_id": 1}),
        ("feeds_itself", {"parent_id": 0}),
        (
            None,
            {
                "parent_id": 0,
                "plataformas": ["bing", None, "radio"],
                "high_percent": 100,
            },
        ),
        ("unknown_parent", {"parent_id": 404}),
        ("name_differs_only_in_case", {"tabela": "Custos"}),
        ("name_differs_only_in_case", {"tabela": "custos"}),
        ("list_omits_delivered_platform", {"plataformas": ["dv"]}),
        ("negative_lookback", {"lookback_days": -1}),
        ("limits_reject_steady_cost", {"high_percent": 99}),
    ]
    registry_rows = [
        {
            "source_id": source_id,
            "dataset": "midia",
            "tabela": str(source_id),
            "enabled": True,
            **overrides,
        }
        for source_id, (_, overrides) in enumerate(cases)
    ]
    empty_source = {
        **registry_rows[2],
        "source_id": 50,
        "tabela": "idle",
        "plataformas": [None],
    }
    cost_rows = [
        cost_row(january(1), 1, source_id=source_id)
        for source_id in [*range(len(cases)), 60]
    ]
    input_dfs = make_df(spark, "ad_costs", cost_rows), make_df(
        spark, "monitored_tables", [*registry_rows, empty_source]
    )
    expected = [
        (source_id, problem) for source_id, (problem, _) in enumerate(cases) if problem
    ]
    expected += [(50, "no_rows"), (50, "empty_platform_list"), (60, "unregistered")]
    assert_same_rows(register_problems(*input_dfs), expected)


def test_null_surges_flags_null_rate_spike_but_not_sparse_column(spark):
    rows = [
        cost_row(
            january(day), None if day == 9 and i < 8 else 1, impressions=i % 2 or None
        )
        for day in range(1, 11)
        for i in range(20)
    ]
    null_stats_df = null_surges(
        make_df(spark, "ad_costs", rows), ["custo", "impressions"]
    )
    surges = values(
        null_stats_df.filter("is_surge"), "data", "column_name", "n_null", "usual_share"
    )
    assert surges == [(january(9), "custo", 8, 1 / 162)]


def test_currency_change_drift_approximates_exact_ks_distance(spark):
    rng = Random(5)
    baseline = [
        (day, rng.lognormvariate(3, 1)) for day in range(1, 8) for _ in range(200)
    ]
    shifted = [(8, 5 * rng.lognormvariate(3, 1)) for _ in range(200)]
    rows = [cost_row(january(day), cost) for day, cost in baseline + shifted]
    (drift,) = (
        cost_drift(make_df(spark, "ad_costs", rows)).filter("is_drifted").collect()
    )

    def empirical_cdf(sample: list, x: float) -> float:
        return sum(cost <= x for _, cost in sample) / len(sample)

    exact_distance = max(
        empirical_cdf(baseline, x) - empirical_cdf(shifted, x) for _, x in baseline
    )
    assert (drift.data, drift.direction, drift.n_earlier) == (january(8), "up", 1400)
    assert drift.distance == pytest.approx(exact_distance, abs=0.03)
