"""Tests for the cost, gap and log reports, using small inputs with hand-computed expected results.

The unparseable costs and manually edited log rows in this file are synthetic test data.
"""

from datetime import date, datetime

import pytest

from factwatch.functions.status import HIGH, LOW, NEGATIVE, OK, ZERO
from tests.compare import QUERIES, assert_same_rows, values
from tests.tables import cost_row, log_row, tick_row, write_table

TABLE = "midia", "ad_costs"


def october(day: int) -> date:
    return date(2024, 10, day)


def registry_row(source_id: int = 1, **columns) -> dict:
    table_ref = {
        "dataset": "midia",
        "tabela": "ad_costs" if source_id == 1 else str(source_id),
    }
    return {"source_id": source_id, **table_ref, "enabled": True, **columns}


def october_log_row(day: int, plataforma: str | None = "bing", **columns) -> dict:
    return log_row(str(october(day)), plataforma, **columns)


def request_row(request_id: int, start_day: int, end_day: int, **columns) -> dict:
    dates = {"start_date": str(october(start_day)), "end_date": str(october(end_day))}
    metadata = {
        "request_id": request_id,
        "source_id": 1,
        "requested_at": datetime(2024, 10, 21, 9),
    }
    return {**metadata, **dates, "reprocessamento": True, **columns}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[dict]):
        for table, rows in tables.items():
            write_table(tmp_path / f"{table}.parquet", table, rows)
        return QUERIES[name](spark, str(tmp_path))

    return run_report


def test_campaign_cost_is_compared_across_gaps_and_passes_at_threshold(report):
    lines = [
        cost_row(october(1), 60),
        cost_row(october(1), 40, "dv"),
        cost_row(october(9), 150),
    ]
    lines += [cost_row(october(10), 7.5), cost_row(october(10), 999, campaign_id=None)]
    assert_same_rows(
        report("campaign_cost_qa", ad_costs=lines),
        [
            (1, october(1), 100, None, None, None, OK),
            (1, october(9), 150, october(1), 100, 50, OK),
            (1, october(10), 7.5, october(9), 150, -95, OK),
        ],
    )


def test_weekday_baseline_is_median_of_same_weekday_only(report):
    totals = {1: 0, 8: 10, 15: 30, 22: 1000, 28: 5000, 29: 31}
    result = report(
        "weekday_median_qa",
        ad_costs=[cost_row(october(d), x) for d, x in totals.items()],
    )
    last_two = values(result, "data", "n_weeks", "baseline", "status")[-2:]
    assert last_two == [(october(28), 0, None, OK), (october(29), 4, 20, HIGH)]


def test_volume_metrics_detect_duplicate_load(report):
    lines = [cost_row(october(1), 1, impressions=10)] + [
        cost_row(october(2), "x", impressions=6)
    ] * 2
    second_day = report("volume_metrics_qa", ad_costs=lines).filter(
        "data = '2024-10-02'"
    )
    assert values(second_day, "metric", "day_value", "previous_value", "status") == [
        ("click_count", None, None, ZERO),
        ("impressions", 12, 10, OK),
        ("lines", 2, 1, HIGH),
    ]


def test_monthly_rollup_compares_only_consecutive_months(report):
    lines = [
        cost_row(october(31), 10),
        cost_row("2024-11-01", 10),
        cost_row("2024-11-30", 6, "dv"),
    ]
    lines += [cost_row("2025-01-01", 99), cost_row(october(1), 500, source_id=404)]
    result = report(
        "monthly_cost_rollup", ad_costs=lines, monitored_tables=[registry_row()]
    )
    overall = values(
        result.filter("grain = 'all'"), "total_custo", "previous_total", "status"
    )
    assert overall == [(10, None, OK), (16, 10, HIGH), (99, None, OK)]
    assert result.count() == 14


def test_threshold_sweep_scores_alerts_against_latest_non_null_review(report):
    lines = [
        cost_row(october(day), cost) for day, cost in {1: 100, 2: 180, 3: 36}.items()
    ]
    labels = [(2, False), (2, True), (2, None), (3, False), (9, True)]
    base_review = {"campaign_id": 1, "reviewed_at": datetime(2024, 11, 1)}
    reviews = [
        {
            **base_review,
            "review_id": review_id,
            "data": october(day),
            "is_incident": is_incident,
        }
        for review_id, (day, is_incident) in enumerate(labels)
    ]
    result = report("threshold_sweep", ad_costs=lines, spend_reviews=reviews)
    counts = {row[:2]: row[2:] for row in result.collect()}
    assert (len(counts), counts[25, 150], counts[10, 200]) == (
        20,
        (2, 1, 1, 0),
        (0, 0, 0, 1),
    )


def test_top_campaigns_include_stopped_campaigns_and_rank_nulls_last(report):
    lines = [cost_row(october(1), 50, campaign_id=9)]
    lines += [
        cost_row(october(2), 20, campaign_id=campaign)
        for campaign in (None, 4, 3, 2, 1)
    ]
    ranked = values(
        report("alert_top_campaigns", ad_costs=lines), "place", "campaign_id"
    )
    assert ranked == [(1, 9), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_ticks_are_deduplicated_and_grouped_by_local_date(report):
    late_evening = tick_row("2025-03-02 02:59:59", 95.0)
    ticks = [late_evening, late_evening, tick_row("2025-03-02 03:00:00", 94.9)]
    ticks += [tick_row("2025-04-01 01:00:00", None)]
    lines = [cost_row(f"2025-03-0{day}", 100) for day in (1, 2, 3)]
    result = report("tick_reconciliation", ad_costs=lines, spend_ticks=ticks)
    outcomes = [
        (day.day, outcome) for day, outcome in values(result, "data", "outcome")
    ]
    assert outcomes == [
        (1, "agree"),
        (2, "differ"),
        (3, "only_daily"),
        (31, "only_ticks"),
    ]


def test_duplicate_line_causes_false_alert_and_masks_next_alert(report):
    lines = [
        cost_row(october(1), 100),
        *[cost_row(october(2), 100)] * 2,
        cost_row(october(3), 200),
    ]
    effects = values(report("repeat_driven_alerts", ad_costs=lines), "data", "effect")
    assert effects == [(october(2), "false_alert"), (october(3), "hidden_alert")]


def test_replay_includes_rows_loaded_at_or_before_run_time(report):
    lines = [
        cost_row(october(1), 100, loaded_at=datetime(2024, 10, 2, 9, 0, 1)),
        cost_row(october(2), 1, loaded_at=datetime(2024, 10, 3, 9)),
        cost_row(october(2), 99, loaded_at=datetime(2024, 10, 9)),
    ]
    assert_same_rows(
        report("as_seen_replay", ad_costs=lines),
        [
            (1, "bing", october(1), None, None, None, 100, OK, 1),
            (1, "bing", october(2), 1, 100, LOW, 100, OK, 1),
        ],
    )


def test_load_delay_uses_first_load_of_each_line(report):
    on_time = cost_row(october(1), 10)
    late = cost_row(october(1), 30, loaded_at=datetime(2024, 10, 8, 23))
    lines = [on_time, {**on_time, "loaded_at": datetime(2024, 12, 1)}, late]
    profile = report("load_delay_profile", ad_costs=lines)
    shares = values(profile, "within_days", "share_arrived", "cost_outstanding")
    assert shares == [(n, 0.5, 30) for n in (1, 2, 3)] + [
        (n, 1, None) for n in (7, 15, 30)
    ]


def test_gap_ranges_extend_to_season_boundaries(report):
    lines = [
        cost_row(october(3), None, None),
        cost_row(october(5), 1),
        cost_row("2025-03-31", 1),
    ]
    assert_same_rows(
        report(
            "gap_ranges",
            ad_costs=lines,
            monitored_tables=[registry_row(), registry_row(2)],
        ),
        [
            (1, october(1), october(2), 2, False),
            (1, october(4), october(4), 1, False),
            (1, october(6), date(2025, 3, 30), 176, False),
            (2, october(1), date(2025, 3, 31), 182, True),
        ],
    )


def test_silent_platform_is_reported_only_on_loaded_dates_within_30_days(report):
    lines = [
        cost_row(october(1), 7),
        cost_row(october(31), 1, None),
        cost_row("2024-11-01", 1, None),
    ]
    result = report("silent_platform_days", ad_costs=lines)
    assert_same_rows(result, [(1, "bing", october(31), october(1), 30, 7)])


def test_campaign_gaps_cover_only_scheduled_dates(report):
    campaigns = [
        {"campaign_id": 1, "end_date": october(3)},
        {"campaign_id": 2, "start_date": october(9), "end_date": october(8)},
    ]
    lines = [cost_row(october(2), None, None), cost_row(october(4), 1)]
    assert_same_rows(
        report("campaign_gap_records", ad_costs=lines, campaigns=campaigns),
        [
            (1, 3, 2, "ERROR", ["2024-10-01", "2024-10-03"], 1),
            (2, 0, 0, "SUCESS", [], 0),
        ],
    )


def test_freshness_ignores_future_dates_and_loads_after_cutoff(report):
    cutoff = datetime(2025, 4, 1, 9)
    lines = [
        cost_row("2025-03-29", 1),
        cost_row("2035-01-01", 1, loaded_at=cutoff),
        cost_row("2025-03-31", 1, loaded_at=cutoff.replace(second=1)),
    ]
    registry = [registry_row(), registry_row(2)]
    result = report("table_freshness", ad_costs=lines, monitored_tables=registry)
    assert_same_rows(
        result, [(1, cutoff, date(2025, 3, 29), 2, True), (2, None, None, None, True)]
    )


def test_gaps_are_classified_as_healed_aged_out_or_open(report):
    log = [
        october_log_row(
            1, datas_faltantes=["2024-09-01", "2024-09-02", "2024-09-30", "ontem"]
        ),
        october_log_row(2, datas_faltantes=["2024-09-30"]),
    ]
    outcomes = values(
        report("gap_healing", qa_log=log), "outcome", "n_reports", "healed_on"
    )
    assert outcomes == [
        ("aged_out", 1, None),
        ("healed", 1, october(2)),
        ("open", 2, None),
    ]


def test_unlogged_days_flags_whole_day_only_when_it_has_no_log_rows(report):
    lines = [
        cost_row(october(day), 1, platform)
        for day in (1, 2, 3)
        for platform in ("dv", "bing")
    ]
    log = [october_log_row(1, status=None), october_log_row(2, None)]
    result = report(
        "unlogged_days", ad_costs=lines, monitored_tables=[registry_row()], qa_log=log
    )
    assert values(result, "data", "plataformas", "whole_day") == [
        (october(1), ["dv"], False),
        (october(2), ["bing", "dv"], False),
        (october(3), ["bing", "dv"], True),
    ]


def test_backfill_plan_merges_adjacent_and_nested_ranges(report):
    ranges = [
        request_row(1, 1, 10),
        request_row(2, 2, 3),
        request_row(3, 11, 11),
        request_row(4, 13, 14),
    ]
    ignored = [request_row(5, 12, 12, reprocessamento=None), request_row(6, 13, 12)]
    assert_same_rows(
        report("backfill_plan", run_requests=ranges + ignored),
        [
            (1, october(1), october(11), 11, 3, 2),
            (1, october(13), october(14), 2, 1, 0),
        ],
    )


def test_alert_streak_ends_at_null_status_or_missing_day(report):
    statuses = {1: ZERO, 2: LOW, 3: None, 4: HIGH, 6: "ok", 9: OK, 10: LOW}
    result = report(
        "alert_streaks",
        qa_log=[october_log_row(d, status=x) for d, x in statuses.items()],
    )
    assert values(result, "first_day", "n_days", "statuses", "recovered_on") == [
        (october(1), 2, [LOW, ZERO], october(9)),
        (october(4), 1, [HIGH], october(9)),
        (october(6), 1, ["ok"], october(9)),
        (october(10), 1, [LOW], None),
    ]


def test_scorecard_counts_distinct_days_using_latest_run(report):
    log = [
        october_log_row(1, status=NEGATIVE),
        october_log_row(1, "dv", status="ok", status_date="ERROR"),
        october_log_row(2, status_date="ERROR"),
        october_log_row(3, status=None),
        october_log_row(4),
        october_log_row(4, status=HIGH, created_at="2024-10-05 09:00:00"),
    ]
    scores = report("monthly_scorecard", qa_log=log)
    assert_same_rows(scores, [(*TABLE, october(1), 4, 1, 2, 0.5, 0, 1, 0, 0, 1)])


def test_platform_wide_incident_requires_at_least_two_tables_and_a_majority(report):
    statuses_by_day = {
        1: [ZERO, LOW, OK, None],
        2: [ZERO, ZERO, OK, OK],
        3: [HIGH],
        4: [OK],
    }
    log = [
        october_log_row(day, tabela=str(table), status=status)
        for day, statuses in statuses_by_day.items()
        for table, status in enumerate(statuses)
    ]
    result = report("platform_wide_incidents", qa_log=log)
    actual = values(result, "n_tables", "main_status", "is_platform_wide")
    assert actual == [(1, HIGH, False), (3, LOW, True), (4, ZERO, False)]


def test_log_audit_reports_each_inconsistency(report):
    valid_row = {
        "total_custo": 110.0,
        "total_custo_dia_anterior": 100.0,
        "diferenca_percentual": 10.5,
    }
    valid_row |= {"qtd": 0, "datas_faltantes": [], "status_date": "SUCESS"}
    edits = [{}, {"status": "ok"}, {"diferenca_percentual": 10.51}, {"qtd": None}]
    edits += [{"status_date": "SUCCESS"}]
    log = [
        october_log_row(day, **valid_row | edit) for day, edit in enumerate(edits, 1)
    ]
    actual = values(report("log_consistency_audit", qa_log=log), "data", "problem")
    assert [problem for _, problem in actual] == [
        "status",
        "percent",
        "count",
        "status_date",
    ]


def test_log_is_reconciled_with_current_facts(report):
    lines = [
        cost_row(october(day), cost) for day, cost in {1: 100, 2: 100, 3: 0}.items()
    ]
    log = [
        october_log_row(day, total_custo=total)
        for day, total in enumerate([105, 105.01, 0, 1], 1)
    ]
    tables = {"ad_costs": lines, "qa_log": log, "monitored_tables": [registry_row()]}
    actual = values(report("log_fact_reconciliation", **tables), "data", "outcome")
    assert [x for _, x in actual] == [
        "close",
        "total_changed",
        "status_changed",
        "facts_gone",
    ]


# Tables 1 and 2 form a cycle, 5 is upstream of it via 4 and 3, and 6 has an unknown parent.
CYCLIC_REGISTRY = [
    registry_row(n, parent_id=parent)
    for n, parent in {1: 2, 2: 1, 3: 2, 4: 3, 5: 4, 6: 404}.items()
]


def test_consolidation_counts_each_table_once_despite_cycle(report):
    lines = [
        cost_row(october(1), 10**table, source_id=table) for table in (1, 2, 4, 6, 7)
    ]
    result = report(
        "consolidated_cost_qa", ad_costs=lines, monitored_tables=CYCLIC_REGISTRY
    )
    totals = values(result, "source_id", "n_tables", "total_custo")
    assert totals == [
        (1, 3, 10_110),
        (2, 3, 10_110),
        (3, 1, 10**4),
        (4, 1, 10**4),
        (6, 1, 10**6),
    ]


def test_table_in_cycle_is_not_its_own_nearest_upstream(report):
    lines = [cost_row("2025-03-30", 1, source_id=table) for table in (1, 5, 6)]
    result = report(
        "gap_downstream_impact", ad_costs=lines, monitored_tables=CYCLIC_REGISTRY
    )
    upstream = values(result, "source_id", "n_feeders", "nearest_feeder", "distance")
    assert upstream == [(1, 1, 5, 4), (2, 2, 1, 1), (3, 1, 5, 2), (4, 1, 5, 1)]


def test_unlisted_platform_spend_identifies_spelling_variants(report):
    lines = [
        cost_row(october(1), 5, name) for name in ("bing", " Bing\t", "", None, None)
    ]
    result = report("unlisted_platform_spend", ad_costs=lines)
    spend = values(result, "plataforma", "likely_platform", "total_custo")
    assert spend == [("", None, 5), (" Bing\t", "bing", 5), (None, None, 10)]


def test_unparseable_cost_fails_strict_runs_for_same_and_next_day(report):
    lines = [
        cost_row(october(1), cost) for cost in ("NaN", "12,30", None, " 12.30", "1.2E3")
    ]
    lines += [cost_row(october(2), "+12"), cost_row(october(3), 1)]
    assert_same_rows(
        report("cost_text_check", ad_costs=lines),
        [
            (october(1), "bing", 5, 1, 2, "12,30", True),
            (october(2), "bing", 1, 0, 0, None, True),
            (october(3), "bing", 1, 0, 0, None, False),
        ],
    )


def test_request_uses_lookback_window_unless_reprocessing(report):
    requests = [
        request_row(1, 3, 4),
        request_row(2, 3, 4, reprocessamento=False, lookback_days=2),
    ]
    lines = [cost_row(october(day), None, None) for day in (1, 3, 4)]
    tables = {
        "ad_costs": lines,
        "monitored_tables": [registry_row()],
        "run_requests": requests,
    }
    assert_same_rows(
        report("requested_gap_records", **tables),
        [
            (1, "2024-10-03", *TABLE, 0, "SUCESS", []),
            (2, "2024-10-20", *TABLE, 1, "ERROR", ["2024-10-02"]),
        ],
    )


def test_tables_with_different_schemas_share_log_format(report):
    midnight = datetime(2024, 10, 2)
    result = report(
        "mixed_schema_monitor",
        orders=[
            {"o_orderdate": midnight, "o_orderpriority": "1", "o_totalprice": -1.005}
        ],
        lineitem=[{"l_shipdate": midnight, "l_extendedprice": 1.0}],
        events=[
            {"ts": datetime(2024, 10, 1, 23, 59), "event_type": "view", "value": 3.0},
            {"ts": midnight, "event_type": "view", "value": 4.0},
        ],
    )
    assert values(
        result, "tabela", "total_custo", "diferenca_percentual", "qtd", "status"
    ) == [
        ("events", 3, None, 30, OK),
        ("events", 4, 33.33, 29, OK),
        ("orders", -1.01, None, 30, NEGATIVE),
    ]
