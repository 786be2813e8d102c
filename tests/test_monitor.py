"""Tests for monitoring job output, failure conditions and recovery after interruption."""

from datetime import date, datetime

import pytest

from factwatch import AlertError, FactTable, Period, Run, open_log, run_monitor
from factwatch.errors import UnreadableCostError
from factwatch.functions.status import HIGH, OK
from factwatch.operators.log_rows import build_backfill_rows, run_summary
from factwatch.operators.requests import RequestQueue
from factwatch.plans.backfill import resumable_backfill
from factwatch.plans.gates import require_healthy_tables
from factwatch.plans.monitor import monitor_registered_tables, process_requests
from factwatch.plans.refresh import LiveLog, refresh_log
from factwatch.queries.season import cost_facts
from factwatch.sources.stored import StoredTable
from tests.compare import assert_same_rows, values
from tests.tables import cost_row, make_df

MORNING = "2025-01-03 09:00:00"
NOON = "2025-01-03 12:00:00"


@pytest.fixture
def log(spark, tmp_path) -> StoredTable:
    return open_log(spark, tmp_path / "log")


@pytest.fixture
def quarantine(tmp_path) -> str:
    return str(tmp_path / "quarantine")


@pytest.fixture
def register(spark):
    table = {"source_id": 1, "dataset": "midia", "tabela": "one", "enabled": True}
    return make_df(spark, "monitored_tables", [table])


def make_two_day_facts(spark, *second_day_costs, table: str = "ad_costs") -> FactTable:
    rows = [
        cost_row("2025-01-01", 100),
        *(cost_row("2025-01-02", cost) for cost in second_day_costs),
    ]
    return FactTable(make_df(spark, "ad_costs", rows), "midia", table)


def test_blank_dates_default_to_local_yesterday():
    assert Run.of(" ", None, "2025-01-22 01:30:00").period == Period.of("2025-01-20")


def test_run_without_alerts_passes_despite_missing_dates(spark, log, quarantine):
    run_monitor(
        make_two_day_facts(spark, 110), Run.of(run_time=MORNING), log, quarantine
    )
    assert values(log.read(), "data", "status", "qtd", "status_date", "created_at") == [
        ("2025-01-02", OK, 29, "ERROR", MORNING)
    ]


def test_alert_is_logged_and_printed_before_run_fails(spark, log, quarantine, capsys):
    with pytest.raises(AlertError, match="^ERRO ENCONTRADO$"):
        run_monitor(
            make_two_day_facts(spark, 900), Run.of(run_time=MORNING), log, quarantine
        )
    assert values(log.read(), "status") == [HIGH]
    assert HIGH in capsys.readouterr().out


def test_day_without_rows_logs_nothing(spark, log, quarantine):
    run_monitor(make_two_day_facts(spark), Run.of(run_time=MORNING), log, quarantine)
    assert log.read().collect() == []


def test_rerun_is_idempotent_after_interruption(
    spark, log, quarantine, stop_before_publishing
):
    job_args = (
        make_two_day_facts(spark, 110, "12,30"),
        Run.of(run_time=MORNING),
        log,
        quarantine,
    )
    stop_before_publishing("log")
    with pytest.raises(InterruptedError):
        run_monitor(*job_args)
    assert log.read().collect() == []
    run_monitor(*job_args)
    run_monitor(*job_args)
    assert values(log.read(), "total_custo") == [110.0]
    assert values(StoredTable(spark, quarantine).read(), "custo") == ["12,30"]


def test_rerun_clears_quarantine_only_for_corrected_table(spark, log, quarantine):
    run = Run.of(run_time=MORNING)
    run_monitor(
        make_two_day_facts(spark, 110, "N/D", table="one"), run, log, quarantine
    )
    run_monitor(
        make_two_day_facts(spark, 110, "N/D", table="two"), run, log, quarantine
    )
    run_monitor(make_two_day_facts(spark, 110, 1, table="one"), run, log, quarantine)
    assert values(StoredTable(spark, quarantine).read(), "tabela") == ["two"]


@pytest.mark.parametrize("reprocess", [False, True])
def test_strict_run_fails_before_any_write(spark, log, quarantine, tmp_path, reprocess):
    run = Run.of(run_time=MORNING, strict=True, reprocess=reprocess)
    with pytest.raises(UnreadableCostError, match="12,30"):
        run_monitor(make_two_day_facts(spark, 110, "12,30"), run, log, quarantine)
    assert list(tmp_path.iterdir()) == []


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, awkward_dir, log, quarantine, stop_before_publishing
):
    facts = cost_facts(spark, awkward_dir)
    period = Period.of("2024-10-01", "2024-12-05")
    first_chunk, empty_chunk, last_chunk = period.chunks(22)
    stop_before_publishing("log", after_writes=2)
    with pytest.raises(InterruptedError):
        resumable_backfill(
            facts, Run.of(period.start, period.end, MORNING), log, quarantine, 22
        )
    assert max(values(log.read(), "data")) <= str(first_chunk.end)

    resume_args = (
        facts,
        Run.of(period.start, period.end, NOON),
        open_log(spark, log.path),
        quarantine,
    )
    assert resumable_backfill(*resume_args, chunk_days=22) == [last_chunk]
    summary = run_summary(facts)
    first_run_rows = build_backfill_rows(
        summary, Period(period.start, empty_chunk.end), MORNING
    )
    assert_same_rows(
        log.read(), first_run_rows.union(build_backfill_rows(summary, last_chunk, NOON))
    )

    pointer = log.pointer()
    assert resumable_backfill(*resume_args) == []
    assert log.pointer() == pointer


def test_monitoring_registered_tables_is_idempotent(spark, log, register):
    for _ in range(2):
        monitor_registered_tables(
            make_two_day_facts(spark, 110).rows,
            register,
            Period.of("2025-01-02"),
            log,
            MORNING,
        )
    assert values(log.read(), "data", "tabela", "total_custo") == [
        ("2025-01-02", "one", 110.0)
    ]


def test_logs_latest_request_and_stores_rejections_once(spark, log, register, tmp_path):
    def make_request(request_id: int, microsecond: int, **overrides) -> dict:
        requested_at = datetime(2025, 1, 3, 9, 0, 0, microsecond)
        base_row = {"request_id": request_id, "requested_at": requested_at}
        return {
            **base_row,
            "source_id": 1,
            "lookback_days": 10 + request_id,
            **overrides,
        }

    requests = [make_request(1, 7), make_request(2, 7), make_request(3, 6)]
    requests += [
        make_request(4, 9, start_date="ontem"),
        make_request(5, 9, source_id=404),
    ]
    for _ in range(2):
        tables = (
            make_df(spark, "run_requests", requests),
            register,
            make_two_day_facts(spark, 110).rows,
        )
        results = process_requests(RequestQueue.of(*tables), log, tmp_path / "refusals")
    assert values(results, "request_id", "qtd") == [(1, 10), (2, 11), (3, 12)]
    assert values(log.read(), "qtd") == [11]
    rejections = StoredTable(spark, tmp_path / "refusals").read()
    assert values(rejections, "request_id", "reason") == [
        (4, "bad_date"),
        (5, "unknown_source"),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_handles_duplicate_and_incomplete_requests_for_tables_with_same_name(
    spark, log, tmp_path, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr("factwatch.operators.requests.MIN_HOT_REQUESTS", 1)
        monkeypatch.setattr("factwatch.operators.skew.MIN_HOT_ROWS", 1)
    date_params = {
        "start_date": "2025-01-01",
        "end_date": "2025-01-03",
        "lookback_days": 1,
    }
    reprocess_params = {**date_params, "reprocessamento": True}
    early = datetime(2025, 1, 4, 9)
    late = datetime(2025, 1, 4, 12)
    requests = [
        {"request_id": 1, "source_id": 1, "requested_at": early, **reprocess_params}
    ] * 2 + [
        {"request_id": 2, "source_id": 2, "requested_at": late, **date_params},
        {"request_id": 3, "source_id": None, "requested_at": late, **reprocess_params},
        {
            "request_id": None,
            "source_id": 1,
            **reprocess_params,
            "end_date": "9999-12-31",
        },
    ]
    registry = [
        {"source_id": source_id, "dataset": "midia", "tabela": "one"}
        for source_id in (1, 2, None)
    ]
    cost_rows = [
        cost_row(f"2025-01-0{day}", day * factor, platform, source_id=source_id)
        for source_id, factor in [(1, 1), (2, 10), (None, 100)]
        for day in (1, 3)
        for platform in ("bing", None)
    ]
    inputs = {
        "run_requests": requests,
        "monitored_tables": registry,
        "ad_costs": cost_rows,
    }
    tables = (make_df(spark, name, rows) for name, rows in inputs.items())
    results = process_requests(RequestQueue.of(*tables), log, tmp_path / "refusals")
    assert values(
        results, "request_id", "total_custo", "total_custo_dia_anterior", "qtd"
    ) == [
        *[(1, 1, None, 1)] * 2,
        *[(1, 3, None, 1)] * 2,
        (2, 30, 10, 2),
        (None, 1, None, 1),
        (None, 3, None, 1),
    ]
    assert values(log.read(), "data", "total_custo") == [
        ("2025-01-01", 1),
        ("2025-01-03", 30),
    ]


def test_late_arriving_row_updates_only_affected_log_rows(
    spark, log, tmp_path, stop_before_publishing
):
    days = Period.of("2024-10-01", "2024-12-20").days()
    late_day = date(2024, 11, 5)
    rows = [cost_row(day, 100) for day in days if day != late_day]
    live_log = LiveLog(log, "midia", "ad_costs")
    summary_path = tmp_path / "summary"
    refresh_log(make_df(spark, "ad_costs", rows), live_log, summary_path, MORNING)

    late_row = cost_row(late_day, 80, loaded_at=datetime(2025, 1, 3, 10))
    costs = make_df(spark, "ad_costs", [*rows, late_row])
    stop_before_publishing("log")
    with pytest.raises(InterruptedError):
        refresh_log(costs, live_log, summary_path, NOON)
    refresh_log(costs, live_log, summary_path, NOON)
    updated_dates = values(log.read().filter(f"created_at = '{NOON}'"), "data")
    assert updated_dates == [
        str(day) for day in Period.of(late_day, "2024-12-05").days()
    ]
    full_rebuild = build_backfill_rows(
        run_summary(FactTable(costs, "midia", "ad_costs")), None, NOON
    )
    assert_same_rows(log.read().drop("created_at"), full_rebuild.drop("created_at"))

    pointer = log.pointer()
    refresh_log(costs, live_log, summary_path)
    assert log.pointer() == pointer


def test_refresh_includes_new_rows_with_equal_or_earlier_load_time(
    spark, log, tmp_path
):
    first_row = cost_row("2025-01-02", 100)
    earlier_row = cost_row(
        "2025-01-02", 5, loaded_at=first_row["loaded_at"].replace(hour=4)
    )
    rows = [cost_row("2024-12-20", 1)]
    live_log = LiveLog(log, "midia", "ad_costs")
    for row, expected_total in [
        (first_row, 100),
        (cost_row("2025-01-02", 50), 150),
        (earlier_row, 155),
    ]:
        rows.append(row)
        refresh_log(
            make_df(spark, "ad_costs", rows), live_log, tmp_path / "summary", MORNING
        )
        assert values(log.read(), "total_custo") == [1, expected_total]


def test_out_of_order_request_does_not_overwrite_newer_result(
    spark, log, register, tmp_path
):
    for hour in (12, 9):
        request = {
            "request_id": hour,
            "source_id": 1,
            "requested_at": datetime(2025, 1, 3, hour),
        }
        tables = (
            make_df(spark, "run_requests", [request]),
            register,
            make_two_day_facts(spark, 110).rows,
        )
        process_requests(RequestQueue.of(*tables), log, tmp_path / "refusals")
    assert values(log.read(), "created_at") == [NOON]


def test_rerun_rewrites_only_affected_partitions(spark, log, quarantine):
    rows = [
        cost_row(f"2025-01-0{day}", cost)
        for day in range(1, 6)
        for cost in (100, "N/D")
    ]
    facts = FactTable(make_df(spark, "ad_costs", rows), "midia", "ad_costs")
    run_monitor(
        facts, Run.of("2025-01-01", "2025-01-05", reprocess=True), log, quarantine
    )
    tables = log, StoredTable(spark, quarantine)
    files_before = [set(table.read().inputFiles()) for table in tables]
    run_monitor(facts, Run.of(run_time="2025-01-04 09:00:00"), log, quarantine)
    changed_files = (
        files ^ set(table.read().inputFiles())
        for files, table in zip(files_before, tables)
    )
    changed_partitions = [
        {file.partition("by_data=")[2][:10] for file in files}
        for files in changed_files
    ]
    assert changed_partitions == [{"2025-01-03"}, {"2025-01-02", "2025-01-03"}]


def test_table_health_gate_fails_on_missing_dates(spark, register, capsys):
    costs = make_two_day_facts(spark, 110).rows
    require_healthy_tables(costs, register, "2025-01-02", watched_since="2025-01-01")
    for day, expected_status in [
        ("2025-01-02", "recent_gap"),
        ("2025-01-03", "day_missing"),
    ]:
        with pytest.raises(AlertError):
            require_healthy_tables(costs, register, day)
        assert expected_status in capsys.readouterr().out
