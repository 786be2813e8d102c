"""Test the CLI by invoking commands as a scheduler would."""

import shlex
from datetime import date, datetime

import pytest

from factwatch.cli import EXIT_ALERT, EXIT_REFUSED, main
from factwatch.cli.reports import REPORTS
from factwatch.functions.status import HIGH, OK
from factwatch.sources.tables import read_location
from tests.compare import QUERIES, values
from tests.tables import cost_row, make_df, log_row, tick_row, write_table

FACTS_ARGS = "--dataset midia --table ad_costs --facts ~/ad_costs"
RUN_COMMAND = f"run {FACTS_ARGS} --log ~/log"
REGISTRY_ARGS = "--costs ~/ad_costs --register ~/monitored_tables"
JANUARY_ARGS = "--start 2025-01-01 --end 2025-01-31"
LEARNING_ARGS = f"--costs ~/ad_costs {JANUARY_ARGS}"

# Synthetic test data, including an unparseable cost and a truncated export line.
RAW_EXPORT_LINES = [
    '{"data": "2025-04-01", "plataforma": "bing", "custo": 7}',
    '{"data": "2025',
]
TABLES = {
    "ad_costs": [
        cost_row("2025-01-01", 100),
        cost_row("2025-01-02", 110),
        cost_row("2025-01-03", 900),
        cost_row("2025-01-03", "12,30"),
    ],
    "campaigns": [{"campaign_id": 1, "source_id": 1}],
    "monitored_tables": [
        {"source_id": 1, "dataset": "midia", "tabela": "one", "enabled": True}
    ],
    "run_requests": [
        {"request_id": 1, "source_id": 1, "requested_at": datetime(2025, 1, 4, 9)}
    ],
    "qa_log": [log_row("2024-12-30"), log_row("2024-12-30"), log_row("2024-12-31")],
    "qa_log_staged": [log_row("2024-12-31", status=HIGH)],
    "spend_ticks": [
        tick_row("2025-01-02 10:00:00", 100.0),
        tick_row("2025-01-02 13:00:00", 60.0),
    ],
    "spend_reviews": [
        {"campaign_id": 1, "data": date(2025, 1, day), "is_incident": day == 3}
        for day in (1, 2, 3)
    ],
    "export_lines": [
        {"file_name": "a.jsonl", "line_no": number, "raw_line": line}
        for number, line in enumerate(RAW_EXPORT_LINES, 1)
    ],
}


@pytest.fixture
def factwatch(spark, tmp_path):
    """Provide a CLI runner that expands `~` to the test data directory and returns the exit code."""
    for name, rows in TABLES.items():
        write_table(tmp_path / name / "0.parquet", name, rows)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: values(
        read_location(spark, f"{tmp_path}/{name}"), *columns
    )


def test_daily_runs_write_log_before_alerting(factwatch, stored, capsys, caplog):
    assert factwatch(f"{RUN_COMMAND} --run-time '2025-01-03 09:00:00'") == 0
    assert factwatch(f"{RUN_COMMAND} --run-time '2025-01-04 09:00:00'") == EXIT_ALERT
    assert capsys.readouterr().err == "ERRO ENCONTRADO\n"
    assert stored("log", "data", "status") == [("2025-01-02", OK), ("2025-01-03", HIGH)]
    assert stored("log-unreadable", "custo") == ["12,30"]
    assert stored("log-evidence", "is_alert") == [False, True]
    assert (
        "midia.ad_costs has 1 unreadable costs in 2025-01-03..2025-01-03"
        in caplog.messages
    )
    assert factwatch("gate --log ~/log") == EXIT_ALERT
    assert factwatch("gate --log ~/log --date 2025-01-02") == 0


def test_reprocessing_logs_every_day_with_custom_thresholds(factwatch, stored):
    options = "--start 2025-01-01 --end 2025-01-03 --reprocess --high-percent 109.5"
    assert factwatch(f"{RUN_COMMAND} {options}") == 0
    assert [status for _, status in stored("log", "data", "status")] == [OK, HIGH, HIGH]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (f"{RUN_COMMAND} --start 2025-01-03 --end 2025-01-01", "is after end"),
        (f"{RUN_COMMAND} --start 03/01/2025", "YYYY-MM-DD"),
        (f"{RUN_COMMAND} --date-column dia", "has no column 'dia'"),
        (f"{RUN_COMMAND} --strict --run-time 2025-01-04T09:00", "12,30"),
        (f"{RUN_COMMAND} --facts ~/absent", "there is no table"),
        (f"run {FACTS_ARGS} --log ~/qa_log", "needs its own folder"),
        (f"run {FACTS_ARGS} --log default.absent", "there is no table"),
        (
            f"backfill {FACTS_ARGS} --log logs --start 2025-01-01 --end 2025-01-02",
            "stored log",
        ),
        (f"gate-costs {FACTS_ARGS}", "12,30"),
        ("gate --log ~/log", "there is no table"),
    ],
)
def test_rejected_command_writes_nothing(
    factwatch, tmp_path, capsys, command, complaint
):
    assert factwatch(command) == EXIT_REFUSED
    assert complaint in capsys.readouterr().err
    assert {path.name for path in tmp_path.iterdir()} == set(TABLES)


def test_standalone_checks_read_catalog_table_with_custom_columns(
    spark, factwatch, stored
):
    column_mapping = {"data": "day", "plataforma": "shop", "custo": "paid"}
    sales = make_df(spark, "ad_costs", TABLES["ad_costs"]).withColumnsRenamed(
        column_mapping
    )
    sales.write.saveAsTable("sales")
    options = (
        "--dataset default --table sales --date-column day --entity-column shop"
        " --metric-column paid --entities --start 2025-01-02 --end 2025-01-04"
    )
    assert factwatch(f"check-dates {options} --lookback-days 2 --output ~/gaps") == 0
    assert stored("gaps", "datas_faltantes") == [["2024-12-31", "2025-01-04"]]
    assert factwatch(f"check-costs {options} --output ~/statuses") == 0
    assert stored("statuses", "total_custo", "status") == [(110.0, OK), (900.0, HIGH)]


def test_backfill_resumes_with_the_same_command(factwatch, capsys):
    command = f"backfill {FACTS_ARGS} --log ~/log --start 2025-01-01 --end 2025-01-03"
    for options in ("--stop-after 2025-01-01", "", ""):
        assert factwatch(f"{command} {options}") == 0
    chunks = capsys.readouterr().out.splitlines()
    assert chunks == ["stored 2025-01-01..2025-01-01", "stored 2025-01-02..2025-01-03"]


def test_log_maintenance_commands(spark, factwatch, stored, capsys):
    assert factwatch("import-log --history ~/qa_log --log ~/log") == 0
    assert (
        factwatch(
            "merge --staged ~/qa_log_staged --log ~/log --dry-run --output ~/plan"
        )
        == 0
    )
    assert (stored("plan", "action"), stored("log", "status")) == (["update"], [OK] * 3)
    assert factwatch("merge --staged ~/qa_log_staged --log ~/log") == 0
    assert factwatch("compact --log ~/log --archive ~/archive") == 0
    assert factwatch("publish-log --log ~/log --name kept_log") == 0
    assert factwatch("report --log ~/log --output ~/report") == 0
    assert stored("report", "data", "status") == [
        ("2024-12-30", OK),
        ("2024-12-31", HIGH),
    ]
    assert stored("archive", "reason") == ["repeated_key"]
    assert values(spark.sql("SELECT * FROM kept_log"), "status") == [HIGH, OK]
    assert factwatch("report --log ~/log --rows 1") == 0
    assert "2 rows in all" in capsys.readouterr().out


def test_run_register_applies_quality_gate_after_logging(factwatch, stored):
    command = f"run-register {REGISTRY_ARGS} --log ~/log --run-time 2025-01-04T09:00"
    assert factwatch(f"{command} --gate") == EXIT_ALERT
    assert stored("log", "tabela", "status") == [("one", HIGH)]


def test_gate_tables_exit_codes(factwatch):
    command = f"gate-tables {REGISTRY_ARGS} --watched-since 2025-01-01"
    assert factwatch(f"{command} --date 2025-01-02") == 0
    assert factwatch(f"{command} --date 2025-01-04") == EXIT_ALERT


def test_score_command_uses_saved_model(factwatch, stored):
    options = "--costs ~/ad_costs --model ~/model"
    assert (
        factwatch(
            f"train {options} --reviews ~/spend_reviews --learn-through 2025-01-03"
        )
        == 0
    )
    assert factwatch(f"score {options} --days ~/spend_reviews --output ~/scores") == 0
    assert [pred for _, pred in stored("scores", "data", "is_predicted")] == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (
            f"run-register {REGISTRY_ARGS} --log ~/log --start 2025-01-02 --end 2025-01-09",
            "log",
            2,
        ),
        (
            f"run-requests {REGISTRY_ARGS} --requests ~/run_requests --log ~/l --refusals ~/r",
            "l",
            1,
        ),
        (
            "refresh --costs ~/ad_costs --dataset d --table t --log ~/log --summary ~/s",
            "log",
            3,
        ),
        ("load-exports --lines ~/export_lines --target ~/t --quarantine ~/q", "t", 1),
        (
            "validate --costs ~/ad_costs --campaigns ~/campaigns --target ~/t",
            "t#clean",
            3,
        ),
        ("latest-lines --costs ~/ad_costs --target ~/t", "t", 4),
        ("totals --costs ~/ad_costs --target ~/t --start 2025-01-02", "t", 1),
        (f"score-anomalies {LEARNING_ARGS} --output ~/t", "t", 3),
        (f"forecast {LEARNING_ARGS} --output ~/t", "t", 0),
        (f"impute {LEARNING_ARGS} --output ~/t", "t", 1),
        (f"cluster {LEARNING_ARGS} --clusters ~/t", "t", 0),
        (f"analyse gap_ranges {REGISTRY_ARGS} {JANUARY_ARGS} --output ~/t", "t", 1),
        (
            "stream-monitor --input ~/ad_costs --state ~/s --dataset d --table t --log ~/l",
            "l",
            3,
        ),
        ("stream-totals --input ~/ad_costs --state ~/s", "s/totals", 3),
        ("stream-merge --input ~/qa_log --state ~/s --log ~/log", "log", 2),
        ("stream-outbox --input ~/qa_log_staged --state ~/s", "s/outbox", 1),
        ("stream-hourly --input ~/spend_ticks --state ~/s", "s/hours", 2),
        ("stream-silences --input ~/spend_ticks --state ~/s", "s/silences", 1),
        (
            "stream-overruns --input ~/spend_ticks --state ~/s --costs ~/ad_costs",
            "s/overruns",
            1,
        ),
        ("stream-exports --input ~/export_lines --state ~/s", "s/statuses", 1),
    ],
)
def test_command_writes_expected_row_count(factwatch, stored, command, table, n_rows):
    assert factwatch(command) == 0
    assert len(stored(table, "*")) == n_rows


def test_query_prints_its_result(factwatch, awkward_dir, capsys):
    assert factwatch(f"query missing_dates --data-dir {awkward_dir} --rows 200") == 0
    assert "|2024-10-04|midia  |ad_costs|" in capsys.readouterr().out


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_runs_with_declared_inputs(factwatch, capsys, report):
    inputs = {
        "--costs": "~/ad_costs",
        "--register": "~/monitored_tables",
        "--campaigns": "~/campaigns",
        "--reviews": "~/spend_reviews",
        "--requests": "~/run_requests",
        "--ticks": "~/spend_ticks",
        "--lines": "~/export_lines",
        "--log": "~/qa_log",
        "--staged": "~/qa_log_staged",
        "--start": "2025-01-01",
        "--end": "2025-01-31",
        "--rows": "0",
    }
    flags = [option.flag for option in report.options if option.flag in inputs]
    options = " ".join(f"{flag} {inputs[flag]}" for flag in flags)
    assert report.name in QUERIES
    assert factwatch(f"analyse {report.name} {options}") == 0
    assert capsys.readouterr().out.startswith("+--")


@pytest.mark.parametrize(
    "command", ["", "analyse", "analyse gap_ranges", "query", "run"]
)
def test_help(factwatch, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        factwatch(f"{command} --help")
    assert capsys.readouterr().out.startswith(f"usage: factwatch {command}")
