"""Streaming jobs match their reference SQL regardless of batching or a failure at any write."""

import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factwatch import open_log
from factwatch.functions.amounts import cast_decimals_to_double
from factwatch.operators.log_merge import current_log, invalid_key_reason
from factwatch.plans.log_table import import_history
from factwatch.plans.refresh import LiveLog
from factwatch.queries import monitor_runs, streams
from factwatch.queries.season import SEASON
from factwatch.sources.exports import parse_export_lines, rejected_lines
from factwatch.sources.stored import StoredTable
from factwatch.sources.tables import read_afresh, read_stream, read_table
from factwatch.streaming.costs import live_monitor, live_totals
from factwatch.streaming.exports import live_export_check
from factwatch.streaming.results import alert_outbox, live_log_merge
from factwatch.streaming.ticks import feed_silences, hourly_spend, intraday_overruns
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.events import logged_events, executed_plans
from tests.tables import SCHEMAS, cost_row, make_df, log_row, tick_row, write_table


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def in_three_batches(spark, awkward_dir, tmp_path, stop_before_publishing):
    """Run a job over three interleaved micro-batches, fail it in the second, and restart it."""

    def run(table: str, make_job, stopped_table: str):
        arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for part in range(3):
            pq.write_table(arrow_table[part::3], landing_dir / f"{part}.parquet")

        def run_job():
            stream_df = read_stream(
                spark, landing_dir, SCHEMAS[table], files_per_batch=1
            )
            return make_job(stream_df).catch_up()

        stop_before_publishing(stopped_table, after_writes=1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
        return cast_decimals_to_double(run_job())

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Add a file to the landing directory and return a stream over all files in it."""

    def append_file(table: str, rows: list[dict]):
        landing_dir: Path = tmp_path / "landing"
        write_table(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
        )
        return read_stream(spark, landing_dir, SCHEMAS[table])

    return append_file


@pytest.mark.parametrize("stopped_table", ["summary", "log"])
def test_live_monitor(spark, awkward_dir, state, in_three_batches, stopped_table):
    live_log = LiveLog(open_log(spark, f"{state}/log"), "midia", "ad_costs", SEASON)
    log_df = in_three_batches(
        "ad_costs", lambda df: live_monitor(df, live_log, state), stopped_table
    )
    assert_matches_sql(
        log_df.drop("created_at"), monitor_runs.SEASON_RESULTS_SQL, awkward_dir
    )


@pytest.mark.parametrize("stopped_table", ["totals", "versions"])
def test_live_totals(awkward_dir, state, in_three_batches, stopped_table):
    totals_df = in_three_batches(
        "ad_costs", lambda df: live_totals(df, state), stopped_table
    )
    assert_matches_sql(
        totals_df.drop("n_amounts"), streams.STREAM_DAILY_TOTALS_SQL, awkward_dir
    )


def test_live_log_merge(spark, awkward_dir, state, in_three_batches):
    log = open_log(spark, f"{state}/log")
    import_history(log, current_log(read_table(spark, awkward_dir, "qa_log")))
    merged_df = in_three_batches(
        "qa_log_staged", lambda df: live_log_merge(df, log, state), "log"
    )
    assert_matches_sql(merged_df, streams.STREAM_LOG_UPSERT_SQL, awkward_dir)
    rejected_df = read_table(spark, awkward_dir, "qa_log_staged").filter(
        invalid_key_reason().isNotNull()
    )
    quarantine_df = StoredTable(spark, f"{state}/quarantine").read()
    assert_same_rows(quarantine_df.select(*rejected_df.columns), rejected_df)


def test_alert_outbox(awkward_dir, state, in_three_batches):
    outbox_df = in_three_batches(
        "qa_log_staged", lambda df: alert_outbox(df, state), "outbox"
    )
    assert_matches_sql(outbox_df, streams.STREAM_ALERT_OUTBOX_SQL, awkward_dir)


@pytest.mark.parametrize("stopped_table", ["hours", "seen"])
def test_hourly_spend(awkward_dir, state, in_three_batches, stopped_table):
    hourly_df = in_three_batches(
        "spend_ticks", lambda df: hourly_spend(df, state), stopped_table
    )
    assert_matches_sql(hourly_df, streams.STREAM_HOURLY_SPEND_SQL, awkward_dir)


def test_feed_silences(awkward_dir, state, in_three_batches):
    gaps_df = in_three_batches(
        "spend_ticks", lambda df: feed_silences(df, state), "silences"
    )
    assert_matches_sql(gaps_df, streams.STREAM_FEED_SILENCES_SQL, awkward_dir)


def test_intraday_overruns(spark, awkward_dir, state, in_three_batches):
    costs_df = read_table(spark, awkward_dir, "ad_costs")
    overruns_df = in_three_batches(
        "spend_ticks",
        lambda df: intraday_overruns(df, lambda: costs_df, state),
        "overruns",
    )
    assert_matches_sql(overruns_df, streams.STREAM_INTRADAY_OVERRUN_SQL, awkward_dir)


@pytest.mark.parametrize("stopped_table", ["file_totals", "statuses"])
def test_live_export_check(spark, awkward_dir, state, in_three_batches, stopped_table):
    statuses_df = in_three_batches(
        "export_lines", lambda df: live_export_check(df, state), stopped_table
    )
    assert_matches_sql(statuses_df, streams.STREAM_EXPORT_QA_SQL, awkward_dir)
    rejected_df = rejected_lines(
        parse_export_lines(read_table(spark, awkward_dir, "export_lines"))
    )
    assert_same_rows(StoredTable(spark, f"{state}/quarantine").read(), rejected_df)


def test_restated_line_is_removed_from_previous_group(state, deliver):
    original = cost_row("2025-01-31", 100)
    restated = cost_row("2025-02-01", None, "dv", line_id=original["line_id"])
    for rows in ([original], [restated], [original, restated]):
        totals_df = live_totals(deliver("ad_costs", rows), state).catch_up()
    assert values(totals_df, "plataforma", "n_lines", "total_custo") == [
        ("dv", 1, None)
    ]


def test_versions_write_shuffles_once_per_batch(spark, state, deliver, tmp_path):
    with logged_events(spark, tmp_path) as events:
        for day in (1, 2):
            stream_df = deliver(
                "ad_costs", [cost_row(f"2025-01-0{day}", day, line_id=1)]
            )
            totals_df = live_totals(stream_df, state).catch_up()
    write_plans = [
        plan
        for plan in executed_plans(events)
        if re.search("Arguments: .*/versions/rows", plan)
    ]
    assert [plan.count(") Exchange\n") for plan in write_plans] == [1, 1]
    assert values(totals_df, "n_lines", "total_custo") == [(1, 2)]


@pytest.mark.parametrize("crowded", [False, True])
def test_live_totals_handles_duplicates_and_null_ids_and_timestamps(
    state, deliver, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr("factwatch.operators.skew.MIN_HOT_ROWS", 1)

    def make_row(line_id: int | None, cost: int, hour: int | None) -> dict:
        loaded_at = hour and datetime(2025, 1, 2, hour)
        return cost_row(
            "2025-01-01", cost, line_id=line_id, source_id=line_id, loaded_at=loaded_at
        )

    first = [
        make_row(1, 1, None),
        make_row(2, 2, 5),
        make_row(3, 3, 5),
        make_row(None, 4, 5),
        make_row(None, 5, 6),
    ]
    second = [
        make_row(1, 10, None),
        make_row(2, 20, None),
        *[make_row(3, 30, 6)] * 3,
        make_row(None, 40, 4),
    ]
    for rows in (first, second):
        totals_df = live_totals(deliver("ad_costs", rows), state).catch_up()
    expected = [(1, 1, 10), (2, 1, 2), (3, 1, 30), (None, 2, 45)]
    assert values(totals_df, "source_id", "n_lines", "total_custo") == expected


def test_log_upsert_preserves_unrelated_and_newer_rows(spark, state, deliver):
    history = [log_row("2025-01-01", None)] * 2 + [log_row("2025-01-02")]
    log = open_log(spark, f"{state}/log")
    import_history(log, make_df(spark, "qa_log", history))
    original_files = set(log.read().inputFiles())

    stale_row = log_row("2025-01-02", qtd=9, created_at="2024-12-31 09:00:00")
    new_row = log_row("2025-01-03")
    merged_df = live_log_merge(
        deliver("qa_log_staged", [stale_row, new_row]), log, state
    ).catch_up()
    assert_same_rows(merged_df, make_df(spark, "qa_log", [*history, new_row]))
    assert original_files < set(merged_df.inputFiles())


def test_late_tick_shortens_feed_gap(state, deliver):
    def ingest_and_get_gap_seconds(*times: str) -> list[int]:
        stream_df = deliver(
            "spend_ticks", [tick_row(f"2025-03-09 {time}", None) for time in times]
        )
        return values(feed_silences(stream_df, state).catch_up(), "silent_seconds")

    assert ingest_and_get_gap_seconds("00:30:00", "06:00:00.9") == [19_800]
    assert ingest_and_get_gap_seconds("02:30:00") == [12_600]
    assert ingest_and_get_gap_seconds("04:15:00") == []


def test_late_refund_delays_then_retracts_overrun(spark, state, deliver):
    costs_df = make_df(spark, "ad_costs", [cost_row("2025-03-01", 100)])

    def ingest_and_get_overruns(spend: dict[str, float]) -> list:
        stream_df = deliver(
            "spend_ticks",
            [tick_row(f"2025-03-02 {time}", cost) for time, cost in spend.items()],
        )
        overruns_df = intraday_overruns(stream_df, lambda: costs_df, state).catch_up()
        return values(overruns_df, "crossed_at", "running_total")

    same_minute_spend = {
        "10:00:01": 150.0,
        "10:00:02": 1.0,
        "10:00:03": -51.0,
        "15:00:00": 60.0,
    }
    assert ingest_and_get_overruns(same_minute_spend) == [
        (datetime(2025, 3, 2, 10, 0, 2), 151)
    ]
    assert ingest_and_get_overruns({"10:00:02": -1.0}) == [
        (datetime(2025, 3, 2, 15), 159)
    ]
    assert ingest_and_get_overruns({"03:00:00": -9.0}) == []
    same_second_spend = {"12:00:00.2": 100.0, "12:00:00.7": -100.0}
    assert ingest_and_get_overruns(same_second_spend) == [
        (datetime(2025, 3, 2, 12, 0, 0, 200_000), 190)
    ]


def test_overrun_limits_use_costs_loaded_after_stream_start(
    spark, tmp_path, state, deliver
):
    write_table(tmp_path / "costs" / "0.parquet", "ad_costs", [])
    stream_df = deliver("spend_ticks", [tick_row("2025-03-02 04:00:00", 200.0)])
    job = intraday_overruns(
        stream_df, partial(read_afresh, spark, f"{tmp_path}/costs"), state
    )
    assert job.catch_up().collect() == []
    write_table(
        tmp_path / "costs" / "1.parquet", "ad_costs", [cost_row("2025-03-01", 100)]
    )
    deliver("spend_ticks", [tick_row("2025-03-02 09:00:00", 1.0, campaign_id=2)])
    assert values(job.catch_up(), "campaign_id", "running_total") == [(1, 200)]


@pytest.fixture
def rows_read(monkeypatch):
    """Spy on a stored table and return a callable giving the maximum row count of any one read."""

    def track_reads(table_name: str):
        original_read_folders = StoredTable.read_folders
        row_counts = [0]

        def read_and_count(table: StoredTable, folders: list[str]):
            df = original_read_folders(table, folders)
            if Path(table.path).name == table_name:
                row_counts.append(df.count())
            return df

        monkeypatch.setattr(StoredTable, "read_folders", read_and_count)
        return lambda: max(row_counts)

    return track_reads


def test_restated_line_reads_only_its_versions_partition(state, deliver, rows_read):
    rows = [cost_row("2025-01-01", 1, line_id=n << 14) for n in range(320)]
    live_totals(deliver("ad_costs", rows), state).catch_up()
    get_max_rows_read = rows_read("versions")
    restated = {**rows[0], "custo": "11", "loaded_at": datetime(2025, 2, 1)}
    stream_df = deliver(
        "ad_costs", [restated, cost_row("2025-01-01", 1, line_id=1 << 26)]
    )
    assert values(live_totals(stream_df, state).catch_up(), "total_custo") == [331]
    assert get_max_rows_read() == 16


def test_late_tick_reads_only_ids_from_same_hour(state, deliver, rows_read):
    ticks = [tick_row(f"2025-03-02 {n // 10:02d}:00:00", 1.0) for n in range(240)]
    hourly_spend(deliver("spend_ticks", ticks), state).catch_up()
    get_max_rows_read = rows_read("seen")
    stream_df = deliver("spend_ticks", [ticks[0], tick_row("2025-03-02 00:30:00", 1.0)])
    assert values(hourly_spend(stream_df, state).catch_up(), "n_ticks") == [10] * 23 + [
        11
    ]
    assert get_max_rows_read() == 10


def test_late_tick_reevaluates_only_its_campaign_day(
    spark, tmp_path, state, deliver, rows_read
):
    cost_rows = [cost_row("2025-03-01", 1, campaign_id=n) for n in range(200)]
    write_table(tmp_path / "costs" / "0.parquet", "ad_costs", cost_rows)
    read_costs = partial(read_afresh, spark, f"{tmp_path}/costs")
    ticks = [tick_row("2025-03-02 10:00:00", 1.0, campaign_id=n) for n in range(200)]
    intraday_overruns(deliver("spend_ticks", ticks), read_costs, state).catch_up()
    limits_table = StoredTable(spark, f"{state}/limits")
    original_pointer = limits_table.pointer()
    get_max_rows_read = rows_read("seen")

    # With this lower threshold, every re-evaluated campaign is flagged as an overrun.
    stream_df = deliver(
        "spend_ticks", [tick_row("2025-03-02 09:00:00", 0.1, campaign_id=7)]
    )
    overruns_df = intraday_overruns(
        stream_df, read_costs, state, high_percent=50
    ).catch_up()
    assert values(overruns_df, "campaign_id") == [7]
    assert limits_table.pointer() == original_pointer and get_max_rows_read() < 50
