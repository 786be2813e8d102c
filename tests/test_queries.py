"""Tests comparing the built-in queries with their reference SQL."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from factwatch.functions.periods import format_log_timestamp
from factwatch.queries import monitor_runs, streams
from tests.compare import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    explain_plan,
    values,
)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", REFERENCE_SQL, scope="module")
def test_query_matches_reference_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert not re.findall(
        "NestedLoopJoin|CartesianProduct|EvalPython", explain_plan(result)
    )
    assert_matches_sql(result, REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            monitor_runs.timestamp_table_monitor,
            monitor_runs.TIMESTAMP_TABLE_RESULTS_SQL,
        ),
        (streams.stream_monitor_log, monitor_runs.SEASON_RESULTS_SQL),
    ],
    ids=["timestamp_table_monitor", "stream_monitor_log"],
)
def test_query_matches_reference_sql_and_sets_current_timestamp(
    spark, query, statement, data_dir
):
    started_at = format_log_timestamp()
    result = query(spark, data_dir)
    assert_matches_sql(result.drop("created_at"), statement, data_dir)
    timestamps = set(values(result, "created_at"))
    assert len(timestamps) <= 1
    for timestamp in timestamps:
        assert (
            started_at
            <= str(datetime.strptime(timestamp, "%Y-%m-%d %H:%M:%S"))
            <= format_log_timestamp()
        )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(REFERENCE_SQL)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_dir
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}`" not in query_docs] == []
