"""Tests for stored tables and the shared workspace directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, ArithmeticException

from factwatch.errors import ConcurrentWriteError, ParameterError, SchemaError
from factwatch.plans.repeatable import overwrite_days, filter_new_rows
from factwatch.sources.files import TemporaryTable
from factwatch.sources.stored import DAY_PARTITION_COLUMN, StoredTable
from factwatch.sources.workspace import (
    materialize,
    shared_folder,
    temporary_tables,
    work_folder,
)
from tests.compare import explain_plan, values
from tests.tables import make_df

SCHEMA = "data date, n int"
JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)
FEB_1 = date(2025, 2, 1)


def rows(spark, *pairs):
    return make_df(spark, SCHEMA, [{"data": day, "n": n} for day, n in pairs])


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, tmp_path / "table", SCHEMA, DAY_PARTITION_COLUMN)
    table.append(
        rows(spark, (JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4)), {"step": 1}
    )
    return table


@pytest.mark.parametrize("partition_by", [DAY_PARTITION_COLUMN, None])
def test_overwrite_days_preserves_other_days(spark, tmp_path, partition_by):
    table = StoredTable(spark, tmp_path / "table", SCHEMA, partition_by)
    assert table.read().collect() == []
    table.append(rows(spark, (JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4)))
    overwrite_days(table, [JAN_2, FEB_1], rows(spark, (JAN_2, 20)))
    assert values(table.read(), "n") == [1, 4, 20]
    assert values(table.read().filter(f"data = '{JAN_2}'"), "n") == [20]


def test_untouched_partitions_are_neither_read_nor_rewritten(spark, table):
    february_files = table.read([FEB_1]).inputFiles()
    overwrite_days(table, [JAN_1], rows(spark, (JAN_1, 10)))
    assert table.read([FEB_1]).inputFiles() == february_files
    assert not set(february_files) & set(table.read([JAN_1]).inputFiles())


def test_new_session_reopens_table_from_path_alone(spark, table):
    reopened = StoredTable(spark.newSession(), table.path)
    assert values(reopened.read([JAN_1]), "n") == [1]
    assert (reopened.partition_by, reopened.progress) == (
        DAY_PARTITION_COLUMN,
        {"step": 1},
    )


def test_interrupted_write_commits_neither_rows_nor_progress(
    spark, table, stop_before_publishing
):
    stop_before_publishing("table")
    with pytest.raises(InterruptedError):
        table.overwrite(rows(spark, (JAN_1, 10)), {"step": 2})
    assert values(table.read(), "n") == [1, 2, 3, 4]
    assert table.progress == {"step": 1}


def test_rewrite_fails_when_concurrent_writer_commits_first(spark, table):
    def transform_with_concurrent_append(existing_df):
        StoredTable(spark, table.path).append(rows(spark, (JAN_1, 5)))
        return existing_df.filter("n = 1")

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(None, transform_with_concurrent_append)
    assert values(table.read(), "n") == [1, 2, 3, 4, 5]


def test_read_snapshot_is_isolated_from_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(rows(spark))
    assert values(snapshot_df, "n") == [1, 2, 3, 4]
    assert table.read().collect() == []


def test_filter_new_rows_uses_null_safe_equality(spark, table):
    incoming_df = rows(spark, (JAN_1, 1), (JAN_1, 9), (None, 4))
    assert values(filter_new_rows(table, incoming_df, ["data", "n"]), "n") == [9]


@pytest.mark.parametrize("kind", ["date", "string"])
def test_plain_date_filter_prunes_partitions(spark, tmp_path, kind):
    table = StoredTable(spark, tmp_path, f"data {kind}, n int", DAY_PARTITION_COLUMN)
    table.append(
        rows(spark, (JAN_1, 1), (JAN_2, 2)).selectExpr(f"CAST(data AS {kind})", "n")
    )
    filtered_df = table.read().filter("data = '2025-01-02'")
    assert re.search("PartitionFilters: .* = 2025-01-02", explain_plan(filtered_df))
    assert values(filtered_df, "n") == [2]


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    raw_values = [
        "",
        " ",
        "2025-01-01",
        "2025-02-30",
        "a/b=c",
        "ontem",
        "x" * 999,
        None,
    ]
    table = StoredTable(spark, tmp_path, "data string", DAY_PARTITION_COLUMN)
    table.append(
        make_df(spark, "data string", [{"data": value} for value in raw_values])
    )
    assert values(table.read(), "data") == raw_values


def test_writes_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(0, 60, numPartitions=1).selectExpr("id", "id % 20 AS kind")
    table = StoredTable(spark, tmp_path / "table", df.schema, "kind", few_values=True)
    table.overwrite(df)
    assert values(table.read(), "id", "kind") == [(n, n % 20) for n in range(60)]


def test_failed_write_restores_session_config(spark, tmp_path):
    df = spark.range(4).selectExpr("1 DIV (id - 3) AS n", "id % 2 AS kind")
    table = StoredTable(spark, tmp_path / "table", df.schema, "kind", few_values=True)
    with pytest.raises(ArithmeticException):
        table.overwrite(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_rejects_mismatched_or_missing_schema(spark, table, tmp_path):
    with pytest.raises(SchemaError, match="n should be int but is string"):
        table.append(make_df(spark, "data date, n string", []))
    with pytest.raises(SchemaError):
        StoredTable(spark, table.path, "data date")
    with pytest.raises(ParameterError):
        StoredTable(spark, tmp_path / "absent")


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_folder_is_unique_path_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(session, "log").startswith("hdfs:///shared/factwatch/log-")
    assert work_folder(session, "log") != work_folder(session, "log")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    with pytest.raises(ParameterError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def folder_of(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    before_df = materialize(spark.range(1), "earlier")
    with temporary_tables():
        outer_df = materialize(spark.range(2), "outer")
        with temporary_tables():
            inner_df = materialize(outer_df, "inner")
            retained_df = materialize(inner_df, "kept", keep=True)
        assert not folder_of(inner_df).exists() and outer_df.count() == 2
    after_df = materialize(retained_df, "later")
    assert not folder_of(outer_df).exists()
    assert [df.count() for df in (before_df, retained_df, after_df)] == [1, 2, 2]


def test_temporary_tables_cleans_up_on_exception(spark):
    with pytest.raises(InterruptedError), temporary_tables():
        temp_df = materialize(spark.range(1), "working")
        raise InterruptedError
    assert not folder_of(temp_df).exists()


def test_temporary_table_rejects_existing_path(spark, table):
    initial_count = table.read().count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TemporaryTable(spark.range(1), str(Path(table.path).parent))
    assert table.read().count() == initial_count
