"""Tests for log table setup, upserts, compaction and the alert gate."""

from datetime import date

import pytest

from factwatch import AlertError, CatalogLog, merge_staged, open_log, require_no_alerts
from factwatch.errors import ParameterError, SchemaError
from factwatch.operators import skew
from factwatch.operators.log_merge import current_log
from factwatch.plans.gates import read_evidence
from factwatch.plans.log_table import compact_log, import_history
from factwatch.queries import log_upkeep
from factwatch.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.tables import make_df, log_row


def test_history_import_is_idempotent(spark, tmp_path):
    history = make_df(spark, "qa_log", [log_row("2025-01-01"), log_row("not a date")])
    for _ in range(2):
        import_history(
            open_log(spark, tmp_path), history.withColumnRenamed("tabela", "table")
        )
    assert_same_rows(open_log(spark, tmp_path).read(), history)


def test_import_rejects_conflicting_history(spark, tmp_path):
    log = open_log(spark, tmp_path)
    import_history(log, make_df(spark, "qa_log", [log_row("2025-01-01")]))
    with pytest.raises(ParameterError, match="another history"):
        import_history(log, make_df(spark, "qa_log", [log_row("2025-01-02")]))


def test_published_view_reflects_only_committed_merges(
    spark, tmp_path, stop_before_publishing
):
    def query_view(condition: str = "true") -> list:
        return values(
            spark.newSession().sql(f"SELECT * FROM named WHERE {condition}"), "qtd"
        )

    log = open_log(spark, tmp_path / "log")
    log.publish("named")
    assert query_view() == []
    import_history(
        log,
        make_df(spark, "qa_log", [log_row("2025-01-01", qtd=1), log_row("", qtd=2)]),
    )
    staged = make_df(
        spark, "qa_log", [log_row("2025-01-01", qtd=10), log_row("2025-01-02", qtd=30)]
    )
    stop_before_publishing("log")
    with pytest.raises(InterruptedError):
        merge_staged(log, staged)
    assert query_view() == [1, 2]
    merge_staged(open_log(spark, log.path), staged)
    assert (query_view(), query_view("data = '2025-01-02'")) == ([2, 10, 30], [30])

    spark.sql("DROP VIEW named")
    assert open_log(spark.newSession(), log.path).publish() == "named"
    assert_same_rows(spark.table("named"), log.read())


def test_merge_is_atomic_and_idempotent(spark, tmp_path, stop_before_publishing):
    log = open_log(spark, tmp_path / "log")
    history = [log_row("2025-01-01", qtd=1), log_row("2025-01-02", qtd=2)]
    import_history(log, make_df(spark, "qa_log", history))
    staged_rows = [log_row("2025-01-02", qtd=20), log_row("2025-01-02", "dv", qtd=30)]
    staged = make_df(spark, "qa_log_staged", staged_rows)

    stop_before_publishing("log")
    with pytest.raises(InterruptedError):
        merge_staged(log, staged)
    assert values(log.read(), "qtd") == [1, 2]
    for _ in range(2):
        merge_staged(log, staged)
        assert values(log.read(), "qtd") == [1, 20, 30]


def test_upsert_without_broadcast_matches_reference_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    merged = log_upkeep.log_upsert(spark, awkward_dir)
    assert_matches_sql(merged, log_upkeep.LOG_UPSERT_SQL, awkward_dir)


def test_parquet_catalog_log_is_readable_but_rejects_merge(spark):
    history = make_df(spark, "qa_log", [log_row("2025-01-01"), log_row("2025-01-02")])
    history.withColumnRenamed("tabela", "table").write.saveAsTable("parquet_log")
    log = CatalogLog(spark, "default.parquet_log")
    assert values(log.read([date(2025, 1, 2)]), "tabela") == ["ad_costs"]
    with pytest.raises(ParameterError, match="does not support MERGE"):
        merge_staged(log, make_df(spark, "qa_log_staged", [log_row("2025-01-03")]))
    assert_same_rows(log.read(), history)


def test_catalog_log_rejects_missing_columns(spark):
    make_df(spark, "qa_log", []).drop("qtd").createTempView("narrow_log")
    with pytest.raises(SchemaError, match="qtd"):
        CatalogLog(spark, "narrow_log")


def test_merge_rejects_staged_schema_mismatch(spark, tmp_path):
    staged = make_df(spark, "qa_log_staged", [log_row("2025-01-01")])
    invalid_staged = staged.drop("status").withColumn(
        "qtd", staged["qtd"].cast("bigint")
    )
    with pytest.raises(
        SchemaError, match="qtd should be int but is bigint; status .* absent"
    ):
        merge_staged(open_log(spark, tmp_path), invalid_staged)


@pytest.mark.parametrize("stopped_table", ["archive", "log"])
def test_interrupted_compaction_preserves_all_rows_in_log_or_archive(
    spark, awkward_dir, tmp_path, stop_before_publishing, stopped_table
):
    history = read_table(spark, awkward_dir, "qa_log")
    log = open_log(spark, tmp_path / "log")
    import_history(log, history.repartition(5))

    stop_before_publishing(stopped_table)
    with pytest.raises(InterruptedError):
        compact_log(log, tmp_path / "archive")
    assert_same_rows(log.read(), history)
    for _ in range(2):
        archived = compact_log(log, tmp_path / "archive").read()
        assert_same_rows(log.read(), current_log(history))
        assert_same_rows(log.read().union(archived.select(*history.columns)), history)
    assert set(values(archived, "reason")) == {
        "null_platform",
        "bad_date",
        "repeated_key",
    }


@pytest.fixture
def mixed_log(spark):
    rows = [
        log_row("2025-01-01", status=None, status_date="ERROR"),
        log_row("2025-01-02"),
        log_row("2025-01-02", None, status="ok"),
    ]
    return make_df(spark, "qa_log", rows)


@pytest.mark.parametrize("day", ["2025-01-01", "2025-01-09"])
def test_gate_passes_null_statuses_and_days_without_rows(mixed_log, day):
    require_no_alerts(mixed_log, day)


@pytest.mark.parametrize("day", ["2025-01-02", None])
def test_gate_raises_on_alerts_for_given_or_latest_day(mixed_log, day, capsys):
    with pytest.raises(AlertError, match="ERRO ENCONTRADO"):
        require_no_alerts(mixed_log, day)
    assert capsys.readouterr().out.count("|2025-01-02|") == 2


def test_gate_writes_untruncated_evidence_and_overwrites_only_checked_day(
    spark, tmp_path, capsys
):
    missing_dates = [f"2024-12-{day:02d}" for day in range(1, 32)]
    alert_rows = [
        log_row(
            "2025-01-02",
            tabela=str(table_id),
            status="ok",
            datas_faltantes=missing_dates,
        )
        for table_id in range(150)
    ]
    passing_rows = [log_row("2025-01-01"), log_row("2025-01-02")]
    log = make_df(spark, "qa_log", alert_rows + passing_rows)
    require_no_alerts(log, "2025-01-01", tmp_path)
    with pytest.raises(AlertError):
        require_no_alerts(log, "2025-01-02", tmp_path)
    assert (
        f"150 alerts in 151 rows, all of them stored in {tmp_path}"
        in capsys.readouterr().out
    )
    alerts = read_evidence(spark, tmp_path, "2025-01-02").filter("is_alert")
    assert (
        values(alerts, "datas_faltantes", "n_rows", "n_alerts")
        == [(missing_dates, 151, 150)] * 150
    )

    require_no_alerts(make_df(spark, "qa_log", []), "2025-01-02", tmp_path)
    assert [
        read_evidence(spark, tmp_path, row["data"]).count() for row in passing_rows
    ] == [1, 0]
