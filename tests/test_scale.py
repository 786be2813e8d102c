"""Tests for the optimizations that keep jobs fast on large, skewed tables."""

import math
import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from factwatch import FactTable, Period
from factwatch.operators import chains, requests, skew
from factwatch.operators.log_rows import (
    build_backfill_rows,
    build_registry_rows,
    run_summary,
)
from factwatch.operators.skew import KeySalting
from factwatch.plans.loads import release_costs, store_latest_lines, validate_lines
from factwatch.queries import consolidation, costs, diagnosis, gaps, log_analysis
from factwatch.queries.season import SEASON, cost_facts
from factwatch.sources.stored import StoredTable
from factwatch.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
)
from tests.events import (
    logged_events,
    peak_task_memory,
    executed_plans,
    rows_received,
    shuffled_bytes,
)
from tests.tables import cost_row, make_df, write_table


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in 16 partitions: a third of the keys are 7 and a sixth are null."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(0, 24_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, crowded, how):
    lookup = spark.range(300).selectExpr("CAST(id AS INT) AS key", "id AS value")
    salting = KeySalting.measure(crowded, ["key"], min_hot_rows=500)
    assert sorted(salting.pieces.values())[-1] >= 16
    assert_same_rows(
        salting.join(crowded, lookup, ["key"], how), crowded.join(lookup, "key", how)
    )


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, crowded
):
    lookup = spark.range(300).select(col("id").alias("key")).hint("merge")
    salting = KeySalting.measure(crowded, ["key"], min_hot_rows=500)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salting.join(crowded, lookup, ["key"])
        key_partitions = joined.select("key", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) >= 5


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory):
    """Write each edge-case table as four files. Duplicates of one row are a third of the costs and log."""
    data_dir = tmp_path_factory.mktemp("copied")
    tables = generate_edge_case_tables()
    staged_row = next(row for row in tables["qa_log_staged"] if row["plataforma"])
    tables["qa_log"] += [{**staged_row, "created_at": "2024-12-15 09:00:00"}] * 350
    tables["ad_costs"] += [cost_row("2024-12-10", "0.01")] * 1000
    for name, rows in tables.items():
        for part in range(4):
            write_table(
                data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::4]
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "all_tables_backfill",
        "latest_line_versions",
        "line_validation",
        "log_compaction",
        "log_upsert",
        "register_audit",
        "requested_gap_records",
        "requested_runs",
    ],
)
def test_query_matches_reference_with_salting_and_no_broadcast(
    spark, copied_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "COPIES_PER_TASK", 100)
    monkeypatch.setattr(requests, "MIN_HOT_REQUESTS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches_sql(
            QUERIES[name](spark, copied_dir), REFERENCE_SQL[name], copied_dir
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_gap_check_prunes_columns_and_pushes_down_date_filter(spark, small_dir):
    plan = explain_plan(gaps.gap_record(spark, small_dir))
    assert "ReadSchema: struct<data:date>" in plan
    assert "GreaterThanOrEqual(data,2024-09-25)" in plan


def test_cost_check_uses_predicate_pushdown_and_partial_aggregation(spark, small_dir):
    plan = explain_plan(costs.daily_cost_qa(spark, small_dir))
    assert "ReadSchema: struct<data:date,plataforma:string,custo:string>" in plan
    assert "GreaterThanOrEqual(data,2024-10-01)" in plan and "In(plataforma" in plan
    assert "partial_sum" in plan


def test_timestamp_range_filter_is_pushed_down(spark, small_dir):
    facts = FactTable(
        read_table(spark, small_dir, "spend_ticks"), "midia", "ticks", "ts"
    )
    plan = explain_plan(run_summary(facts, Period.of("2025-03-01", "2025-03-31")))
    assert "GreaterThanOrEqual(ts,2025-02-28T00:00)" in plan


def test_run_summary_reads_only_date_column_for_lookback(spark, small_dir):
    plan = explain_plan(
        run_summary(cost_facts(spark, small_dir), Period.of("2024-12-10"))
    )
    costs_scan, dates_scan = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert "GreaterThanOrEqual(data,2024-12-09)" in costs_scan[0]
    assert costs_scan[1] == "struct<data:date,plataforma:string,custo:string>"
    assert "LessThanOrEqual(data,2024-12-08)" in dates_scan[0]
    assert dates_scan[1] == "struct<data:date>"


@pytest.mark.parametrize(
    "query",
    [
        diagnosis.alert_top_campaigns,
        diagnosis.audit_line_sample,
        log_analysis.alert_streaks,
    ],
)
def test_rank_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert ", Partial\n" in explain_plan(query(spark, small_dir))


def test_single_table_backfill_avoids_nested_loop_and_cartesian_joins(spark, small_dir):
    backfill_df = build_backfill_rows(
        run_summary(cost_facts(spark, small_dir), SEASON), SEASON, ""
    )
    assert not re.findall("NestedLoopJoin|CartesianProduct", explain_plan(backfill_df))


def test_consolidation_handles_long_chain_ending_in_long_cycle(spark, tmp_path):
    parents = {table: table + 1 for table in range(150)} | {150: 80}
    registry = [
        {"source_id": table, "parent_id": parent} for table, parent in parents.items()
    ]
    last_days = SEASON.days()[-4:]
    lines = [
        cost_row(last_days[table % 4], table + 1, source_id=table)
        for table in parents
        if table % 7
    ]
    write_table(tmp_path / "monitored_tables.parquet", "monitored_tables", registry)
    write_table(tmp_path / "ad_costs.parquet", "ad_costs", lines)
    totals = consolidation.consolidated_cost_qa(spark, str(tmp_path))
    assert_matches_sql(totals, consolidation.CONSOLIDATED_COST_QA_SQL, tmp_path)
    impact = consolidation.gap_downstream_impact(spark, str(tmp_path))
    assert_matches_sql(impact, consolidation.GAP_DOWNSTREAM_IMPACT_SQL, tmp_path)


def test_roll_up_of_2000_table_chain_and_cycle_processes_n_log_n_rows(
    spark, monkeypatch
):
    original_hops, row_counts = chains._hops, []

    def spy_hops(forest):
        for hops in original_hops(forest):
            row_counts.append(hops.count())
            yield hops

    monkeypatch.setattr(chains, "_hops", spy_hops)
    parent_expr = (
        "CASE id WHEN 1999 THEN NULL WHEN 3999 THEN 2000 ELSE id + 1 END AS parent_id"
    )
    registry = spark.range(4000).selectExpr("id AS source_id", parent_expr)
    df = registry.select("source_id", lit(1).alias("n_tables"))
    totals = chains.roll_up(df, registry, chains.find_cycles(registry), ["n_tables"])
    assert_same_rows(totals, [(table, min(table + 1, 2000)) for table in range(4000)])
    assert sum(row_counts) < 4 * 4000 * math.log2(4000)


def test_cost_bridge_scans_fact_table_once(spark, small_dir):
    assert (
        explain_plan(diagnosis.alert_cost_bridge(spark, small_dir)).count("ReadSchema")
        == 1
    )


def test_small_registry_filters_lines_before_aggregation(spark, small_dir):
    lines, registry = (
        read_table(spark, small_dir, x) for x in ("ad_costs", "monitored_tables")
    )
    plan = explain_plan(build_registry_rows(lines, registry, SEASON, ""))
    assert plan.index("array_contains(plataformas") < plan.index("partial_sum")


def test_low_cardinality_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr("id", "id % 3 AS kind")
    table = StoredTable(spark, tmp_path / "table", df.schema, "kind", few_values=True)
    with logged_events(spark, tmp_path) as events:
        table.overwrite(df)
    assert peak_task_memory(events) == 0
    assert [table.read([kind]).count() for kind in range(3)] == [10_000] * 3


def test_validated_and_released_lines_are_written_unsorted(spark, tmp_path):
    lines = make_df(
        spark, "ad_costs", [cost_row("2025-01-01", 5), cost_row("2025-01-02", -5)]
    )
    campaigns = make_df(spark, "campaigns", [{"campaign_id": 1, "source_id": 1}])
    with logged_events(spark, tmp_path) as events:
        validate_lines(lines, campaigns, tmp_path / "validated")
        release_costs(lines, tmp_path / "gated")
    write_plans = [plan for plan in executed_plans(events) if "WriteFiles" in plan]
    assert len(write_plans) == 2
    assert not re.findall(r"by_\w+#\d+ ASC", "".join(write_plans))


@pytest.mark.parametrize(
    "name",
    ["consolidated_alert_origins", "consolidated_cost_qa", "gap_downstream_impact"],
)
def test_rows_propagated_to_ancestors_are_shuffled_before_buffering(
    spark, tmp_path, name
):
    registry = [{"source_id": table, "parent_id": table + 1} for table in range(9)]
    days = SEASON.days()[-4:]
    lines = [cost_row(days[n % 3], (n - 5) ** 3, source_id=n // 2) for n in range(18)]
    write_table(tmp_path / "monitored_tables.parquet", "monitored_tables", registry)
    write_table(tmp_path / "ad_costs.parquet", "ad_costs", lines)
    result = QUERIES[name](spark, str(tmp_path))
    # The query plan lists each operator after its inputs.
    post_join_pattern = r"Left keys \[1\]: \[node#.*?\n\(\d+\) (?!Project)(\w+)"
    assert re.findall(post_join_pattern, explain_plan(result), re.DOTALL) == [
        "Exchange",
        "Exchange",
    ]
    assert_matches_sql(result, REFERENCE_SQL[name], tmp_path)


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so that shuffle partition sizes can be measured."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_store_latest_lines_shuffles_full_rows_once(spark, tmp_path):
    # Use synthetic names of 2,000 random characters so that they do not compress.
    names = [Random(n).randbytes(1000).hex() for n in range(1000)]
    lines = [
        cost_row(SEASON.days()[n % 5], n, ad_name=name) for n, name in enumerate(names)
    ]
    with logged_events(spark, tmp_path) as events:
        latest = store_latest_lines(
            make_df(spark, "ad_costs", lines), tmp_path / "latest"
        )
    assert latest.read().count() == len(lines)
    assert shuffled_bytes(events) < 1.5 * sum(map(len, names))


def test_store_latest_lines_avoids_task_skew_from_hot_line_and_date(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    days = SEASON.days()[:10]
    lines = [cost_row(day, 1) for day in days * 100 + days[:1] * 3000] + [
        cost_row(days[3], 1)
    ] * 3000
    with logged_events(spark, tmp_path) as events:
        latest = store_latest_lines(
            make_df(spark, "ad_costs", lines), tmp_path / "latest"
        ).read()
    assert latest.agg(count("*"), F.sum("n_rows")).first() == (4001, 7000)
    assert max(rows_received(events)) < 1000
    assert len(latest.inputFiles()) < 2 * len(days)


def test_requested_runs_shuffle_totals_twice_and_log_rows_once(
    spark, small_dir, tmp_path
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with logged_events(spark, tmp_path) as events:
            QUERIES["requested_runs"](spark, small_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"\) Exchange\nInput.*", "".join(executed_plans(events)))
    platform_shuffles = [columns for columns in shuffles if "plataforma" in columns]
    assert ["datas_faltantes" in columns for columns in platform_shuffles] == [
        False,
        False,
        True,
    ]
