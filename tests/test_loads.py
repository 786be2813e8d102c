"""Tests for export ingestion and the validated, deduplicated and aggregated tables."""

import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from factwatch import FactTable, Period, cost_qa
from factwatch.operators import skew
from factwatch.plans import loads
from factwatch.sources.exports import parse_export_lines, read_export_files
from factwatch.sources.tables import read_location, read_tables
from tests.compare import assert_same_rows, values
from tests.tables import cost_row, make_df

# All export lines in this file, including the malformed ones, are synthetic.
VALID_LINE = '{"data": "2025-04-01", "plataforma": "bing", "custo": 12.5, "ad_name": ["a", {"b": null}]}'


def make_export_lines(spark, raw_lines: list[str], file_name: str = "a.jsonl"):
    rows = [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(raw_lines, 1)
    ]
    return make_df(spark, "export_lines", rows)


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_line_is_malformed_unless_it_is_a_single_json_object(spark):
    rng = Random(3)
    lines = [
        VALID_LINE + suffix
        for suffix in (
            "",
            " ",
            ",",
            "]}",
            f",{VALID_LINE}",
            VALID_LINE,
            ',{"_seal":"0"}]}',
        )
    ]
    lines += [
        '{"custo": NaN}',
        '{"custo": 01}',
        '{"plataforma": {"a": 1, "a": 2}}',
        "{}",
        "[]",
    ]
    lines += ['{"_seal": [], "_fault": 1}', '],"items":[{}', '{"plataforma": "\\q"}']
    for _ in range(4000):
        offset = rng.randrange(len(VALID_LINE))
        patch = "".join(rng.choices("{}[]\",:\\ \t1e.-'", k=rng.randrange(3)))
        lines.append(
            VALID_LINE[:offset]
            + patch
            + VALID_LINE[offset + rng.choice([0, 1, 1, 5, 200]) :]
        )
    outcomes = values(
        parse_export_lines(make_export_lines(spark, lines)), "line_no", "outcome"
    )
    misclassified = [
        line
        for line, (_, outcome) in zip(lines, outcomes, strict=True)
        if (outcome != "malformed") != is_json_object(line)
    ]
    assert misclassified == []


def test_json_parsing_preserves_decimal_precision(spark):
    numbers = ["123456789012.345678", "0.00000049999999999999999999", "1.5E2", "-7"]
    lines = [f'{{"data": "2025-04-01", "custo": {number}}}' for number in numbers]
    parsed = values(
        parse_export_lines(make_export_lines(spark, lines)), "line_no", "custo"
    )
    assert [cost for _, cost in parsed] == [Decimal(numbers[0]), 0, 150, -7]


def test_load_is_idempotent_after_interruption(spark, tmp_path, stop_before_publishing):
    paths = tmp_path / "facts", tmp_path / "quarantine"
    first_file = make_export_lines(spark, [VALID_LINE, VALID_LINE, "cut off {"])
    stop_before_publishing("quarantine")
    with pytest.raises(InterruptedError):
        loads.load_exports(first_file, *paths)
    loads.load_exports(first_file, *paths)
    both_files = first_file.union(make_export_lines(spark, [VALID_LINE], "b.jsonl"))
    facts, quarantine = loads.load_exports(both_files, *paths)
    assert_same_rows(quarantine.read(), [("a.jsonl", 3, "cut off {", "malformed")])
    qa_results = cost_qa(
        FactTable(facts.read(), "midia", "exports"), Period.of("2025-04-01")
    )
    assert values(qa_results, "total_custo") == [37.5]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(b"one\r\n\r\nthree\r\n")
    (tmp_path / "b.jsonl").write_bytes(b"only")
    expected = [("a.jsonl", 1, "one"), ("a.jsonl", 2, ""), ("a.jsonl", 3, "three")]
    expected += [("b.jsonl", 1, "only")]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "6")
    lines = read_export_files(session, str(tmp_path))
    assert_same_rows(
        lines, [(f"file:{tmp_path}/{name}", *line) for name, *line in expected]
    )


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path):
    for directory, cost in [("a", "1"), ("b", "2"), ("a", "1")]:
        (tmp_path / directory).mkdir(exist_ok=True)
        (tmp_path / directory / "costs.jsonl").write_text(
            VALID_LINE.replace("12.5", cost)
        )
        lines = read_export_files(spark, str(tmp_path / directory))
        facts, _ = loads.load_exports(
            lines, tmp_path / "facts", tmp_path / "quarantine"
        )
    assert values(facts.read(), "custo") == [1, 2]


def test_corrected_facts_update_released_and_held_groups(
    spark, tmp_path, stop_before_publishing
):
    def run_release(second_day_cost: int):
        totals = {1: 100, 2: second_day_cost, 3: 900}
        rows = [cost_row(f"2025-01-0{day}", cost) for day, cost in totals.items()]
        rows.append(cost_row("2025-01-01", 7, "radio"))
        return loads.release_costs(make_df(spark, "ad_costs", rows), tmp_path / "gated")

    run_release(second_day_cost=1000)
    stop_before_publishing("gated")
    with pytest.raises(InterruptedError):
        run_release(second_day_cost=110)
    released = read_location(spark, f"{tmp_path}/gated#released")
    assert values(released, "custo") == ["100", "900"]
    outcomes = dict(values(run_release(second_day_cost=110).read(), "custo", "outcome"))
    assert outcomes == {
        "100": "released",
        "110": "released",
        "7": "unchecked",
        "900": "held",
    }


def test_validation_routes_every_row_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    costs, campaigns = read_tables(spark, awkward_dir, "ad_costs", "campaigns")
    validated = loads.validate_lines(costs, campaigns, tmp_path)
    clean = validated.read([loads.CLEAN])
    quarantine = validated.read([loads.QUARANTINE])
    assert_same_rows(clean.union(quarantine).select(*costs.columns), costs)
    assert not any(values(clean, "rules"))
    assert all(values(quarantine, "rules"))


def test_deduplicated_table_can_be_rebuilt_and_monitored(spark, tmp_path):
    original = cost_row("2025-01-01", 100)
    restated = {
        **original,
        "custo": "70",
        "loaded_at": original["loaded_at"].replace(hour=23),
    }
    for _ in range(2):
        loads.store_latest_lines(
            make_df(spark, "ad_costs", [original, restated, original]), tmp_path
        )
    latest = FactTable(read_location(spark, str(tmp_path)), "midia", "latest")
    assert values(latest.rows, "n_rows", "n_versions") == [(3, 2)]
    assert values(cost_qa(latest, Period.of("2025-01-01")), "total_custo") == [70.0]


@pytest.mark.parametrize("min_hot_rows", [2, skew.MIN_HOT_ROWS])
def test_deduplicates_across_dates_and_handles_nulls(
    spark, tmp_path, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    versions_by_line_id = {
        1: [(day2, 5), (day2, 5), (day1, 6), (day1, 6)],
        2: [(day1, 5), (None, 6)],
        3: [(None, 5), (day2, 6), (day1, None)],
        4: [(day1, None)],
        5: [(None, None), (None, None)],
        None: [(day1, 7), (day2, 6), (day1, 5)],
    }
    rows = [
        {
            "line_id": line_id,
            "data": day,
            "loaded_at": hour and datetime(2025, 1, 3, hour),
        }
        | {"impressions": hour}
        for line_id, versions in versions_by_line_id.items()
        for day, hour in versions
    ]
    latest = loads.store_latest_lines(make_df(spark, "ad_costs", rows), tmp_path).read()
    assert values(latest, "line_id", "data", "impressions", "n_rows", "n_versions") == [
        (1, day1, 6, 4, 2),
        (2, None, 6, 2, 2),
        (3, day2, 6, 3, 2),
        (4, day1, None, 1, 1),
        (5, None, None, 2, 0),
        (None, day1, 7, 1, 1),
    ]


def test_recomputing_totals_overwrites_only_requested_dates(spark, tmp_path):
    first_load = make_df(
        spark, "ad_costs", [cost_row(f"2025-01-0{n}", n) for n in (1, 2, 3)]
    )
    loads.store_totals(first_load, tmp_path)
    reloaded = make_df(
        spark, "ad_costs", [cost_row("2025-01-01", 10), cost_row("2025-01-02", 20)]
    )
    totals = loads.store_totals(
        reloaded, tmp_path, Period.of("2025-01-02", "2025-01-03")
    )
    expected = [(date(2025, 1, 1), 1), (date(2025, 1, 2), 20)]
    assert values(totals.read(), "data", "total_custo") == expected
