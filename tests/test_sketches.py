"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random
from statistics import fmean

import pytest

from factwatch.operators.diagnosis import line_sample
from factwatch.queries import diagnosis, sketches, sql
from factwatch.sources.tables import read_table
from tests.compare import assert_same_rows, connect
from tests.tables import cost_row, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write three days of data with too many distinct campaigns and costs for any sketch to be exact."""
    rng = Random(5)
    output_dir = tmp_path_factory.mktemp("crowded")
    hot_ids = [1] * 300 + [2] * 52 + [3] * 45 + [4] * 38
    for part in range(4):
        lines = [
            cost_row(
                f"2025-01-0{rng.randint(1, 3)}",
                round(rng.lognormvariate(3, 1), 4),
                campaign_id=(
                    hot_ids[n % 1000]
                    if n % 1000 < len(hot_ids)
                    else rng.randrange(20_000)
                ),
            )
            for n in range(25_000)
        ]
        write_table(
            output_dir / "ad_costs.parquet" / f"{part}.parquet", "ad_costs", lines
        )
    return str(output_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, query: str) -> dict:
    """Run a query on the `checked` CTE and return its last column, keyed by the other columns."""
    with connect(data_dir) as connection:
        rows = connection.sql(f"WITH {sql.CHECKED_CTE} {query}").fetchall()
    return {row[:-1]: row[-1] for row in rows}


def assert_is_quantile(
    estimate: float, sorted_values: list[float], quantile: float, tolerance: float
) -> None:
    lower_rank = bisect_left(sorted_values, estimate - abs(estimate) * 1e-12)
    upper_rank = bisect_right(sorted_values, estimate + abs(estimate) * 1e-12)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + tolerance) * len(sorted_values)
    assert upper_rank >= (quantile - tolerance) * len(sorted_values)


def test_active_campaign_estimates_are_within_five_percent(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        f"""SELECT plataforma, day,
            [count(DISTINCT campaign_id) FILTER (data = day), count(DISTINCT campaign_id)]
        FROM (SELECT DISTINCT plataforma, data AS day FROM checked WHERE data {sql.IN_SEASON})
        JOIN checked USING (plataforma) WHERE data BETWEEN day - 30 AND day GROUP BY 1, 2""",
    )
    rows = sketches.approx_active_campaigns(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts)
    for row in rows:
        assert list(row[2:]) == pytest.approx(counts[row[:2]], rel=0.05)


def test_line_cost_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    amounts = query_exact_values(
        data_dir,
        """SELECT data, plataforma, list(CAST(amount AS DOUBLE) ORDER BY amount)
        FROM checked WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    rows = sketches.approx_line_cost_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_amounts for row in rows} == {
        key: len(x) for key, x in amounts.items()
    }
    for row in rows:
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_is_quantile(estimate, amounts[row[:2]], quantile, 0.01)


def test_ratio_thresholds_are_within_rank_error_tolerance(spark, data_dir):
    ratios = query_exact_values(
        data_dir,
        f""", {sql.day_over_day("plataforma, campaign_id", "campaign_lines")}
        SELECT plataforma, list_sort(list(CAST(total AS DOUBLE) / CAST(previous AS DOUBLE)))
        FROM compared WHERE total > 0 AND previous > 0 GROUP BY ALL""",
    )
    rows = sketches.approx_ratio_thresholds(spark, data_dir).collect()
    assert {row[:1]: row.n_ratios for row in rows} == {
        key: len(x) for key, x in ratios.items()
    }
    for row in rows:
        assert_is_quantile(row.low_factor, ratios[row[:1]], 0.01, 0.002)
        assert_is_quantile(row.high_factor, ratios[row[:1]], 0.99, 0.002)


def test_reports_all_heavy_hitters_and_no_infrequent_campaigns(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        """SELECT data, plataforma, campaign_id,
            [count(*), sum(count(*)) OVER (PARTITION BY data, plataforma)]
        FROM campaign_lines GROUP BY 1, 2, 3""",
    )
    heavy_hitters = sketches.approx_heavy_campaigns(spark, data_dir)
    reported = {row[:3]: row[3:] for row in heavy_hitters.collect()}
    assert {
        key for key, (count, total) in counts.items() if count >= 0.05 * total
    } <= set(reported)
    for key, (estimate, n_lines) in reported.items():
        count, total = counts[key]
        assert (
            n_lines == total
            and count >= 0.04 * total
            and abs(estimate - count) <= 0.01 * total
        )


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_samples_distinct_lines_uniformly_for_each_alert(spark, data_dir):
    ids = query_exact_values(
        data_dir,
        f""", {sql.day_over_day("plataforma")}
        SELECT data, plataforma, status, count(DISTINCT line_id), list_sort(list(DISTINCT line_id))
        FROM compared JOIN checked USING (data, plataforma) WHERE status <> 'OK' GROUP BY ALL""",
    )
    samples = defaultdict(list)
    for row in diagnosis.audit_line_sample(spark, data_dir).collect():
        samples[row.data, row.plataforma, row.status, row.n_line_ids].append(
            row.line_id
        )
    assert set(samples) == set(ids)
    for alert, sample in samples.items():
        assert len(sample) == len(set(sample)) == min(20, len(ids[alert]))
    positions = [
        (ids[key].index(x) + 0.5) / len(ids[key]) for key in ids for x in samples[key]
    ]
    assert 0.47 < fmean(positions) < 0.53


def test_sample_ignores_row_order_and_duplicates(spark, medium_dir):
    costs = read_table(spark, medium_dir, "ad_costs")
    assert_same_rows(line_sample(costs.union(costs).repartition(5)), line_sample(costs))
