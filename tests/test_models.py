"""Tests for the model-based checks, including held-out accuracy and data leakage."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from factwatch.models import faults, rhythms
from factwatch.models.level_shifts import level_shifts
from factwatch.models.metrics import binned_quantiles
from factwatch.queries import learning, sql
from factwatch.queries.season import SEASON
from factwatch.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, connect, values
from tests.tables import cost_row, make_df

POSITIVE_TOTALS_CTE = f"""
    totals AS (
        SELECT campaign_id, data, CAST(sum(amount) AS DOUBLE) AS cost FROM campaign_lines
        WHERE data {sql.IN_SEASON} GROUP BY ALL HAVING sum(amount) > 0
    )"""
LATEST_LINES_CTE = f"""
    latest AS (
        FROM checked
        SEMI JOIN (SELECT line_id, max(loaded_at) AS loaded_at FROM ad_costs GROUP BY 1)
            USING (line_id, loaded_at)
        SELECT DISTINCT line_id, data, impressions, CAST(amount AS DOUBLE) AS amount
        WHERE data {sql.IN_SEASON}
    )"""


@pytest.fixture(scope="module")
def result_of(spark):
    """Return a query runner that memoizes results by query and data directory across tests."""
    cache = {}

    def run_query(query, data_dir: str):
        if (query, data_dir) not in cache:
            cache[query, data_dir] = query(spark, data_dir)
        return cache[query, data_dir]

    return run_query


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, select_sql: str, result=None) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs, registering the optional DataFrame as `result`."""
    with connect(data_dir) as connection:
        if result is not None:
            connection.register("result", result.toArrow())
        statement = f"WITH {sql.CHECKED_CTE}, {POSITIVE_TOTALS_CTE}, {LATEST_LINES_CTE} {select_sql}"
        return connection.sql(statement).fetchall()


def area_under_roc(pairs: list[tuple[float, bool]]) -> float:
    scores, labels = map(pd.Series, zip(*pairs))
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_forecast_covers_active_campaigns(result_of, data_dir):
    forecast = result_of(learning.spend_forecast, data_dir)
    expected_sql = f"""
        SELECT campaign_id, unnest({sql.dates("DATE '2025-03-25'", sql.LAST_DAY)}) FROM totals
        WHERE data <= '2025-03-24' GROUP BY 1 HAVING count(*) >= 14 AND max(data) >= '2025-03-18'"""
    assert_same_rows(
        forecast.select("campaign_id", "data"), query_duckdb(data_dir, expected_sql)
    )
    for row in forecast.collect():
        assert 0 <= row.band_low <= row.expected_cost <= row.band_high < math.inf


def test_forecast_outperforms_naive_baseline(result_of, medium_dir):
    ((error, naive_error, coverage),) = query_duckdb(
        medium_dir,
        """SELECT median(abs(expected_cost / cost - 1)), median(abs(last_cost / cost - 1)),
            avg(CAST(cost BETWEEN band_low AND band_high AS INT))
        FROM result JOIN totals USING (campaign_id, data) JOIN (
            SELECT campaign_id, arg_max(cost, data) AS last_cost
            FROM totals WHERE data <= '2025-03-24' GROUP BY 1
        ) USING (campaign_id)""",
        result_of(learning.spend_forecast, medium_dir),
    )
    assert error < 0.8 * naive_error
    assert 0.8 < coverage < 0.96


@pytest.mark.parametrize(
    "query", [learning.spend_forecast, learning.missing_cost_imputation]
)
def test_held_out_costs_do_not_leak(spark, result_of, small_dir, tmp_path, query):
    is_held_out = (col("data") > learning.COSTS_KNOWN_THROUGH) & col("custo").rlike(
        r"^[\d.]+$"
    )
    read_table(spark, small_dir, "ad_costs").withColumn(
        "custo", when(is_held_out, "77777").otherwise(col("custo"))
    ).write.parquet(str(tmp_path / "ad_costs.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), result_of(query, small_dir))


def test_imputation_covers_all_missing_and_held_out_lines(result_of, data_dir):
    estimates = result_of(learning.missing_cost_imputation, data_dir)
    expected_sql = """SELECT line_id, if(amount IS NULL, 'missing', 'held_out')
        FROM latest WHERE amount IS NULL OR data > '2025-03-24'"""
    assert_same_rows(
        estimates.select("line_id", "kind"), query_duckdb(data_dir, expected_sql)
    )
    assert all(
        0 <= estimate < math.inf for estimate in values(estimates, "estimated_cost")
    )


def test_imputation_error_is_within_tolerance(result_of, medium_dir):
    ((error,),) = query_duckdb(
        medium_dir,
        """SELECT median(abs(estimated_cost / amount - 1)) FROM result JOIN latest USING (line_id)
        WHERE amount > 0 AND impressions > 0""",
        result_of(learning.missing_cost_imputation, medium_dir),
    )
    assert error < 0.1


def test_classifier_scores_all_held_out_reviews(result_of, data_dir):
    scored = result_of(learning.incident_classifier, data_dir)
    expected_sql = "SELECT review_id, campaign_id, data FROM spend_reviews WHERE data > '2025-02-14'"
    assert_same_rows(
        scored.select("review_id", "campaign_id", "data"),
        query_duckdb(data_dir, expected_sql),
    )
    probability_by_key = {}
    for _, campaign_id, day, probability, is_predicted in scored.collect():
        assert 0 <= probability <= 1 and is_predicted == (probability >= 0.5)
        assert (
            probability_by_key.setdefault((campaign_id, day), probability)
            == probability
        )


def test_classifier_held_out_auc_exceeds_threshold(result_of, medium_dir):
    score_label_sql = """SELECT incident_probability, is_incident
        FROM result JOIN spend_reviews USING (review_id) WHERE is_incident IS NOT NULL"""
    scored = result_of(learning.incident_classifier, medium_dir)
    assert area_under_roc(query_duckdb(medium_dir, score_label_sql, scored)) > 0.93


def test_auc_gives_tied_scores_half_weight(spark):
    rng = Random(1)
    pairs = [
        (rng.randrange(9) / 10, rng.choice([True, False, None])) for _ in range(300)
    ]
    scored = spark.createDataFrame(
        pairs, "incident_probability double, is_incident boolean"
    )
    labelled_pairs = [pair for pair in pairs if pair[1] is not None]
    metrics = faults.evaluate_classifier(scored)
    assert metrics.n_verdicts == len(labelled_pairs)
    assert metrics.area_under_roc == pytest.approx(area_under_roc(labelled_pairs))
    assert (
        faults.evaluate_classifier(scored.where("is_incident")).area_under_roc is None
    )


def test_held_out_labels_do_not_leak(spark, result_of, awkward_dir, tmp_path):
    costs, reviews = read_tables(spark, awkward_dir, "ad_costs", "spend_reviews")
    flipped_label = col("is_incident") != (
        col("data") > learning.VERDICTS_KNOWN_THROUGH
    )
    costs.write.parquet(str(tmp_path / "ad_costs.parquet"))
    reviews = reviews.withColumn("is_incident", flipped_label)
    reviews.write.parquet(str(tmp_path / "spend_reviews.parquet"))
    query = learning.incident_classifier
    assert_same_rows(query(spark, str(tmp_path)), result_of(query, awkward_dir))


def test_saved_model_scores_without_retraining(spark, tmp_path):
    costs = make_df(spark, "ad_costs", [cost_row(day, -5) for day in SEASON.days()])
    review_rows = [
        {"campaign_id": 1, "data": day, "is_incident": True} for day in SEASON.days()
    ]
    reviews = make_df(spark, "spend_reviews", review_rows)
    features = faults.compute_fault_signals(costs)
    faults.train_classifier(reviews, features).save(str(tmp_path / "model"))
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert set(
        values(faults.score_reviews(model, reviews, features), "is_predicted")
    ) == {True}


def test_every_campaign_day_has_finite_anomaly_score(result_of, data_dir):
    scored = result_of(learning.unlabelled_anomaly_ranking, data_dir)
    expected_sql = f"""SELECT campaign_id, data, CAST(sum(amount) AS DOUBLE)
        FROM campaign_lines WHERE data {sql.IN_SEASON} GROUP BY ALL"""
    assert_same_rows(scored.drop("anomaly_score"), query_duckdb(data_dir, expected_sql))
    assert all(map(math.isfinite, values(scored, "anomaly_score")))


def test_unsupervised_anomaly_auc_exceeds_threshold(result_of, medium_dir):
    score_label_sql = """SELECT anomaly_score, is_incident
        FROM result JOIN spend_reviews USING (campaign_id, data) WHERE is_incident IS NOT NULL"""
    scored = result_of(learning.unlabelled_anomaly_ranking, medium_dir)
    assert area_under_roc(query_duckdb(medium_dir, score_label_sql, scored)) > 0.88


def test_profiles_are_normalized_weekday_medians(result_of, data_dir):
    medians_sql = """
        SELECT campaign_id, list(middle ORDER BY weekday) FROM (
            SELECT campaign_id, isodow(data) AS weekday, median(cost) AS middle
            FROM totals GROUP BY ALL HAVING count(*) >= 3
        ) GROUP BY 1 HAVING count(*) = 7"""
    clustered = result_of(learning.campaign_rhythm_clusters, data_dir).collect()
    assert_same_rows(
        [(row.campaign_id, *row.profile) for row in clustered],
        [
            (key, *(x / sum(medians) for x in medians))
            for key, medians in query_duckdb(data_dir, medians_sql)
        ],
    )


def test_clusters_have_low_inertia_and_stored_centroids_match(
    result_of, medium_dir, tmp_path
):
    clustered = result_of(learning.campaign_rhythm_clusters, medium_dir)
    profiles, labels = map(
        np.array, zip(*clustered.select("profile", "cluster_id").collect())
    )
    stored = rhythms.store_clusters(clustered, tmp_path).read()
    ids, sizes, centroids = map(np.array, zip(*values(stored, *stored.columns)))
    assert list(ids) == [0, 1, 2, 3] and list(sizes) == list(np.bincount(labels))
    assert np.allclose(
        centroids, [profiles[labels == cluster].mean(axis=0) for cluster in ids]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        sq_distances.min(axis=1).sum()
        < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_detects_level_shifts_and_ignores_outliers(spark):
    rng, days = Random(7), SEASON.days()
    injected_shifts = {
        campaign: (rng.randrange(20, 160), (0.4, 2.0)[campaign % 2])
        for campaign in range(40)
    }
    rows = []
    for campaign in range(80):
        shift_index, factor = injected_shifts.get(campaign, (0, 1))
        for index, day in enumerate(days):
            level = 100 * (factor if index >= shift_index else 1)
            level *= 0.5 if day.weekday() > 4 else 1
            outlier_factor = (
                rng.choice([0, -1, 0.01, 2, 6]) if rng.random() < 0.08 else 1
            )
            if rng.random() > 0.04:
                cost = round(level * outlier_factor * rng.lognormvariate(0, 0.1), 2)
                rows.append(cost_row(day, cost, campaign_id=campaign))
    shifts = level_shifts(make_df(spark, "ad_costs", rows)).collect()
    assert sorted(shift.campaign_id for shift in shifts) == list(injected_shifts)
    for shift in shifts:
        shift_index, factor = injected_shifts[shift.campaign_id]
        assert abs((shift.shift_date - days[shift_index]).days) <= 4
        assert shift.factor == pytest.approx(factor, rel=0.25)
        assert shift.direction == ("up" if factor > 1 else "down")


def test_zero_spend_is_a_level_shift_only_when_sustained(spark):
    days = SEASON.days()
    totals = [100] * 30 + [0] * 3 + [100] * 27 + [0] * 60 + [300] * 30
    rows = [cost_row(day, cost) for day, cost in zip(days, totals)]
    assert_same_rows(
        level_shifts(make_df(spark, "ad_costs", rows)),
        [
            (1, days[60], 100.0, 0.0, 0.0, "down"),
            (1, days[120], 0.0, 300.0, None, "up"),
        ],
    )


def test_binned_quantiles_handle_extreme_magnitudes(spark):
    errors = [-7e9, 0.0, 0.123, 400.0, 3e200]
    df = make_df(spark, "error double", [{"error": error} for error in [*errors, None]])
    actual = binned_quantiles(df, col("error"), [0.0, 0.25, 0.5, 0.75, 1.0])
    assert actual == pytest.approx(errors, rel=1e-3)
