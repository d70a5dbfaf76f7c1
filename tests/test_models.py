"""Model tests: brute-force references for exact results, holdout accuracy otherwise."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import receipt, rows, run_sql, table
from tillroll.definitions import render_definition
from tillroll.operators.loyalty.cohorts import loyalty_sales
from tillroll.operators.models.baseline import robust_daily_volume
from tillroll.operators.models.forecast import FORECAST_START, weekly_forecast
from tillroll.operators.models.queries import (
    loyalty_customer_segments,
    robust_daily_volume_baseline,
)
from tillroll.operators.models.return_model import SCORED_MONTH, return_scores
from tillroll.operators.models.segments import customer_segments
from tillroll.operators.sales.valid import valid_sales
from tillroll.plans import predictions
from tillroll.plans.queries import loyalty_return_model, weekly_gmv_forecast
from tillroll.sources.tables import load_parquet_sources

LOYALTY_SALES_SQL = f"({render_definition('loyalty_sales')})"


@pytest.fixture(params=["sample", "large"])
def realistic_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def sigma_clip(counts: list[int]) -> tuple:
    samples, passes = [Fraction(count) for count in counts], 0
    while True:
        mean, variance = statistics.mean(samples), statistics.pvariance(samples)
        inliers = [count for count in samples if (count - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(samples):
            return len(counts), len(samples), passes, float(mean), math.sqrt(variance)
        samples, passes = inliers, passes + 1


def test_volume_baseline_matches_reference_implementation(spark, data_dir):
    volumes = defaultdict(dict)
    daily_sql = (
        "SELECT store_id, transaction_date, count(*) FROM pos_transactions GROUP BY ALL"
    )
    for store, day, receipt_count in rows(run_sql(data_dir, daily_sql)):
        volumes[store][day] = receipt_count
    series = defaultdict(list)
    for store, days in volumes.items():
        for ordinal in range(min(days).toordinal(), max(days).toordinal() + 1):
            day = date.fromordinal(ordinal)
            series[store, day.isoweekday()].append(days.get(day, 0))
    actual = {
        row[:2]: row[2:] for row in rows(robust_daily_volume_baseline(spark, data_dir))
    }
    assert actual == {
        group: pytest.approx(sigma_clip(counts)) for group, counts in series.items()
    }


@pytest.mark.parametrize(
    ("counts", "passes"),
    [([1] * 9 + [11], 0), ([1] * 30 + [2, 8, 40, 200, 1000], 5)],
    ids=["exactly three deviations", "one spike hides the next"],
)
def test_clipping_repeats_until_no_value_exceeds_three_sigma(spark, counts, passes):
    receipts = [
        receipt(transaction_date=date(2024, 1, 1) + timedelta(weeks=week))
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    mondays = robust_daily_volume(table(spark, "pos_transactions", receipts)).where(
        "weekday = 1"
    )
    assert rows(mondays, "kept_days", "rounds") == [(len(counts) - passes, passes)]


def test_return_model_scores_every_customer_with_prior_purchases(spark, data_dir):
    scores = loyalty_return_model(spark, data_dir).toArrow()
    expected_sql = f"""SELECT sha256(customer_id), count(*) FILTER (month_start < '2025-06-01') AS n,
                          max(transaction_date) FILTER (month_start < '2025-06-01'),
                          bool_or(month_start = '2025-06-01')
                   FROM {LOYALTY_SALES_SQL} GROUP BY customer_id HAVING n > 0"""
    assert rows(scores.drop_columns("return_probability")) == rows(
        run_sql(data_dir, expected_sql)
    )
    assert all(0 <= score <= 1 for (score,) in rows(scores, "return_probability"))


def test_return_scores_meet_holdout_auc_and_calibration_thresholds(
    spark, realistic_dir, warehouse
):
    receipts = load_parquet_sources(spark, realistic_dir).receipts
    scores = predictions.publish_return_scores(receipts, warehouse).toPandas()
    positives = scores.came_back.sum()
    negatives = (~scores.came_back).sum()
    ranks = scores.return_probability.rank()[scores.came_back]
    auc = (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)
    mean_score = scores.return_probability.mean()
    observed_rate = scores.came_back.mean()
    assert auc >= 0.8 and abs(mean_score - observed_rate) <= 0.05
    (metrics,) = rows(warehouse.read("return_scores_quality"))
    assert metrics == pytest.approx(
        (len(scores), auc, mean_score, observed_rate), abs=1e-3
    )


def test_return_scores_do_not_leak_future_data(spark, sample_dir):
    purchases = loyalty_sales(load_parquet_sources(spark, sample_dir).receipts)
    history = purchases.where(F.col("transaction_date") < SCORED_MONTH).repartition(5)
    columns = ("customer_hash", "return_probability")
    assert rows(return_scores(purchases), *columns) == rows(
        return_scores(history), *columns
    )


def test_return_probability_defaults_to_half_without_training_data(spark):
    purchase = receipt(customer_id="C", transaction_date="2025-05-09")
    purchases = table(spark, "pos_transactions", [purchase])
    assert rows(return_scores(purchases), "return_probability") == [(0.5,)]


def test_forecast_covers_four_weeks_for_every_store_with_prior_sales(spark, data_dir):
    forecast = weekly_gmv_forecast(spark, data_dir).toArrow()
    expected_sql = f"""SELECT store_id, DATE '2025-06-02' + 7 * ahead AS monday,
                          sum(if(transaction_date - monday BETWEEN 0 AND 6, total_amount, 0)),
                          sum(if(transaction_date - DATE '2025-05-26' BETWEEN 0 AND 6,
                                 total_amount, 0))
                   FROM ({render_definition("valid_sales")}), (VALUES (0), (1), (2), (3)) weeks(ahead)
                   GROUP BY store_id, ahead HAVING min(transaction_date) < '2025-06-02'"""
    expected_sql = expected_sql.replace("- monday", "- (DATE '2025-06-02' + 7 * ahead)")
    assert rows(forecast.drop_columns("forecast_gmv")) == rows(
        run_sql(data_dir, expected_sql)
    )
    assert all(0 <= value < math.inf for (value,) in rows(forecast, "forecast_gmv"))


def test_forecast_outperforms_naive_baseline(spark, realistic_dir, warehouse):
    receipts = load_parquet_sources(spark, realistic_dir).receipts
    forecast = predictions.publish_forecast(receipts, warehouse)
    values = rows(forecast, "actual_gmv", "naive_gmv", "forecast_gmv")
    actual, naive, predicted = np.array(values, float).T
    errors = abs(predicted - actual).sum(), abs(naive - actual).sum()
    assert errors[0] < errors[1]
    (metrics,) = rows(warehouse.read("weekly_gmv_forecast_quality"))
    assert metrics == pytest.approx((*errors, errors[0] / errors[1]))


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    sales = valid_sales(load_parquet_sources(spark, sample_dir).receipts)
    history = sales.where(F.col("transaction_date") < FORECAST_START).repartition(5)
    columns = ("store_id", "week_start", "forecast_gmv")
    assert rows(weekly_forecast(sales), *columns) == rows(
        weekly_forecast(history), *columns
    )


def test_forecast_ignores_outages_and_outliers_but_reflects_closures(spark):
    days_ago = {
        "steady": range(1, 141),
        "outage": [*range(1, 8), *range(15, 141)],
        "closed": range(22, 141),
    }
    receipts = [
        receipt(store_id=store, transaction_date=FORECAST_START - timedelta(days))
        for store, history in days_ago.items()
        for days in history
    ]
    receipts.append(
        receipt(store_id="steady", transaction_date="2025-05-28", total_amount=10**6)
    )
    forecast = weekly_forecast(table(spark, "pos_transactions", receipts))
    for store, value in rows(forecast, "store_id", "forecast_gmv"):
        assert value == pytest.approx(0 if store == "closed" else 70, rel=0.1)


def test_segments_include_rfm_features_for_every_customer(spark, data_dir):
    expected_sql = f"""SELECT sha256(customer_id), max(max(transaction_date)) OVER ()
                          - max(transaction_date), count(*), sum(total_amount)
                   FROM {LOYALTY_SALES_SQL} GROUP BY customer_id"""
    actual = loyalty_customer_segments(spark, data_dir).drop("segment")
    assert rows(actual) == rows(run_sql(data_dir, expected_sql))


@pytest.mark.parametrize("size", ["small", "sample", "large"])
def test_segments_have_low_inertia_and_converge(spark, request, size):
    segments = loyalty_customer_segments(
        spark, request.getfixturevalue(f"{size}_dir")
    ).toPandas()
    points = np.column_stack(
        [
            segments.recency_days,
            np.log(segments.receipts),
            np.log(segments.spend.astype(float)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments.segment) == set(range(5))
    centroids = np.array(
        [points[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(segments)), segments.segment]
    assert assigned_sq_distances.sum() <= 0.35 * (points**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("distinct", [1, 2, 5, 6])
def test_identical_customers_share_segment_and_empty_segments_are_minimized(
    spark, distinct
):
    spends = {f"C{i}": 10 + min(i, distinct - 1) for i in range(400)}
    receipts = [
        receipt(customer_id=customer, total_amount=spend)
        for customer, spend in spends.items()
    ]
    segments = customer_segments(table(spark, "pos_transactions", receipts))
    assignments = set(rows(segments, "spend", "segment"))
    assert len(assignments) == distinct
    assert {segment for _, segment in assignments} == set(range(min(distinct, 5)))
