"""Tests for feed cutoff times and exact percentiles computed without a full group sort."""

import random
from datetime import date

import numpy as np
import pytest

from tests.support import feed_row, rows, table, parse_utc
from tillroll.operators.feed.settlement import refresh_restatements, settled_sales
from tillroll.operators.quantiles import (
    histogram_percentile,
    build_cumulative_histogram,
)


def test_settled_sales_excludes_rows_loaded_at_cutoff(spark):
    load_times = ["2025-07-01 08:59:59", "2025-07-01 09:00:00", "2025-07-01 11:00:00"]
    feed_df = table(
        spark, "pos_feed", [feed_row(loaded_at, loaded_at) for loaded_at in load_times]
    )
    assert rows(settled_sales(feed_df), "receipts", "data_up_to") == [
        (1, parse_utc(load_times[1]))
    ]
    later_df = settled_sales(feed_df, as_of=parse_utc("2025-07-01 14:00"))
    assert rows(later_df, "receipts", "data_up_to") == [(2, parse_utc(load_times[2]))]


def test_date_correction_restates_old_and_new_dates(spark):
    feed_df = table(
        spark,
        "pos_feed",
        [
            feed_row(
                "in time",
                "2025-07-03 05:59:59",
                transaction_date="2025-07-02",
                total_amount=1,
            ),
            feed_row("moved", "2025-07-02 12:00"),
            feed_row("moved", "2025-07-03 06:00", transaction_date="2025-07-01"),
        ],
    )
    assert rows(refresh_restatements(feed_df)) == [
        ("S1", date(2025, 7, 1), 0, 10, 10),
        ("S1", date(2025, 7, 2), 11, 1, -10),
    ]


@pytest.mark.parametrize("band_width", [1, 7, 10**6])
def test_histogram_percentiles_match_numpy_quantiles(spark, band_width):
    rng = random.Random(5)
    groups = {
        "one": [4],
        "two": [-9, 30],
        "ties": [rng.randint(-3, 3) for _ in range(101)],
        "spread": [rng.randint(-(10**7), 10**7) for _ in range(400)],
    }
    quantiles = [0, 0.25, 0.5, 0.95, 1]
    values_df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        ["name", "value"],
    )
    result_df = (
        build_cumulative_histogram(values_df, "name", "value", band_width)
        .groupBy("name")
        .agg(*(histogram_percentile("value", quantile) for quantile in quantiles))
    )
    assert {name: percentiles for name, *percentiles in rows(result_df)} == {
        name: pytest.approx(np.quantile(values, quantiles))
        for name, values in groups.items()
    }
