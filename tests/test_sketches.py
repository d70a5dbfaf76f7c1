"""Tests that sketch-based reports stay within their stated error bounds."""

import bisect
from collections import defaultdict
from datetime import date

import pytest

from tests.support import rows, run_sql, write_tables
from tillroll.definitions import render_definition
from tillroll.operators.loyalty.queries import (
    approx_collapsed_customer_ids,
    approx_store_retention,
)
from tillroll.operators.sales.queries import approx_ticket_quantiles
from tillroll.plans.queries import approx_active_customers

LOYALTY_RECEIPTS_SQL = f"({render_definition('loyalty_receipts')})"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one store whose monthly distinct customers and amounts exceed sketch capacity."""
    receipts = [
        {
            "transaction_id": str(i),
            "transaction_date": date(2025, 1 + i // 100_000, 1),
            "store_id": "S1",
            "customer_id": (
                "one in 100"
                if i % 100 == 0
                else "one in 250" if i % 250 == 1 else f"C{i % 140_000}"
            ),
            "loyalty_card": True,
            "total_amount": (1 + i * 7919 % 100_003) / 100,
            "status": "COMPLETED",
        }
        for i in range(200_000)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        data_dir, pos_transactions=receipts, stores=[{"store_id": "S1"}]
    )


@pytest.fixture(params=["large", "crowded", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_dir")


def collect_by_key(result, num_key_columns: int) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows(result)}


def test_customer_counts_are_within_tolerance_at_every_cube_level(spark, tables):
    exact_sql = f"""SELECT store_id, month_start, count(*), count(DISTINCT customer_id)
                FROM {LOYALTY_RECEIPTS_SQL} GROUP BY CUBE (store_id, month_start) HAVING count(*) > 0"""
    assert collect_by_key(approx_active_customers(spark, tables), 2) == {
        group: (receipts, pytest.approx(customers, rel=0.05, abs=2))
        for group, (receipts, customers) in collect_by_key(
            run_sql(tables, exact_sql), 2
        ).items()
    }


def test_store_retention_is_within_tolerance(spark, tables):
    exact_sql = f"""WITH months AS (
                    SELECT store_id, month_start, count(*) AS receipts,
                           list(DISTINCT customer_id) AS ids
                    FROM {LOYALTY_RECEIPTS_SQL} GROUP BY ALL)
                SELECT store_id, this.month_start, this.receipts, len(earlier.ids),
                       100 * len(list_intersect(this.ids, earlier.ids)) / len(earlier.ids)
                FROM months this JOIN months earlier USING (store_id)
                WHERE this.month_start = earlier.month_start + INTERVAL 1 MONTH"""
    assert collect_by_key(approx_store_retention(spark, tables), 2) == {
        group: (
            receipts,
            pytest.approx(active, rel=0.05, abs=2),
            pytest.approx(retention_pct, abs=5),
        )
        for group, (receipts, active, retention_pct) in collect_by_key(
            run_sql(tables, exact_sql), 2
        ).items()
    }


def test_reports_all_heavy_hitters_and_no_infrequent_ids(spark, tables):
    exact_sql = f"""SELECT month_start, customer_id,
                       sum(count(*)) OVER (PARTITION BY month_start)::BIGINT, count(*)
                FROM {LOYALTY_RECEIPTS_SQL} GROUP BY 1, 2"""
    exact = collect_by_key(run_sql(tables, exact_sql), 2)
    actual = collect_by_key(approx_collapsed_customer_ids(spark, tables), 2)
    assert {
        key for key, (total, count) in exact.items() if 100 * count >= total
    } <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == exact[key][0] <= 200 * exact[key][1]
        assert estimate == pytest.approx(exact[key][1], abs=0.005 * total)


def test_ticket_quantiles_are_observed_amounts_within_rank_error(spark, tables):
    amounts = defaultdict(list)
    amounts_sql = f"""SELECT format, date_trunc('month', transaction_date)::DATE, total_amount
                 FROM ({render_definition("valid_sales")}) JOIN stores USING (store_id)"""
    for *group, amount in rows(run_sql(tables, amounts_sql)):
        amounts[tuple(group)].append(amount)
    actual = collect_by_key(approx_ticket_quantiles(spark, tables), 2)
    assert set(actual) == set(amounts)
    for group, (count, *estimates) in actual.items():
        assert count == len(amounts[group]) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            [0.25, 0.5, 0.75, 0.95, 0.99], estimates, strict=True
        ):
            min_rank = bisect.bisect_left(amounts[group], estimate) + 1
            max_rank = bisect.bisect_right(amounts[group], estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
