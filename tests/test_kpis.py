"""Boundary tests for KPI target statuses and alert thresholds."""

from datetime import date, timedelta

import pytest

from tests.support import line, receipt, rows, sources
from tillroll.operators.kpis import customers, stores, vendors
from tillroll.operators.kpis.targets import KpiTargets
from tillroll.operators.sales.valid import (
    daily_item_sales,
    aggregate_daily_receipts,
    sold_lines,
)

MONDAY = date(2024, 1, 1)


def test_gmv_per_sqm_alerts_on_drop_over_50_percent_or_empty_week(spark):
    gmv_by_week = {0: 100, 1: 50, 2: 24, 4: 30}
    data = sources(
        spark,
        stores=[{"store_id": "S1", "size_sqm": 1}],
        pos_transactions=[
            receipt(
                transaction_date=MONDAY + timedelta(weeks=week, days=6),
                total_amount=amount,
            )
            for week, amount in gmv_by_week.items()
        ],
    )

    def get_alerts(targets):
        kpi = stores.gmv_per_sqm(data.receipts, data.stores, targets)
        return [row[1:] for row in rows(kpi, "period_start", "kpi_value", "data_alert")]

    assert get_alerts(KpiTargets()) == [
        (100, False),
        (50, False),
        (24, True),
        (0, True),
        (30, False),
    ]
    assert get_alerts(KpiTargets(density_max_fall=49.9))[1] == (50, True)


def test_comp_growth_alerts_only_on_identical_growth_across_a_country(spark):
    cases = {
        "A": ("North", 100, 103),
        "B": ("North", 300, 309),
        "C": ("South", 100, "102.99"),
        "D": ("South", 100, 103),
        "E": ("Alone", 100, 103),
        "F": (None, 100, 103),
        "G": (None, 100, 103),
    }
    data = sources(
        spark,
        stores=[
            {"store_id": store, "country": case[0], "opening_date": "2023-12-01"}
            for store, case in cases.items()
        ],
        pos_transactions=[
            receipt(store_id=store, transaction_date=day, total_amount=amount)
            for store, (_, *amounts) in cases.items()
            for day, amount in zip(["2024-01-31", "2025-01-01"], amounts, strict=True)
        ],
    )
    kpi = stores.comp_growth(data.receipts, data.stores, grains=("month",))
    assert rows(kpi, "store_id", "target_status", "data_alert") == [
        ("A", "MET", True),
        ("B", "MET", True),
        ("C", "MISSED", False),
        *((store, "MET", False) for store in "DEFG"),
    ]


def test_average_ticket_must_strictly_exceed_target(spark):
    amounts = ["25.00", "25.01", "1.00", "0.99", "5000.00", "5000.01"]
    data = sources(
        spark,
        stores=[{"store_id": "S1", "format": "EXPRESS"}],
        pos_transactions=[
            receipt(
                transaction_date=MONDAY + timedelta(day),
                total_amount=amount,
                status=None,
            )
            for day, amount in enumerate(amounts)
        ],
    )
    daily_sales = aggregate_daily_receipts(data.receipts)
    kpi = customers.average_ticket(daily_sales, data.stores, grains=("day",))
    assert rows(kpi, "kpi_value", "target_status", "data_alert") == [
        (0.99, "MISSED", True),
        (1, "MISSED", False),
        (25, "MISSED", False),
        (25.01, "MET", False),
        (5000, "MET", False),
        (5000.01, "MET", True),
    ]
    kpi_without_target = customers.average_ticket(
        daily_sales, data.stores, KpiTargets(ticket={})
    )
    assert set(rows(kpi_without_target, "target_status")) == {(None,)}


def test_retention_compares_adjacent_calendar_months(spark):
    customers_by_month = {1: "abc", 2: "bcd", 4: "a", 5: "a"}
    data = sources(
        spark,
        pos_transactions=[
            receipt(customer_id=customer_id, transaction_date=date(2024, month, 9))
            for month, customer_ids in customers_by_month.items()
            for customer_id in customer_ids
        ],
    )
    assert rows(customers.loyalty_retention(data.receipts)) == [
        (date(2024, 2, 1), 3, 2, pytest.approx(200 / 3), "MET", False, False),
        (date(2024, 3, 1), 3, 0, 0, "MISSED", True, True),
        (date(2024, 5, 1), 1, 1, 100, "MET", True, False),
    ]


def test_stockout_rate_counts_item_with_two_gaps_in_a_week_once(spark):
    selling_days = {"steady": range(21), "patchy": [*range(7), 10, 14, 15, 16]}
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=str(day), transaction_date=MONDAY + timedelta(day))
            for day in range(21)
        ],
        transaction_items=[
            line(str(day), item) for item, days in selling_days.items() for day in days
        ],
    )
    kpi = stores.stockout_rate(daily_item_sales(data.receipts, data.lines))
    assert [row[2:] for row in rows(kpi)] == [
        (2, 0, 0, "MET", False),
        (2, 1, 50, "CRITICAL", False),
        (2, 0, 0, "MET", False),
    ]


def test_vendor_status_and_margin_band_bounds_are_inclusive(spark):
    prices = {
        "A": "25.00",
        "B": "24.99",
        "C": "20.00",
        "D": "19.99",
        "E": "10.00",
        "F": "110.01",
    }
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id="T")],
        transaction_items=[
            line("T", key, unit_price=price) for key, price in prices.items()
        ],
        products=[
            {"item_id": key, "vendor_id": key, "category": key, "cost": 10}
            for key in prices
        ],
    )
    sales_lines = sold_lines(data.receipts, data.lines)
    gmroi = vendors.vendor_gmroi(sales_lines, data.products, data.vendors)
    assert rows(gmroi, "vendor_id", "target_status", "data_alert") == [
        ("A", "MET", False),
        ("B", "MISSED", False),
        ("C", "MISSED", False),
        ("D", "REVIEW", False),
        ("E", "REVIEW", True),
        ("F", "MET", True),
    ]
    margin_targets = KpiTargets(margin=dict.fromkeys("ACD", (50, 60)))
    margin = vendors.category_margin(sales_lines, data.products, margin_targets)
    assert rows(margin, "category", "target_status", "data_alert") == [
        ("A", "MET", False),
        ("B", None, False),
        ("C", "MET", False),
        ("D", "MISSED", False),
        ("E", None, False),
        ("F", None, True),
    ]
