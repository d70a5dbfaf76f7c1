"""Tests for the analytical reports, using small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import line, receipt, rows, sources
from tillroll.catalog import all_queries
from tillroll.functions.calendar import Period
from tillroll.operators.baskets.uplift import promo_basket_uplift
from tillroll.operators.inventory.stockouts import stockout_gaps, stockouts_vs_outages
from tillroll.operators.loyalty.cohorts import cohort_retention, loyalty_sales
from tillroll.operators.sales.margins import vendor_gmroi
from tillroll.operators.sales.stores import comp_sales, store_productivity
from tillroll.operators.sales.valid import daily_item_sales, sold_lines, valid_sales


def test_valid_sales_matches_status_exactly_and_accepts_excluded_stores(spark):
    receipts = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id="kept"),
            receipt(transaction_id="audited", store_id="TIENDA_037"),
            *(
                receipt(status=status)
                for status in ("completed", "COMPLETED ", "RETURNED", None)
            ),
            *(receipt(total_amount=amount) for amount in (0, -1, None)),
        ],
    ).receipts
    assert rows(valid_sales(receipts), "transaction_id") == [("kept",)]
    assert rows(valid_sales(receipts, ["S1"]), "transaction_id") == [("audited",)]
    assert valid_sales(receipts, []).count() == 2


def test_comp_sales_ranks_ties_equally_and_null_growth_last(spark):
    cases = {
        "A": ("2020-01-01", 100, 110),
        "B": ("2023-12-01", 200, 220),
        "C": ("2020-01-01", 100, None),
        "D": ("2020-01-01", None, 50),
        "too young": ("2023-12-02", 100, 500),
    }
    data = sources(
        spark,
        stores=[
            {"store_id": store, "opening_date": case[0]}
            for store, case in cases.items()
        ],
        pos_transactions=[
            receipt(store_id=store, transaction_date=day, total_amount=amount)
            for store, (_, *amounts) in cases.items()
            for day, amount in zip(["2024-06-30", "2025-01-01"], amounts, strict=True)
        ],
    )
    report = comp_sales(valid_sales(data.receipts), data.stores)
    assert rows(report, "store_id", "comp_sales_growth_pct", "ranking_en_formato") == [
        ("A", 10.0, 1),
        ("B", 10.0, 1),
        ("C", -100.0, 3),
        ("D", None, 4),
    ]


def test_comp_sales_includes_leap_day_in_prior_year_february(spark):
    data = sources(
        spark,
        stores=[{"store_id": "S1", "opening_date": "2020-01-01"}],
        pos_transactions=[
            receipt(transaction_date=day) for day in ("2024-02-29", "2024-03-01")
        ],
    )
    report = comp_sales(
        data.receipts, data.stores, Period(date(2025, 2, 1), date(2025, 2, 28))
    )
    assert rows(report, "gmv_anio_anterior") == [(10,)]


def test_only_stores_strictly_below_first_quartile_are_flagged(spark):
    areas = {"A": 100, "B": 100, "C": 100, "D": 100, "E": 0}
    data = sources(
        spark,
        stores=[{"store_id": store, "size_sqm": area} for store, area in areas.items()],
        pos_transactions=[
            receipt(store_id=store, total_amount=1000 * i)
            for i, store in enumerate(areas, 1)
        ],
    )
    report = store_productivity(data.receipts, data.stores)
    assert rows(
        report, "store_id", "gmv_por_m2", "ranking_en_formato", "estado_rendimiento"
    ) == [
        ("A", 10.0, 4, "BAJO_RENDIMIENTO"),
        ("B", 20.0, 3, "NORMAL"),
        ("C", 30.0, 2, "NORMAL"),
        ("D", 40.0, 1, "NORMAL"),
        ("E", None, 5, "NORMAL"),
    ]


def test_cohort_retention_uses_calendar_months_and_spend_per_customer(spark):
    purchases = [
        ("a", "2024-01-05", 10),
        ("a", "2024-01-31", 30),
        ("a", "2024-02-01", 20),
        ("b", "2024-01-10", 60),
        ("b", "2024-07-01", 5),
        ("CUST_00000", "2024-01-10", 99),
    ]
    data = sources(
        spark,
        pos_transactions=[
            receipt(customer_id=customer_id, transaction_date=day, total_amount=amount)
            for customer_id, day, amount in purchases
        ],
    )
    assert rows(cohort_retention(loyalty_sales(data.receipts))) == [
        (date(2024, 1, 1), 2, 100, 50, 0, 0, 50, 50, 20, None, None, 5)
    ]


def test_gmroi_is_flagged_low_only_below_one(spark):
    costs = {"A": 4, "B": 5, "C": 8, "D": 0}
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id="T")],
        transaction_items=[line("T", item, quantity=10) for item in costs],
        products=[
            {"item_id": key, "vendor_id": key, "cost": cost}
            for key, cost in costs.items()
        ],
        vendor_master=[{"vendor_id": "A", "vendor_name": "Acme"}],
    )
    report = vendor_gmroi(
        sold_lines(data.receipts, data.lines), data.products, data.vendors
    )
    columns = ("vendor_id", "vendor_name", "gmroi", "velocidad_uds_dia", "alerta_gmroi")
    assert rows(report, *columns) == [
        ("A", "Acme", 1.5, 0.02, "OK"),
        ("B", "Vendor Desconocido", 1.0, 0.02, "OK"),
        ("C", "Vendor Desconocido", 0.25, 0.02, "GMROI_BAJO"),
        ("D", "Vendor Desconocido", None, 0.02, "OK"),
    ]


def test_stockout_lost_gmv_uses_rounded_mean_over_inclusive_lookback(spark):
    units = {
        "2024-01-01": 2,
        "2024-01-04": 4,
        "2024-01-08": 6,
        "2024-02-03": 1,
        "2024-02-10": 1,
    }
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=day, transaction_date=day) for day in units
        ],
        transaction_items=[
            line(day, quantity=quantity) for day, quantity in units.items()
        ],
        products=[{"item_id": "I1"}],
    )
    report = stockout_gaps(daily_item_sales(data.receipts, data.lines), data.products)
    assert rows(
        report, "gap_start", "gap_days", "avg_daily_units", "gmv_estimado_perdido"
    ) == [
        (date(2024, 1, 4), 3, 3.0, 90),
        (date(2024, 1, 8), 25, 4.0, 1000),
        (date(2024, 2, 3), 6, 3.67, Decimal("220.02")),
    ]


def test_stockout_gap_is_confirmed_only_by_store_trading_days(spark):
    item_sale_days = ["2024-01-01", "2024-01-06", "2024-01-11"]
    open_days = ["2024-01-02", "2024-01-03", "2024-01-07", "2024-01-08", "2024-01-10"]
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=day, transaction_date=day)
            for day in item_sale_days + open_days
        ],
        transaction_items=[line(day) for day in item_sale_days],
    )
    report = stockouts_vs_outages(
        daily_item_sales(data.receipts, data.lines), data.receipts
    )
    assert rows(report, "gaps", "gap_days", "dark_gap_days", "confirmed_gaps") == [
        (2, 8, 3, 1)
    ]


def test_uplift_preserves_name_of_promo_only_or_non_promo_only_category(spark):
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id="offer"),
            receipt(transaction_id="plain"),
        ],
        transaction_items=[
            line("offer", "A", 2, 10, was_on_promo=True),
            line("offer", "B", 1, 5),
            line("plain", "A", 1, 10),
            line("plain", "C", 1, 7),
        ],
        products=[{"item_id": item, "category": item} for item in "ABC"],
    )
    assert rows(promo_basket_uplift(data.receipts, data.lines, data.products)) == [
        ("A", 1, 1, 20, 10, 10, 100, 2, 1, 1),
        ("B", 1, None, 5, None, None, None, 1, None, None),
        ("C", None, 1, None, 7, None, None, None, 1, None),
    ]


@pytest.mark.parametrize(
    ("report", "columns", "descending"),
    [
        ("comp_sales", ["format", "ranking_en_formato"], False),
        ("store_productivity", ["format", "ranking_en_formato"], False),
        ("cohort_retention", ["cohort_month"], False),
        ("vendor_gmroi", ["gmroi"], False),
        ("stockout_gaps", ["gmv_estimado_perdido"], True),
        ("promo_basket_uplift", ["uplift_ticket_pct"], True),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, report, columns, descending):
    result = all_queries()[report](spark, awkward_dir).toArrow().select(columns)
    actual = [tuple(row.values()) for row in result.to_pylist()]
    assert len(actual) > 1
    assert actual == rows(result)[:: -1 if descending else 1]
