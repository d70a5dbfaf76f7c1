"""Query tests on small datasets, with expected values computed by hand from the definitions."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import feed_row, line, receipt, rows, parse_utc, write_tables
from tillroll.catalog import all_queries


@pytest.fixture
def run(spark, tmp_path):
    """Return a factory that writes source tables and returns a function to run queries by name."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return lambda name: all_queries()[name](spark, data_dir)

    return make_query_runner


def approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def sale_row(store: str, day: str, amount, **overrides) -> dict:
    return receipt(
        store_id=store, transaction_date=f"2025-{day}", total_amount=amount, **overrides
    )


def promo_assignment_row(
    store: str, variant: str, start: str = "04-01", end: str = "04-10"
) -> dict:
    dates = {"start_date": f"2025-{start}", "end_date": f"2025-{end}"}
    return {"store_id": store, "promo_name": "P", "variant": variant, **dates}


def build_sales_tables(*sales: tuple) -> dict:
    """Build one single-line receipt for each (day, item, quantity, price, on_promo) tuple."""
    return {
        "pos_transactions": [
            sale_row("S1", day, 10, transaction_id=str(i))
            for i, (day, *_) in enumerate(sales)
        ],
        "transaction_items": [
            line(str(i), item, quantity, price, was_on_promo=on_promo)
            for i, (_, item, quantity, price, on_promo) in enumerate(sales)
        ],
    }


def test_ab_test_reports(run):
    # Baseline GMV is 10 a day per store. Control grows by 0% and 10%, treatment by 20% and 40%.
    arms = {"C1": "CONTROL", "C2": "CONTROL", "T1": "TREATMENT", "T2": "TREATMENT"}
    promo_gmv = {"C1": 100, "C2": 110, "T1": 120, "T2": 140, "both": 7}
    query = run(
        stores=[
            {"store_id": "C1", "size_sqm": 100},
            {"store_id": "C2", "size_sqm": 300},
        ],
        store_promotions=[
            *(promo_assignment_row(*assignment) for assignment in arms.items()),
            promo_assignment_row("both", "CONTROL"),
            promo_assignment_row("both", "TREATMENT", "04-05", "04-20"),
        ],
        pos_transactions=[
            *(
                sale_row(store, "02-04", 560, loyalty_card=store == "C1")
                for store in promo_gmv
            ),
            *(sale_row(store, "04-10", amount) for store, amount in promo_gmv.items()),
            sale_row("C1", "02-03", 999),
            sale_row("T1", "04-11", 999),
            sale_row("both", "04-20", None, status="RETURNED"),
        ],
    )
    welch_t = (30 - 5) / math.sqrt(50 / 2 + 200 / 2)
    assert rows(query("ab_test_effect")) == approx_rows(("P", 2, 2, 5, 30, 25, welch_t))
    assert rows(query("ab_test_balance")) == [
        ("P", "CONTROL", 2, 200, 2, 10, 560, 50),
        ("P", "TREATMENT", 2, None, 2, 10, 560, 0),
    ]
    assert rows(query("ab_conflict_exposure")) == [("both", 2, 7)]
    expected_impact = (
        "both",
        "AB_CONFLICT",
        2,
        7,
        date(2025, 4, 10),
        date(2025, 4, 20),
        200 / 3,
    )
    assert rows(query("exclusion_impact")) == [expected_impact]


def test_promo_response_controls_for_item_baseline(run):
    # On promotion, one item sells 2x and the other 8x, so the geometric mean is 4x.
    query = run(
        products=[{"item_id": item, "category": "Ropa"} for item in "ab"]
        + [{"item_id": "c"}],
        **build_sales_tables(
            ("04-07", "a", 100, 1, False),
            ("04-14", "a", 200, 1, True),
            ("04-13", "b", 1, 1, False),
            ("04-20", "b", 8, 1, True),
            ("04-07", "c", 5, 1, True),
        ),
    )
    expected = approx_rows((None, 1, 1, None, None), ("Ropa", 4, 2, math.log(4), 300))
    assert rows(query("promo_response_model")) == expected


def test_gmv_growth_is_regressed_on_prior_month_retention(run):
    # Retention is 0%, 50% and 100%; GMV growth is 0%, 30% and 30%.
    stores = {"none": ("", 100), "half": ("a", 130), "all": ("ab", 130)}
    receipts = []
    for store, (retained_ids, march_gmv) in stores.items():
        receipts += [
            sale_row(store, "01-15", 10, customer_id=customer) for customer in "ab"
        ]
        receipts += [
            sale_row(store, "02-15", 10, customer_id=customer)
            for customer in retained_ids
        ]
        receipts += [
            sale_row(store, "02-20", 100 - 10 * len(retained_ids)),
            sale_row(store, "03-15", march_gmv),
        ]
    query = run(
        stores=[{"store_id": store} for store in stores], pos_transactions=receipts
    )
    assert rows(query("retention_gmv_lead_model")) == approx_rows(
        (None, 3, 0.3, 5, 0.75)
    )


def test_cohort_value_and_monthly_gmv_rollup(run):
    query = run(
        stores=[
            {"store_id": "S1", "country": "North", "format": "EXPRESS"},
            {"store_id": "S2", "country": "North", "format": "DESCUENTO"},
        ],
        pos_transactions=[
            sale_row("S1", "01-05", 10, customer_id="a"),
            sale_row("S1", "01-06", 20, customer_id="b"),
            sale_row("S2", "01-07", 30, customer_id="a"),
            sale_row("unlisted", "03-01", 40, customer_id="b"),
        ],
    )
    january = date(2025, 1, 1)
    assert rows(query("cohort_value_by_format")) == [
        (january, "EXPRESS", 0, 2, 2, 60, 100, 30),
        (january, "EXPRESS", 1, 2, 0, 0, 0, 30),
        (january, "EXPRESS", 2, 2, 1, 40, 50, 50),
    ]
    assert rows(query("gmv_rollup")) == [
        (january, "chain", None, None, None, 3, 60, 20, 2),
        (january, "country", "North", None, None, 3, 60, 20, 2),
        (january, "format", "North", "DESCUENTO", None, 1, 30, 30, 1),
        (january, "format", "North", "EXPRESS", None, 2, 30, 15, 2),
        (january, "store", "North", "DESCUENTO", "S2", 1, 30, 30, 1),
        (january, "store", "North", "EXPRESS", "S1", 2, 30, 15, 2),
    ]


def test_open_stockouts_and_loss_by_vendor(run):
    query = run(
        products=[{"item_id": item, "vendor_id": item.upper()} for item in "abc"],
        **build_sales_tables(
            ("04-01", "a", 1, "10.00", False),
            ("04-05", "a", 1, "10.01", False),
            ("04-01", "b", 1, 5, False),
            ("04-08", "b", 1, 99, False),
            ("04-01", "c", 1, 1, False),
            ("04-10", "c", 1, 1, False),
        ),
    )
    expected_stockout = (
        "S1",
        "a",
        date(2025, 4, 5),
        5,
        2,
        Decimal("10.01"),
        Decimal("50.05"),
    )
    assert rows(query("open_stockouts")) == [expected_stockout]
    expected_losses = [("A", 1, 3, 30, 1), ("B", 1, 6, 30, 1), ("C", 1, 8, 8, 3)]
    assert rows(query("stockout_loss_by_vendor")) == expected_losses


def test_product_cost_check_and_orphan_vendors(run):
    costs = {
        "none": None,
        "zero": 0,
        "loss": 11,
        "even": 10,
        "at 80": 2,
        "above": "1.90",
    }
    query = run(
        products=[
            {"item_id": item, "cost": costs[item], "vendor_id": "V9"} for item in costs
        ]
        + [
            {"item_id": "unsold", "vendor_id": "V8"},
            {"item_id": "fine", "vendor_id": "V1"},
        ],
        vendor_master=[{"vendor_id": "V1"}],
        **build_sales_tables(*(("04-01", item, 2, 10, False) for item in costs)),
    )
    assert rows(
        query("product_cost_check"), "item_id", "units", "gmv", "margin_pct", "issue"
    ) == [
        ("above", 2, 20, 81, "HIGH_MARGIN"),
        ("loss", 2, 20, -10, "NEGATIVE_MARGIN"),
        ("none", 2, 20, None, "NO_COST"),
        ("zero", 2, 20, 100, "ZERO_COST"),
    ]
    assert rows(query("orphan_vendors")) == [
        ("V8", None, 1, 0, 0),
        ("V9", None, 6, 6, 120),
    ]


@pytest.fixture
def audited(run):
    return run(
        pos_transactions=[
            receipt(transaction_id="1", customer_id=" ", total_amount=18),
            receipt(transaction_id="2", customer_id="", total_amount=0),
            receipt(transaction_id="3", total_amount=None),
            receipt(
                transaction_id="4",
                customer_id="CUST_00000",
                loyalty_card=None,
                total_amount=-5,
            ),
        ],
        transaction_items=[
            *[line("1", was_on_promo=True)] * 2,
            line("2", unit_price=0),
            line("3", unit_price=-1),
            line("orphan", unit_price=-4),
        ],
    )


def test_table_profile_completeness_and_key_uniqueness(audited):
    profile = {table: sizes for table, *sizes in rows(audited("table_profile"))}
    assert (profile["transaction_items"], profile["stores"], len(profile)) == (
        [5, 5],
        [0, 8],
        6,
    )
    completeness = {
        (table, column): stats
        for table, column, *stats in rows(audited("completeness"))
    }
    assert completeness["pos_transactions", "customer_id"] == [4, 2, 50]
    assert completeness["pos_transactions", "total_amount"] == [4, 1, 25]
    assert completeness["stores", "city"] == [0, 0, None]
    uniqueness = {
        (table, columns): stats
        for table, columns, *stats in rows(audited("key_uniqueness"))
    }
    assert uniqueness["transaction_items", "transaction_id,item_id"] == [
        5,
        4,
        1,
        2,
        False,
    ]
    assert uniqueness["pos_transactions", "transaction_id"] == [4, 4, 0, 1, True]
    assert uniqueness["stores", "store_id"] == [0, 0, 0, 0, True]


def test_loyalty_consistency_and_unknown_customer_fill(audited):
    assert rows(audited("loyalty_consistency")) == [
        (None, False, 1, 25, False),
        (False, True, 1, 25, True),
        (True, False, 1, 25, True),
        (True, True, 1, 25, False),
    ]
    columns = ("transaction_id", "customer_id", "was_filled", "placeholder_clash")
    assert rows(audited("fill_unknown_customer"), *columns) == [
        ("1", " ", False, False),
        ("2", "CUST_00000", True, False),
        ("3", "CUST_00000", True, False),
        ("4", "CUST_00000", False, True),
    ]


def test_header_line_reconciliation_and_invalid_amounts(audited):
    assert rows(audited("header_line_totals")) == [(13, 15, -2, 4, 4)]
    assert rows(audited("mismatch_promo_breakdown")) == [
        (False, "EQUAL", 1, 0, 100),
        (True, "HEADER_LOWER", 1, -2, 100),
    ]
    assert rows(audited("invalid_amounts")) == [
        ("2", 0, "I1", 0, None, "ZERO", "ZERO"),
        ("3", None, "I1", -1, None, None, "NEGATIVE"),
        ("4", -5, None, None, None, "NEGATIVE", None),
    ]


def test_hourly_volume_and_store_heartbeat(run):
    query = run(
        stores=[
            {"store_id": store} for store in ("S1", "evening", "on the hour", "mute")
        ],
        pos_feed=[
            feed_row("a", "2025-06-23 13:10", event_ts="2025-06-23 10:10"),
            feed_row("a", "2025-06-23 20:00", event_ts="2025-06-23 10:10"),
            feed_row("b", "2025-06-23 13:51", event_ts="2025-06-23 10:50"),
            feed_row("c", "2025-06-25 08:30", event_ts="2025-06-25 10:00"),
            feed_row("d", "2025-06-24 21:59", store_id="evening"),
            feed_row("e", "2025-06-24 22:00", store_id="on the hour"),
        ],
    )
    ten_am_hours = [parse_utc(f"2025-06-{day} 10:00") for day in (23, 24, 25)]
    baseline = rows(query("hourly_volume_baseline").where("store_id = 'S1'"))
    assert len(baseline) == 70 * 24
    ten_am_stats = [row[2:] for row in baseline if row[1] in ten_am_hours]
    assert ten_am_stats == [(2, None, None), (0, 2, 0), (1, 1, 1)]
    volumes = rows(query("stream_hourly_volume").where("store_id = 'S1'"))
    assert volumes == [("S1", ten_am_hours[0], 1, 1), ("S1", ten_am_hours[2], 1, 0)]
    # As of 08:30, the trading hours starting at 22:00, 23:00, 06:00 and 07:00 have elapsed.
    assert rows(
        query("stream_store_heartbeat"), "store_id", "silent_hours", "is_silent"
    ) == [
        ("S1", 0, False),
        ("evening", 4, True),
        ("mute", None, True),
        ("on the hour", 3, False),
    ]


def test_promo_uplift_by_basket_size(run):
    baskets = {
        "a": (10, [False]),
        "b": (14, [None]),
        "c": (15, [True]),
        "d": (40, [True, False]),
    }
    query = run(
        pos_transactions=[
            receipt(transaction_id=txn_id, total_amount=total)
            for txn_id, (total, _) in baskets.items()
        ],
        transaction_items=[
            line(txn_id, was_on_promo=on_promo)
            for txn_id in baskets
            for on_promo in baskets[txn_id][1]
        ],
    )
    expected = [(1, 1, 15, 2, 12, 25), (2, 1, 40, 0, None, None)]
    assert rows(query("promo_uplift_by_basket_size")) == expected
