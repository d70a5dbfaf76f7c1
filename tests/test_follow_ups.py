"""Tests for drill-down reports on audit findings and KPI alerts, using hand-calculated cases."""

import random
from datetime import date, timedelta

from tests.support import feed_row, line, receipt, rows, sources
from tillroll.functions.calendar import Period
from tillroll.operators.audit.amounts import promo_price_check
from tillroll.operators.audit.coverage import store_outages
from tillroll.operators.audit.duplicates import find_duplicate_receipts
from tillroll.operators.feed.settlement import feed_corrections
from tillroll.operators.inventory.likelihood import find_significant_gaps
from tillroll.operators.kpis.stores import density_drop_causes
from tillroll.operators.sales.stores import comp_sales_breakdown, regional_weekly_sales
from tillroll.operators.sales.valid import aggregate_daily_receipts, sold_lines


def april(day: int) -> date:
    return date(2025, 4, day)


def test_outages_do_not_start_before_store_opening_date(spark):
    sales_days = {
        "full": range(1, 10),
        "new": [2, 6, 7, 8, 9],
        "patchy": [1, 4],
        "mute": [],
    }
    opening_dates = {"new": april(4), "future": april(10)}
    data = sources(
        spark,
        stores=[
            {"store_id": store, "opening_date": opening_dates.get(store)}
            for store in sales_days | opening_dates
        ],
        pos_transactions=[
            receipt(store_id=store, transaction_date=april(day))
            for store, days in sales_days.items()
            for day in days
        ],
    )
    assert rows(
        store_outages(data.receipts, data.stores, Period(april(1), april(9)))
    ) == [
        ("mute", april(1), april(9), 9, "NEVER_SOLD"),
        ("new", april(4), april(5), 2, "LATE_START"),
        ("patchy", april(2), april(3), 2, "INTERRUPTION"),
        ("patchy", april(5), april(9), 5, "STOPPED"),
    ]


def test_duplicate_receipts_match_on_lines_regardless_of_order(spark):
    baskets = {
        "1": "AAB",
        "2": "BAA",
        "3": "ABA",
        "other counts": "ABB",
        "other pair": "BCC",
    }
    baskets["on offer"] = "AAB"
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=txn_id, total_amount=30) for txn_id in baskets
        ],
        transaction_items=[
            line(txn_id, item, was_on_promo=txn_id == "on offer")
            for txn_id, items in baskets.items()
            for item in items
        ],
    )
    assert rows(find_duplicate_receipts(data.receipts, data.lines)) == [
        (txn_id, "1", 3, "S1", april(1), False, 3, excess)
        for txn_id, excess in [("1", 0), ("2", 30), ("3", 30)]
    ]


def test_promo_price_is_compared_to_regular_price_of_same_item(spark):
    data = sources(
        spark,
        pos_transactions=[receipt(transaction_id="T")],
        products=[{"item_id": item, "category": "Ropa"} for item in ("shirt", "coat")],
        transaction_items=[
            line("T", "shirt", 1, 10, was_on_promo=False),
            line("T", "shirt", 4, "7.50", was_on_promo=True),
            line("T", "coat", 1, 90, was_on_promo=True),
        ],
    )
    result_df = promo_price_check(sold_lines(data.receipts, data.lines), data.products)
    assert rows(result_df) == [("Ropa", 4, 30, 40, 25)]


def test_comp_sales_growth_decomposes_into_traffic_and_ticket(spark):
    data = sources(
        spark,
        stores=[{"store_id": "S1", "opening_date": "2020-01-01"}],
        pos_transactions=[
            *(
                receipt(transaction_date="2024-04-01", total_amount=10)
                for _ in range(2)
            ),
            *(receipt(total_amount=8) for _ in range(3)),
        ],
    )
    assert rows(comp_sales_breakdown(data.receipts, data.stores)) == [
        ("S1", None, 2, 3, 4, 10, -6)
    ]


def test_density_drop_is_attributed_to_factor_with_largest_decline(spark):
    baseline_week = (4, 4, 40)
    next_week = {
        "MISSING_DAYS": (1, 4, 30),
        "FEWER_RECEIPTS": (3, 1, 40),
        "SMALLER_TICKET": (4, 3, 10),
        "no alert": (7, 4, 40),
    }
    data = sources(
        spark,
        stores=[{"store_id": store, "size_sqm": 10} for store in next_week],
        pos_transactions=[
            receipt(
                store_id=store,
                transaction_date=week_start + timedelta(day),
                total_amount=ticket,
            )
            for store, factors in next_week.items()
            for week_start, (num_days, receipts_per_day, ticket) in [
                (april(7), baseline_week),
                (april(14), factors),
            ]
            for day in range(num_days)
            for _ in range(receipts_per_day)
        ],
    )
    causes_df = density_drop_causes(
        aggregate_daily_receipts(data.receipts), data.stores
    )
    assert rows(causes_df, "store_id", "cause") == [
        (name, name) for name in sorted(next_week)[:3]
    ]
    partial_week_df = aggregate_daily_receipts(
        data.receipts.where("transaction_date < '2025-04-20'")
    )
    causes_df = density_drop_causes(partial_week_df, data.stores)
    assert rows(causes_df, "cause") == [("INCOMPLETE_WEEK",)] * 3


def test_regional_growth_is_computed_only_between_complete_weeks(spark):
    sales = [("S1", 2, 5), ("S1", 7, 30), ("S2", 13, 10), ("S1", 14, 50), ("S1", 21, 1)]
    data = sources(
        spark,
        stores=[{"store_id": "S1", "size_sqm": 10}, {"store_id": "S2"}],
        pos_transactions=[
            receipt(
                store_id=store,
                transaction_date=april(day),
                total_amount=amount,
                loyalty_card=store == "S2",
            )
            for store, day, amount in sales
        ],
    )
    assert rows(
        regional_weekly_sales(data.receipts, data.stores).drop("country", "region")
    ) == [
        (date(2025, 3, 31), 1, 1, 5, 5, 0, 0.5, False, None),
        (april(7), 2, 2, 40, 20, 50, 3, True, None),
        (april(14), 1, 1, 50, 50, 0, 5, True, 25),
        (april(21), 1, 1, 1, 1, 0, 0.1, False, None),
    ]


def test_corrections_use_history_as_baseline_and_ignore_unchanged_resends(spark):
    def make_feed_row(txn_id, loaded_at, **overrides):
        return feed_row(
            txn_id,
            f"2025-04-{loaded_at}",
            store_id=txn_id,
            transaction_date=april(1),
            **overrides,
        )

    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=txn_id) for txn_id in ("returned", "same")
        ],
        pos_feed=[
            make_feed_row("resent", "01 10:00"),
            make_feed_row("resent", "01 12:00", total_amount=12),
            make_feed_row("resent", "09 10:00", total_amount=12),
            make_feed_row("returned", "03 06:00", status="RETURNED"),
            make_feed_row("same", "05 10:00"),
        ],
    )
    assert rows(feed_corrections(data.feed, data.receipts)) == [
        ("resent", 1, 1, 0, 1, 0, 2),
        ("returned", 1, 1, 1, 0, 0, 54),
        ("same", 1, 0, 0, 0, 0, None),
    ]


def create_sales_df(spark, days_by_item: dict):
    records = [
        (item, april(1) + timedelta(day), 10)
        for item, days in days_by_item.items()
        for day in days
    ]
    return spark.createDataFrame(
        records, "item_id string, transaction_date date, gmv int"
    )


def test_gap_is_significant_only_for_frequently_sold_items(spark):
    sales_days = {
        "daily": [*range(20), *range(30, 50)],
        "slow": [0, 9, 19, 30, 49],
        "twice": [0, 49],
    }
    gaps_df = find_significant_gaps(
        create_sales_df(spark, {**sales_days, "staple": range(50)}), outlet=()
    )
    assert rows(gaps_df, "item_id", "gap_days", "lost_gmv") == [("daily", 10, 100)]


def test_gap_excludes_days_with_no_sales_of_any_item(spark):
    sales_days = {
        "dark only": [*range(20), *range(30, 60)],
        "longer": [*range(20), *range(36, 60)],
    }
    gaps_df = find_significant_gaps(create_sales_df(spark, sales_days), outlet=())
    assert rows(gaps_df, "item_id", "gap_days", "lost_gmv") == [("longer", 6, 60)]


def test_detects_only_injected_gaps_among_random_series(spark):
    rng = random.Random(5)
    random_series = {
        str(item): rng.sample(range(200), rng.randint(2, 40)) for item in range(5000)
    }
    injected_series = {
        f"planted {start}": set(rng.sample(range(200), 130))
        - set(range(start, start + 30))
        for start in (20, 80, 150)
    }
    gaps_df = find_significant_gaps(
        create_sales_df(spark, random_series | injected_series), outlet=()
    )
    assert rows(gaps_df, "item_id") == [(item,) for item in sorted(injected_series)]
