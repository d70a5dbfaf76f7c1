"""Tests for batch job parameters, output tables and rerun behavior."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    damaged,
    feed_row,
    line,
    receipt,
    count_releases,
    rows,
    sha256,
    sources,
    table,
    parse_utc,
)
from tillroll.functions.calendar import Period
from tillroll.operators.kpis.targets import KpiTargets
from tillroll.operators.loyalty.cohorts import cohort_retention, loyalty_sales
from tillroll.plans import customers, incremental, marts
from tillroll.plans.customer_dimension import CUSTOMER_DIM_TABLE
from tillroll.plans.kpi_scorecard import SCORECARD_TABLE, publish_scorecard
from tillroll.plans.loads import PROCESSED_LOADS_TABLE
from tillroll.plans.merge import BUCKET, BUCKETS, bucketed, collect_partitions
from tillroll.plans.sales_reports import (
    CONTROL_COLUMNS,
    ReportSettings,
    run_sales_reports,
)
from tillroll.plans.star_schema import FACT_TABLE, IntegrityError, build_star_schema
from tillroll.plans.store_monitor import monitor_stores
from tillroll.sources.schemas import SchemaError
from tillroll.sources.tables import Sources, load_parquet_sources
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def restricted(spark, tmp_path):
    return Warehouse(spark, tmp_path / "restricted")


def test_each_report_is_published_as_its_own_table(spark, awkward_dir, warehouse):
    run_sales_reports(load_parquet_sources(spark, awkward_dir), warehouse)
    for name in CONTROL_COLUMNS:
        assert_matches_definition(warehouse.read(name), awkward_dir, name)


def test_single_report_can_be_rerun_with_different_settings(spark, warehouse):
    data = sources(
        spark,
        pos_transactions=[receipt(), receipt(store_id="S2", total_amount=7)],
        stores=[{"store_id": "S1"}, {"store_id": "S2"}],
    )
    reports = ["store_productivity"]
    assert rows(run_sales_reports(data, warehouse, reports)) == [(*reports, 2, 17)]
    settings = ReportSettings(excluded_stores=("S1",))
    assert rows(run_sales_reports(data, warehouse, reports, settings)) == [
        (*reports, 1, 7)
    ]
    assert list(warehouse.current().tables) == reports


def test_reports_reject_unknown_names_and_invalid_schemas(spark, warehouse):
    with pytest.raises(ValueError, match="choose from"):
        run_sales_reports(sources(spark), warehouse, ["typo"])
    with pytest.raises(SchemaError):
        run_sales_reports(
            Sources(lambda name: table(spark, name, []).drop("tier")), warehouse
        )
    assert count_releases(warehouse) == 0


def test_scorecard_is_overwritten_when_targets_change(spark, warehouse):
    data = sources(spark, pos_transactions=[receipt(), receipt(customer_id="C")])
    for target, status in [(50, "MET"), (50.1, "MISSED")]:
        publish_scorecard(data, warehouse, KpiTargets(penetration=target))
        chain_kpis = warehouse.read(SCORECARD_TABLE).where("scope = 'chain'")
        assert rows(chain_kpis, "kpi_no", "kpi_value", "target_status") == [
            (7, 50, status)
        ]


def test_pseudonymization_preserves_cohorts_and_stores_mapping_separately(
    spark, awkward_dir, warehouse, restricted
):
    receipts = load_parquet_sources(spark, awkward_dir).receipts
    customers.publish_pseudonymous_receipts(receipts.limit(20), warehouse, restricted)
    for _ in range(2):
        published = customers.publish_pseudonymous_receipts(
            receipts, warehouse, restricted
        )
    raw_ids = {value for (value,) in rows(receipts, "customer_id")} - {
        None,
        "",
        "CUST_00000",
    }
    mapping = rows(
        restricted.read(customers.MAPPING_TABLE), "customer_id", "customer_hash"
    )
    assert mapping == sorted((value, sha256(value)) for value in raw_ids)
    assert not raw_ids & {value for row in rows(published) for value in row}
    renamed = published.withColumnRenamed("customer_hash", "customer_id")
    before, after = (
        rows(cohort_retention(loyalty_sales(df))) for df in (receipts, renamed)
    )
    assert before == after


def test_salt_changes_hashes_but_not_placeholder_id(spark, warehouse, restricted):
    receipts = table(spark, "pos_transactions", [receipt(customer_id="C"), receipt()])
    # The salt is a dummy test value.
    published = customers.publish_pseudonymous_receipts(
        receipts, warehouse, restricted, "pepper"
    )
    assert {value for (value,) in rows(published, "customer_hash")} == {
        sha256("pepperC"),
        "CUST_00000",
    }


def test_rejects_mapping_path_inside_analyst_warehouse(spark, warehouse):
    nested_warehouse = Warehouse(spark, f"{warehouse.path}/ids")
    with pytest.raises(ValueError, match="outside"):
        customers.publish_pseudonymous_receipts(
            sources(spark).receipts, warehouse, nested_warehouse
        )


def test_customer_merge_updates_or_clears_cohorts_and_preserves_keys(
    spark, warehouse, restricted
):
    data = sources(
        spark,
        pos_transactions=[
            receipt(
                transaction_id="1", customer_id="moved", transaction_date="2025-05-31"
            ),
            receipt(
                transaction_id="2", customer_id="moved", transaction_date="2025-06-02"
            ),
            receipt(
                transaction_id="3", customer_id="cleared", transaction_date="2025-06-03"
            ),
            receipt(
                transaction_id="4", customer_id="same", transaction_date="2025-04-04"
            ),
        ],
        pos_feed=[
            feed_row("1", "2025-07-01 10:00", customer_id="moved", status="RETURNED"),
            feed_row("3", "2025-07-01 10:00", customer_id="new"),
        ],
    )
    customers.seed_customers(data.receipts, warehouse, restricted)
    seeded_keys = set(
        rows(warehouse.read(CUSTOMER_DIM_TABLE), "customer_id", "customer_key")
    )
    for _ in range(2):
        customers.seed_customers(data.receipts, warehouse, restricted)
        customers.merge_customers(data.feed, warehouse, restricted)
    merged = warehouse.read(CUSTOMER_DIM_TABLE)
    assert dict(rows(merged, "customer_id", "cohort_month")) == {
        sha256("moved"): date(2025, 6, 1),
        sha256("cleared"): None,
        sha256("same"): date(2025, 4, 1),
        sha256("new"): date(2025, 7, 1),
        "CUST_00000": None,
    }
    assert seeded_keys < set(rows(merged, "customer_id", "customer_key"))
    assert restricted.read(customers.MAPPING_TABLE).count() == 4
    assert count_releases(warehouse) == count_releases(restricted) == 2


def make_out_of_order_loads(feed):
    """Split the feed into three loads that mix old and new rows, then replay one of them."""
    return [feed.where(F.col("feed_id") % 3 == remainder) for remainder in (2, 0, 1, 2)]


def test_receipt_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse
):
    data = load_parquet_sources(spark, awkward_dir)
    for load in make_out_of_order_loads(data.feed):
        incremental.seed_receipts(data.receipts, warehouse)
        incremental.merge_receipts(load, warehouse)
    merged = incremental.classify_merge_actions(
        warehouse.read(incremental.RECEIPT_TABLE), data.receipts
    )
    assert_matches_definition(merged, awkward_dir, "merged_receipts")
    assert count_releases(warehouse) == 4


def test_customer_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse, restricted
):
    data = load_parquet_sources(spark, awkward_dir)
    customers.seed_customers(data.receipts, warehouse, restricted)
    before = warehouse.read(CUSTOMER_DIM_TABLE)
    for load in make_out_of_order_loads(data.feed):
        customers.merge_customers(load, warehouse, restricted)
    merged = customers.diff_customer_dimension(
        before, warehouse.read(CUSTOMER_DIM_TABLE)
    )
    assert_matches_definition(
        merged.drop("customer_key"), awkward_dir, "merged_customers"
    )
    assert count_releases(warehouse) == 4


def test_receipt_merge_reads_and_rewrites_only_affected_partitions(spark, warehouse):
    name = incremental.RECEIPT_TABLE
    days = [date(2025, 4, day) for day in (1, 2, 3)]
    # Transaction IDs are interleaved across dates, so ID ranges don't identify a partition.
    history = [
        receipt(transaction_id=f"T{n}", transaction_date=days[n % 3]) for n in range(90)
    ]
    incremental.seed_receipts(table(spark, "pos_transactions", history), warehouse)
    assert warehouse.read(name, Period(*days[1:])).count() == 60
    assert warehouse.read(name, days[:1]).count() == 30

    def list_files(*dates):
        return set(warehouse.read(name, dates or None).inputFiles())

    def upsert_receipt(transaction_id, day):
        feed = table(
            spark,
            "pos_feed",
            [feed_row(transaction_id, "2025-04-05", transaction_date=day)],
        )
        affected_buckets = collect_partitions(
            bucketed(feed.select("transaction_id")), BUCKET
        )
        other_buckets = set(range(BUCKETS)) - affected_buckets
        with damaged(
            [
                *list_files(days[2]),
                *warehouse.read(f"{name}_dates", other_buckets).inputFiles(),
            ]
        ):
            incremental.merge_receipts(feed, warehouse)

    seeded_files = list_files()
    upsert_receipt("T45a", days[0])
    assert seeded_files < list_files()
    upsert_receipt("T45a", days[1])
    assert seeded_files < list_files() and len(list_files(days[0])) == 1
    upsert_receipt("T0", days[1])
    assert seeded_files - list_files() == {
        file for file in seeded_files if str(days[0]) in file
    }
    moved = warehouse.read(name).where("transaction_id IN ('T0', 'T45a')")
    assert rows(moved, "transaction_date") == [(days[1],)] * 2
    assert warehouse.read(name).count() == 91


def test_line_merge_is_order_independent_and_idempotent(spark, awkward_dir, warehouse):
    data = load_parquet_sources(spark, awkward_dir)
    for load in make_out_of_order_loads(data.feed):
        incremental.seed_line_fact(data, warehouse)
        incremental.merge_lines(load, warehouse)
    ignored_columns = (
        "customer_hash",
        "payment_method",
        "unit_price",
        "was_on_promo",
        "feed_id",
    )
    merged = warehouse.read(incremental.LINE_FACT_TABLE).drop(*ignored_columns)
    assert_matches_definition(merged, awkward_dir, "merged_lines")
    null_items = data.feed.where("item_id IS NULL").distinct()
    assert rows(warehouse.read(incremental.QUARANTINE_TABLE), "feed_id") == rows(
        null_items, "feed_id"
    )
    assert count_releases(warehouse) == 4


def test_date_correction_moves_line_without_rewriting_other_partitions(
    spark, warehouse
):
    days = {"moved": "2025-06-01", "still": "2025-06-02"}
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=name, transaction_date=day)
            for name, day in days.items()
        ],
        transaction_items=[line(name) for name in days],
        pos_feed=[feed_row("moved", "2025-06-05 08:00", transaction_date="2025-06-03")],
    )
    incremental.seed_line_fact(data, warehouse)
    unaffected_files = warehouse.read(
        incremental.LINE_FACT_TABLE, {date(2025, 6, 2)}
    ).inputFiles()
    incremental.merge_lines(data.feed, warehouse)
    fact = warehouse.read(incremental.LINE_FACT_TABLE)
    assert rows(fact, "transaction_id", "transaction_date", "load_timestamp") == [
        ("moved", date(2025, 6, 3), parse_utc("2025-06-05 08:00")),
        ("still", date(2025, 6, 2), None),
    ]
    assert set(unaffected_files) < set(fact.inputFiles())


def test_mart_refresh_quarantines_and_flags_rows_and_is_atomic(spark, warehouse):
    loaded_at = "2025-07-01 10:00"
    data = sources(
        spark,
        stores=[{"store_id": "S1"}],
        products=[{"item_id": "I1"}],
        pos_feed=[
            feed_row("sound", loaded_at, customer_id="C"),
            feed_row("free", loaded_at, total_amount=0),
            feed_row("no quantity", loaded_at, quantity=None, customer_id="C"),
            feed_row("stray", loaded_at, store_id="S9"),
            feed_row("no item", loaded_at, item_id=None),
        ],
    )

    def take_snapshot():
        names = warehouse.current().tables.keys() - {PROCESSED_LOADS_TABLE}
        return {name: rows(warehouse.read(name)) for name in names}

    report = marts.refresh_marts(data.feed, data, warehouse)
    published = take_snapshot()
    assert rows(report) == [("S1", date(2025, 7, 1), 1, 1, 10, 10)]
    assert rows(warehouse.read(FACT_TABLE), "transaction_id", "exclusion_reason") == [
        ("free", "ZERO_AMOUNT"),
        ("sound", None),
    ]
    assert rows(warehouse.read(marts.QUARANTINE), "transaction_id", "reason") == [
        ("no item", "UNKNOWN_ITEM"),
        ("no quantity", "NULL_QUANTITY"),
        ("stray", "UNKNOWN_STORE"),
    ]
    assert sum(failures for *_, failures in published[marts.TEST_RESULTS_TABLE]) == 3
    assert not any(
        "C" in row for table_rows in published.values() for row in table_rows
    )

    with pytest.raises(IntegrityError, match="4 of 5"):
        bad_feed = data.feed.union(
            table(spark, "pos_feed", [feed_row("sound", loaded_at, quantity=None)])
        )
        marts.refresh_marts(bad_feed, data, warehouse, max_quarantined_share=0.7)
    assert take_snapshot() == published
    marts.refresh_marts(data.feed.union(data.feed), data, warehouse)
    assert take_snapshot() == published


def test_incremental_mart_refresh_matches_full_refresh(spark, awkward_dir, warehouse):
    data = load_parquet_sources(spark, awkward_dir)
    without_products = Sources(
        lambda name: data.table(name).where(F.lit(name != "products"))
    )
    marts.refresh_marts(data.feed.where("feed_id % 2 = 0"), without_products, warehouse)
    marts.refresh_marts(data.feed.where("feed_id % 2 = 0"), data, warehouse)
    report = marts.refresh_marts(data.feed, data, warehouse)
    assert_matches_definition(report, awkward_dir, "daily_store_report")
    line_count = data.feed.select("transaction_id", "item_id").distinct().count()
    results = rows(warehouse.read(marts.TEST_RESULTS_TABLE), "tested_rows", "failures")
    assert {tested for tested, _ in results} == {line_count}
    assert (
        sum(failed for _, failed in results) == warehouse.read(marts.QUARANTINE).count()
    )
    assert (
        sum(failed for _, failed in results)
        == line_count - warehouse.read(FACT_TABLE).count()
    )

    files = warehouse.read(FACT_TABLE).inputFiles()
    next_load = table(
        spark, "pos_feed", [feed_row("later", "2025-10-01 10:00", store_id="S2")]
    )
    with damaged(files):
        marts.refresh_marts(data.feed.union(next_load), data, warehouse)
    assert set(files) < set(warehouse.read(FACT_TABLE).inputFiles())


def test_mart_refresh_cannot_overwrite_historical_star_schema(spark, warehouse):
    data = sources(spark)
    build_star_schema(data, warehouse)
    with pytest.raises(ValueError, match="belongs to build-star"):
        marts.refresh_marts(data.feed, data, warehouse)
    assert count_releases(warehouse) == 1


def test_late_arriving_sales_shorten_split_and_cancel_alerts(
    spark, warehouse, tmp_path
):
    gap_hours = {
        "shortened": range(10, 16),
        "split": range(8, 18),
        "cancelled": range(10, 15),
    }
    late_sale_hours = {"shortened": 10, "split": 12, "cancelled": 12}

    def make_sale(store, hour):
        return feed_row(f"{store}{hour}", f"2025-07-02 {hour:02d}:30", store_id=store)

    on_time_sales = [
        make_sale(store, hour)
        for store in gap_hours
        for hour in range(24)
        if hour not in gap_hours[store]
    ]
    stores = table(spark, "stores", [{"store_id": store} for store in gap_hours])

    def run_monitor(feed_rows, target, day):
        period = Period(date(2025, 7, day), date(2025, 7, day))
        return rows(
            monitor_stores(table(spark, "pos_feed", feed_rows), stores, target, period)
        )

    prior_day_alerts = run_monitor(on_time_sales, warehouse, 1)
    assert (
        len(prior_day_alerts) == 3
        and len(run_monitor(on_time_sales, warehouse, 2)) == 6
    )
    all_sales = on_time_sales + [
        make_sale(*store_hour) for store_hour in late_sale_hours.items()
    ]
    recomputed_alerts = run_monitor(all_sales, Warehouse(spark, tmp_path / "fresh"), 2)
    assert [
        (store, start.hour, end.hour) for store, start, end, *_ in recomputed_alerts
    ] == [
        ("shortened", 11, 16),
        ("split", 8, 12),
        ("split", 13, 18),
    ]
    assert run_monitor(all_sales, warehouse, 2) == sorted(
        prior_day_alerts + recomputed_alerts
    )


def test_ongoing_sales_gap_extends_existing_alert(spark, warehouse):
    gap_hours = {
        "alerted": range(10, 15),
        "brief": range(10, 13),
        "asleep": range(2, 9),
    }
    data = sources(
        spark,
        stores=[{"store_id": store} for store in gap_hours],
        pos_feed=[
            feed_row(f"{store}{hour}", f"2025-07-01 {hour:02d}:30", store_id=store)
            for store, hours in gap_hours.items()
            for hour in range(24)
            if hour not in hours
        ],
    )
    today = Period(date(2025, 7, 1), date(2025, 7, 1))

    def run_monitor_at(time):
        alerts = monitor_stores(
            data.feed, data.stores, warehouse, today, parse_utc(f"2025-07-01 {time}")
        )
        return rows(alerts, "store_id", "run_start", "silent_hours")

    start = parse_utc("2025-07-01 10:00")
    assert run_monitor_at("13:59") == []
    assert run_monitor_at("14:00") == [("alerted", start, 4)]
    assert run_monitor_at("15:00") == run_monitor_at("23:00") == [("alerted", start, 5)]
    assert count_releases(warehouse) == 3
