"""Tests for star schema merges, refreshes, backfills and downstream outputs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.csv_rules import expected_outcome
from tests.support import (
    assert_matches_definition,
    assert_results_equal,
    damaged,
    feed_row,
    line,
    receipt,
    count_releases,
    rows,
    run_sql,
    sha256,
    sources,
    table,
    parse_utc,
    write_tables,
)
from tillroll.definitions import render_definition
from tillroll.functions.calendar import Period
from tillroll.operators.star.views import denormalize_fact
from tillroll.plans import queries, star_merge
from tillroll.plans.analyses import publish_analyses
from tillroll.plans.backfill import backfill_star
from tillroll.plans.incremental import QUARANTINE_TABLE
from tillroll.plans.kpi_scorecard import SCORECARD_TABLE, publish_scorecard
from tillroll.plans.official_gmv import (
    RECEIPT_AMOUNTS_TABLE,
    STORE_KPIS_TABLE,
    publish_store_kpis,
    switch_official_gmv,
)
from tillroll.plans.period_kpis import refresh_period_kpis
from tillroll.plans.reinstatement import withdraw_exclusion
from tillroll.plans.star_merge import merge_feed, refresh_star
from tillroll.plans.star_schema import FACT_TABLE, KEY_TESTS_TABLE, build_star_schema
from tillroll.sources.schemas import SOURCE_TABLE_SCHEMAS
from tillroll.sources.tables import Sources, load_parquet_sources
from tillroll.sources.warehouse import Warehouse


def june(day: int) -> date:
    return date(2025, 6, day)


@pytest.fixture
def history():
    return {
        "pos_transactions": [
            receipt(transaction_id="moved", transaction_date=june(1), customer_id="C"),
            receipt(transaction_id="still", transaction_date=june(2), store_id="S2"),
        ],
        "transaction_items": [line("moved"), line("moved", "I2"), line("still")],
        "stores": [{"store_id": "S1"}],
        "products": [{"item_id": "I1", "vendor_id": "V1"}],
    }


def test_feed_merge_is_order_independent_and_idempotent(spark, awkward_dir, warehouse):
    data = load_parquet_sources(spark, awkward_dir)
    build_star_schema(data, warehouse)
    for remainder in (1, 0, 1):
        star = merge_feed(data.feed.where(F.col("feed_id") % 2 == remainder), warehouse)
    assert_matches_definition(denormalize_fact(star), awkward_dir, "merged_star_rows")
    null_items = data.feed.where("item_id IS NULL").distinct()
    assert rows(warehouse.read(QUARANTINE_TABLE), "feed_id") == rows(
        null_items, "feed_id"
    )
    assert count_releases(warehouse) == 3


def test_header_correction_moves_all_lines_and_resend_is_noop(
    spark, warehouse, history
):
    before = build_star_schema(sources(spark, **history), warehouse)
    withdraw_exclusion(warehouse, "ZERO_AMOUNT")
    unaffected_files = warehouse.read(FACT_TABLE, {june(2)}).inputFiles()
    load = [
        feed_row(
            "moved",
            "2025-06-05",
            item_id=None,
            transaction_date=june(3),
            customer_id="C",
        ),
        feed_row("still", "2025-06-05", transaction_date=june(2), store_id="S2"),
        feed_row("new", "2025-06-05", total_amount=0, customer_id="D"),
    ]
    star = merge_feed(table(spark, "pos_feed", load), warehouse)
    view_rows = rows(
        spark.table("rpt_receipts"), "transaction_id", "transaction_date", "item_count"
    )
    assert view_rows == [
        ("moved", june(3), 2),
        ("new", june(5), 1),
        ("still", june(2), 1),
    ]
    assert (
        warehouse.read(FACT_TABLE, {june(1), june(2)}).inputFiles() == unaffected_files
    )
    assert rows(star["dim_date"], "full_date") == [(june(day),) for day in range(1, 6)]
    keys = [
        set(rows(tables["dim_customer"], "customer_id", "customer_key"))
        for tables in (before, star)
    ]
    assert keys[0] < keys[1]


def test_refresh_defers_recent_rows_and_catches_up_after_failure(
    spark, warehouse, history, monkeypatch
):
    build_star_schema(sources(spark, **history), warehouse)
    staged = [
        feed_row("early", "2025-06-05 08:30"),
        feed_row("held back", "2025-06-05 09:00"),
    ]

    def refresh(as_of):
        report = refresh_star(
            table(spark, "pos_feed", staged), warehouse, parse_utc(as_of)
        )
        return [
            (day.day, count)
            for day, count in rows(report, "transaction_date", "receipts")
        ]

    assert (
        refresh("2025-06-05 12:00")
        == refresh("2025-06-05 12:00")
        == [(1, 1), (2, 1), (5, 1)]
    )
    assert count_releases(warehouse) == 2
    staged.append(feed_row("moved", "2025-06-04 07:00", transaction_date=june(4)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star_merge, "daily_store_report", lambda fact: 1 / 0)
        refresh("2025-06-06 06:00")
    assert count_releases(warehouse) == 2
    with damaged(warehouse.read(FACT_TABLE, {june(2)}).inputFiles()):
        assert refresh("2025-06-06 06:00") == [(2, 1), (4, 1), (5, 2)]
    assert {
        failures for (failures,) in rows(warehouse.read(KEY_TESTS_TABLE), "failures")
    } == {0}
    assert spark.table("rpt_receipts").count() == 4


def test_merge_requires_existing_star_schema(spark, warehouse):
    with pytest.raises(LookupError, match="no star"):
        merge_feed(sources(spark).feed, warehouse)


def test_surrogate_key_collisions_resolve_to_unique_stable_keys(
    spark, warehouse, monkeypatch
):
    # All hashes have the same length, so every customer's key collides.
    monkeypatch.setattr("tillroll.functions.customers.surrogate_key", F.length)

    def build_star(customer_ids):
        receipts = [
            receipt(transaction_id=name, customer_id=name) for name in customer_ids
        ]
        data = sources(
            spark,
            pos_transactions=receipts,
            transaction_items=list(map(line, customer_ids)),
        )
        return build_star_schema(data, warehouse)

    def get_customer_keys(star):
        joined = star[FACT_TABLE].join(star["dim_customer"], "customer_key")
        key_rows = rows(joined, "transaction_id", "customer_id", "customer_key")
        assert all(customer_hash == sha256(name) for name, customer_hash, _ in key_rows)
        return {name: key for name, _, key in key_rows}

    initial_keys = get_customer_keys(build_star("ab"))
    load = table(spark, "pos_feed", [feed_row("c", "2025-04-02", customer_id="c")])
    merged_keys = get_customer_keys(merge_feed(load, warehouse))
    rebuilt_keys = get_customer_keys(build_star("abcd"))
    assert initial_keys.items() < merged_keys.items() < rebuilt_keys.items()
    assert len(set(rebuilt_keys.values()) - {-1}) == 4


def test_backfill_matches_full_rebuild_from_extended_sources(
    spark, warehouse, tmp_path, history
):
    assignment = {
        "store_id": "S1",
        "promo_name": "P",
        "start_date": june(1),
        "end_date": june(1),
    }
    history["pos_transactions"].append(receipt(transaction_id="far", store_id="S3"))
    history["transaction_items"] += [line("far"), line("older", "I3")]
    added = {
        "pos_transactions": [
            receipt(
                transaction_id="older", transaction_date="2025-03-30", customer_id="C"
            )
        ],
        "transaction_items": [line("older"), line("older")],
        "stores": [{"store_id": "S2", "opening_date": june(9)}],
        "products": [{"item_id": "I2"}],
        "vendor_master": [{"vendor_id": "V1"}],
        "store_promotions": [{**assignment, "variant": variant} for variant in "AB"],
    }
    ignored = {
        "pos_transactions": [
            receipt(transaction_id=name) for name in ("older", "still")
        ],
        "transaction_items": [line("still", "I9")],
        "stores": [{"store_id": store, "city": "Elsewhere"} for store in ("S1", "S2")],
        "store_promotions": [{"store_id": "S3", "start_date": "2025-01-01"}],
    }

    def read_extract(name):
        records = table(spark, name, added[name] + ignored.get(name, []))
        return records.withColumn("place", F.monotonically_increasing_id())

    data = sources(spark, **history)
    build_star_schema(data, warehouse)
    unaffected_files = warehouse.read(FACT_TABLE, {date(2025, 4, 1)}).inputFiles()
    for _ in range(2):
        star = backfill_star(data, Sources(read_extract), warehouse, order=["place"])
    extended = sources(
        spark, **{name: history.get(name, []) + added[name] for name in added}
    )
    for name, expected in build_star_schema(
        extended, Warehouse(spark, tmp_path / "anew")
    ).items():
        assert rows(star[name]) == rows(expected), name
    assert (
        set(unaffected_files) < set(star[FACT_TABLE].inputFiles())
        and count_releases(warehouse) == 2
    )


def test_backfill_query_matches_sql_definition_on_extended_tables(
    spark, small_dir, tmp_path
):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in SOURCE_TABLE_SCHEMAS
    }
    loaded = {name: [] for name in tables}
    for csv_line in (
        pq.read_table(f"{small_dir}/csv_lines.parquet").sort_by("line_id").to_pylist()
    ):
        name = csv_line["source_table"]
        if csv_line["line_no"] != 1 and csv_line["raw_line"]:
            outcome, values = expected_outcome(name, csv_line["raw_line"])
            if outcome == "LOADED":
                loaded[name].append(dict(zip(SOURCE_TABLE_SCHEMAS[name].names, values)))
    new_ids = {}
    for name in ("pos_transactions", "stores", "products", "vendor_master"):
        key = SOURCE_TABLE_SCHEMAS[name].names[0]
        first_by_key = {record[key]: record for record in reversed(loaded[name])}
        new_ids[name] = first_by_key.keys() - {record[key] for record in tables[name]}
        tables[name] += [first_by_key[new_id] for new_id in new_ids[name]]
    new_receipt_ids = new_ids["pos_transactions"]
    tables["transaction_items"] += [
        row
        for row in loaded["transaction_items"]
        if row["transaction_id"] in new_receipt_ids
    ]
    tables["store_promotions"] += [
        row
        for row in loaded["store_promotions"]
        if row["promo_name"] and row["start_date"]
    ]
    result = queries.backfill_star_from_csv(spark, small_dir)
    assert_matches_definition(
        result, write_tables(tmp_path, **tables), "monthly_cohort_sales"
    )


def test_period_kpis_match_full_run_and_prune_partitions(spark, awkward_dir, warehouse):
    build_star_schema(load_parquet_sources(spark, awkward_dir), warehouse)

    def query_expected(start, end):
        return run_sql(
            awkward_dir,
            f"""WITH lined AS MATERIALIZED (
                    FROM pos_transactions SEMI JOIN transaction_items USING (transaction_id))
                FROM (WITH pos_transactions AS (FROM lined) FROM ({render_definition("kpi_scorecard")}))
                WHERE period_start <= '{end}' AND period_start >= date_trunc(
                    CASE frequency WHEN 'Diario' THEN 'day' WHEN 'Semanal' THEN 'week'
                         WHEN 'Mensual' THEN 'month' ELSE 'quarter' END, DATE '{start}')""",
        )

    winter = (date(2024, 12, 31), date(2025, 1, 8))
    spring = (date(2025, 5, 12), date(2025, 5, 20))
    assert_results_equal(
        refresh_period_kpis(warehouse, Period(*winter)), query_expected(*winter)
    )
    pruned_dates = {*Period(date(2023, 1, 1), date(2024, 4, 30))}
    pruned_dates |= {*Period(date(2024, 6, 1), date(2025, 3, 31))}
    with damaged(warehouse.read(FACT_TABLE, pruned_dates).inputFiles()):
        for _ in range(2):
            assert_results_equal(
                refresh_period_kpis(warehouse, Period(*spring)), query_expected(*spring)
            )
    assert warehouse.read(SCORECARD_TABLE).count() == len(
        query_expected(*winter)
    ) + len(query_expected(*spring))


def test_analyses_apply_own_exclusion_rules_and_skip_withdrawn_rules(spark, warehouse):
    data = sources(
        spark,
        stores=[{"store_id": "S1", "opening_date": june(2)}],
        pos_transactions=[
            receipt(transaction_id="early", transaction_date=june(1), total_amount=0),
            receipt(transaction_id="later", transaction_date=june(2)),
            receipt(transaction_id="other", store_id="S2"),
        ],
    )
    analyses = {"strict": ["PRE_OPENING_STORE", "ZERO_AMOUNT"], "raw": []}

    def publish_and_count():
        publish_analyses(data, warehouse, analyses)
        return [spark.table(f"rpt_{name}_receipts").count() for name in analyses]

    assert publish_and_count() == [1, 3]
    withdraw_exclusion(warehouse, "PRE_OPENING_STORE")
    assert publish_and_count() == [2, 3]
    for invalid_config in ({"a": ["TYPO"]}, {"a b": []}):
        with pytest.raises(ValueError):
            publish_analyses(data, warehouse, invalid_config)


def test_official_gmv_switch_persists_across_runs_and_is_reversible(spark, warehouse):
    data = sources(
        spark,
        stores=[{"store_id": "S1", "format": "EXPRESS"}],
        pos_transactions=[
            receipt(transaction_id="T", total_amount=24),
            receipt(total_amount=20),
        ],
        transaction_items=[line("T", quantity=3)],
    )
    header_based_kpis = rows(publish_store_kpis(data, warehouse))
    amount_files = warehouse.read(RECEIPT_AMOUNTS_TABLE).inputFiles()
    restated = switch_official_gmv(data.stores, warehouse, "line_sum").where(
        "kpi_no = 3"
    )
    assert rows(restated)[0][3:] == (22, 30, "MISSED", "MET", True)
    assert warehouse.read(RECEIPT_AMOUNTS_TABLE).inputFiles() == amount_files
    assert switch_official_gmv(data.stores, warehouse, "line_sum") is None
    for publish in (publish_store_kpis, publish_scorecard):
        assert rows(publish(data, warehouse).where("kpi_no = 3"), "kpi_value") == [
            (30,)
        ]
    switch_official_gmv(data.stores, warehouse, "total_amount")
    assert rows(warehouse.read(STORE_KPIS_TABLE)) == header_based_kpis
    with pytest.raises(ValueError, match="unknown GMV"):
        switch_official_gmv(data.stores, warehouse, "typo")
