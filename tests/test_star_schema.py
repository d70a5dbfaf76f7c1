"""Tests for star schema keys, publishing and maintenance."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    line,
    receipt,
    rows,
    run_sql,
    sources,
)
from tillroll.definitions import render_definition
from tillroll.functions.calendar import Period
from tillroll.functions.keys import fact_key
from tillroll.operators.experiments.assignments import assign_promotion
from tillroll.operators.star import dimensions
from tillroll.operators.star.integrity import FOREIGN_KEYS, key_tests
from tillroll.plans.kpi_scorecard import publish_scorecard
from tillroll.plans.reinstatement import (
    FLAGGED_RECEIPTS_TABLE,
    publish_flagged_receipts,
    withdraw_exclusion,
)
from tillroll.plans.sales_reports import run_sales_reports
from tillroll.plans.star_schema import (
    FACT_TABLE,
    IntegrityError,
    build_star_schema,
    build_history_fact,
    register_views,
    write_fact,
)
from tillroll.sources.tables import Sources, load_parquet_sources
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return load_parquet_sources(spark, awkward_dir)


@pytest.fixture(scope="module")
def star(spark, data, tmp_path_factory):
    return build_star_schema(data, Warehouse(spark, tmp_path_factory.mktemp("star")))


def test_keys_are_unique_with_one_unknown_member(star):
    for name, (key, _) in {
        **FOREIGN_KEYS,
        FACT_TABLE: ("transaction_key", None),
    }.items():
        keys = [value for (value,) in rows(star[name], key)]
        assert None not in keys and len(set(keys)) == len(keys)
        assert keys.count(-1) == (0 if name in (FACT_TABLE, "dim_date") else 1)


def test_foreign_keys_resolve_to_correct_dimension_rows(star, awkward_dir):
    dim_attributes = {
        "dim_date": "full_date",
        "dim_store": "store_id",
        "dim_customer": "customer_id",
        "dim_product": "item_id",
        "dim_promotion": "promo_name",
    }
    joined = star[FACT_TABLE]
    for name, attribute in dim_attributes.items():
        key = FOREIGN_KEYS[name][0]
        joined = joined.join(star[name].select(key, F.col(attribute).alias(name)), key)
    expected = run_sql(
        awkward_dir,
        f"""SELECT transaction_id, item.item_id, transaction_date, stores.store_id,
                   if(customer_id NOT IN ('', 'CUST_00000'), sha256(customer_id), 'CUST_00000'),
                   products.item_id AS listed_item, promo_name
            FROM ({render_definition("receipt_items")}) item
            JOIN ({render_definition("receipt_promotions")}) USING (transaction_id)
            LEFT JOIN stores USING (store_id) LEFT JOIN products USING (item_id)""",
    )
    assert rows(joined, "transaction_id", "item_id", *dim_attributes) == rows(expected)


def test_product_vendor_key_resolves_to_correct_vendor(star, awkward_dir):
    joined = star["dim_product"].join(star["dim_vendor"], "vendor_key")
    expected = run_sql(
        awkward_dir,
        """SELECT item_id, vendor.vendor_id
           FROM products LEFT JOIN vendor_master vendor USING (vendor_id)""",
    )
    unknown_member = (None, None)
    assert rows(joined, "item_id", "vendor_id") == [unknown_member, *rows(expected)]


def test_promo_key_references_assignment_active_on_transaction_date(star, data):
    assigned = assign_promotion(data.receipts, data.promotions)
    assert assigned.where(
        (F.col("matches") == 1) == (F.col("promo_key") == -1)
    ).isEmpty()
    single_matches = assigned.where("matches = 1").join(data.receipts, "transaction_id")
    active_matches = single_matches.join(
        star["dim_promotion"], ["promo_key", "store_id"]
    ).where(
        "transaction_date BETWEEN start_date AND coalesce(end_date, transaction_date)"
    )
    assert active_matches.count() == single_matches.count() > 0


def test_surrogate_keys_are_stable_on_reload_with_more_rows(star, data):
    subset_dims = {
        "dim_store": dimensions.dim_store(data.stores.where("store_id > 'S4'")),
        "dim_vendor": dimensions.dim_vendor(data.vendors.where("vendor_id > 'V2'")),
        "dim_product": dimensions.dim_product(
            data.products.where("item_id > 'I4'"), data.vendors
        ),
        "dim_promotion": dimensions.dim_promotion(
            data.promotions.where("store_id > 'S4'")
        ),
        "dim_customer": dimensions.dim_customer(
            data.receipts.where("customer_id > 'C4'")
        ),
        "dim_date": dimensions.dim_date(
            data.receipts.where("transaction_date > '2025-02-01'")
        ),
    }
    for name, dim in subset_dims.items():
        assert set(rows(dim)) < set(rows(star[name]))


def test_fact_keys_do_not_collide_when_ids_contain_delimiter(spark):
    pairs = spark.createDataFrame(
        [("a:b", "c"), ("a", "b:c"), ("", "a:b:c")], ["receipt", "item"]
    )
    assert pairs.select(fact_key("receipt", "item")).distinct().count() == 3


def test_views_over_stored_fact_filter_out_excluded_rows(spark, star, awkward_dir):
    register_views(star)
    assert not star[FACT_TABLE].where("is_excluded").isEmpty()
    for view in ("rpt_receipts", "rpt_lines"):
        assert_matches_definition(spark.sql(f"SELECT * FROM {view}"), awkward_dir, view)


def test_reports_and_kpis_from_stored_fact_do_not_need_source_lines(
    star, data, awkward_dir, warehouse
):
    data_without_lines = Sources(
        lambda name: data.table(name).where(F.lit(name != "transaction_items"))
    )
    report_names = ["vendor_gmroi", "stockout_gaps", "promo_basket_uplift"]
    run_sales_reports(
        data_without_lines, warehouse, report_names, fact=star[FACT_TABLE]
    )
    publish_scorecard(data_without_lines, warehouse, fact=star[FACT_TABLE])
    for name in [*report_names, "kpi_scorecard"]:
        assert_matches_definition(warehouse.read(name), awkward_dir, name)


def test_period_fact_equals_full_fact_filtered_to_period(star, data):
    period = Period(date(2025, 2, 3), date(2025, 2, 5))
    period_rows = rows(build_history_fact(data, period=period))
    assert period_rows and period_rows == rows(
        star[FACT_TABLE].where(period.covers("transaction_date"))
    )


def test_integrity_checks_detect_null_duplicate_and_orphan_keys(star):
    corrupted_star = {
        **star,
        "dim_store": star["dim_store"].where("store_key <> -1"),
        "dim_vendor": star["dim_vendor"].union(
            star["dim_vendor"].where("vendor_id = 'V1'")
        ),
        FACT_TABLE: star[FACT_TABLE].withColumn(
            "promo_key", F.nullif("promo_key", F.lit(-1))
        ),
    }
    assert rows(key_tests(corrupted_star).where("failures > 0")) == [
        ("promo_key.not_dangling", 1),
        ("promo_key.not_null", 1),
        ("store_key.not_dangling", 1),
        ("vendor_key.unique", 1),
    ]


def test_uniqueness_is_checked_on_receipts_instead_of_fact(star, data):
    results = key_tests(star, data.receipts.union(data.receipts.limit(2)))
    assert rows(results.where("failures > 0")) == [("transaction_id.unique", 2)]
    assert "transaction_key" not in results._jdf.queryExecution().simpleString()


def test_build_publishes_nothing_when_integrity_checks_fail(spark, warehouse):
    sales = {
        "pos_transactions": [receipt(transaction_id="T")],
        "transaction_items": [line("T")],
    }
    build_star_schema(sources(spark, **sales, stores=[{"store_id": "S1"}]), warehouse)
    published = rows(warehouse.read(FACT_TABLE))
    with pytest.raises(IntegrityError, match="store_key.unique"):
        build_star_schema(
            sources(spark, **sales, stores=[{"store_id": "S1"}] * 2), warehouse
        )
    assert rows(warehouse.read(FACT_TABLE)) == published


def build_fact_for_days(spark, day_by_tx_id: dict[str, int]):
    data = sources(
        spark,
        pos_transactions=[
            receipt(transaction_id=tx_id, transaction_date=date(2025, 4, day))
            for tx_id, day in day_by_tx_id.items()
        ],
        transaction_items=[line(tx_id) for tx_id in day_by_tx_id],
    )
    return build_history_fact(data)


def test_rewriting_period_overwrites_only_its_date_partitions(spark, warehouse):
    write_fact(build_fact_for_days(spark, {"a": 1, "b": 2, "c": 3}), warehouse)
    first_day_files = warehouse.read(FACT_TABLE, {date(2025, 4, 1)}).inputFiles()
    period = Period(date(2025, 4, 2), date(2025, 4, 3))
    write_fact(build_fact_for_days(spark, {"outside": 1, "d": 2}), warehouse, period)
    assert rows(warehouse.read(FACT_TABLE), "transaction_id") == [("a",), ("d",)]
    assert (
        warehouse.read(FACT_TABLE, {date(2025, 4, 1)}).inputFiles() == first_day_files
    )
    assert all(
        "=2025-04-02/" in file
        for file in warehouse.read(FACT_TABLE, period).inputFiles()
    )


@pytest.mark.parametrize(
    ("table", "publish"),
    [
        (FLAGGED_RECEIPTS_TABLE, publish_flagged_receipts),
        (FACT_TABLE, build_star_schema),
    ],
)
def test_exclusion_rule_withdrawals_persist_across_rebuild(
    spark, warehouse, table, publish
):
    days = {"early": "2025-03-01", "both": "2025-03-20", "fine": "2025-05-01"}
    assignment = {"store_id": "S1", "promo_name": "P", "start_date": "2025-03-15"}
    data = sources(
        spark,
        pos_transactions=[
            *(
                receipt(transaction_id=tx_id, transaction_date=day)
                for tx_id, day in days.items()
            ),
            receipt(
                transaction_id="free", transaction_date="2025-03-01", total_amount=0
            ),
        ],
        transaction_items=[line(tx_id) for tx_id in [*days, "free"]],
        stores=[{"store_id": "S1", "opening_date": "2025-04-01"}],
        store_promotions=[
            {**assignment, "variant": variant, "end_date": "2025-04-15"}
            for variant in ("A", "B")
        ],
    )
    publish(data, warehouse)
    unaffected_files = warehouse.read(table, {date(2025, 5, 1)}).inputFiles()

    def withdraw(rule):
        changed = withdraw_exclusion(warehouse, rule)[table]
        return rows(changed, "transaction_id", "exclusion_reason")

    assert withdraw("PRE_OPENING") == [("both", "AB_CONFLICT"), ("early", None)]
    files = set(warehouse.read(table).inputFiles())
    assert withdraw("PRE_OPENING") == []
    assert set(warehouse.read(table).inputFiles()) == files > set(unaffected_files)
    assert withdraw("ZERO_AMOUNT") == [("free", None)]
    expected_flags = [
        ("both", True),
        ("early", False),
        ("fine", False),
        ("free", False),
    ]
    assert (
        rows(warehouse.read(table), "transaction_id", "is_excluded") == expected_flags
    )
    publish(data, warehouse)
    assert (
        rows(warehouse.read(table), "transaction_id", "is_excluded") == expected_flags
    )
    with pytest.raises(ValueError, match="unknown rule"):
        withdraw("TYPO")
