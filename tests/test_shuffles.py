"""Tests that jobs minimize shuffled rows and columns and keep partition sizes bounded."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    feed_row,
    line,
    receipt,
    rows,
    sha256,
    sources,
    table,
    parse_utc,
    write_tables,
)
from tillroll.operators.audit.profile import count_rows_per_key
from tillroll.operators.star.fact import headed_items, narrow_fact, widen_fact
from tillroll.operators.star.views import denormalize_fact
from tillroll.plans import incremental, queries
from tillroll.plans.backfill import backfill_star
from tillroll.plans.kpi_scorecard import SCORECARD_TABLE
from tillroll.plans.period_kpis import SELLING_SPANS_TABLE, refresh_period_kpis
from tillroll.plans.quality_audit import build_violation_queries
from tillroll.plans.star_merge import refresh_star
from tillroll.plans.star_schema import (
    FACT_TABLE,
    VERSIONS_TABLE,
    build_star_schema,
    build_history_fact,
)
from tillroll.plans.summaries import refresh_summary
from tillroll.policy import LAST_QUARTER

# The customer and sales records are synthetic test data.
TABLES = {
    "pos_transactions": [
        receipt(transaction_id="T1", customer_id="C1"),
        receipt(transaction_id="T2", store_id="unlisted"),
    ],
    "transaction_items": [
        line("T1", "I1", 2, 10),
        line("T1", "I1", 1, 4),
        line("T1", "unlisted", None, 3),
        line("T2", "I1", 2, None),
        line("T2", "I1", None, 5),
    ],
    "stores": [{"store_id": "S1"}],
    "products": [{"item_id": "I1"}],
}
DERIVED_COLUMNS = {"transaction_key", "store_key", "product_key", "line_amount"}


def get_shuffle_columns(df, pattern: str = "") -> list[set[str]]:
    """Return the input columns of each shuffle whose partitioning matches ``pattern``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns, args in exchanges
        if re.search(pattern, args)
    ]


@pytest.fixture
def written(monkeypatch):
    """Return a function listing the DataFrames written so far to a table or intermediate result."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writes.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda name: [df for path, df in writes if re.search(f"/{name}[/-]", path)]


def test_refresh_shuffles_narrow_rows_and_writes_versions_without_bucket_shuffle(
    spark, warehouse, written
):
    build_star_schema(sources(spark, **TABLES), warehouse)
    feed = table(spark, "pos_feed", [feed_row("T3", "2025-04-02 10:00:00")])
    report = refresh_star(feed, warehouse, parse_utc("2025-04-03 06:00:00"))
    assert rows(report, "store_id", "fact_rows") == [
        ("S1", 1),
        ("S1", 2),
        ("unlisted", 1),
    ]
    (date_shuffle_columns,) = get_shuffle_columns(written(FACT_TABLE)[-1])
    assert not date_shuffle_columns & DERIVED_COLUMNS
    assert not any(
        get_shuffle_columns(versions, "id_bucket")
        for versions in written(VERSIONS_TABLE)
    )


def test_narrow_fact_round_trip_is_lossless(spark):
    fact = build_history_fact(sources(spark, **TABLES))
    restored = widen_fact(narrow_fact(fact))
    assert restored.dtypes == fact.dtypes and rows(restored) == rows(fact)


def test_customer_join_does_not_shuffle_derived_columns(spark, warehouse):
    star = build_star_schema(sources(spark, **TABLES), warehouse)
    denormalized = denormalize_fact(
        star | {"dim_customer": star["dim_customer"].hint("merge")}
    )
    customer_shuffles = get_shuffle_columns(denormalized, "customer_key")
    assert customer_shuffles and not any(
        columns & DERIVED_COLUMNS for columns in customer_shuffles
    )
    assert ("T1", sha256("C1"), 24) in rows(
        denormalized, "transaction_id", "customer_hash", "line_amount"
    )


def test_backfill_materializes_narrow_rows_for_rekeying(spark, warehouse, written):
    history = sources(spark, **TABLES)
    build_star_schema(history, warehouse)
    extracts = sources(spark, products=[{"item_id": "unlisted"}])
    star = backfill_star(history, extracts, warehouse, order=[F.lit(0)])
    assert rows(star[FACT_TABLE].select(F.col("product_key") > 0)) == [(True,)] * 3
    (rekeyed,) = written("rekeyed")
    assert not DERIVED_COLUMNS & set(rekeyed.columns)


def test_line_fact_hashes_customer_ids_after_last_shuffle(spark, warehouse, written):
    incremental.seed_line_fact(sources(spark, **TABLES), warehouse)
    (fact,) = written(incremental.LINE_FACT_TABLE)
    assert get_shuffle_columns(fact) and not any(
        "customer_hash" in columns for columns in get_shuffle_columns(fact)
    )
    stored = warehouse.read(incremental.LINE_FACT_TABLE)
    assert (sha256("C1"), 3, 24) in rows(
        stored, "customer_hash", "quantity", "line_amount"
    )


def test_duplicate_header_does_not_double_item_sums(spark):
    headers = [receipt(transaction_id="T1")] * 2
    data = sources(spark, pos_transactions=headers, transaction_items=[line("T1")])
    assert (
        rows(incremental.build_line_fact(data), "quantity", "line_amount")
        == [(1, 10)] * 2
    )


def test_period_kpi_inputs_use_zstd_and_delta_encoding(spark, warehouse):
    build_star_schema(sources(spark, **TABLES), warehouse)
    refresh_period_kpis(warehouse, LAST_QUARTER)

    def read_column_metadata(name):
        file = Path(warehouse.read(name).inputFiles()[0].removeprefix("file:"))
        chunks = pq.read_metadata(file).row_group(0).to_dict()["columns"]
        return {chunk["path_in_schema"]: chunk for chunk in chunks}

    assert {
        read_column_metadata(name)["item_id"]["compression"]
        for name in (FACT_TABLE, SELLING_SPANS_TABLE)
    } == {"ZSTD"}
    assert (
        "DELTA_BYTE_ARRAY"
        in read_column_metadata(FACT_TABLE)["transaction_id"]["encodings"]
    )


def test_period_margins_do_not_shuffle_store_item_aggregates(spark, warehouse, written):
    products = [{"item_id": "I1", "category": "Hogar", "cost": 3}]
    build_star_schema(sources(spark, **TABLES | {"products": products}), warehouse)
    kpis = refresh_period_kpis(warehouse, LAST_QUARTER)
    # Five units cost 15 and sold for 24.
    assert rows(kpis.where("kpi_no IN (5, 8)"), "kpi_no", "kpi_value") == [
        (5, 0.6),
        (8, 37.5),
    ]
    shuffles = [
        columns
        for df in written(SCORECARD_TABLE)
        for columns in get_shuffle_columns(df)
    ]
    item_sum_shuffles = [
        columns for columns in shuffles if {"item_id", "sum"} <= columns
    ]
    assert item_sum_shuffles and not any(
        "store_id" in columns for columns in item_sum_shuffles
    )


def test_monthly_summary_has_one_month_per_partition(spark, warehouse):
    days = [date(2025, month, day) for month in range(1, 13) for day in (1, 28)]
    headers = [receipt(transaction_date=day) for day in days]
    lines = [line(header["transaction_id"]) for header in headers]
    build_star_schema(
        sources(spark, pos_transactions=headers, transaction_items=lines), warehouse
    )

    def count_by_partition(fact):
        return fact.groupBy(F.spark_partition_id(), F.month("transaction_date")).count()

    partition_ids, _, sizes = zip(
        *rows(
            refresh_summary(
                warehouse.current(), "tasks", count_by_partition, monthly=True
            )
        )
    )
    assert len(set(partition_ids)) == len(partition_ids) and sum(sizes) == len(days)


def test_star_build_shuffles_lines_twice_without_hash_or_derived_columns(
    spark, warehouse, written
):
    data = sources(spark, **TABLES)
    star = build_star_schema(data, warehouse)
    (fact,), (versions,), (card_sales,) = map(
        written, (FACT_TABLE, VERSIONS_TABLE, "customer_card_sales")
    )
    assert sum("item_id" in columns for columns in get_shuffle_columns(fact)) == 2
    shuffled_columns = set().union(
        *get_shuffle_columns(fact),
        *get_shuffle_columns(versions),
        *get_shuffle_columns(card_sales),
    )
    assert not shuffled_columns & {*DERIVED_COLUMNS, "customer_hash"}
    assert rows(star[FACT_TABLE]) == rows(build_history_fact(data))


def test_star_build_computes_first_tx_date_without_shuffling_customer_hash(
    spark, warehouse, written
):
    days = [date(2025, 4, 9), date(2025, 3, 2)]
    receipts = [
        receipt(customer_id="C1", loyalty_card=True, transaction_date=day)
        for day in days
    ]
    star = build_star_schema(sources(spark, pos_transactions=receipts), warehouse)
    identified = star["dim_customer"].where("is_identified")
    assert rows(identified, "customer_id", "first_tx_date") == [
        (sha256("C1"), min(days))
    ]
    (dim_customer,) = written("dim_customer")
    assert not any(
        "customer_hash" in columns for columns in get_shuffle_columns(dim_customer)
    )


def test_sales_mix_shuffles_only_aggregates(spark, tmp_path):
    sales_mix = queries.build_star_schema(spark, write_tables(tmp_path, **TABLES))
    (shuffled_columns,) = get_shuffle_columns(sales_mix)
    assert "product_key" not in shuffled_columns
    assert rows(sales_mix, "fact_rows", "identified_rows", "units", "line_amount") == [
        (3, 2, 5, 24)
    ]


def test_date_partitioning_splits_skewed_receipt_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tillroll.sources.partitioning.ROWS_PER_TASK", 200)
    headers = table(spark, "pos_transactions", [receipt(transaction_id="T1")])
    lines = table(
        spark, "transaction_items", [line("T1", f"I{n // 2}") for n in range(4000)]
    )
    items = headed_items(headers, lines, by_date=True)
    sizes = [size for _, size in rows(items.groupBy(F.spark_partition_id()).count())]
    assert max(sizes) < 200 and rows(items, "quantity") == [(2,)] * 2000


def test_standalone_fact_write_shuffles_lines_twice(spark, tmp_path, written):
    totals = queries.write_partitioned_fact(spark, write_tables(tmp_path, **TABLES))
    (fact,) = written(incremental.LINE_FACT_TABLE)
    assert sum("item_id" in columns for columns in get_shuffle_columns(fact)) == 2
    assert rows(totals, "fact_rows", "receipts", "units", "line_amount") == [
        (3, 2, 5, 24)
    ]


def test_count_rows_per_key_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("tillroll.sources.partitioning.ROWS_PER_TASK", 1000)
    keys = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    counts = count_rows_per_key(keys, ["key"])
    sizes = [size for _, size in rows(counts.groupBy(F.spark_partition_id()).count())]
    assert sum(sizes) == 20_001 and max(sizes) < 1000
    assert rows(counts.where("rows > 1")) == [(None, 10_000)]


def test_consistency_check_scales_partitions_with_input_size(
    spark, monkeypatch, written
):
    monkeypatch.setattr("tillroll.sources.partitioning.ROWS_PER_TASK", 100)
    headers = [receipt(total_amount=11) for _ in range(3000)]
    lines = [line(header["transaction_id"]) for header in headers]
    checks = build_violation_queries(
        sources(spark, pos_transactions=headers, transaction_items=lines)
    )
    assert rows(checks["consistency"](), "difference") == [(1,)] * 3000
    (candidates,) = written("suspects")
    assert (
        max(
            size for _, size in rows(candidates.groupBy(F.spark_partition_id()).count())
        )
        < 200
    )
