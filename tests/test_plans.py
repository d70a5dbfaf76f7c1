"""Tests that physical query plans scale to large tables."""

import re

import pytest

from tests.support import assert_matches_definition, prefetch_results
from tillroll.catalog import all_queries
from tillroll.cli import main
from tillroll.plans.star_schema import build_history_fact
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources, load_parquet_sources

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.startswith("tillroll.operators.")
}


@pytest.fixture(scope="module")
def plan_of(spark, small_dir):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return (
        lambda name: QUERIES[name](session, small_dir)
        ._jdf.queryExecution()
        .simpleString()
    )


@pytest.fixture(scope="module")
def plans(request, plan_of):
    yield from prefetch_results(request, plan_of)


def find_scan_line(plan: str, table: str) -> str:
    return next(line for line in plan.splitlines() if f"/{table}.parquet" in line)


def paths_to_root(plan: str, pattern: str) -> list[list[str]]:
    """Return the ancestors of each plan node matching ``pattern``, from parent to root."""
    lines, paths = plan.splitlines(), []
    depths = [len(re.match(r"[ :+-]*", line).group()) for line in lines]
    for index, line in enumerate(lines):
        if re.search(pattern, line):
            ancestors, depth = [], depths[index]
            for prev_index in reversed(range(index)):
                if depths[prev_index] < depth:
                    depth = depths[prev_index]
                    ancestors.append(lines[prev_index][depth:])
            paths.append(ancestors)
    return paths


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(plans, name):
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plans[name].result())


@pytest.mark.parametrize("name", QUERIES)
def test_large_tables_are_aggregated_before_window_functions(plans, name):
    large_tables = r"/(pos_transactions|transaction_items|pos_feed)\.parquet"
    for ancestors in paths_to_root(plans[name].result(), large_tables):
        nodes = [node for node in ancestors if re.match(r"Window|\w*Aggregate", node)]
        assert not nodes or not nodes[0].startswith("Window")


def test_report_scan_pushes_down_filters_and_prunes_columns(plan_of):
    scan = find_scan_line(plan_of("store_productivity"), "pos_transactions")
    assert "GreaterThanOrEqual(transaction_date,2025-04-01)" in scan
    assert "EqualTo(status,COMPLETED)" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["transaction_date", "store_id", "total_amount", "status"]


def test_anonymous_receipts_are_filtered_before_customer_shuffle(plan_of):
    scan = find_scan_line(plan_of("cohort_retention"), "pos_transactions")
    assert "IsNotNull(customer_id)" in scan and "CUST_00000" in scan


@pytest.mark.parametrize(
    "report", ["vendor_gmroi", "stockout_gaps", "promo_basket_uplift"]
)
def test_report_scans_each_large_table_once(plan_of, report):
    plan = plan_of(report)
    assert (
        plan.count("/transaction_items.parquet")
        == plan.count("/pos_transactions.parquet")
        == 1
    )


@pytest.mark.parametrize(
    "query", ["fact_transactions", "promo_basket_uplift", "reconcile_gmv"]
)
def test_lines_are_partially_aggregated_before_receipt_shuffle(plan_of, query):
    (ancestors,) = paths_to_root(plan_of(query), "/transaction_items.parquet")
    agg_or_shuffle = re.compile(
        r"\w*Aggregate|Exchange hashpartitioning\(transaction_id"
    )
    assert "partial_sum" in next(filter(agg_or_shuffle.match, ancestors))


@pytest.mark.parametrize(
    "query", ["vendor_gmroi", "fact_transactions", "promo_basket_uplift"]
)
def test_building_report_triggers_no_spark_job(spark, small_dir, query):
    sc = spark.sparkContext
    sc.setJobGroup(query, query)
    QUERIES[query](spark, small_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(query) == []


def test_item_pairs_are_partially_aggregated_before_shuffle(plan_of):
    (nodes,) = paths_to_root(plan_of("basket_item_pairs"), "offer:array")
    types = [
        re.match(r"\w+", node)[0]
        for node in nodes
        if not re.match("Filter|Project", node)
    ]
    assert types[:3] == ["MapInArrow", "HashAggregate", "Exchange"]


def test_both_amount_filters_are_pushed_down(plan_of, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().simpleString())
        return materialize(df, label)

    monkeypatch.setattr("tillroll.operators.audit.amounts.materialize", materialize_spy)
    plan_of("invalid_amounts")
    assert "LessThanOrEqual(total_amount,0.00)" in find_scan_line(
        plans[0], "pos_transactions"
    )
    assert "LessThanOrEqual(unit_price,0.00)" in find_scan_line(
        plans[1], "transaction_items"
    )


def test_receipts_are_not_broadcast_even_when_small(spark, small_dir):
    plan = (
        QUERIES["vendor_gmroi"](spark, small_dir)._jdf.queryExecution().simpleString()
    )
    assert (
        "SortMergeJoin [transaction_id" in plan and "BroadcastHashJoin [item_id" in plan
    )


def test_tables_bucketed_by_receipt_join_without_shuffle(
    spark, small_dir, tmp_path, warehouse
):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}/database'")
    for name, df in load_parquet_sources(spark, small_dir).all_stored().items():
        has_bucket_key = "transaction_id" in df.columns
        writer = df.write.bucketBy(4, "transaction_id") if has_bucket_key else df.write
        writer.saveAsTable(f"bucketed.{name}")
    fact = build_history_fact(Sources(lambda name: spark.table(f"bucketed.{name}")))
    assert (
        "hashpartitioning(transaction_id"
        not in fact._jdf.queryExecution().simpleString()
    )

    main(
        f"reports --data catalog:bucketed --warehouse {warehouse.path} --only comp_sales".split()
    )
    assert_matches_definition(warehouse.read("comp_sales"), small_dir, "comp_sales")
