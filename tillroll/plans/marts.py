"""Scheduled refresh that builds, tests and publishes the marts from raw staging data alone."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.calendar import Period, month_start
from tillroll.functions.keys import row_key
from tillroll.operators import union_all
from tillroll.operators.feed.checks import STAGING_TESTS, with_staging_failure_reason
from tillroll.operators.feed.settlement import settled_sales
from tillroll.operators.star.dimensions import dim_date, with_customer_key
from tillroll.operators.star.fact import ITEM_KEY, feed_to_items, build_fact_rows
from tillroll.operators.star.privacy import pseudonymize
from tillroll.operators.star.views import daily_store_report
from tillroll.operators.versions import ARRIVAL_COLUMNS, arrival_order
from tillroll.plans.customer_dimension import (
    read_replacement_keys,
    update_customer_dimension,
    write_customer_dimension,
)
from tillroll.plans.decisions import claim_table_ownership, get_active_rules
from tillroll.plans.loads import PROCESSED_LOADS_TABLE, consume_new_loads
from tillroll.plans.merge import logged_versions, swap_rows
from tillroll.plans.star_schema import (
    FACT_TABLE,
    VERSIONS_TABLE,
    IntegrityError,
    check_keys,
    check_new_rows,
    extend_date_dimension,
    build_master_dimensions,
    read_star,
)
from tillroll.plans.summaries import DAILY_REPORT_TABLE, refresh_summary
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

QUARANTINE = "staging_quarantine"
TEST_RESULTS_TABLE = "staging_tests"
SETTLED_SALES_TABLE = "settled_sales"


def refresh_marts(
    staging: DataFrame,
    data: Sources,
    warehouse: Warehouse,
    max_quarantined_share: float = 1.0,
    salt: str = "",
) -> DataFrame:
    """Publish the star schema and daily store report from staging, and return the report.

    The latest version of each line is tested, and failing lines are quarantined with a reason.
    All tables are published atomically. If more than ``max_quarantined_share`` of all lines fail,
    a key check fails, or the job is interrupted, the previous release stays current.

    Only receipts changed by new loads are tested and written, unless a master table has changed,
    which triggers a full rebuild. A warehouse that holds the historical star schema is rejected.
    """
    with warehouse.publish() as release:
        claim_table_ownership(release, "refresh-marts")
        if release.notes.get("masters") != (checksum := _master_keys_checksum(data)):
            release.notes["masters"] = checksum
            release.drop(PROCESSED_LOADS_TABLE, VERSIONS_TABLE, FACT_TABLE)
        rows = pseudonymize(consume_new_loads(release, staging), salt)
        with logged_versions(
            release, VERSIONS_TABLE, rows, ITEM_KEY, "transaction_date"
        ) as change:
            before, after = (_apply_staging_tests(lines, data) for lines in change)
            if not release.has(FACT_TABLE):
                _write_marts(release, after, data)
            elif not after.isEmpty():
                _update_marts(release, before, materialize(after, "tested_lines"), data)
        results = release.read(TEST_RESULTS_TABLE).collect()
        num_failed = sum(result.failures for result in results)
        num_tested = results[0].tested_rows
        if num_failed > max_quarantined_share * num_tested:
            raise IntegrityError(
                f"{num_failed} of {num_tested} staged lines failed their tests"
            )
    return release.read(DAILY_REPORT_TABLE)


def publish_settled_sales(
    staging: DataFrame, warehouse: Warehouse, period: Period, as_of: datetime
) -> DataFrame:
    """Publish and return the sales settled by ``as_of`` for a period that is still open."""
    period_rows = staging.where(period.covers("transaction_date"))
    with warehouse.publish() as release:
        release.replace(SETTLED_SALES_TABLE, settled_sales(period_rows, as_of))
    return release.read(SETTLED_SALES_TABLE)


def _write_marts(release: Release, lines: DataFrame, data: Sources) -> None:
    valid_lines = _filter_passed_rows(lines)
    small_tables = {
        TEST_RESULTS_TABLE: _summarize_test_results(lines),
        "dim_date": dim_date(valid_lines),
    }

    def write_facts() -> None:
        release.replace(
            FACT_TABLE, _build_fact(release, valid_lines, data), "transaction_date"
        )

    steps = [
        write_facts,
        lambda: release.replace(QUARANTINE, _filter_failed_rows(lines), "month"),
        lambda: release.replace_all(small_tables | build_master_dimensions(data)),
        lambda: write_customer_dimension(release, valid_lines),
    ]
    *_, keys_were_replaced = run_concurrently(release.spark, steps)
    if keys_were_replaced:
        write_facts()
    check = partial(check_keys, release, read_star(release))
    run_concurrently(release.spark, [check, partial(_write_report, release)])


def _update_marts(
    release: Release, before: DataFrame, after: DataFrame, data: Sources
) -> None:
    """Replace the previous lines of each changed receipt with all of its current lines."""
    count_cols = ("tested_rows", "failures")
    retractions = _summarize_test_results(before).withColumns(
        {c: -F.col(c) for c in count_cols}
    )
    results = union_all(
        [release.read(TEST_RESULTS_TABLE), retractions, _summarize_test_results(after)]
    )
    results = results.groupBy("test_name").agg(*(F.sum(c).alias(c) for c in count_cols))

    def replace_receipts(
        name: str, old_rows: DataFrame, new_rows: DataFrame, partition_by: str
    ) -> None:
        receipts = old_rows.select("transaction_id", partition_by).distinct()
        swap_rows(release, name, receipts, new_rows, ["transaction_id"], partition_by)

    steps = [
        lambda: release.replace(
            TEST_RESULTS_TABLE, results.select(*retractions.columns)
        ),
        lambda: replace_receipts(
            QUARANTINE,
            _filter_failed_rows(before),
            _filter_failed_rows(after),
            partition_by="month",
        ),
        lambda: extend_date_dimension(release, _filter_passed_rows(after)),
        lambda: update_customer_dimension(
            release,
            _filter_passed_rows(before),
            _filter_passed_rows(after),
            _filter_passed_rows(after),
        ),
    ]
    run_concurrently(release.spark, steps)
    fact = materialize(
        _build_fact(release, _filter_passed_rows(after), data), "changed_rows"
    )
    replace_receipts(
        FACT_TABLE, _filter_passed_rows(before), fact, partition_by="transaction_date"
    )
    check = partial(check_new_rows, release, fact)
    run_concurrently(release.spark, [check, partial(_write_report, release)])


def _write_report(release: Release) -> None:
    """Write the daily report using each receipt's latest total, as its lines may span loads."""
    latest_total = F.max_by("total_amount", arrival_order())
    report = refresh_summary(
        release, DAILY_REPORT_TABLE, partial(daily_store_report, amount=latest_total)
    )
    release.replace(
        DAILY_REPORT_TABLE, report.select(*report.drop("gmv").columns, "gmv")
    )


def _master_keys_checksum(data: Sources) -> str:
    master_tables = (data.stores, data.products, data.vendors, data.promotions)
    keys = union_all(
        table.select(row_key(*table.columns).alias("key")) for table in master_tables
    )
    return str(keys.agg(F.sum(F.col("key").cast("decimal(28,0)"))).first()[0])


def _apply_staging_tests(lines: DataFrame, data: Sources) -> DataFrame:
    return with_staging_failure_reason(lines, data.stores, data.products)


def _filter_passed_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.isnull("reason"))


def _filter_failed_rows(lines: DataFrame) -> DataFrame:
    return lines.where(F.isnotnull("reason")).withColumn(
        "month", month_start("transaction_date")
    )


def _summarize_test_results(tested_lines: DataFrame) -> DataFrame:
    counts = tested_lines.agg(
        F.count("*").alias("tested_rows"),
        *(F.count_if(F.col("reason") == test).alias(test) for test in STAGING_TESTS),
    )
    return counts.unpivot("tested_rows", None, "test_name", "failures")


def _build_fact(release: Release, valid_lines: DataFrame, data: Sources) -> DataFrame:
    items = with_customer_key(
        feed_to_items(valid_lines), read_replacement_keys(release)
    )
    master_tables = data.stores, data.products, data.promotions
    return build_fact_rows(
        items, *master_tables, get_active_rules(release), also=ARRIVAL_COLUMNS
    )
