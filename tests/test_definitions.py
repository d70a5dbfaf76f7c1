"""Check that every query expressible in SQL exactly matches its reference SQL definition."""

import pytest

from tests.support import assert_matches_definition, prefetch_results
from tillroll.catalog import all_queries
from tillroll.definitions import has_definition

QUERIES = all_queries()

# Queries whose SQL definition is named after the output table rather than the job.
JOB_DEFINITIONS = {
    "run_quality_audit": "audit_findings",
    "run_sales_reports": "report_control_totals",
    "build_star_schema": "monthly_sales_mix",
    "merge_feed_into_star": "merged_star_rows",
    "scheduled_star_refresh": "refreshed_store_days",
    "refresh_period_kpis": "last_quarter_kpis",
    "publish_analysis_views": "analysis_reasons",
    "switch_official_gmv": "gmv_restatement",
    "write_partitioned_fact": "daily_fact_totals",
    "refresh_marts": "daily_store_report",
    "merge_staged_receipts": "merged_receipts",
    "upsert_fact": "merged_lines",
    "pseudonymize_customers": "pseudonymous_receipts",
    "reinstate_exclusions": "reinstated_receipts",
    "ingest_landing_stream": "load_log",
    "stream_upsert_fact": "fed_line_fact",
    "stream_daily_gmv": "daily_gmv",
    "stream_hourly_volume": "hourly_volume",
    "stream_store_heartbeat": "store_heartbeat",
    "stream_audit_alerts": "audit_alerts",
    "stream_header_line_check": "unbalanced_receipts",
}

# Queries whose SQL definition omits surrogate keys, which the star schema tests cover.
KEYLESS_DEFINITIONS = {
    "assign_promotion": "receipt_promotions",
    "dim_store": "store_members",
    "dim_vendor": "vendor_members",
    "dim_product": "product_members",
    "dim_customer": "customer_members",
    "dim_promotion": "promotion_members",
    "fact_transactions": "fact_rows",
    "upsert_dim_customer": "merged_customers",
}

# List long-running jobs first so the short queries run concurrently with them.
DEFINITIONS = (
    JOB_DEFINITIONS
    | KEYLESS_DEFINITIONS
    | {name: name for name in QUERIES if has_definition(name)}
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from prefetch_results(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, name):
    result = results[name].result()
    if name in KEYLESS_DEFINITIONS:
        result = result.drop_columns(
            [column for column in result.column_names if column.endswith("_key")]
        )
    assert_matches_definition(result, data_dir, DEFINITIONS[name])
