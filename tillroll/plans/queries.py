"""Ad hoc runs of the batch jobs against a directory of source tables.

Each run publishes to a new warehouse in the cluster's shared directory, and returns a result read
from the published tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators import union_all
from tillroll.operators.sales.official import LINE_SUM
from tillroll.operators.star import views
from tillroll.plans import (
    analyses,
    backfill,
    customers,
    extracts,
    incremental,
    marts,
    official_gmv,
    period_kpis,
    predictions,
    quality_audit,
    reinstatement,
    sales_reports,
    star_merge,
    star_schema,
    store_monitor,
)
from tillroll.plans.customer_dimension import CUSTOMER_DIM_TABLE
from tillroll.plans.kpi_scorecard import publish_scorecard
from tillroll.policy import ANALYSIS_EXCLUSION_RULES, LAST_QUARTER, LAST_REFRESHES
from tillroll.sources.partitioning import IN_PLACE
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources, load_parquet_sources
from tillroll.sources.warehouse import Warehouse, create_temp_warehouse


def _open_sources_and_warehouse(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[Sources, Warehouse]:
    return load_parquet_sources(spark, data_dir, inspect=True), create_temp_warehouse(
        spark, label
    )


def run_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sources and return each check's violation count and required action."""
    return quality_audit.run_quality_audit(
        *_open_sources_and_warehouse(spark, data_dir, "audit")
    )


def run_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports and return their row counts and control totals."""
    return sales_reports.run_sales_reports(
        *_open_sources_and_warehouse(spark, data_dir, "reports")
    )


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard scorecard of all eight KPIs."""
    return publish_scorecard(*_open_sources_and_warehouse(spark, data_dir, "scorecard"))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return monthly sales by country, category and vendor tier."""
    star = star_schema.build_star_schema(
        *_open_sources_and_warehouse(spark, data_dir, "star")
    )
    return views.monthly_sales_mix(
        star[star_schema.FACT_TABLE],
        star["dim_store"],
        star["dim_product"],
        star["dim_vendor"],
    )


def merge_feed_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, merge the feed into it, and return the denormalized fact table."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "star")
    star_schema.build_star_schema(data, warehouse)
    return views.denormalize_fact(star_merge.merge_feed(data.feed, warehouse))


def scheduled_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run the last three refreshes, and return each one's store report."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "star")
    star_schema.build_star_schema(data, warehouse)
    return union_all(
        [
            star_merge.refresh_star(data.feed, warehouse, as_of)
            for as_of in LAST_REFRESHES
        ]
    )


def backfill_star_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, backfill from CSV extracts, and return sales by month and cohort."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "star")
    extracts_warehouse = create_temp_warehouse(spark, "extracts")
    steps = [
        lambda: star_schema.build_star_schema(data, warehouse),
        lambda: extracts.load_extracts(data.table("csv_lines"), extracts_warehouse),
    ]
    run_concurrently(spark, steps)
    star = backfill.backfill_star(
        data, Sources(extracts_warehouse.read), warehouse, order=["line_id"]
    )
    return views.monthly_cohort_sales(
        star[star_schema.FACT_TABLE], star[CUSTOMER_DIM_TABLE]
    )


def refresh_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, compute the last quarter's KPIs, and return those scorecard rows."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "star")
    star_schema.build_star_schema(data, warehouse)
    scorecard_rows = period_kpis.refresh_period_kpis(warehouse, LAST_QUARTER)
    return scorecard_rows.drop("kpi_dimension", "kpi_type", "frequency")


def publish_analysis_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyses, rebuild without the A/B rule, and return receipt exclusion reasons."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "analyses")
    previous_reason = F.col("reporting_reason").alias("former_reporting_reason")
    previous = analyses.publish_analyses(data, warehouse).select(
        "transaction_id", previous_reason
    )
    reinstatement.withdraw_exclusion(warehouse, "AB_CONFLICT")
    rebuilt = analyses.publish_analyses(data, warehouse)
    return rebuilt.join(
        materialize(previous.dropna(), "excluded"), "transaction_id", "left"
    ).select(
        "transaction_id",
        "store_id",
        "transaction_date",
        "former_reporting_reason",
        *(f"{analysis}_reason" for analysis in ANALYSIS_EXCLUSION_RULES),
    )


def switch_official_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store KPIs, switch the official GMV to line sums, and return the restatement."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "gmv")
    official_gmv.publish_store_kpis(data, warehouse)
    return official_gmv.switch_official_gmv(data.stores, warehouse, LINE_SUM)


def write_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table by date; return daily totals from only the last quarter's partitions."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "fact")
    fact = incremental.build_line_fact(data)
    star_schema.write_fact(
        fact, warehouse, name=incremental.LINE_FACT_TABLE, route=IN_PLACE
    )
    return views.daily_fact_totals(
        warehouse.read(incremental.LINE_FACT_TABLE, LAST_QUARTER)
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts from the feed and return the daily store report."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "marts")
    return marts.refresh_marts(data.feed, data, warehouse)


def merge_staged_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored receipts and return every receipt with its merge action."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "receipts")
    incremental.seed_receipts(data.receipts, warehouse)
    incremental.merge_receipts(data.feed, warehouse)
    return incremental.classify_merge_actions(
        warehouse.read(incremental.RECEIPT_TABLE), data.receipts
    )


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the line-level fact table and return that table."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "lines")
    incremental.seed_line_fact(data, warehouse)
    incremental.merge_lines(data.feed, warehouse)
    return warehouse.read(incremental.LINE_FACT_TABLE).select(
        "transaction_id",
        "item_id",
        "transaction_date",
        "store_id",
        "status",
        "total_amount",
        "quantity",
        "line_amount",
        "load_timestamp",
    )


def pseudonymize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return pseudonymized receipts for analysts, storing the id mapping separately."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "analysts")
    restricted_warehouse = create_temp_warehouse(spark, "restricted")
    return customers.publish_pseudonymous_receipts(
        data.receipts, warehouse, restricted_warehouse
    )


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the customer dimension and return it with new customers flagged."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "customers")
    restricted_warehouse = create_temp_warehouse(spark, "restricted")
    customers.seed_customers(data.receipts, warehouse, restricted_warehouse)
    before = warehouse.read(CUSTOMER_DIM_TABLE)
    customers.merge_customers(data.feed, warehouse, restricted_warehouse)
    return customers.diff_customer_dimension(before, warehouse.read(CUSTOMER_DIM_TABLE))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer sketches; return approximate counts by store, month, both and overall."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "sketches")
    return customers.publish_customer_counts(data.receipts, warehouse)


def reinstate_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged receipts, withdraw the pre-opening rule, and return those it excluded."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "exclusions")
    reinstatement.publish_flagged_receipts(data, warehouse)
    reinstated = reinstatement.withdraw_exclusion(warehouse, "PRE_OPENING")
    return reinstated[reinstatement.FLAGGED_RECEIPTS_TABLE].select(
        "transaction_id",
        "store_id",
        "transaction_date",
        "total_amount",
        "exclusion_reason",
        "is_excluded",
    )


def silent_store_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store monitor over the monitoring period and return its alerts."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "monitor")
    return store_monitor.monitor_stores(data.feed, data.stores, warehouse)


def loyalty_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases in June 2025 and return the scores with the actual outcomes."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "return_scores")
    return predictions.publish_return_scores(data.receipts, warehouse)


def weekly_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast GMV per store for four weeks of June 2025 and return it with the actual sales."""
    data, warehouse = _open_sources_and_warehouse(spark, data_dir, "forecast")
    return predictions.publish_forecast(data.receipts, warehouse)
