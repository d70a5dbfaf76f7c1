"""Sales and margin reports computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sales import margins, stores, valid
from tillroll.sources.tables import load_parquet_sources


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that the reports count as sales."""
    return valid.valid_sales(load_parquet_sources(spark, data_dir).receipts)


def comp_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mature stores by year-over-year sales growth within each format."""
    data = load_parquet_sources(spark, data_dir)
    return stores.comp_sales(valid.valid_sales(data.receipts), data.stores)


def comp_sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each mature store's growth into traffic and average ticket effects."""
    data = load_parquet_sources(spark, data_dir)
    return stores.comp_sales_breakdown(valid.valid_sales(data.receipts), data.stores)


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last quarter's sales per square metre and flag underperforming stores by format."""
    data = load_parquet_sources(spark, data_dir)
    return stores.store_productivity(valid.valid_sales(data.receipts), data.stores)


def gmv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals for drill-down from chain to store level."""
    data = load_parquet_sources(spark, data_dir)
    return stores.gmv_rollup(valid.valid_sales(data.receipts), data.stores)


def regional_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and week-over-week growth for the regional managers' dashboard page."""
    data = load_parquet_sources(spark, data_dir)
    return stores.regional_weekly_sales(valid.valid_sales(data.receipts), data.stores)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of receipt totals by format and month, for setting ticket targets."""
    data = load_parquet_sources(spark, data_dir)
    return stores.approx_ticket_quantiles(valid.valid_sales(data.receipts), data.stores)


def vendor_gmroi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin return on cost by vendor and category, lowest first."""
    data = load_parquet_sources(spark, data_dir)
    sold_lines = valid.sold_lines(valid.valid_sales(data.receipts), data.lines)
    return margins.vendor_gmroi(sold_lines, data.products, data.vendors)


def product_cost_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose recorded cost distorts the margin reports."""
    data = load_parquet_sources(spark, data_dir)
    sold_lines = valid.sold_lines(valid.valid_sales(data.receipts), data.lines)
    return margins.product_cost_check(sold_lines, data.products)
