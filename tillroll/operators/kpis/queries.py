"""KPI reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.kpis import customers, floor_area, stores, vendors
from tillroll.operators.sales.valid import (
    daily_item_sales,
    aggregate_daily_receipts,
    sold_lines,
    valid_sales,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import load_parquet_sources


def kpi_gmv_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per square metre, which makes stores of different sizes comparable."""
    sources = load_parquet_sources(spark, data_dir)
    return stores.gmv_per_sqm(valid_sales(sources.receipts), sources.stores)


def density_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute a halving of weekly store sales to data loss, lower traffic or smaller tickets."""
    sources = load_parquet_sources(spark, data_dir)
    daily_receipts = materialize(
        aggregate_daily_receipts(valid_sales(sources.receipts)), "takings"
    )
    return stores.density_drop_causes(daily_receipts, sources.stores)


def density_by_dated_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per square metre, restated using point-in-time floor area."""
    sources = load_parquet_sources(spark, data_dir)
    return floor_area.density_by_dated_area(
        valid_sales(sources.receipts), sources.stores, sources.sizes
    )


def kpi_comp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-on-year comparable-store sales growth, by month and by quarter."""
    sources = load_parquet_sources(spark, data_dir)
    return stores.comp_growth(valid_sales(sources.receipts), sources.stores)


def kpi_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly stock-out rate of each store's assortment, inferred from sales."""
    sources = load_parquet_sources(spark, data_dir)
    return stores.stockout_rate(
        daily_item_sales(valid_sales(sources.receipts), sources.lines)
    )


def kpi_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's average spend per receipt, by day and by week."""
    sources = load_parquet_sources(spark, data_dir)
    return customers.average_ticket(
        aggregate_daily_receipts(sources.receipts), sources.stores
    )


def kpi_loyalty_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain's month-on-month loyalty customer retention rate."""
    return customers.loyalty_retention(load_parquet_sources(spark, data_dir).receipts)


def kpi_loyalty_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of receipts with a loyalty card at chain, format and store level."""
    sources = load_parquet_sources(spark, data_dir)
    return customers.loyalty_penetration(
        aggregate_daily_receipts(sources.receipts), sources.stores
    )


def kpi_vendor_gmroi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's quarterly GMROI (return on cost) and whether its terms need review."""
    sources = load_parquet_sources(spark, data_dir)
    sales_lines = sold_lines(valid_sales(sources.receipts), sources.lines)
    return vendors.vendor_gmroi(sales_lines, sources.products, sources.vendors)


def kpi_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly margin and whether it is within its target range."""
    sources = load_parquet_sources(spark, data_dir)
    sales_lines = sold_lines(valid_sales(sources.receipts), sources.lines)
    return vendors.category_margin(sales_lines, sources.products)
