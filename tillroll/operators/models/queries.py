"""Models fitted on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.loyalty.cohorts import loyalty_sales
from tillroll.operators.models import baseline, regressions, segments
from tillroll.operators.sales.valid import sold_lines, valid_sales
from tillroll.sources.tables import load_parquet_sources


def robust_daily_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected receipt count per store and weekday, excluding outliers."""
    return baseline.robust_daily_volume(load_parquet_sources(spark, data_dir).receipts)


def promo_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the promotional uplift in units sold for each category."""
    sources = load_parquet_sources(spark, data_dir)
    sales_lines = sold_lines(valid_sales(sources.receipts), sources.lines)
    return regressions.promo_response(sales_lines, sources.products)


def retention_gmv_lead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a store's monthly retention predicts its GMV growth the following month."""
    sources = load_parquet_sources(spark, data_dir)
    return regressions.retention_gmv_lead(valid_sales(sources.receipts), sources.stores)


def loyalty_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loyalty customers into five segments for campaign targeting."""
    return segments.customer_segments(
        loyalty_sales(load_parquet_sources(spark, data_dir).receipts)
    )
