"""Loyalty reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.loyalty import cohorts, sketches
from tillroll.sources.tables import load_parquet_sources


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new loyalty customers."""
    receipts = load_parquet_sources(spark, data_dir).receipts
    return cohorts.cohort_retention(cohorts.loyalty_sales(receipts))


def cohort_value_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative customer value by cohort and acquisition store format."""
    sources = load_parquet_sources(spark, data_dir)
    return cohorts.cohort_value_by_format(
        cohorts.loyalty_sales(sources.receipts), sources.stores
    )


def approx_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's month-over-month retention from sketches instead of customer lists."""
    return sketches.store_retention(load_parquet_sources(spark, data_dir).receipts)


def approx_collapsed_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids with too many receipts in a month to belong to one person."""
    return sketches.find_heavy_hitter_customer_ids(
        load_parquet_sources(spark, data_dir).receipts
    )
