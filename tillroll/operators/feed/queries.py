"""POS feed reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.feed import delays, settlement, volume
from tillroll.sources.tables import load_parquet_sources


def settled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day sales as of each noon refresh, excluding loads within the grace window."""
    return settlement.settled_sales(load_parquet_sources(spark, data_dir).feed)


def refresh_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales figures that changed after they were published."""
    return settlement.refresh_restatements(load_parquet_sources(spark, data_dir).feed)


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise receipt corrections per store: counts, changed fields and maximum delay."""
    sources = load_parquet_sources(spark, data_dir)
    return settlement.feed_corrections(sources.feed, sources.receipts)


def hourly_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's hourly receipt count with its baseline for that hour of the day."""
    sources = load_parquet_sources(spark, data_dir)
    return volume.hourly_volume_baseline(sources.feed, sources.stores)


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ingestion latency and count of receipts that miss the grace window."""
    return delays.feed_delay_profile(load_parquet_sources(spark, data_dir).feed)
