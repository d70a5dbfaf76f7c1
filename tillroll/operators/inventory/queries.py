"""Stock-out reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.inventory import likelihood, stockouts
from tillroll.operators.sales.valid import daily_item_sales, sold_lines, valid_sales
from tillroll.sources.tables import Sources, load_parquet_sources


def _get_daily_item_sales(sources: Sources) -> DataFrame:
    return daily_item_sales(valid_sales(sources.receipts), sources.lines)


def stockout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-item sales gaps of three or more days, sorted by lost GMV descending."""
    sources = load_parquet_sources(spark, data_dir)
    return stockouts.stockout_gaps(_get_daily_item_sales(sources), sources.products)


def probable_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps that are statistically significant given how often the store sells the item."""
    return likelihood.find_significant_gaps(
        _get_daily_item_sales(load_parquet_sources(spark, data_dir))
    )


def supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistically significant chain-wide sales gaps for vendor follow-up."""
    sources = load_parquet_sources(spark, data_dir)
    return likelihood.supply_gaps(
        sold_lines(valid_sales(sources.receipts), sources.lines), sources.products
    )


def stockout_loss_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by estimated sales lost to stock-outs."""
    sources = load_parquet_sources(spark, data_dir)
    gaps = stockouts.estimate_gap_lost_sales(_get_daily_item_sales(sources))
    return stockouts.stockout_loss_by_vendor(gaps, sources.products)


def open_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ongoing stock-outs as of the latest sale date across all stores."""
    sources = load_parquet_sources(spark, data_dir)
    latest_sale_date = (
        valid_sales(sources.receipts).select(F.max("transaction_date")).scalar()
    )
    return stockouts.open_stockouts(
        _get_daily_item_sales(sources), sources.products, latest_sale_date
    )


def stockouts_vs_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's gaps that remain after excluding days on which it sent no data."""
    sources = load_parquet_sources(spark, data_dir)
    return stockouts.stockouts_vs_outages(
        _get_daily_item_sales(sources), sources.receipts
    )
