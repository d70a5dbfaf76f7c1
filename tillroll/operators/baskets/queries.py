"""Basket analysis over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.baskets import affinity, uplift
from tillroll.operators.sales.valid import valid_sales
from tillroll.sources.tables import load_parquet_sources


def promo_basket_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales uplift per category for baskets containing a promoted item."""
    sources = load_parquet_sources(spark, data_dir)
    return uplift.promo_basket_uplift(
        valid_sales(sources.receipts), sources.lines, sources.products
    )


def promo_uplift_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value of promo and non-promo baskets with the same line count."""
    sources = load_parquet_sources(spark, data_dir)
    return uplift.uplift_by_basket_size(valid_sales(sources.receipts), sources.lines)


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased item pairs with their basket counts, promo counts and lift."""
    sources = load_parquet_sources(spark, data_dir)
    return affinity.item_pairs(valid_sales(sources.receipts), sources.lines)


def frequent_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that are candidates for product bundles."""
    sources = load_parquet_sources(spark, data_dir)
    return affinity.frequent_itemsets(valid_sales(sources.receipts), sources.lines)
