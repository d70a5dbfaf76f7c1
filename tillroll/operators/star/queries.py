"""Star schema tables computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.star import dimensions, exclusions, fact, views
from tillroll.sources.tables import Sources, load_parquet_sources


def _build_fact(data: Sources) -> DataFrame:
    return fact.fact_transactions(
        data.receipts, data.lines, data.stores, data.products, data.promotions
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the sales history."""
    return dimensions.dim_date(load_parquet_sources(spark, data_dir).receipts)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension."""
    return dimensions.dim_store(load_parquet_sources(spark, data_dir).stores)


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension."""
    return dimensions.dim_vendor(load_parquet_sources(spark, data_dir).vendors)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, in which every product references a ``dim_vendor`` row."""
    data = load_parquet_sources(spark, data_dir)
    return dimensions.dim_product(data.products, data.vendors).drop("named_vendor_id")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from receipts, with pseudonymized ids."""
    return dimensions.dim_customer(load_parquet_sources(spark, data_dir).receipts)


def dim_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promotion dimension."""
    return dimensions.dim_promotion(load_parquet_sources(spark, data_dir).promotions)


def flag_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every receipt with its audit exclusion flag and reason."""
    data = load_parquet_sources(spark, data_dir)
    receipts = data.receipts.select(
        "transaction_id", "transaction_date", "store_id", "total_amount"
    )
    return exclusions.flag_exclusions(receipts, data.stores, data.promotions).drop(
        "broken_rules"
    )


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize excluded receipt counts and amounts by store and reason."""
    return exclusions.exclusion_impact(flag_exclusions(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per receipt and item, with keys, measures and audit flags."""
    return _build_fact(load_parquet_sources(spark, data_dir)).select(*fact.FACT_COLUMNS)


def rpt_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``rpt_receipts`` view, where GMV can be summed without double counting."""
    data = load_parquet_sources(spark, data_dir)
    # This view joins no dimensions, so the fact rows do not need surrogate keys.
    flagged = exclusions.flag_exclusions(data.receipts, data.stores, data.promotions)
    tables = {"fact_transactions": fact.headed_items(flagged, data.lines)}
    return views.register_and_read_view("rpt_receipts", tables)


def rpt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``rpt_lines`` view, used to report sales by category and vendor."""
    data = load_parquet_sources(spark, data_dir)
    tables = {
        "fact_transactions": _build_fact(data),
        "dim_product": dimensions.dim_product(data.products, data.vendors),
        "dim_vendor": dimensions.dim_vendor(data.vendors),
    }
    return views.register_and_read_view("rpt_lines", tables)
