"""Data-quality checks over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import union_all
from tillroll.operators.audit import (
    amounts,
    coverage,
    customers,
    duplicates,
    profile,
    resends,
)
from tillroll.operators.sales.valid import sold_lines, valid_sales
from tillroll.sources.tables import load_parquet_sources


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the six source tables."""
    return profile.table_profile(
        load_parquet_sources(spark, data_dir, inspect=True).all_stored()
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values for each column of the six source tables."""
    return profile.completeness(
        load_parquet_sources(spark, data_dir, inspect=True).all_stored()
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check join and merge keys for uniqueness."""
    sources = load_parquet_sources(spark, data_dir)
    return union_all(
        profile.key_uniqueness(name, sources.table(name), keys)
        for name, keys in profile.AUDITED_KEYS
    )


def lookalike_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate receipts, which differ only by ID and may inflate sales."""
    sources = load_parquet_sources(spark, data_dir)
    return duplicates.find_duplicate_receipts(sources.receipts, sources.lines)


def resent_receipt_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match re-uploaded journal receipts against the sales history and flag missing ones."""
    sources = load_parquet_sources(spark, data_dir)
    return resends.match_resent_receipts(
        sources.resent, sources.receipts, sources.lines
    )


def loyalty_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether missing customer IDs correspond to receipts without a loyalty card."""
    return customers.loyalty_consistency(load_parquet_sources(spark, data_dir).receipts)


def fill_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with blank customer IDs replaced by the anonymous placeholder."""
    return customers.fill_unknown_customer(
        load_parquet_sources(spark, data_dir).receipts
    )


def header_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales totals and receipt counts between headers and line items."""
    sources = load_parquet_sources(spark, data_dir)
    return amounts.header_line_totals(sources.receipts, sources.lines)


def header_line_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose header does not reconcile with their line items."""
    sources = load_parquet_sources(spark, data_dir)
    return amounts.header_line_mismatches(sources.receipts, sources.lines)


def mismatch_promo_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether discounts explain mismatches between header and line totals."""
    sources = load_parquet_sources(spark, data_dir)
    return amounts.mismatch_promo_breakdown(sources.receipts, sources.lines)


def promo_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether line prices already include promotional discounts."""
    sources = load_parquet_sources(spark, data_dir)
    sales_lines = sold_lines(valid_sales(sources.receipts), sources.lines)
    return amounts.promo_price_check(sales_lines, sources.products)


def invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-positive totals and prices, with any promotion that might explain them."""
    sources = load_parquet_sources(spark, data_dir)
    return amounts.invalid_amounts(sources.receipts, sources.lines)


def reconcile_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile GMV differences between reports for the same store and day."""
    sources = load_parquet_sources(spark, data_dir)
    return amounts.reconcile_gmv(
        sources.receipts, sources.lines, sources.stores, sources.promotions
    )


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with sales but no master record, or a master record but no sales."""
    sources = load_parquet_sources(spark, data_dir)
    return coverage.store_coverage(sources.receipts, sources.stores)


def orphan_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendors missing from the vendor master and the sales they account for."""
    sources = load_parquet_sources(spark, data_dir)
    return coverage.orphan_vendors(sources.products, sources.vendors, sources.lines)


def sales_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores have days with no receipts."""
    sources = load_parquet_sources(spark, data_dir)
    return coverage.sales_day_coverage(sources.receipts, sources.stores)


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing sales days to backfill, excluding those before a store's opening date."""
    sources = load_parquet_sources(spark, data_dir)
    return coverage.store_outages(sources.receipts, sources.stores)


def pre_opening_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with sales recorded before their opening date."""
    sources = load_parquet_sources(spark, data_dir)
    return coverage.pre_opening_sales(sources.receipts, sources.stores)
