"""Valid-sale filters and daily aggregates shared by the reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import line_amount, total
from tillroll.policy import COMPLETED, EXCLUDED_STORES
from tillroll.sources.partitioning import join_headers


def is_valid_sale() -> Column:
    """Return whether a receipt is completed and has a positive amount."""
    return (F.col("total_amount") > 0) & (F.col("status") == COMPLETED)


def valid_sales(
    receipts: DataFrame, excluded_stores: Collection[str] = EXCLUDED_STORES
) -> DataFrame:
    """Return completed receipts with a positive amount, filtering out ``excluded_stores``."""
    sales = receipts.where(is_valid_sale())
    return (
        sales.where(~F.col("store_id").isin(*excluded_stores))
        if excluded_stores
        else sales
    )


def aggregate_daily_receipts(receipts: DataFrame) -> DataFrame:
    """Count ``receipts`` and ``card_receipts`` and sum ``total_amount`` by store and day.

    Rows are also grouped by status and amount sign, so filters such as :func:`valid_sales` work
    the same on the aggregates as on individual receipts.
    """
    sign = F.signum("total_amount").alias("sign")
    return receipts.groupBy("store_id", "transaction_date", "status", sign).agg(
        F.count("*").alias("receipts"),
        F.count_if("loyalty_card").alias("card_receipts"),
        F.sum("total_amount").alias("total_amount"),
    )


def sold_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the given receipts with their store, date, ``units`` and ``gmv``."""
    return join_headers(lines, sales).select(
        "transaction_id",
        "store_id",
        "transaction_date",
        "item_id",
        "was_on_promo",
        F.col("quantity").alias("units"),
        line_amount().alias("gmv"),
    )


def get_sold_fact_rows(fact: DataFrame) -> DataFrame:
    """Rename the fact measures to ``units`` and ``gmv`` to match :func:`sold_lines`."""
    return fact.withColumnsRenamed({"quantity": "units", "line_amount": "gmv"})


def _aggregate_by_item_day(df: DataFrame, units_col: str, gmv_col: str) -> DataFrame:
    return df.groupBy("store_id", "item_id", "transaction_date").agg(
        F.sum(units_col).alias("units"), total(gmv_col).alias("gmv")
    )


def daily_item_sales(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum ``units`` and ``gmv`` by store, item and day, without filtering on quantity."""
    return _aggregate_by_item_day(sold_lines(sales, lines), "units", "gmv")


def daily_fact_sales(fact: DataFrame) -> DataFrame:
    """Compute :func:`daily_item_sales` from denormalized fact rows, which need no header join."""
    return _aggregate_by_item_day(fact, "quantity", "line_amount")
