"""Referential integrity and date coverage checks for receipts and products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import Period
from tillroll.functions.exact import line_amount, sum_or_zero
from tillroll.functions.logic import first_matching_label
from tillroll.policy import HISTORY_PERIOD


def store_coverage(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store id's receipt count and whether it is in the store master, sales or both."""
    receipt_counts = receipts.groupBy("store_id").agg(F.count("*").alias("receipts"))
    master_stores = stores.select("store_id", F.lit(True).alias("listed"))
    return receipt_counts.join(master_stores, "store_id", "full").select(
        "store_id",
        F.coalesce("receipts", F.lit(0)).alias("receipts"),
        F.when(F.isnull("listed"), "UNKNOWN_STORE")
        .when(F.isnull("receipts"), "NO_SALES")
        .otherwise("MATCHED")
        .alias("coverage"),
    )


def find_orphan_products(products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return products whose non-null ``vendor_id`` is missing from the vendor master."""
    return products.where(F.col("vendor_id").isNotNull()).join(
        vendors, "vendor_id", "left_anti"
    )


def orphan_vendors(
    products: DataFrame, vendors: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate orphan products and their sales by missing vendor and category."""
    item_sales = lines.groupBy("item_id").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("line_amount")
    )
    return (
        find_orphan_products(products, vendors)
        .join(item_sales, "item_id", "left")
        .groupBy("vendor_id", "category")
        .agg(
            F.count("*").alias("product_count"),
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
            sum_or_zero("line_amount").alias("line_amount"),
        )
    )


def sales_day_coverage(
    receipts: DataFrame, stores: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Count the days in ``period`` with at least one receipt, for each store in the master."""
    store_activity = (
        receipts.where(period.covers("transaction_date"))
        .groupBy("store_id")
        .agg(
            F.count_distinct("transaction_date").cast("int").alias("days"),
            F.min("transaction_date").alias("first_sale"),
            F.max("transaction_date").alias("last_sale"),
        )
    )
    selling_days = F.coalesce("days", F.lit(0))
    return stores.join(store_activity, "store_id", "left").select(
        "store_id",
        "opening_date",
        selling_days.alias("selling_days"),
        (period.days - selling_days).alias("missing_days"),
        "first_sale",
        "last_sale",
        (selling_days == period.days).alias("is_complete"),
    )


def store_outages(
    receipts: DataFrame, stores: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Find date gaps in ``period`` when a store in the master was open but had no receipts.

    A gap is LATE_START if it precedes the store's first receipt, INTERRUPTION if it falls between
    receipts, STOPPED if it reaches the end of the period, and NEVER_SOLD if it spans all open days.
    """
    sale_date = F.col("transaction_date")
    expected_starts = stores.select(
        "store_id", F.greatest("opening_date", F.lit(period.first)).alias("due")
    )
    reported_days = (
        receipts.where(period.covers(sale_date))
        .select("store_id", sale_date)
        .distinct()
        .join(expected_starts, "store_id")
        .where(sale_date >= F.col("due"))
    )
    # Add a sentinel row the day before the expected start, so every gap has a preceding row.
    sentinel_days = expected_starts.withColumn("transaction_date", F.date_sub("due", 1))
    is_leading_gap = sale_date < F.col("due")
    is_trailing_gap = F.isnull("resumed")
    gap_conditions = {
        "NEVER_SOLD": is_leading_gap & is_trailing_gap,
        "LATE_START": is_leading_gap,
        "STOPPED": is_trailing_gap,
        "INTERRUPTION": F.lit(True),
    }
    gap_end = F.coalesce(F.date_sub("resumed", 1), F.lit(period.last))
    return (
        reported_days.unionByName(sentinel_days)
        .withColumn(
            "resumed",
            F.lead(sale_date).over(Window.partitionBy("store_id").orderBy(sale_date)),
        )
        .select(
            "store_id",
            F.date_add(sale_date, 1).alias("first_day"),
            gap_end.alias("last_day"),
            F.datediff(gap_end, sale_date).alias("dark_days"),
            first_matching_label(gap_conditions).alias("kind"),
        )
        .where(F.col("dark_days") > 0)
    )


def find_pre_opening_receipts(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return receipts dated strictly before their store's ``opening_date``."""
    with_opening_date = receipts.join(
        stores.select("store_id", "opening_date"), "store_id"
    )
    return with_opening_date.where(F.col("transaction_date") < F.col("opening_date"))


def pre_opening_sales(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarise :func:`find_pre_opening_receipts` per store: count, amount and date range."""
    return (
        find_pre_opening_receipts(receipts, stores)
        .groupBy("store_id", "opening_date")
        .agg(
            F.count("*").alias("receipts"),
            sum_or_zero("total_amount").alias("amount"),
            F.min("transaction_date").alias("first_sale"),
            F.max("transaction_date").alias("last_sale"),
        )
    )
