"""Retention and spend of loyalty customers, by the month of their first purchase.

Receipts are aggregated to one row per customer and month before any window function, so a loyalty
card shared across the chain does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, calendar_months_between
from tillroll.functions.customers import is_loyalty_receipt
from tillroll.functions.exact import amount_or_zero, percent, ratio, rounded_ratio
from tillroll.operators.sales.valid import is_valid_sale


def loyalty_sales(receipts: DataFrame) -> DataFrame:
    """Return valid sales to identified loyalty customers across all stores."""
    return receipts.where(is_valid_sale() & is_loyalty_receipt())


def cohort_retention(
    purchases: DataFrame, offsets: Sequence[int] = (0, 1, 2, 3, 6)
) -> DataFrame:
    """Compute each cohort's retention and spend exactly N calendar months after acquisition.

    ``purchases`` is the output of :func:`loyalty_sales`. ``ticket_mes_N`` is the month's spend per
    active customer, not per receipt. Future months have 0% retention and a null ticket.
    """
    retention_cols, ticket_cols = [], []
    for offset in offsets:
        is_offset_month = calendar_months_between("month", "cohort_month") == offset
        active_count = F.count_if(is_offset_month)
        spend = F.sum(F.when(is_offset_month, F.col("spend")))
        retention_pct = rounded_ratio(active_count * 100, F.count_if("is_first"), 1)
        retention_cols.append(retention_pct.cast("double").alias(f"mes_{offset}_pct"))
        ticket_cols.append(
            rounded_ratio(spend, active_count, 2)
            .cast("double")
            .alias(f"ticket_mes_{offset}")
        )
    return (
        purchases.groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("is_first", F.col("month") == F.col("cohort_month"))
        .groupBy("cohort_month")
        .agg(F.count_if("is_first").alias("cohort_size"), *retention_cols, *ticket_cols)
        .orderBy("cohort_month")
    )


def cohort_value_by_format(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative spend per cohort, including inactive months.

    Cohorts are split by the store format of the customer's first purchase.
    """
    first_receipt = F.min(F.struct("transaction_date", "transaction_id", "store_id"))
    activity = (
        purchases.groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"), first_receipt.alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("customer_id")))
        .select(
            month_start("first.transaction_date").alias("cohort_month"),
            "first.store_id",
            calendar_months_between("month", "first.transaction_date").alias(
                "active_offset"
            ),
            "spend",
        )
        .join(stores, "store_id", "left")
        .groupBy("cohort_month", "format", "active_offset")
        .agg(F.count("*").alias("customers"), F.sum("spend").alias("spend"))
    )
    cohort_window = Window.partitionBy("cohort_month", "format").orderBy(
        "active_offset"
    )
    latest_purchase_date = purchases.select(F.max("transaction_date")).scalar()
    # Explode each active month to fill in the inactive months that follow it.
    last_offset = F.coalesce(
        F.col("next_offset") - 1,
        calendar_months_between("latest_purchase", "cohort_month"),
    )
    is_active = F.col("month_offset") == F.col("active_offset")
    active_customers = F.when(is_active, F.col("customers")).otherwise(0)
    return (
        activity.withColumns(
            {
                "cohort_size": F.first("customers").over(cohort_window),
                "spend_to_date": F.sum("spend").over(cohort_window),
                "next_offset": F.lead("active_offset").over(cohort_window),
                "latest_purchase": latest_purchase_date,
            }
        )
        .withColumn("month_offset", F.explode(F.sequence("active_offset", last_offset)))
        .select(
            "cohort_month",
            "format",
            "month_offset",
            "cohort_size",
            active_customers.alias("active_customers"),
            amount_or_zero(F.when(is_active, F.col("spend"))).alias("gmv"),
            percent(active_customers, "cohort_size").alias("retention_pct"),
            ratio("spend_to_date", "cohort_size").alias("cumulative_gmv_per_customer"),
        )
    )
