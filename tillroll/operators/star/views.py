"""Reporting views and aggregations over the fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.exact import total
from tillroll.functions.keys import UNKNOWN_KEY
from tillroll.operators.sales.official import LINE_SUM
from tillroll.operators.star.fact import narrow_fact, widen_fact
from tillroll.policy import ANONYMOUS_CUSTOMER, UNKNOWN_VENDOR

# Reporting views filter out excluded rows. They use Spark SQL so they can be stored in a catalog.
REPORTING_VIEWS = {
    # One row per receipt, to avoid double-counting the header total.
    "rpt_receipts": """
        SELECT transaction_id, transaction_date, store_id, status, total_amount AS gmv,
               count(*) AS item_count, sum(quantity) AS units, sum(line_amount) AS line_amount
        FROM {fact_transactions}
        WHERE NOT is_excluded
        GROUP BY transaction_id, transaction_date, store_id, status, total_amount
    """,
    # One row per item on a receipt, with its category and vendor.
    "rpt_lines": f"""
        SELECT transaction_id, fact.item_id, transaction_date, store_id, status, category,
               coalesce(vendor_name, '{UNKNOWN_VENDOR}') AS vendor_name,
               quantity, line_amount, was_on_promo
        FROM {{fact_transactions}} AS fact
        LEFT JOIN ({{dim_product}} LEFT JOIN {{dim_vendor}} USING (vendor_key)) USING (product_key)
        WHERE NOT is_excluded
    """,
}


def register_and_read_view(name: str, star: Mapping[str, DataFrame]) -> DataFrame:
    """Register a reporting view over the star schema as a temp view and return its DataFrame."""
    spark = star["fact_transactions"].sparkSession
    spark.sql(REPORTING_VIEWS[name], **star).createOrReplaceTempView(name)
    return spark.table(name)


def aggregate_fact_by_receipt(fact: DataFrame) -> DataFrame:
    """Return one row per receipt with its header, ``fact_rows`` count and total line amount."""
    header_cols = (
        "transaction_date",
        "store_id",
        "customer_key",
        "loyalty_card",
        "status",
    )
    return fact.groupBy(
        "transaction_id", *header_cols, "total_amount", "exclusion_reason"
    ).agg(F.count("*").alias("fact_rows"), total("line_amount").alias(LINE_SUM))


def with_customer_attributes(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add ``customer_hash`` and ``cohort_month``. Most rows are anonymous and bypass the join."""
    customers = dim_customer.select("customer_key", "customer_id", "cohort_month")
    is_anonymous = F.col("customer_key") == UNKNOWN_KEY
    identified_df = df.where(~is_anonymous).join(customers, "customer_key")
    anonymous_df = df.where(is_anonymous).withColumn(
        "customer_id", F.lit(ANONYMOUS_CUSTOMER)
    )
    combined_df = identified_df.unionByName(anonymous_df, allowMissingColumns=True)
    return combined_df.withColumnRenamed("customer_id", "customer_hash")


def denormalize_fact(star: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich all fact rows with store, product, customer and promotion attributes."""
    return (
        widen_fact(
            with_customer_attributes(
                narrow_fact(star["fact_transactions"]), star["dim_customer"]
            )
        )
        .join(star["dim_store"].select("store_key", "country"), "store_key")
        .join(star["dim_product"].select("product_key", "category"), "product_key")
        .join(star["dim_promotion"].select("promo_key", "promo_name"), "promo_key")
        .select(
            "transaction_id",
            "item_id",
            "transaction_date",
            "country",
            "category",
            "customer_hash",
            "cohort_month",
            "promo_name",
            "status",
            "total_amount",
            "quantity",
            "line_amount",
            "exclusion_reason",
        )
    )


def daily_store_report(fact: DataFrame, amount: Column | None = None) -> DataFrame:
    """Aggregate non-excluded fact rows by store and day, regardless of status.

    If a receipt's rows can have different header totals, the ``amount`` aggregate selects one.
    """
    return (
        fact.where(~F.col("is_excluded"))
        .groupBy("store_id", "transaction_date", "transaction_id")
        .agg(
            F.count("*").alias("fact_rows"),
            (F.max("total_amount") if amount is None else amount).alias("gmv"),
            F.sum("line_amount").alias("line_amount"),
        )
        .groupBy("store_id", "transaction_date")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("receipts"),
            total("gmv").alias("gmv"),
            total("line_amount").alias("line_amount"),
        )
    )


def monthly_cohort_sales(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate all fact rows by month, customer cohort and exclusion reason."""
    month = month_start("transaction_date").alias("month_start")
    identified_customer_key = F.nullif("customer_key", F.lit(UNKNOWN_KEY))
    return (
        with_customer_attributes(aggregate_fact_by_receipt(fact), dim_customer)
        .groupBy(month, "cohort_month", "exclusion_reason")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("*").alias("receipts"),
            F.count_distinct(identified_customer_key).alias("customers"),
            total("total_amount").alias("gmv"),
            total(LINE_SUM).alias("line_amount"),
        )
    )


def daily_fact_totals(fact: DataFrame) -> DataFrame:
    """Total the rows, receipts, units and line amount per date, regardless of status or flags."""
    return fact.groupBy("transaction_date").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.sum("quantity").alias("units"),
        total("line_amount").alias("line_amount"),
    )


def monthly_sales_mix(
    fact: DataFrame, dim_store: DataFrame, dim_product: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Aggregate all fact rows by month, store country, product category and vendor tier.

    Store and product attributes are broadcast, so only partial aggregates are shuffled.
    """
    month = month_start("transaction_date").alias("month_start")
    product_tiers = dim_product.join(dim_vendor, "vendor_key").select(
        "product_key", "category", "tier"
    )
    return (
        fact.join(F.broadcast(dim_store.select("store_key", "country")), "store_key")
        .join(F.broadcast(product_tiers), "product_key")
        .groupBy(month, "country", "category", "tier")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if("is_identified_customer").alias("identified_rows"),
            F.sum("quantity").alias("units"),
            total("line_amount").alias("line_amount"),
        )
    )
