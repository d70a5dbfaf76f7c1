"""Dimension tables.

All except ``dim_date`` have an unknown member (key -1), so every fact row has exactly one match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.customers import customer_key, is_identified
from tillroll.functions.keys import UNKNOWN_KEY, date_key, key_or_unknown, surrogate_key
from tillroll.operators.experiments.assignments import with_assignment_keys
from tillroll.operators.sales.valid import is_valid_sale
from tillroll.operators.star.privacy import pseudonymize
from tillroll.policy import ANONYMOUS_CUSTOMER, UNKNOWN_VENDOR


def _with_unknown_member(members: DataFrame, **values: object) -> DataFrame:
    """Append a row with key -1 in the first column and nulls for columns not set in ``values``."""
    values[members.columns[0]] = UNKNOWN_KEY
    row = [
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in members.schema
    ]
    return members.unionByName(
        members.sparkSession.range(1, numPartitions=1).select(*row)
    )


def with_surrogate_key(
    df: DataFrame, master: DataFrame, natural_key: str, key_col: str
) -> DataFrame:
    """Add the surrogate key as ``key_col``, using -1 if the natural key is not in ``master``."""
    lookup = master.select(natural_key, surrogate_key(natural_key).alias(key_col))
    return df.join(lookup, natural_key, "left").withColumn(
        key_col, key_or_unknown(key_col)
    )


def dim_date(receipts: DataFrame) -> DataFrame:
    """Build a gap-free date dimension from the first to the last ``transaction_date``."""
    day = F.col("full_date")
    date_range = receipts.agg(
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    return (
        date_range.select(
            "first", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
        )
        .select(F.date_add("first", "col").alias("full_date"))
        .select(
            date_key(day).alias("date_key"),
            day,
            F.dayofmonth(day).alias("day"),
            F.month(day).alias("month"),
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.weekofyear(day).alias("week_of_year"),
            (F.weekday(day) >= 5).alias("is_weekend"),
        )
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Build the store dimension, with an unknown member for unmatched store ids."""
    return _with_unknown_member(
        stores.select(surrogate_key("store_id").alias("store_key"), "*")
    )


def dim_vendor(vendors: DataFrame) -> DataFrame:
    """Build the vendor dimension, with an unknown member for products whose vendor is missing."""
    members = vendors.select(surrogate_key("vendor_id").alias("vendor_key"), "*")
    return _with_unknown_member(members, vendor_name=UNKNOWN_VENDOR)


def dim_product(products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Build the product dimension, with vendor keys and an unknown member for unmatched item ids.

    ``named_vendor_id`` preserves the source ``vendor_id``, even if it is missing from ``vendors``.
    """
    members = with_surrogate_key(products, vendors, "vendor_id", "vendor_key").select(
        surrogate_key("item_id").alias("product_key"),
        "item_id",
        "item_name",
        "brand",
        "category",
        "department",
        "cost",
        "vendor_key",
        (F.col("vendor_key") != UNKNOWN_KEY).alias("vendor_known"),
        F.col("vendor_id").alias("named_vendor_id"),
    )
    return _with_unknown_member(members, vendor_key=UNKNOWN_KEY, vendor_known=False)


def dim_promotion(promotions: DataFrame) -> DataFrame:
    """Return distinct store assignments and an unknown member for sales with no unique match."""
    return _with_unknown_member(with_assignment_keys(promotions))


def card_sale_date() -> Column:
    """Return the date of a valid loyalty card sale, else null. Only these sales start a cohort."""
    return F.when(F.col("loyalty_card") & is_valid_sale(), F.col("transaction_date"))


def get_first_card_sales(receipts: DataFrame) -> DataFrame:
    """Return each identified customer's first loyalty card sale date, or null if there is none."""
    identified = receipts.where(is_identified())
    return identified.groupBy("customer_id").agg(
        F.min(card_sale_date()).alias("first_tx_date")
    )


def with_customer_key(
    df: DataFrame, replacements: DataFrame | None = None
) -> DataFrame:
    """Derive ``customer_key`` from ``customer_hash``, unless a ``replacement_key`` overrides it."""
    if replacements is None:
        return df.withColumn("customer_key", customer_key())
    key = F.coalesce("replacement_key", customer_key()).alias("customer_key")
    return df.join(replacements, "customer_hash", "left").select(*df.columns, key)


def customer_members(
    customers: DataFrame, replacements: DataFrame | None = None
) -> DataFrame:
    """Build customer dimension rows from ``customer_hash`` and ``first_tx_date``."""
    return with_customer_key(customers, replacements).select(
        "customer_key",
        F.col("customer_hash").alias("customer_id"),
        F.lit(True).alias("is_identified"),
        "first_tx_date",
        month_start("first_tx_date").alias("cohort_month"),
    )


def with_anonymous_member(members: DataFrame) -> DataFrame:
    """Append the member referenced by all anonymous sales to :func:`customer_members` rows."""
    return _with_unknown_member(
        members, customer_id=ANONYMOUS_CUSTOMER, is_identified=False
    )


def dim_customer(receipts: DataFrame, salt: str = "") -> DataFrame:
    """Build the customer dimension with hashed ids and first loyalty card sale dates."""
    return with_anonymous_member(
        customer_members(pseudonymize(get_first_card_sales(receipts), salt))
    )
