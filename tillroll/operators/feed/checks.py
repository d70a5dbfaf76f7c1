"""Row-level data quality checks from the audit, applied to the POS feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import amount, line_amount, sum_or_zero
from tillroll.functions.logic import all_matching_labels, first_matching_label, is_blank
from tillroll.operators.versions import arrival_order

# Reasons for rejecting a staged row from the fact table, in order of precedence.
STAGING_TESTS = (
    "NULL_QUANTITY",
    "NULL_UNIT_PRICE",
    "NULL_TOTAL_AMOUNT",
    "UNKNOWN_STORE",
    "UNKNOWN_ITEM",
)


def _join_master_tables(
    feed: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    store_lookup = stores.select(
        "store_id", "opening_date", F.lit(True).alias("store_listed")
    )
    item_lookup = products.select("item_id", F.lit(True).alias("item_listed"))
    return feed.join(store_lookup, "store_id", "left").join(
        item_lookup, "item_id", "left"
    )


def with_staging_failure_reason(
    staged: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reason``: the first staging test that a row fails, or null if it passes them all."""
    required_columns = (
        "quantity",
        "unit_price",
        "total_amount",
        "store_listed",
        "item_listed",
    )
    failures = {
        test: F.isnull(name)
        for test, name in zip(STAGING_TESTS, required_columns, strict=True)
    }
    return _join_master_tables(staged, stores, products).select(
        *staged.columns, first_matching_label(failures).alias("reason")
    )


def find_rule_violations(
    feed: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per feed row and violated audit rule, with its load timestamp."""
    rules = {
        "INVALID_AMOUNT": (F.col("total_amount") <= 0) | (F.col("unit_price") <= 0),
        "PRE_OPENING": F.col("transaction_date") < F.col("opening_date"),
        "UNKNOWN_STORE": F.isnull("store_listed"),
        "UNKNOWN_ITEM": F.isnull("item_listed"),
        "CARD_WITHOUT_ID": F.col("loyalty_card") & is_blank("customer_id"),
    }
    return _join_master_tables(feed, stores, products).select(
        "transaction_id",
        F.explode(all_matching_labels(rules)).alias("rule_name"),
        "load_timestamp",
    )


def unbalanced_receipts(current_rows: DataFrame) -> DataFrame:
    """Return receipts whose line amounts do not sum to the header total.

    Expects the latest row for each receipt item. Header fields come from the receipt's latest row.
    Rows with a null ``item_id`` do not count as lines.
    """
    header = F.max_by(
        F.struct("transaction_date", "store_id", "total_amount"), arrival_order()
    )
    return (
        current_rows.groupBy("transaction_id")
        .agg(
            header.alias("header"),
            F.count("item_id").alias("line_count"),
            sum_or_zero(F.when(F.col("item_id").isNotNull(), line_amount())).alias(
                "line_total"
            ),
        )
        .select("transaction_id", "header.*", "line_count", "line_total")
        .withColumn("difference", amount(F.col("total_amount") - F.col("line_total")))
        .where(F.col("difference") != 0)
    )
