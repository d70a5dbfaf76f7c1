"""The fact table: one row per receipt and item, with denormalized header columns.

Because ``total_amount`` is repeated, summing it directly counts a receipt once per item. Use the
reporting views or ``line_amount`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import line_amount, total
from tillroll.functions.keys import UNKNOWN_KEY, date_key, fact_key, surrogate_key
from tillroll.functions.logic import any_true, is_true
from tillroll.operators.experiments.assignments import with_promotion
from tillroll.operators.star.dimensions import with_customer_key, with_surrogate_key
from tillroll.operators.star.exclusions import EXCLUSION_RULES, with_exclusions
from tillroll.operators.star.privacy import pseudonymize
from tillroll.sources.partitioning import (
    ShuffleStrategy,
    estimate_num_tasks,
    join_headers,
)

FACT_COLUMNS = (
    "transaction_key",
    "transaction_id",
    "item_id",
    "transaction_date",
    "date_key",
    "store_key",
    "customer_key",
    "product_key",
    "promo_key",
    "quantity",
    "unit_price",
    "line_amount",
    "total_amount",
    "payment_method",
    "was_on_promo",
    "is_identified_customer",
    "status",
    "is_excluded",
    "exclusion_reason",
)

# Extra columns stored to identify unmatched stores, remove individual rules and compute KPIs.
TRACE_COLUMNS = ("store_id", "broken_rules", "loyalty_card")

ITEM_KEY = ["transaction_id", "item_id"]
ITEM_COLUMNS = (*ITEM_KEY, "quantity", "unit_price", "line_amount", "was_on_promo")


def receipt_items(
    lines: DataFrame, header_cols: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Aggregate lines to one row per receipt and item, combining repeated scans."""
    return lines.groupBy(*header_cols, "item_id").agg(
        F.sum("quantity").alias("quantity"),
        F.max("unit_price").alias("unit_price"),
        total(line_amount()).alias("line_amount"),
        any_true("was_on_promo").alias("was_on_promo"),
    )


def feed_to_items(feed: DataFrame) -> DataFrame:
    """Derive the :func:`receipt_items` measures for feed rows, which are already at that grain."""
    return feed.withColumns(
        {
            "quantity": F.col("quantity").cast("long"),
            "line_amount": line_amount(),
            "was_on_promo": is_true("was_on_promo"),
        }
    )


def headed_items(
    headers: DataFrame, lines: DataFrame, by_date: bool = False
) -> DataFrame:
    """Inner join :func:`receipt_items` to their headers, keeping all header columns.

    With ``by_date`` the result is range-partitioned for writing: each partition holds a short date
    range or part of a high-volume date. The aggregation reuses that shuffle. In this mode
    ``headers`` must not contain exact duplicate rows.
    """
    if not by_date:
        return join_headers(receipt_items(lines), headers)
    # Shuffle data compresses best with the header columns between item_id and the measures.
    measures = ("was_on_promo", "quantity", "unit_price")
    normalized = lines.withColumn("was_on_promo", is_true("was_on_promo"))
    joined = join_headers(
        normalized.select("item_id", "transaction_id", *measures), headers
    ).select("item_id", *headers.columns, *measures)
    partitioned = joined.repartitionByRange(
        estimate_num_tasks(lines), "transaction_date", *ITEM_KEY
    )
    return receipt_items(partitioned, headers.columns)


def _derived_columns() -> dict[str, Column]:
    return {
        "transaction_key": fact_key(*ITEM_KEY),
        "date_key": date_key("transaction_date"),
        "is_identified_customer": F.col("customer_key") != UNKNOWN_KEY,
    }


def narrow_fact(fact: DataFrame) -> DataFrame:
    """Drop derivable columns from fact rows, halving their shuffle size.

    Store and product keys are replaced by flags that distinguish known from unknown members. The
    line amount is kept only where it differs from quantity times price.
    """
    is_derivable = F.col("line_amount").eqNullSafe(line_amount())
    encoded_cols = {
        "is_listed_store": F.col("store_key") != UNKNOWN_KEY,
        "is_listed_item": F.col("product_key") != UNKNOWN_KEY,
        "is_plain_amount": is_derivable,
        "other_amount": F.when(~is_derivable, F.col("line_amount")),
    }
    derived_cols = (*_derived_columns(), "store_key", "product_key", "line_amount")
    return fact.withColumns(encoded_cols).drop(*derived_cols)


def widen_fact(narrow_df: DataFrame) -> DataFrame:
    """Restore the columns dropped by :func:`narrow_fact`. Any extra columns are placed last."""

    def restore_key(natural_key: str, flag_col: str) -> Column:
        return F.when(F.col(flag_col), surrogate_key(natural_key)).otherwise(
            UNKNOWN_KEY
        )

    amount = F.when(F.col("is_plain_amount"), line_amount()).otherwise(
        F.col("other_amount")
    )
    wide_df = narrow_df.withColumns(
        {
            **_derived_columns(),
            "store_key": restore_key("store_id", "is_listed_store"),
            "product_key": restore_key("item_id", "is_listed_item"),
            "line_amount": amount,
        }
    ).drop("is_listed_store", "is_listed_item", "is_plain_amount", "other_amount")
    fact_cols = (*FACT_COLUMNS, *TRACE_COLUMNS)
    return wide_df.select(
        *fact_cols, *(name for name in wide_df.columns if name not in fact_cols)
    )


NARROW_FACT_SHUFFLE = ShuffleStrategy(narrow_fact, widen_fact)


def build_fact_rows(
    items: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    rules: Sequence[str] = EXCLUSION_RULES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from items that already have header columns and ``customer_key``.

    All other keys and the audit flags are recomputed using the master tables, replacing any
    existing values. ``also`` lists extra columns to pass through.
    """
    base_df = items.drop("store_key", "product_key", "promo_key", "broken_rules")
    flagged = with_exclusions(with_promotion(base_df, promotions), stores, rules)
    keyed = with_surrogate_key(flagged, stores, "store_id", "store_key")
    keyed = with_surrogate_key(keyed, products, "item_id", "product_key").withColumns(
        _derived_columns()
    )
    return keyed.select(*FACT_COLUMNS, *TRACE_COLUMNS, *also)


def fact_transactions(
    receipts: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    salt: str = "",
    rules: Sequence[str] = EXCLUSION_RULES,
    replacements: DataFrame | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Build fact rows for all receipts with lines, regardless of status, and flag exclusions.

    ``by_date`` partitions the rows as in :func:`headed_items`. Products are then broadcast, since
    a shuffle by item would lose the date partitioning.
    """
    headers = with_customer_key(pseudonymize(receipts, salt), replacements).drop(
        "customer_hash"
    )
    products = F.broadcast(products) if by_date else products
    return build_fact_rows(
        headed_items(headers, lines, by_date), stores, products, promotions, rules
    )
