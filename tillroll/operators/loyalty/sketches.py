"""Approximate customer counts from mergeable sketches of bounded size.

Each operator reads the receipts once and shuffles only sketches, never customer ids. All receipts
from identified loyalty customers are included, regardless of status or amount.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.customers import is_loyalty_receipt


def _get_loyalty_visits(receipts: DataFrame) -> DataFrame:
    return receipts.where(is_loyalty_receipt()).select(
        "store_id", month_start("transaction_date").alias("month_start"), "customer_id"
    )


def customer_sketches(receipts: DataFrame, log2_size: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and month, with the exact receipt count.

    Sketches contain no raw ids. At the default size, each takes up to 16 KB and has a relative
    error of about 0.8%.
    """
    return (
        _get_loyalty_visits(receipts)
        .groupBy("store_id", "month_start")
        .agg(
            F.count("*").alias("receipts"),
            F.hll_sketch_agg("customer_id", log2_size).alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a store and month cube of :func:`customer_sketches`."""
    return sketches.cube("store_id", "month_start").agg(
        F.sum("receipts").alias("receipts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def store_retention(receipts: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimate each store's month-over-month customer retention using theta sketches.

    The result is exact up to ``2 ** log2_size`` customers per store and month, and estimated from
    a sample above that.
    """
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    previous_count = F.theta_sketch_estimate("previous_sketch")
    retained_count = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "previous_sketch")
    )
    return (
        _get_loyalty_visits(receipts)
        .groupBy("store_id", "month_start")
        .agg(
            F.count("*").alias("receipts"),
            F.theta_sketch_agg("customer_id", log2_size).alias("sketch"),
        )
        .withColumns(
            {
                "previous_month": F.lag("month_start").over(store_window),
                "previous_sketch": F.lag("sketch").over(store_window),
            }
        )
        .where(F.col("previous_month") == F.add_months("month_start", -1))
        .select(
            "store_id",
            "month_start",
            "receipts",
            previous_count.alias("previous_active"),
            F.least(
                F.try_divide(retained_count * 100, previous_count), F.lit(100.0)
            ).alias("retention_pct"),
        )
    )


def find_heavy_hitter_customer_ids(
    receipts: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find ids on at least ``min_share`` of monthly loyalty receipts, e.g. shared or default cards.

    A frequent-items sketch estimates each id's share to within ``0.1 * min_share``. A threshold of
    ``0.9 * min_share`` therefore gives no false negatives, and no false positives with a true share
    below ``0.8 * min_share``.
    """
    max_candidates = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = math.ceil(40 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("customer_id"),
        F.lit(max_candidates),
        F.lit(max_items_tracked),
    )
    return (
        _get_loyalty_visits(receipts)
        .groupBy("month_start")
        .agg(F.count("*").alias("month_receipts"), top_k.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("customer_id", "receipts"))
        .where(F.col("receipts") >= 0.9 * min_share * F.col("month_receipts"))
        .select("month_start", "customer_id", "month_receipts", "receipts")
    )
