"""Detect potential duplicate receipts recorded under different transaction IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import is_identified
from tillroll.functions.exact import amount
from tillroll.functions.keys import row_key
from tillroll.sources.partitioning import hint_sort_merge
from tillroll.sources.schemas import TRANSACTION_ITEMS_SCHEMA, RECEIPTS_SCHEMA
from tillroll.sources.scratch import materialize


def find_duplicate_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return receipts whose header and line items match another receipt's, ignoring the ID.

    ``first_id`` identifies the duplicate group and ``copies`` is its size. The key uniqueness check
    cannot detect these duplicates. Anonymous single-item receipts can match by coincidence; an
    identified customer or a large basket makes a true duplicate likely. ``excess_amount`` is the
    amount that each additional copy adds to GMV.

    Baskets are compared by the sum of their line hashes, which is order-independent and avoids
    collecting the lines.
    """
    line_hash = row_key(*TRANSACTION_ITEMS_SCHEMA.names[1:]).cast("decimal(28,0)")
    baskets = lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"), F.sum(line_hash).alias("contents")
    )
    fingerprint = F.struct("contents", "line_count", *RECEIPTS_SCHEMA.names[1:]).alias(
        "likeness"
    )
    fingerprinted = baskets.join(hint_sort_merge(receipts), "transaction_id")
    fingerprinted = materialize(
        fingerprinted.select("transaction_id", fingerprint), "likenesses"
    )
    groups = fingerprinted.groupBy("likeness").agg(
        F.min("transaction_id").alias("first_id"), F.count("*").alias("copies")
    )
    is_first = F.col("transaction_id") == F.col("first_id")
    return (
        fingerprinted.join(
            materialize(groups.where(F.col("copies") > 1), "lookalikes"), "likeness"
        )
        .select("transaction_id", "first_id", "copies", "likeness.*")
        .select(
            "transaction_id",
            "first_id",
            "copies",
            "store_id",
            "transaction_date",
            is_identified().alias("is_identified_customer"),
            "line_count",
            amount(F.when(is_first, 0).otherwise(F.col("total_amount"))).alias(
                "excess_amount"
            ),
        )
    )
