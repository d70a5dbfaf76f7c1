"""Data-quality checks and handling for missing customer IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import percent
from tillroll.functions.logic import is_blank, is_true
from tillroll.policy import ANONYMOUS_CUSTOMER


def loyalty_consistency(receipts: DataFrame) -> DataFrame:
    """Count receipts by loyalty card flag and whether the customer ID is blank.

    A receipt should have a customer ID if and only if a loyalty card was used.
    """
    # The unpartitioned window is safe because the aggregate has at most six rows.
    total_receipts = F.sum("receipts").over(Window.partitionBy())
    return (
        receipts.groupBy("loyalty_card", is_blank("customer_id").alias("id_blank"))
        .agg(F.count("*").alias("receipts"))
        .withColumns(
            {
                "share_pct": percent("receipts", total_receipts),
                "consistent": is_true(F.col("loyalty_card") != F.col("id_blank")),
            }
        )
    )


def fill_unknown_customer(
    receipts: DataFrame, placeholder: str = ANONYMOUS_CUSTOMER
) -> DataFrame:
    """Fill blank customer IDs with ``placeholder``, flagging filled rows and ID collisions."""
    is_id_blank = is_blank("customer_id")
    return receipts.withColumns(
        {
            "customer_id": F.when(is_id_blank, placeholder).otherwise(
                F.col("customer_id")
            ),
            "was_filled": is_id_blank,
            "placeholder_clash": F.col("customer_id").eqNullSafe(placeholder),
        }
    )
