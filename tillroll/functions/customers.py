"""Column expressions for customer identification and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, to_column
from tillroll.functions.keys import UNKNOWN_KEY, surrogate_key
from tillroll.policy import ANONYMOUS_CUSTOMER


def is_identified(customer_id: ColumnOrName = "customer_id") -> Column:
    """Return whether a customer ID is not null, empty or the placeholder. Never returns null."""
    return to_column(customer_id).isNotNull() & ~to_column(customer_id).isin(
        "", ANONYMOUS_CUSTOMER
    )


def is_loyalty_receipt() -> Column:
    """Return whether a receipt has both a loyalty card and an identified customer."""
    return F.col("loyalty_card") & is_identified()


def customer_hash(customer_id: ColumnOrName = "customer_id", salt: str = "") -> Column:
    """Return the hex SHA-256 of a customer ID, or the unhashed placeholder if it is anonymous.

    Sequential IDs can be recovered from an unsalted hash by brute force. A secret ``salt``
    prevents that, but must be the same across all jobs whose tables are joined.
    """
    digest = F.sha2(F.concat(F.lit(salt), customer_id), 256)
    return F.when(is_identified(customer_id), digest).otherwise(ANONYMOUS_CUSTOMER)


def customer_key(hashed_id: ColumnOrName = "customer_hash") -> Column:
    """Return the surrogate key for a :func:`customer_hash`, or ``UNKNOWN_KEY`` if anonymous."""
    key = F.when(is_identified(hashed_id), surrogate_key(hashed_id)).otherwise(
        UNKNOWN_KEY
    )
    return key.cast("long")
