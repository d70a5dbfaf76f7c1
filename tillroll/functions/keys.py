"""Surrogate keys.

Keys are derived deterministically from the natural key. They are stable across reloads, and fact
rows can compute them without a global sequence or a join to a large dimension.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName

UNKNOWN_KEY = -1


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Hash a string key to a non-negative 63-bit value that cannot collide with ``UNKNOWN_KEY``."""
    return F.shiftrightunsigned(F.xxhash64(natural_key), 1)


def row_key(*columns: str) -> Column:
    """Build a null-safe surrogate key from multiple columns."""
    return surrogate_key(F.to_json(F.struct(*columns)))


def key_or_unknown(key: ColumnOrName) -> Column:
    """Return the key, falling back to the unknown member's key if a lookup found no match."""
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def fact_key(transaction_id: ColumnOrName, item_id: ColumnOrName) -> Column:
    """Build a receipt item's composite key. The length prefix keeps it unique for arbitrary ids."""
    return F.concat_ws(
        ":", F.length(transaction_id).cast("string"), transaction_id, item_id
    )
