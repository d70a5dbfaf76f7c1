"""Selection of the official GMV definition: receipt header total or sum of line amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import line_amount, total
from tillroll.sources.partitioning import hint_sort_merge

HEADER_TOTAL, LINE_SUM = GMV_DEFINITIONS = ("total_amount", "line_sum")


def validate_gmv_definition(definition: str) -> None:
    """Raise ``ValueError`` if ``definition`` is not in ``GMV_DEFINITIONS``."""
    if definition not in GMV_DEFINITIONS:
        raise ValueError(
            f"unknown GMV {definition!r}; choose from {', '.join(GMV_DEFINITIONS)}"
        )


def with_line_sum(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_sum``, the sum of each receipt's line amounts, or null if it has none."""
    line_sums = lines.groupBy("transaction_id").agg(
        total(line_amount()).alias(LINE_SUM)
    )
    return hint_sort_merge(receipts).join(line_sums, "transaction_id", "left")


def with_official_amount(receipts: DataFrame, definition: str) -> DataFrame:
    """Overwrite ``total_amount`` with the official GMV, so filters and aggregations both use it."""
    validate_gmv_definition(definition)
    return receipts.withColumn(HEADER_TOTAL, F.col(definition))
