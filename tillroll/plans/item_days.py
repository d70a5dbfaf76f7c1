"""Daily sales by store and item, an expensive aggregation shared by several reports and KPIs."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tillroll.concurrency import once
from tillroll.operators.sales.valid import (
    daily_fact_sales,
    daily_item_sales,
    valid_sales,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources


def lazy_daily_item_sales(
    data: Sources, excluded_stores: Collection[str], fact: DataFrame | None = None
) -> Callable[[], DataFrame]:
    """Return a memoized function that materializes valid daily item sales on its first call.

    If a stored ``fact`` is given, sales are read from it to avoid joining all lines to receipts.
    """

    @once
    def get_daily_item_sales() -> DataFrame:
        if fact is None:
            daily_sales = daily_item_sales(
                valid_sales(data.receipts, excluded_stores), data.lines
            )
        else:
            daily_sales = daily_fact_sales(valid_sales(fact, excluded_stores))
        return materialize(daily_sales, "item_days")

    return get_daily_item_sales
