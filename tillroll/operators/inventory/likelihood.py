"""Significance tests that separate stock-outs from the normal sales gaps of slow-moving items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import amount, rounded_ratio
from tillroll.policy import MIN_GAP_DAYS
from tillroll.sources.scratch import materialize

MAX_FALSE_ALARM_RATE = 0.05


def find_significant_gaps(
    daily_sales: DataFrame,
    outlet: Sequence[str] = ("store_id",),
    min_gap_days: int = MIN_GAP_DAYS,
    max_false_alarm: float = MAX_FALSE_ALARM_RATE,
) -> DataFrame:
    """Find sales gaps that are statistically significant given an item's sales frequency.

    ``daily_sales`` holds ``gmv`` per item, ``outlet`` and selling day. All day counts, including
    gap lengths, use only days on which the outlet had sales. ``chance`` is an upper bound on the
    probability of a gap this long anywhere in the series, assuming the selling days between the
    first and last are randomly distributed. A Bonferroni correction for the number of series keeps
    the family-wise error rate below ``max_false_alarm``. Lost GMV is estimated from the mean of all
    days outside the gap.
    """
    daily_sales = materialize(daily_sales, "selling_days")
    day = F.col("transaction_date")
    series_keys = ["item_id", *outlet]
    day_index = F.col("trading_day")
    series_count = max(daily_sales.select(*series_keys).distinct().count(), 1)
    calendar = daily_sales.select(*outlet, day).distinct()
    row_number = F.row_number().over(Window.partitionBy(*outlet).orderBy(day))
    calendar = materialize(
        calendar.withColumn("trading_day", row_number), "trading_days"
    )

    series_window = Window.partitionBy(*series_keys).orderBy(day)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = F.col("gap_days")
    span = F.col("span")
    selling_days = F.col("selling_days")
    # Two bounds: no interior selling day falls in the gap, and no gap day is a selling day.
    interior_days = selling_days - 2
    bounds = (
        F.pow(1 - F.try_divide(a, span - 2), b)
        for a, b in ((gap, interior_days), (interior_days, gap))
    )
    p_value_bound = (selling_days - 1) * F.least(*bounds)
    return (
        daily_sales.join(calendar, [*outlet, "transaction_date"])
        .select(
            *series_keys,
            day.alias("gap_start"),
            F.lead(day).over(series_window).alias("gap_end"),
            (F.lead(day_index).over(series_window) - day_index - 1).alias("gap_days"),
            F.count("*").over(full_window).alias("selling_days"),
            (
                F.max(day_index).over(full_window)
                - F.min(day_index).over(full_window)
                + 1
            ).alias("span"),
            F.sum("gmv").over(full_window).alias("gmv"),
        )
        .where((gap >= min_gap_days) & (p_value_bound * series_count < max_false_alarm))
        .select(
            *series_keys,
            "gap_start",
            "gap_end",
            gap,
            selling_days,
            p_value_bound.alias("chance"),
            amount(rounded_ratio(F.col("gmv") * gap, span - gap, 2)).alias("lost_gmv"),
        )
    )


def supply_gaps(
    sales_lines: DataFrame,
    products: DataFrame,
    max_false_alarm: float = MAX_FALSE_ALARM_RATE,
) -> DataFrame:
    """Find chain-wide sales gaps, which suggest a vendor supply issue.

    Only items in the product master are returned. See :func:`find_significant_gaps`.
    """
    daily_sales = sales_lines.groupBy("item_id", "transaction_date").agg(
        F.sum("gmv").alias("gmv")
    )
    gaps = find_significant_gaps(
        daily_sales, outlet=(), max_false_alarm=max_false_alarm
    )
    return gaps.join(products.select("item_id", "vendor_id"), "item_id")
