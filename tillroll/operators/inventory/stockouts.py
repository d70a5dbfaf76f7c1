"""Sales gap detection and lost sales estimates per store and item.

The operators take ``daily_sales``, the output of ``daily_item_sales``. It has one row per store,
item and day, so each store-item window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.exact import amount, small_sample_mean, sum_or_zero
from tillroll.policy import LOOKBACK_DAYS, MIN_GAP_DAYS
from tillroll.sources.scratch import materialize


def store_item_window() -> WindowSpec:
    """Return a store-item window ordered by ``day_number``, which :func:`with_next_gap` adds."""
    return Window.partitionBy("item_id", "store_id").orderBy("day_number")


def with_next_gap(daily_sales: DataFrame) -> DataFrame:
    """Add ``gap_end``, the next selling day, and ``gap_days``, the zero-sales days until then."""
    return (
        daily_sales.withColumn(
            "day_number", F.unix_date("transaction_date").cast("long")
        )
        .withColumn("gap_end", F.lead("transaction_date").over(store_item_window()))
        .withColumn("gap_days", F.datediff("gap_end", "transaction_date") - 1)
    )


def _rolling_total(aggregate: Column, lookback_days: int) -> Column:
    """Compute a rolling sum or count as the difference of two running totals.

    Spark recomputes a sliding frame for every row; a running total needs one addition per row.
    """
    start = Window.unboundedPreceding
    running_total = aggregate.over(
        store_item_window().rowsBetween(start, Window.currentRow)
    )
    total_before_lookback = aggregate.over(
        store_item_window().rangeBetween(start, -lookback_days - 1)
    )
    return running_total - F.coalesce(total_before_lookback, F.lit(0))


def estimate_gap_lost_sales(
    daily_sales: DataFrame,
    min_gap_days: int = MIN_GAP_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Estimate lost sales for gaps of at least ``min_gap_days`` between two selling days.

    ``gap_start`` and ``gap_end`` are the selling days on either side of the gap. Lost GMV is the
    gap length times the mean GMV per selling day over ``gap_start`` and the ``lookback_days``
    before it. The mean excludes zero-sales days, so it is an upper bound for slow-moving items.
    """

    def rolling_mean(measure: str) -> Column:
        return small_sample_mean(f"{measure}_sum", f"{measure}_days")

    rolling_totals = {}
    for measure in ("units", "gmv"):
        rolling_totals[f"{measure}_sum"] = _rolling_total(F.sum(measure), lookback_days)
        rolling_totals[f"{measure}_days"] = _rolling_total(
            F.count(measure), lookback_days
        )
    return (
        with_next_gap(daily_sales)
        .withColumns(rolling_totals)
        .where(F.col("gap_days") >= min_gap_days)
        .select(
            "store_id",
            "item_id",
            F.col("transaction_date").alias("gap_start"),
            "gap_end",
            "gap_days",
            rolling_mean("units").cast("double").alias("avg_daily_units"),
            rolling_mean("gmv").alias("avg_daily_gmv"),
        )
        .withColumn("lost_gmv", amount(F.col("avg_daily_gmv") * F.col("gap_days")))
    )


def stockout_gaps(
    daily_sales: DataFrame,
    products: DataFrame,
    min_gap_days: int = MIN_GAP_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return closed gaps for items in the product master, sorted by lost GMV descending.

    See :func:`estimate_gap_lost_sales`.
    """
    return (
        estimate_gap_lost_sales(daily_sales, min_gap_days, lookback_days)
        # The sort reads its input twice, first to sample it. Rebalance so the windows run once.
        .hint("rebalance")
        .join(products, "item_id")
        .select(
            "store_id",
            "item_id",
            "item_name",
            "category",
            "gap_start",
            "gap_end",
            "gap_days",
            "avg_daily_units",
            "avg_daily_gmv",
            F.col("lost_gmv").alias("gmv_estimado_perdido"),
        )
        .orderBy(F.desc("gmv_estimado_perdido"), "store_id", "item_id", "gap_start")
    )


def stockout_loss_by_vendor(gaps: DataFrame, products: DataFrame) -> DataFrame:
    """Rank vendors by total lost GMV, given the output of :func:`estimate_gap_lost_sales`."""
    item_totals = gaps.groupBy("item_id").agg(
        F.count("*").alias("gaps"),
        F.sum("gap_days").alias("gap_days"),
        F.sum("lost_gmv").alias("lost_gmv"),
    )
    return (
        item_totals.join(products, "item_id")
        .groupBy("vendor_id")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.sum("gap_days").alias("gap_days"),
            sum_or_zero("lost_gmv").alias("lost_gmv"),
        )
        .withColumn("loss_rank", F.rank().over(Window.orderBy(F.desc("lost_gmv"))))
    )


def open_stockouts(
    daily_sales: DataFrame,
    products: DataFrame,
    report_date: Column,
    min_gap_days: int = MIN_GAP_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return items that a store last sold at least ``min_gap_days`` before ``report_date``.

    Only items in the product master are returned.
    """
    last_sale_date = F.max("transaction_date").over(
        Window.partitionBy("item_id", "store_id")
    )
    return (
        daily_sales.withColumn("last_sale", last_sale_date)
        .withColumn("open_days", F.datediff(report_date, "last_sale"))
        .where(F.col("open_days") >= min_gap_days)
        .where(F.datediff("last_sale", "transaction_date") <= lookback_days)
        .groupBy("store_id", "item_id", "last_sale", "open_days")
        .agg(
            F.count("*").cast("int").alias("selling_days"),
            small_sample_mean(F.sum("gmv"), F.count("gmv")).alias("avg_daily_gmv"),
        )
        .join(products, "item_id", "left_semi")
        .select(
            "store_id",
            "item_id",
            "last_sale",
            "open_days",
            "selling_days",
            "avg_daily_gmv",
        )
        .withColumn("lost_gmv", amount(F.col("avg_daily_gmv") * F.col("open_days")))
    )


def stockouts_vs_outages(
    daily_sales: DataFrame, receipts: DataFrame, min_gap_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Count gap days that overlap outages (days with no receipts), per store and month.

    A gap is confirmed if the store was trading on at least ``min_gap_days`` of its days. Trading
    days are indexed per store, so the count within a gap comes from subtracting two indices.
    """
    trading_days = (
        receipts.select("store_id", "transaction_date")
        .distinct()
        .withColumn(
            "trading_day",
            F.row_number().over(
                Window.partitionBy("store_id").orderBy("transaction_date")
            ),
        )
    )
    gap_trading_days = (
        F.lead("trading_day").over(store_item_window()) - F.col("trading_day") - 1
    )
    # Materialize the calendar so Spark knows it is small and avoids shuffling ``daily_sales``.
    calendar = materialize(trading_days, "trading_days")
    indexed_sales = daily_sales.join(calendar, ["store_id", "transaction_date"])
    return (
        with_next_gap(indexed_sales)
        .withColumn("traded", gap_trading_days)
        .where(F.col("gap_days") >= min_gap_days)
        .groupBy("store_id", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("gaps"),
            F.sum("gap_days").alias("gap_days"),
            F.sum(F.col("gap_days") - F.col("traded")).alias("dark_gap_days"),
            F.count_if(F.col("traded") >= min_gap_days).alias("confirmed_gaps"),
        )
    )
