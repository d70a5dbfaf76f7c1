"""Vendor performance KPIs: GMROI and gross margin. Alerts suggest incorrect cost data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, quarter_start
from tillroll.functions.exact import (
    compare_percent,
    compare_ratio,
    percent,
    ratio,
    total,
)
from tillroll.functions.logic import switch_on_value, is_true
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets, target_status
from tillroll.operators.sales.margins import aggregate_item_costs, with_vendor_name


def _aggregate_sales_and_cost(
    item_sales: DataFrame, products: DataFrame, period_start: Column, group_col: str
) -> DataFrame:
    return (
        aggregate_item_costs(item_sales, products, period_start.alias("period_start"))
        .groupBy("period_start", group_col)
        .agg(total("gmv").alias("gmv"), total("total_cost").alias("total_cost"))
        .withColumn("margin", F.col("gmv") - F.col("total_cost"))
    )


def vendor_gmroi(
    item_sales: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    targets: KpiTargets = DEFAULT_TARGETS,
) -> DataFrame:
    """Compute each vendor's quarterly GMROI as gross margin divided by cost of goods sold."""

    def compare_gmroi(threshold: float) -> Column:
        return compare_ratio("margin", "total_cost", threshold)

    quarterly_totals = _aggregate_sales_and_cost(
        item_sales, products, quarter_start("transaction_date"), "vendor_id"
    )
    return with_vendor_name(quarterly_totals, vendors).select(
        "period_start",
        "vendor_id",
        "vendor_name",
        "gmv",
        "total_cost",
        ratio("margin", "total_cost").alias("kpi_value"),
        target_status(
            compare_gmroi(targets.gmroi) >= 0,
            REVIEW=compare_gmroi(targets.gmroi_review) < 0,
        ),
        is_true(
            (compare_gmroi(0) == 0) | (compare_gmroi(targets.gmroi_plausible) > 0)
        ).alias("data_alert"),
    )


def category_margin(
    item_sales: DataFrame, products: DataFrame, targets: KpiTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute each category's monthly gross margin as a percentage of its sales."""

    def is_margin_within(bounds: tuple[float, float]) -> Column:
        lower_cmp, upper_cmp = (
            compare_percent("margin", "gmv", bound) for bound in bounds
        )
        return (lower_cmp >= 0) & (upper_cmp <= 0)

    meets_target = switch_on_value(
        "category",
        {
            category: is_margin_within(bounds)
            for category, bounds in targets.margin.items()
        },
    )
    monthly_totals = _aggregate_sales_and_cost(
        item_sales, products, month_start("transaction_date"), "category"
    )
    return monthly_totals.select(
        "period_start",
        "category",
        "gmv",
        "total_cost",
        percent("margin", "gmv").alias("kpi_value"),
        target_status(meets_target),
        is_true(~is_margin_within(targets.margin_plausible)).alias("data_alert"),
    )
