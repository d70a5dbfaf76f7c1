"""Gross margin reports and product cost checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import (
    amount,
    compare_percent,
    percent,
    rounded_ratio,
    total,
)
from tillroll.functions.logic import first_matching_label
from tillroll.policy import HISTORY_PERIOD, UNKNOWN_VENDOR


def aggregate_item_costs(
    item_sales: DataFrame, products: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate ``units``, ``gmv`` and ``total_cost`` by known product and ``group_cols``.

    ``item_sales`` may be sold lines or their daily aggregates. Sales are aggregated by item before
    joining the product attributes, so best-selling items do not skew the join.
    """
    return (
        item_sales.groupBy("item_id", *group_cols)
        .agg(F.sum("units").alias("units"), total("gmv").alias("gmv"))
        .join(products, "item_id")
        .withColumn("total_cost", amount(F.col("units") * F.col("cost")))
    )


def with_vendor_name(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add ``vendor_name``, defaulting to ``UNKNOWN_VENDOR`` if the vendor or name is missing."""
    joined = df.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
    return joined.withColumn(
        "vendor_name", F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR))
    )


def vendor_gmroi(
    item_sales: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    period_days: int = HISTORY_PERIOD.days,
    alert_threshold: float = 1,
) -> DataFrame:
    """Compute gross margin return on cost (GMROI) and units per day by vendor and category.

    GMROI uses cost of goods sold because inventory levels are unavailable. Sorted lowest first.
    """
    category_totals = (
        aggregate_item_costs(item_sales, products)
        .groupBy("vendor_id", "category")
        .agg(
            F.count("*").alias("skus_activos"),
            F.sum("units").alias("total_units"),
            total("gmv").alias("gmv_total"),
            total("total_cost").alias("costo_total"),
        )
        .withColumn("margen_bruto", amount(F.col("gmv_total") - F.col("costo_total")))
        .withColumn(
            "gmroi", rounded_ratio("margen_bruto", "costo_total", 4).cast("double")
        )
    )
    velocity = rounded_ratio("total_units", F.lit(period_days), 2)
    alert = F.when(F.col("gmroi") < alert_threshold, "GMROI_BAJO").otherwise("OK")
    return (
        with_vendor_name(category_totals, vendors)
        .select(
            "vendor_name",
            *category_totals.columns,
            velocity.cast("double").alias("velocidad_uds_dia"),
            alert.alias("alerta_gmroi"),
        )
        .orderBy("gmroi", "vendor_id", "category")
    )


def product_cost_check(
    sold_lines: DataFrame, products: DataFrame, max_margin: float = 80
) -> DataFrame:
    """Find products with a null or zero cost, or a margin below 0 or above ``max_margin`` percent.

    Lines missing a quantity or price are ignored, so cost and sales cover the same units.
    """
    margin = F.col("gmv") - F.col("total_cost")
    issue = first_matching_label(
        {
            "NO_COST": F.col("cost").isNull(),
            "ZERO_COST": F.col("cost") == 0,
            "NEGATIVE_MARGIN": compare_percent(margin, "gmv", 0) < 0,
            "HIGH_MARGIN": compare_percent(margin, "gmv", max_margin) > 0,
        }
    )
    return (
        aggregate_item_costs(sold_lines.where(F.col("gmv").isNotNull()), products)
        .select(
            "item_id",
            "vendor_id",
            "category",
            "cost",
            "units",
            "gmv",
            percent(margin, "gmv").alias("margin_pct"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )
