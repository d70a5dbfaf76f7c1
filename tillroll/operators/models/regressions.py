"""Per-group least-squares regressions, computed from aggregates in a single pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, week_start
from tillroll.functions.customers import is_loyalty_receipt
from tillroll.functions.exact import percent
from tillroll.functions.logic import has_multiple_values


def promo_response(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate, per category, the uplift in an item's weekly units when it is fully on promotion.

    Log weekly units are regressed on the share sold on promotion, with item fixed effects. The
    slope is the sum of within-item cross-products divided by the within-item sum of squares, so no
    design matrix is needed. It is null if the share is constant for every item.
    """
    promo_units = F.sum(F.when(F.col("was_on_promo"), F.col("units")).otherwise(0))
    week_count = F.count("*")
    item_stats = (
        sales_lines.where(F.col("units") > 0)
        .groupBy("item_id", week_start("transaction_date"))
        .agg(
            F.log(F.sum("units")).alias("y"), (promo_units / F.sum("units")).alias("x")
        )
        .groupBy("item_id")
        .agg(
            week_count.alias("observations"),
            F.when(has_multiple_values("x"), F.covar_pop("x", "y") * week_count).alias(
                "covariation"
            ),
            F.when(has_multiple_values("x"), F.var_pop("x") * week_count).alias(
                "variation"
            ),
        )
    )
    return (
        item_stats.join(products, "item_id")
        .groupBy("category")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("item_count"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        )
        .withColumn("uplift_pct", 100 * F.expm1("slope"))
    )


def retention_gmv_lead(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Regress stores' next-month GMV growth on their current retention, per format.

    If retention is a leading indicator, the slope is positive and ``r_squared`` is well above 0.
    """
    member_window = Window.partitionBy("store_id", "member").orderBy("month")
    store_window = Window.partitionBy("store_id").orderBy("month")

    def value_at_month_offset(col_name: str, offset: int) -> Column:
        is_adjacent = F.lead("month", offset).over(store_window) == F.add_months(
            "month", offset
        )
        return F.when(is_adjacent, F.lead(col_name, offset).over(store_window))

    is_retained = F.lag("month").over(member_window) == F.add_months("month", -1)
    observations = (
        sales.groupBy(
            "store_id",
            F.when(is_loyalty_receipt(), F.col("customer_id")).alias("member"),
            month_start("transaction_date").alias("month"),
        )
        .agg(F.sum("total_amount").alias("gmv"))
        .withColumn("retained", F.when(is_retained, F.col("member")))
        .groupBy("store_id", "month")
        .agg(
            F.sum("gmv").alias("gmv"),
            F.count("member").alias("members"),
            F.count("retained").alias("retained"),
        )
        .withColumns(
            {
                "members_before": value_at_month_offset("members", -1),
                "next_gmv": value_at_month_offset("gmv", 1),
            }
        )
        .select(
            "store_id",
            percent("retained", "members_before").alias("x"),
            percent(F.col("next_gmv") - F.col("gmv"), "gmv").alias("y"),
        )
        .dropna(subset=["x", "y"])
    )
    return (
        observations.join(stores, "store_id")
        .groupBy("format")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_multiple_values("x"), F.regr_slope("y", "x")).alias("slope"),
            F.when(has_multiple_values("x"), F.regr_intercept("y", "x")).alias(
                "intercept"
            ),
            F.when(
                has_multiple_values("x") & has_multiple_values("y"), F.regr_r2("y", "x")
            ).alias("r_squared"),
        )
    )
