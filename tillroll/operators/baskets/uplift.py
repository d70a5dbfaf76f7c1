"""Compare spend in baskets with and without a promoted item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import line_amount, ratio, rounded_ratio
from tillroll.functions.logic import any_true
from tillroll.sources.partitioning import hint_sort_merge


def promo_basket_uplift(
    sales: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare mean category spend and units in promo (``con``) and non-promo (``sin``) baskets.

    A basket is promoted if any of its lines is, including lines from other categories or items
    missing from ``products``. The ticket is the basket's spend in the category. Uplifts are
    computed from the rounded means.
    """
    category_totals = _aggregate_by_basket_category(
        lines.withColumn("line_amount", line_amount()), products
    )
    return _compare_promo_baskets(
        category_totals.join(hint_sort_merge(sales), "transaction_id", "left_semi")
    )


def fact_basket_uplift(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute :func:`promo_basket_uplift` from denormalized fact rows, with no header join."""
    return _compare_promo_baskets(_aggregate_by_basket_category(fact, products))


def _aggregate_by_basket_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per basket and category for items in ``products``.

    Aggregating first keeps the window input small regardless of a basket's line count.
    """
    categories = products.select("item_id", "category", F.lit(True).alias("listed"))
    return (
        lines.join(categories, "item_id", "left")
        .groupBy("transaction_id", "category", "listed")
        .agg(
            F.sum("line_amount").alias("spend"),
            F.sum("quantity").alias("units"),
            any_true("was_on_promo").alias("promoted"),
        )
        .withColumn(
            "promoted", F.max("promoted").over(Window.partitionBy("transaction_id"))
        )
        .where("listed")
    )


def _compare_promo_baskets(category_totals: DataFrame) -> DataFrame:
    agg_exprs = []
    for segment, condition in {
        "con": F.col("promoted"),
        "sin": ~F.col("promoted"),
    }.items():
        basket_count = F.sum(F.when(condition, 1))
        spend, units = (
            F.sum(F.when(condition, F.col(name))) for name in ("spend", "units")
        )
        agg_exprs += [
            basket_count.alias(f"tx_{segment}_promo"),
            rounded_ratio(spend, basket_count, 2).alias(f"ticket_{segment}"),
            rounded_ratio(units, basket_count, 2).alias(f"units_{segment}"),
        ]
    uplift = F.col("ticket_con") - F.col("ticket_sin")
    metrics = {
        "ticket_con_promo": F.col("ticket_con"),
        "ticket_sin_promo": F.col("ticket_sin"),
        "uplift_ticket_abs": uplift,
        "uplift_ticket_pct": rounded_ratio(uplift * 100, "ticket_sin", 1),
        "uds_con_promo": F.col("units_con"),
        "uds_sin_promo": F.col("units_sin"),
        "uplift_uds": F.col("units_con") - F.col("units_sin"),
    }
    return (
        category_totals.groupBy("category")
        .agg(*agg_exprs)
        .select(
            "category",
            "tx_con_promo",
            "tx_sin_promo",
            *(value.cast("double").alias(name) for name, value in metrics.items()),
        )
        .orderBy(F.desc("uplift_ticket_pct"), "category")
    )


def uplift_by_basket_size(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare mean receipt totals of promo and non-promo baskets with the same line count.

    Larger baskets are more likely to contain a promoted item by chance, which
    :func:`promo_basket_uplift` counts as uplift. Stratifying by line count controls for this bias.
    """
    baskets = lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"), any_true("was_on_promo").alias("promoted")
    )
    agg_exprs = []
    for segment, condition in {
        "promo": F.col("promoted"),
        "plain": ~F.col("promoted"),
    }.items():
        spend = F.sum(F.when(condition, F.col("total_amount")))
        agg_exprs += [
            F.count_if(condition).alias(f"{segment}_baskets"),
            ratio(spend, F.count_if(condition)).alias(f"{segment}_ticket"),
        ]
    return (
        baskets.join(hint_sort_merge(sales), "transaction_id")
        .groupBy("line_count")
        .agg(*agg_exprs)
        .withColumn(
            "uplift_pct", 100 * F.try_divide("promo_ticket", "plain_ticket") - 100
        )
    )
