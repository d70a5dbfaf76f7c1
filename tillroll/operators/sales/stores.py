"""Store performance reports: sales growth, floor space productivity and dashboard totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import Period, is_whole_week, month_start, week_start
from tillroll.functions.customers import is_loyalty_receipt
from tillroll.functions.exact import (
    amount,
    percent,
    ratio,
    rounded_ratio,
    total,
    sum_or_zero,
)
from tillroll.functions.logic import first_matching_label
from tillroll.policy import COMPARISON_PERIOD, LAST_QUARTER, MIN_TENURE_MONTHS
from tillroll.sources.schemas import MONEY


def _rank_in_format(measure: str) -> Column:
    return F.rank().over(
        Window.partitionBy("format").orderBy(F.desc_nulls_last(measure))
    )


def _compare_year_over_year(
    sales: DataFrame, stores: DataFrame, period: Period, min_tenure_months: int
) -> DataFrame:
    """Aggregate receipts and GMV per mature store for the period and the same dates last year."""
    day = F.col("transaction_date")
    start = F.lit(period.first)
    end = F.lit(period.last)
    year_filters = {
        "prior": (day >= F.add_months(start, -12))
        & (day < F.add_months(F.date_add(end, 1), -12)),
        "current": period.covers(day),
    }
    measures = []
    for year, condition in year_filters.items():
        measures += [
            F.count_if(condition).alias(f"receipts_{year}"),
            sum_or_zero(F.when(condition, F.col("total_amount"))).alias(f"gmv_{year}"),
        ]
    mature_stores = stores.where(
        F.col("opening_date") <= F.add_months(start, -min_tenure_months)
    )
    return (
        sales.where(year_filters["prior"] | year_filters["current"])
        .groupBy("store_id")
        .agg(*measures)
        .withColumn("gmv_change", amount(F.col("gmv_current") - F.col("gmv_prior")))
        .join(mature_stores, "store_id")
    )


def comp_sales(
    sales: DataFrame,
    stores: DataFrame,
    period: Period = COMPARISON_PERIOD,
    min_tenure_months: int = MIN_TENURE_MONTHS,
) -> DataFrame:
    """Compute each mature store's year-over-year sales growth, ranked within its format.

    A store is mature if it opened at least ``min_tenure_months`` before the period, which keeps
    new openings from inflating growth. Growth is null for stores with no prior-year sales.
    """
    return (
        _compare_year_over_year(sales, stores, period, min_tenure_months)
        .withColumn("growth", rounded_ratio(F.col("gmv_change") * 100, "gmv_prior", 2))
        .select(
            "store_id",
            "country",
            "format",
            "store_name",
            F.col("gmv_prior").alias("gmv_anio_anterior"),
            F.col("gmv_current").alias("gmv_anio_actual"),
            F.col("growth").cast("double").alias("comp_sales_growth_pct"),
            _rank_in_format("growth").alias("ranking_en_formato"),
        )
        .orderBy("format", "ranking_en_formato", "store_id")
    )


def comp_sales_breakdown(
    sales: DataFrame,
    stores: DataFrame,
    period: Period = COMPARISON_PERIOD,
    min_tenure_months: int = MIN_TENURE_MONTHS,
) -> DataFrame:
    """Split the GMV change in :func:`comp_sales` into traffic and average ticket effects.

    ``traffic_effect`` is the change in receipt count times the prior-year average ticket, and
    ``ticket_effect`` is the remainder. Stores with no prior-year sales are excluded.
    """
    receipt_delta = F.col("receipts_current") - F.col("receipts_prior")
    traffic_effect = rounded_ratio(
        F.col("gmv_prior") * receipt_delta, "receipts_prior", 2
    )
    return (
        _compare_year_over_year(sales, stores, period, min_tenure_months)
        .where(F.col("receipts_prior") > 0)
        .select(
            "store_id",
            "format",
            "receipts_prior",
            "receipts_current",
            "gmv_change",
            amount(traffic_effect).alias("traffic_effect"),
        )
        .withColumn(
            "ticket_effect", amount(F.col("gmv_change") - F.col("traffic_effect"))
        )
    )


def store_productivity(
    sales: DataFrame,
    stores: DataFrame,
    period: Period = LAST_QUARTER,
    low_percentile: float = 0.25,
) -> DataFrame:
    """Compute each store's sales and receipts per square metre, ranked within its format.

    Stores strictly below their format's ``low_percentile`` are flagged as underperforming. Stores
    without a floor area have null per-area metrics, rank last and are not flagged.
    """
    cents_per_sqm = (F.col("per_sqm") * 100).cast("double")
    threshold = F.percentile(cents_per_sqm, low_percentile).over(
        Window.partitionBy("format")
    )
    return (
        sales.where(period.covers("transaction_date"))
        .groupBy("store_id")
        .agg(total("total_amount").alias("gmv"), F.count("*").alias("receipts"))
        .join(stores, "store_id")
        .withColumn("per_sqm", rounded_ratio("gmv", "size_sqm", 2))
        .select(
            "store_id",
            "store_name",
            "country",
            "format",
            "size_sqm",
            F.col("gmv").alias("gmv_trimestre"),
            F.col("per_sqm").cast("double").alias("gmv_por_m2"),
            rounded_ratio("receipts", "size_sqm", 4)
            .cast("double")
            .alias("transacciones_por_m2"),
            rounded_ratio("gmv", "receipts", 2).cast("double").alias("ticket_promedio"),
            F.col("receipts").alias("num_transacciones"),
            _rank_in_format("per_sqm").alias("ranking_en_formato"),
            F.when(cents_per_sqm < threshold, "BAJO_RENDIMIENTO")
            .otherwise("NORMAL")
            .alias("estado_rendimiento"),
        )
        .orderBy("format", "ranking_en_formato", "store_id")
    )


def gmv_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly totals by chain, country, format within country, and store.

    Receipts are pre-aggregated by store, month and loyalty customer before the rollup. Customers
    are counted once per output row, even if they shopped at several stores.
    """
    rollup_cols = ["month_start", "country", "format", "store_id"]
    scope = first_matching_label(
        {
            "chain": F.grouping("country") == 1,
            "country": F.grouping("format") == 1,
            "format": F.grouping("store_id") == 1,
            "store": F.lit(True),
        }
    )
    return (
        sales.groupBy(
            month_start("transaction_date").alias("month_start"),
            "store_id",
            F.when(is_loyalty_receipt(), F.col("customer_id")).alias("member"),
        )
        .agg(F.count("*").alias("receipts"), F.sum("total_amount").alias("gmv"))
        .join(stores, "store_id")
        .groupingSets([rollup_cols[:depth] for depth in (1, 2, 3, 4)], *rollup_cols)
        .agg(
            scope.alias("scope"),
            F.sum("receipts").alias("receipts"),
            total("gmv").alias("gmv"),
            F.count_distinct("member").alias("loyalty_customers"),
        )
        .select(
            "month_start",
            "scope",
            *rollup_cols[1:],
            "receipts",
            "gmv",
            ratio("gmv", "receipts").alias("avg_ticket"),
            "loyalty_customers",
        )
    )


def regional_weekly_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute weekly sales, average ticket, loyalty share, sales density and growth by region.

    Sales density covers stores with sales that week and a known floor area. Partial weeks at the
    start or end of the data have ``is_whole_week`` set to false. Week-over-week growth is null if
    either week is partial.
    """
    has_area = F.col("size_sqm") > 0
    window = Window.partitionBy("country", "region").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(window) == F.date_sub("week_start", 7)
    is_comparable = (
        is_consecutive & F.col("is_whole_week") & F.lag("is_whole_week").over(window)
    )
    prior_week_gmv = F.when(is_comparable, F.lag("gmv").over(window))

    def sum_if_has_area(measure: str) -> Column:
        return F.sum(F.when(has_area, F.col(measure)))

    return (
        sales.groupBy("store_id", week_start("transaction_date").alias("week_start"))
        .agg(
            F.count("*").alias("receipts"),
            F.count_if("loyalty_card").alias("card_receipts"),
            F.sum("total_amount").alias("gmv"),
        )
        .join(stores, "store_id")
        .groupBy("country", "region", "week_start")
        .agg(
            F.count("*").alias("selling_stores"),
            F.sum("receipts").alias("receipts"),
            total("gmv").alias("gmv"),
            ratio(F.sum("gmv"), F.sum("receipts")).alias("avg_ticket"),
            percent(F.sum("card_receipts"), F.sum("receipts")).alias("loyalty_pct"),
            ratio(sum_if_has_area("gmv"), sum_if_has_area("size_sqm")).alias(
                "gmv_per_sqm"
            ),
        )
        .withColumn("is_whole_week", is_whole_week("week_start", sales))
        .withColumn(
            "growth_pct", percent(F.col("gmv") - prior_week_gmv, prior_week_gmv)
        )
    )


def approx_ticket_quantiles(
    sales: DataFrame,
    stores: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 95, 99),
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate percentiles of receipt totals by format and month using mergeable KLL sketches.

    The sketches store integer cents, so every estimate is an actual receipt total. The rank error
    is about 0.02% or less at the default sketch size.
    """
    cents = (F.col("total_amount") * 100).cast("long")
    fractions = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    sketch = F.kll_sketch_agg_bigint(cents, sketch_size)
    return (
        sales.join(stores, "store_id")
        .groupBy("format", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("receipts"),
            F.kll_sketch_get_quantile_bigint(sketch, fractions).alias("cents"),
        )
        .select(
            "format",
            "month_start",
            "receipts",
            *(
                (F.col("cents")[i].cast("decimal(20,0)") / 100)
                .cast(MONEY)
                .alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
