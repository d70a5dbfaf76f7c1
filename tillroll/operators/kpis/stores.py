"""Store productivity KPIs: sales density, comparable growth and stock-outs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    is_whole_week,
    week_start_sequence,
    month_start,
    explode_periods,
    week_start,
)
from tillroll.functions.exact import (
    amount_or_zero,
    compare_percent,
    compare_percentage_points,
    percent,
    ratio,
    total,
)
from tillroll.functions.logic import first_matching_label, is_true
from tillroll.operators.inventory.stockouts import store_item_window, with_next_gap
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets, target_status
from tillroll.policy import MIN_GAP_DAYS, MIN_TENURE_MONTHS


def _fill_missing_weeks(store_weeks: DataFrame) -> DataFrame:
    """Forward-fill each store's missing weeks, adding the output week as ``period_start``."""
    next_week = F.lead("week").over(Window.partitionBy("store_id").orderBy("week"))
    week_ranges = store_weeks.withColumn(
        "last_week", F.coalesce(F.date_sub(next_week, 7), "week")
    )
    return week_ranges.withColumn(
        "period_start", F.explode(week_start_sequence("week", "last_week"))
    )


def _lag_one_week(col_name: str) -> Column:
    return F.lag(col_name).over(Window.partitionBy("store_id").orderBy("period_start"))


def gmv_per_sqm(
    sales: DataFrame, stores: DataFrame, targets: KpiTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute each store's weekly GMV per square metre, benchmarked against its format.

    This is the primary KPI. Weeks without sales between a store's first and last sale are filled
    with 0, so an outage triggers an alert.
    """
    weekly_gmv = sales.groupBy(
        "store_id", week_start("transaction_date").alias("week")
    ).agg(F.sum("total_amount").alias("week_gmv"))
    is_observed_week = F.col("period_start") == F.col("week")
    min_ratio = 1 - Fraction(str(targets.density_max_fall)) / 100
    threshold_diff = (
        F.col("gmv") * min_ratio.denominator
        - _lag_one_week("gmv") * min_ratio.numerator
    )
    format_window = Window.partitionBy("format", "period_start")
    return (
        _fill_missing_weeks(weekly_gmv.join(stores, "store_id"))
        .withColumn("gmv", amount_or_zero(F.when(is_observed_week, F.col("week_gmv"))))
        .withColumns(
            {
                "kpi_value": ratio("gmv", "size_sqm"),
                "data_alert": is_true(
                    F.signum(threshold_diff) * F.signum("size_sqm") < 0
                ),
            }
        )
        .withColumn(
            "format_p25",
            F.percentile("kpi_value", targets.density_percentile).over(format_window),
        )
        .select(
            "store_id",
            "period_start",
            "gmv",
            "format_p25",
            "kpi_value",
            target_status(F.col("kpi_value") > F.col("format_p25")),
            "data_alert",
        )
    )


def density_drop_causes(
    daily_sales: DataFrame, stores: DataFrame, targets: KpiTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Attribute each :func:`gmv_per_sqm` alert to the factor with the largest week-over-week drop.

    ``daily_sales`` is the output of ``aggregate_daily_receipts`` on valid sales. Weekly GMV is
    decomposed into selling days * receipts per day * average ticket. MISSING_DAYS suggests that the
    store failed to report; FEWER_RECEIPTS and SMALLER_TICKET suggest a real decline in sales. A
    week truncated by the end of the data is labelled INCOMPLETE_WEEK.
    """
    weekly_sales = daily_sales.groupBy(
        "store_id", week_start("transaction_date").alias("period_start")
    ).agg(
        F.count_distinct("transaction_date").alias("days"),
        F.sum("receipts").alias("receipts"),
        total("total_amount").alias("gmv"),
    )
    previous_week_sales = weekly_sales.select(
        "store_id",
        F.date_add("period_start", 7).alias("period_start"),
        F.struct("days", "receipts", "gmv").alias("before"),
    )

    def week_over_week_ratio(measure: str, per: str) -> Column:
        previous = F.col("before")
        return ratio(F.col(measure) * previous[per], previous[measure] * F.col(per))

    min_ratio = F.least("days_ratio", "traffic_ratio", "ticket_ratio")
    causes = {
        "INCOMPLETE_WEEK": ~is_whole_week("period_start", daily_sales),
        "MISSING_DAYS": F.col("days_ratio") == min_ratio,
        "FEWER_RECEIPTS": F.col("traffic_ratio") == min_ratio,
        "SMALLER_TICKET": F.col("ticket_ratio") == min_ratio,
    }
    return (
        gmv_per_sqm(daily_sales, stores, targets)
        .where("data_alert")
        .select("store_id", "period_start")
        .join(previous_week_sales, ["store_id", "period_start"])
        .join(weekly_sales, ["store_id", "period_start"], "left")
        .select(
            "store_id",
            "period_start",
            F.col("before.gmv").alias("gmv_before"),
            amount_or_zero("gmv").alias("gmv"),
            ratio(F.coalesce("days", F.lit(0)), "before.days").alias("days_ratio"),
            week_over_week_ratio("receipts", per="days").alias("traffic_ratio"),
            week_over_week_ratio("gmv", per="receipts").alias("ticket_ratio"),
        )
        .withColumn("cause", first_matching_label(causes))
    )


def comp_growth(
    sales: DataFrame,
    stores: DataFrame,
    targets: KpiTargets = DEFAULT_TARGETS,
    grains: tuple[str, ...] = ("month", "quarter"),
    min_tenure_months: int = MIN_TENURE_MONTHS,
) -> DataFrame:
    """Compute year-over-year growth for comparable stores. Only the monthly grain has a target.

    Identical growth across all stores in a country triggers an alert, as it suggests a broken join
    or filter.
    """
    period_gmv = (
        sales.groupBy("store_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("total_amount").alias("gmv"))
        .select("store_id", "gmv", explode_periods("month", grains))
        .groupBy("grain", "period_start", "store_id")
        .agg(total("gmv").alias("gmv"))
    )
    prior_year_gmv = period_gmv.withColumn(
        "period_start", F.add_months("period_start", 12)
    )
    latest_sale_date = sales.select(F.max("transaction_date")).scalar()
    prior = F.col("gmv_prior")
    current = F.col("gmv_current")
    country_window = Window.partitionBy("grain", "period_start", "country")
    matches_sample = current * F.col("sample.gmv_prior") == prior * F.col(
        "sample.gmv_current"
    )
    has_identical_growth = F.bool_and(matches_sample).over(country_window) & (
        F.count("*").over(country_window) > 1
    )
    meets_target = compare_percent(current - prior, prior, targets.growth) >= 0
    return (
        prior_year_gmv.withColumnRenamed("gmv", "gmv_prior")
        .join(period_gmv, ["grain", "period_start", "store_id"], "left")
        .join(stores, "store_id")
        .where(
            F.col("opening_date") <= F.add_months("period_start", -min_tenure_months)
        )
        .where(F.col("period_start") <= latest_sale_date)
        .withColumn("gmv_current", amount_or_zero("gmv"))
        .withColumn("sample", F.min(F.struct(prior, current)).over(country_window))
        .select(
            "grain",
            "period_start",
            "store_id",
            prior,
            current,
            percent(current - prior, prior).alias("kpi_value"),
            target_status(F.when(F.col("grain") == "month", meets_target)),
            is_true(F.col("country").isNotNull() & has_identical_growth).alias(
                "data_alert"
            ),
        )
    )


def stockout_rate(
    item_days: DataFrame,
    targets: KpiTargets = DEFAULT_TARGETS,
    min_gap_days: int = MIN_GAP_DAYS,
) -> DataFrame:
    """Compute the weekly percentage of each store's active items that were in a sales gap.

    An item is active from the week of its first sale in the store to the week of its last. To avoid
    a row per item and week, each interval emits +1 at its start and -1 after its end, and the
    counts are running sums. A sudden jump suggests a failed data load rather than real stock-outs.
    """
    sale_date = F.col("transaction_date")
    item_window = store_item_window()
    last_stockout_week = F.when(
        F.col("gap_days") >= min_gap_days, week_start(F.date_sub("gap_end", 1))
    )
    # Avoid double-counting weeks already covered by an earlier gap for the same item.
    last_covered_week = F.max("last_out").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_stockout_week = F.greatest(
        week_start(F.date_add(sale_date, 1)), F.date_add(last_covered_week, 7)
    )
    is_stockout = F.col("first_out") <= F.col("last_out")

    def build_delta(
        condition: Column, week: Column, active: int = 0, out: int = 0
    ) -> Column:
        return F.struct(
            F.when(condition, week).alias("week"),
            F.lit(active).alias("active"),
            F.lit(out).alias("out"),
        )

    deltas = F.array(
        build_delta(F.col("is_first"), week_start(sale_date), active=1),
        build_delta(
            F.isnull("gap_end"), F.date_add(week_start(sale_date), 7), active=-1
        ),
        build_delta(is_stockout, F.col("first_out"), out=1),
        build_delta(is_stockout, F.date_add("last_out", 7), out=-1),
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("week")
    counts = (
        with_next_gap(item_days)
        .withColumn("last_out", last_stockout_week)
        .withColumns(
            {
                "first_out": first_stockout_week,
                "is_first": F.lag(sale_date).over(item_window).isNull(),
            }
        )
        .select("store_id", F.inline(deltas))
        .where(F.col("week").isNotNull())
        .groupBy("store_id", "week")
        .agg(F.sum("active").alias("active"), F.sum("out").alias("out"))
        .withColumns(
            {
                "active_pairs": F.sum("active").over(cumulative_window),
                "out_pairs": F.sum("out").over(cumulative_window),
            }
        )
    )
    rate_cols = ("out_pairs", "active_pairs")
    jump_comparison = compare_percentage_points(
        rate_cols, ("out_before", "active_before"), targets.stockout_max_jump
    )
    return (
        _fill_missing_weeks(counts)
        .withColumns(
            {
                "out_before": _lag_one_week("out_pairs"),
                "active_before": _lag_one_week("active_pairs"),
            }
        )
        .where(F.col("active_pairs") > 0)
        .select(
            "store_id",
            "period_start",
            "active_pairs",
            "out_pairs",
            percent(*rate_cols).alias("kpi_value"),
            target_status(
                compare_percent(*rate_cols, targets.stockout) < 0,
                CRITICAL=compare_percent(*rate_cols, targets.stockout_critical) > 0,
            ),
            is_true(jump_comparison > 0).alias("data_alert"),
        )
    )
