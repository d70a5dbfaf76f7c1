"""Customer experience KPIs: average ticket, loyalty retention and loyalty penetration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, explode_periods, week_start
from tillroll.functions.customers import is_loyalty_receipt
from tillroll.functions.exact import (
    compare_percent,
    compare_percentage_points,
    compare_ratio,
    percent,
    ratio,
    total,
)
from tillroll.functions.logic import switch_on_value, first_matching_label, is_true
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets, target_status
from tillroll.policy import RETURNED


def _is_zero_or_total(numerator: str, denominator: str) -> Column:
    return (F.col(numerator) == 0) | (F.col(numerator) == F.col(denominator))


def average_ticket(
    daily_receipts: DataFrame,
    stores: DataFrame,
    targets: KpiTargets = DEFAULT_TARGETS,
    grains: tuple[str, ...] = ("day", "week"),
) -> DataFrame:
    """Compute each store's average spend per receipt, excluding returns and zero or null amounts.

    ``daily_receipts`` is the output of ``aggregate_daily_receipts``. A value outside the plausible
    range suggests zero amounts or duplicate records.
    """

    def compare_ticket(threshold: float) -> Column:
        return compare_ratio("gmv", "receipts", threshold)

    target_met = switch_on_value(
        "format",
        {name: compare_ticket(target) > 0 for name, target in targets.ticket.items()},
    )
    min_ticket, max_ticket = targets.ticket_plausible
    return (
        daily_receipts.where(
            (F.col("total_amount") != 0) & ~F.col("status").eqNullSafe(RETURNED)
        )
        .select(
            "store_id",
            "receipts",
            "total_amount",
            explode_periods("transaction_date", grains),
        )
        .groupBy("grain", "period_start", "store_id")
        .agg(F.sum("receipts").alias("receipts"), total("total_amount").alias("gmv"))
        .join(stores, "store_id")
        .select(
            "grain",
            "period_start",
            "store_id",
            "receipts",
            "gmv",
            ratio("gmv", "receipts").alias("kpi_value"),
            target_status(target_met),
            ((compare_ticket(min_ticket) < 0) | (compare_ticket(max_ticket) > 0)).alias(
                "data_alert"
            ),
        )
    )


def loyalty_retention(
    receipts: DataFrame, targets: KpiTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute the share of the previous month's loyalty customers who shopped again at any store.

    Retention is a leading indicator of sales, so a sharp decline sets a separate ``drop_alert``.
    Exactly 0% suggests a missing card flag, and exactly 100% suggests customers sharing one ID.
    """
    next_active_month = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    latest_receipt_date = receipts.select(F.max("transaction_date")).scalar()
    rate_columns = ("retained", "previous_active")
    # The unpartitioned window holds only one row per month.
    previous_row = F.lag(F.struct("period_start", *rate_columns)).over(
        Window.orderBy("period_start")
    )
    is_consecutive_month = F.col("before.period_start") == F.add_months(
        "period_start", -1
    )
    drop_vs_threshold = compare_percentage_points(
        ("before.retained", "before.previous_active"),
        rate_columns,
        targets.retention_max_drop,
    )
    return (
        receipts.where(is_loyalty_receipt())
        .select("customer_id", month_start("transaction_date").alias("month"))
        .distinct()
        .withColumns(
            {"period_start": F.add_months("month", 1), "next_visit": next_active_month}
        )
        .groupBy("period_start")
        .agg(
            F.count("*").alias("previous_active"),
            F.count_if(F.col("next_visit") == F.col("period_start")).alias("retained"),
        )
        .withColumn("before", previous_row)
        .where(F.col("period_start") <= latest_receipt_date)
        .select(
            "period_start",
            "previous_active",
            "retained",
            percent(*rate_columns).alias("kpi_value"),
            target_status(compare_percent(*rate_columns, targets.retention) >= 0),
            _is_zero_or_total(*rate_columns).alias("data_alert"),
            is_true(is_consecutive_month & (drop_vs_threshold > 0)).alias("drop_alert"),
        )
    )


def loyalty_penetration(
    daily_receipts: DataFrame, stores: DataFrame, targets: KpiTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute the weekly share of all receipts with a loyalty card by chain, format and store.

    ``daily_receipts`` is the output of ``aggregate_daily_receipts``. A store at exactly 0% or 100%
    indicates POS terminals that omit the card flag or send a default value.
    """
    rate_columns = ("card_receipts", "receipts")

    def meets_target(target: float) -> Column:
        return compare_percent(*rate_columns, target) >= 0

    format_conditions = {
        name: meets_target(target)
        for name, target in targets.format_penetration.items()
    }
    target_met = switch_on_value(
        "scope",
        {
            "chain": meets_target(targets.penetration),
            "format": switch_on_value("scope_id", format_conditions),
        },
    )
    scope = first_matching_label(
        {
            "store": F.grouping("store_id") == 0,
            "format": F.grouping("format") == 0,
            "chain": F.lit(True),
        }
    )
    week = "period_start"
    return (
        daily_receipts.withColumn(week, week_start("transaction_date"))
        .join(stores, "store_id", "left")
        .groupingSets(
            [[week], [week, "format"], [week, "store_id"]], week, "format", "store_id"
        )
        .agg(
            scope.alias("scope"),
            *(F.sum(column).alias(column) for column in rate_columns)
        )
        .withColumn("scope_id", F.coalesce("store_id", "format"))
        .where((F.col("scope") == "chain") | F.col("scope_id").isNotNull())
        .select(
            week,
            "scope",
            "scope_id",
            "receipts",
            "card_receipts",
            percent(*rate_columns).alias("kpi_value"),
            target_status(target_met),
            ((F.col("scope") == "store") & _is_zero_or_total(*rate_columns)).alias(
                "data_alert"
            ),
        )
    )
