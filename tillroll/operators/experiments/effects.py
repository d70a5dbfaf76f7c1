"""Treatment effects and balance checks. The store is the unit of assignment and of analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import percent, ratio, sum_or_zero
from tillroll.functions.logic import has_multiple_values
from tillroll.operators.experiments.assignments import find_conflicting_stores
from tillroll.operators.sales.valid import is_valid_sale
from tillroll.policy import CONTROL, HISTORY_PERIOD, TREATMENT

PRE_PERIOD_DAYS = 56
_PARTICIPANT_KEY = ("promo_name", "variant", "store_id")


def get_participating_stores(
    promotions: DataFrame, as_of: date = HISTORY_PERIOD.last
) -> DataFrame:
    """Return each experiment's single-variant stores and test periods, capped at ``as_of``."""
    return (
        promotions.where(F.col("variant").isin(CONTROL, TREATMENT))
        .join(find_conflicting_stores(promotions), "store_id", "left_anti")
        .groupBy(*_PARTICIPANT_KEY)
        .agg(
            F.min("start_date").alias("test_start"),
            F.max(F.least("end_date", F.lit(as_of))).alias("test_end"),
        )
    )


def _with_daily_sales(
    participants: DataFrame, receipts: DataFrame, date_filter: Column
) -> DataFrame:
    daily_sales = (
        receipts.where(is_valid_sale())
        .groupBy(F.col("store_id").alias("selling_store"), "transaction_date")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if("loyalty_card").alias("card_receipts"),
            F.sum("total_amount").alias("gmv"),
        )
    )
    same_store = F.col("store_id") == F.col("selling_store")
    return participants.join(daily_sales, same_store & date_filter, "left")


def _is_pre_period(days: int) -> Column:
    return F.datediff("test_start", "transaction_date").between(1, days)


def experiment_effect(
    receipts: DataFrame,
    promotions: DataFrame,
    as_of: date = HISTORY_PERIOD.last,
    pre_period_days: int = PRE_PERIOD_DAYS,
) -> DataFrame:
    """Estimate each experiment's effect on daily sales using difference-in-differences.

    Each store's change is a percentage of its own pre-period baseline, which controls for store
    size. ``t_stat`` is Welch's t-statistic; it is null if either variant has fewer than two stores
    or both have zero variance.
    """
    in_pre_period = _is_pre_period(pre_period_days)
    in_test_period = F.col("transaction_date").between(
        F.col("test_start"), F.col("test_end")
    )
    participants = (
        get_participating_stores(promotions, as_of)
        .withColumn("test_days", F.datediff("test_end", "test_start") + 1)
        .where(F.col("test_days") > 0)
    )
    baseline = F.col("before") * F.col("test_days")
    store_changes = (
        _with_daily_sales(participants, receipts, in_pre_period | in_test_period)
        .groupBy(*_PARTICIPANT_KEY, "test_days")
        .agg(
            sum_or_zero(F.when(in_pre_period, F.col("gmv"))).alias("before"),
            sum_or_zero(F.when(in_test_period, F.col("gmv"))).alias("during"),
        )
        .where(F.col("before") > 0)
        .withColumn(
            "change", percent(F.col("during") * pre_period_days - baseline, baseline)
        )
    )
    control = F.when(F.col("variant") == CONTROL, F.col("change"))
    treatment = F.when(F.col("variant") == TREATMENT, F.col("change"))
    effect = F.avg(treatment) - F.avg(control)
    standard_error = F.sqrt(
        F.try_divide(F.var_samp(control), F.count(control))
        + F.try_divide(F.var_samp(treatment), F.count(treatment))
    )
    t_stat = F.when(
        has_multiple_values(control) | has_multiple_values(treatment),
        F.try_divide(effect, standard_error),
    )
    return store_changes.groupBy("promo_name").agg(
        F.count(control).alias("control_stores"),
        F.count(treatment).alias("treatment_stores"),
        F.avg(control).alias("control_change"),
        F.avg(treatment).alias("treatment_change"),
        effect.alias("effect"),
        t_stat.alias("t_stat"),
    )


def experiment_balance(
    receipts: DataFrame,
    stores: DataFrame,
    promotions: DataFrame,
    pre_period_days: int = PRE_PERIOD_DAYS,
) -> DataFrame:
    """Summarize store size and pre-period sales, average ticket and loyalty usage per variant."""
    store_count = F.count("*")
    pre_period_sales = (
        _with_daily_sales(
            get_participating_stores(promotions),
            receipts,
            _is_pre_period(pre_period_days),
        )
        .groupBy(*_PARTICIPANT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("receipts", "card_receipts", "gmv"))
        )
    )
    return (
        pre_period_sales.join(stores, "store_id", "left")
        .groupBy("promo_name", "variant")
        .agg(
            store_count.alias("store_count"),
            F.avg("size_sqm").alias("mean_size_sqm"),
            F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
            ratio(sum_or_zero("gmv"), store_count * pre_period_days).alias(
                "gmv_per_store_day"
            ),
            ratio(F.sum("gmv"), F.sum("receipts")).alias("avg_ticket"),
            percent(F.sum("card_receipts"), F.sum("receipts")).alias("loyalty_pct"),
        )
    )
