"""Resolve promotion assignments by store and date, and detect conflicting variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import sum_or_zero
from tillroll.functions.keys import key_or_unknown, row_key
from tillroll.functions.logic import is_true, has_multiple_values
from tillroll.sources.schemas import PROMOTIONS_SCHEMA


def with_assignment_keys(promotions: DataFrame) -> DataFrame:
    """Deduplicate assignments and add the surrogate key ``promo_key``."""
    columns = PROMOTIONS_SCHEMA.names
    return (
        promotions.select(*columns)
        .distinct()
        .select(row_key(*columns).alias("promo_key"), *columns)
    )


def find_conflicting_stores(promotions: DataFrame) -> DataFrame:
    """Return the IDs of stores assigned to more than one variant across all experiments."""
    by_store = promotions.groupBy("store_id").agg(
        has_multiple_values("variant").alias("in_both_arms")
    )
    return by_store.where("in_both_arms").select("store_id")


def find_assignment_conflicts(promotions: DataFrame) -> DataFrame:
    """Return the variants and assignment count of each store with more than one variant."""
    return (
        promotions.groupBy("store_id")
        .agg(
            F.sort_array(F.collect_set("variant")).alias("variants"),
            F.count("*").alias("assignments"),
        )
        .select(
            "store_id",
            F.size("variants").alias("variant_count"),
            "variants",
            "assignments",
        )
        .where(F.col("variant_count") > 1)
    )


def build_promotion_intervals(promotions: DataFrame) -> DataFrame:
    """Split each store's assignments into non-overlapping date intervals.

    An interval runs from ``spell_start`` (inclusive) to ``spell_stop`` (exclusive, null if
    open-ended). ``matches`` counts its active assignments, and ``promo_key`` is set only if there
    is exactly one. ``in_conflict`` flags stores assigned to more than one variant.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    store_window = Window.partitionBy("store_id")
    ordered_window = store_window.orderBy("spell_start")
    boundaries = F.array(
        F.struct(start.alias("spell_start"), F.lit(1).alias("step")),
        F.struct(F.date_add(end, 1).alias("spell_start"), F.lit(-1).alias("step")),
    )
    in_conflict = F.min("variant").over(store_window) < F.max("variant").over(
        store_window
    )
    return (
        with_assignment_keys(promotions)
        .withColumn("in_conflict", is_true(in_conflict))
        .where(end.isNull() | (start <= end))
        .select("store_id", "promo_key", "in_conflict", F.inline(boundaries))
        .where(F.col("spell_start").isNotNull())
        .groupBy("store_id", "in_conflict", "spell_start")
        .agg(F.sum("step").alias("step"), F.bit_xor("promo_key").alias("toggled"))
        .withColumns(
            {
                "spell_stop": F.lead("spell_start").over(ordered_window),
                "matches": F.sum("step").over(ordered_window).cast("int"),
                # A key enters the running XOR at its assignment's start and cancels out at the end.
                "open_keys": F.bit_xor("toggled").over(ordered_window),
            }
        )
        .where(F.col("matches") > 0)
        .select(
            "store_id",
            "spell_start",
            "spell_stop",
            "matches",
            F.when(F.col("matches") == 1, F.col("open_keys")).alias("promo_key"),
            "in_conflict",
        )
    )


def with_promotion(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``matches``, ``promo_key`` and ``in_conflict`` for each row's store and date.

    A date falls in at most one interval, so the range join cannot fan out and needs no
    re-aggregation. Rows with zero or multiple assignments get the no-promotion member's key.
    """
    intervals = build_promotion_intervals(promotions).withColumnRenamed(
        "store_id", "spell_store"
    )
    transaction_date = F.col("transaction_date")
    interval_end = F.col("spell_stop")
    join_condition = (
        (F.col("store_id") == F.col("spell_store"))
        & (transaction_date >= F.col("spell_start"))
        & (interval_end.isNull() | (transaction_date < interval_end))
    )
    return df.join(intervals, join_condition, "left").select(
        *df.columns,
        F.coalesce("matches", F.lit(0)).alias("matches"),
        key_or_unknown("promo_key").alias("promo_key"),
        is_true("in_conflict").alias("in_conflict"),
    )


def assign_promotion(receipts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per receipt, with its promotion if exactly one assignment applies."""
    promo_lookup = with_assignment_keys(promotions).select(
        "store_id", "promo_key", "promo_name", "variant"
    )
    return (
        with_promotion(receipts, promotions)
        .join(promo_lookup, ["store_id", "promo_key"], "left")
        .select("transaction_id", "matches", "promo_name", "variant", "promo_key")
    )


def conflict_exposure(receipts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each conflicting store's receipt count and sales during its active assignments."""
    daily_sales = receipts.groupBy("store_id", "transaction_date").agg(
        F.count("*").alias("receipts"), F.sum("total_amount").alias("amount")
    )
    affected_sales = with_promotion(daily_sales, promotions).where("in_conflict")
    return (
        find_conflicting_stores(promotions)
        .join(affected_sales, "store_id", "left")
        .groupBy("store_id")
        .agg(
            F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
            sum_or_zero("amount").alias("amount"),
        )
    )
