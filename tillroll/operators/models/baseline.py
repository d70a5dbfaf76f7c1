"""Baseline receipt volume per store and weekday."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def _moments(counts: Column) -> Column:
    """Return a struct of the array's size ``n``, ``sum`` and ``spread`` (variance * n squared)."""
    zero = F.lit(0).cast(_INTEGER_DECIMAL_TYPE)
    total = F.aggregate(counts, zero, lambda acc, count: acc + count)
    sum_of_squares = F.aggregate(
        counts, zero, lambda acc, count: acc + count.cast(_INTEGER_DECIMAL_TYPE) * count
    )
    n = F.size(counts)
    return F.struct(
        n.alias("n"),
        total.alias("sum"),
        (n * sum_of_squares - total * total).alias("spread"),
    )


def _clipping_state(counts: Column, passes: Column, converged: Column) -> Column:
    return F.struct(
        counts.alias("counts"),
        _moments(counts).alias("moments"),
        passes.alias("passes"),
        converged.alias("done"),
    )


def _sigma_clip(counts: Column, max_stddevs: int) -> Column:
    """Remove outliers until convergence. Each pass removes at least one, so n passes suffice."""

    def clip_once(state: Column, _: Column) -> Column:
        moments = state["moments"]

        def is_inlier(count: Column) -> Column:
            scaled_deviation = (
                count.cast(_INTEGER_DECIMAL_TYPE) * moments["n"] - moments["sum"]
            )
            return (
                scaled_deviation * scaled_deviation
                <= max_stddevs**2 * moments["spread"]
            )

        inliers = F.filter(state["counts"], is_inlier)
        return (
            F.when(state["done"], state)
            .when(
                F.forall(state["counts"], is_inlier),
                state.withField("done", F.lit(True)),
            )
            .otherwise(_clipping_state(inliers, state["passes"] + 1, F.lit(False)))
        )

    return F.aggregate(
        counts, _clipping_state(counts, F.lit(0), F.lit(False)), clip_once
    )


def robust_daily_volume(receipts: DataFrame, max_stddevs: int = 3) -> DataFrame:
    """Compute the clipped mean and standard deviation of daily receipts per store and weekday.

    To exclude outages and spikes, each iteration removes all days more than ``max_stddevs``
    standard deviations from the mean, compared using integer arithmetic. Each store and weekday has
    52 counts a year, so the iteration runs within a single row and needs no extra job or shuffle.
    """
    day = F.col("transaction_date")
    next_day = F.lead(day).over(Window.partitionBy("store_id").orderBy(day))
    volume = F.when(F.col("offset") == 0, F.col("receipts")).otherwise(0)
    clipped_moments = F.col("result.moments")
    return (
        receipts.groupBy("store_id", day)
        .agg(F.count("*").alias("receipts"))
        .withColumn("empty_days", F.coalesce(F.datediff(next_day, day) - 1, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .groupBy(
            "store_id", (F.weekday(F.date_add(day, "offset")) + 1).alias("weekday")
        )
        .agg(F.collect_list(volume).alias("all"))
        .withColumn("result", _sigma_clip(F.col("all"), max_stddevs))
        .select(
            "store_id",
            "weekday",
            F.size("all").alias("total_days"),
            clipped_moments["n"].alias("kept_days"),
            F.col("result.passes").alias("rounds"),
            (clipped_moments["sum"].cast("double") / clipped_moments["n"]).alias(
                "expected_receipts"
            ),
            (F.sqrt(clipped_moments["spread"]) / clipped_moments["n"]).alias(
                "stddev_receipts"
            ),
        )
    )
