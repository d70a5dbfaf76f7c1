"""Expected versus actual receipt volumes, used to detect stores that have stopped sending data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    HOURS_PER_DAY,
    Period,
    date_to_epoch_hour,
    epoch_hour,
    hour_of_day,
    hour_start,
)
from tillroll.policy import FIRST_TRADING_HOUR, MIN_SILENT_HOURS, MONITORING_PERIOD


def hourly_volume_baseline(
    feed: DataFrame,
    stores: DataFrame,
    period: Period = MONITORING_PERIOD,
    until: datetime | None = None,
) -> DataFrame:
    """Count receipts per store and UTC hour, alongside the store's mean for that hour of the day.

    The hourly spine is built from the store master, since an inactive store has no feed rows. The
    mean covers the preceding days of the period. Hours not complete by ``until`` are excluded.
    """
    start_hour = date_to_epoch_hour(F.lit(period.first))
    end_hour = start_hour + period.days * HOURS_PER_DAY
    hour_spine = stores.select(
        "store_id", F.explode(F.sequence(start_hour, end_hour - 1)).alias("hour")
    )
    if until is not None:
        hour_spine = hour_spine.where(F.col("hour") < epoch_hour(F.lit(until)))
    event_ts = F.col("event_ts")
    hourly_counts = (
        feed.where(
            (event_ts >= hour_start(start_hour)) & (event_ts < hour_start(end_hour))
        )
        .groupBy("store_id", epoch_hour(event_ts).alias("hour"))
        .agg(F.count_distinct("transaction_id").alias("receipts"))
    )
    prior_days_window = (
        Window.partitionBy("store_id", hour_of_day("hour"))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    receipt_count = F.coalesce("receipts", F.lit(0))
    return (
        hour_spine.join(hourly_counts, ["store_id", "hour"], "left")
        .select(
            "store_id",
            hour_start("hour").alias("hour_start"),
            receipt_count.alias("received"),
            F.avg(receipt_count).over(prior_days_window).alias("expected"),
        )
        .withColumn("received_ratio", F.try_divide("received", "expected"))
    )


def find_inactivity_periods(
    baseline: DataFrame,
    min_hours: int = MIN_SILENT_HOURS,
    first_trading_hour: int = FIRST_TRADING_HOUR,
) -> DataFrame:
    """Find runs of at least ``min_hours`` trading hours without receipts, with expected volumes.

    Hours before ``first_trading_hour`` are excluded and end a run. Uses gaps-and-islands grouping:
    the epoch hour minus its row number is constant across a store's consecutive inactive hours.
    """
    hour = epoch_hour("hour_start")
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy("hour_start")
    )
    return (
        baseline.where(
            (F.col("received") == 0) & (hour_of_day(hour) >= first_trading_hour)
        )
        .withColumn("run", hour - row_number)
        .groupBy("store_id", "run")
        .agg(
            F.min("hour_start").alias("run_start"),
            hour_start(F.max(hour) + 1).alias("run_end"),
            F.count("*").cast("int").alias("silent_hours"),
            F.sum("expected").alias("expected_receipts"),
        )
        .where(F.col("silent_hours") >= min_hours)
        .drop("run")
    )


def get_last_seen(feed: DataFrame) -> DataFrame:
    """Return each store's latest event and load timestamps from a batch or streaming feed."""
    return feed.groupBy("store_id").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.max("load_timestamp").alias("last_load_timestamp"),
    )


def build_heartbeat_status(
    last_seen: DataFrame,
    stores: DataFrame,
    min_hours: int = MIN_SILENT_HOURS,
    first_trading_hour: int = FIRST_TRADING_HOUR,
) -> DataFrame:
    """Compute the full trading hours since the last sale for each store in the store master.

    ``last_seen`` is the output of :func:`get_last_seen`. The reference time is the latest load
    across all stores, so replays are deterministic. Stores that have never reported are flagged
    as ``is_silent``.
    """

    def count_trading_hours_before(hour: Column) -> Column:
        prior_days_hours = F.floor(hour / HOURS_PER_DAY) * (
            HOURS_PER_DAY - first_trading_hour
        )
        return prior_days_hours + F.greatest(
            hour_of_day(hour) - first_trading_hour, F.lit(0)
        )

    latest_load_hour = last_seen.select(
        epoch_hour(F.max("last_load_timestamp"))
    ).scalar()
    inactive_hours = count_trading_hours_before(
        F.col("clock")
    ) - count_trading_hours_before(epoch_hour("last_event_ts") + 1)
    return (
        stores.select("store_id", latest_load_hour.alias("clock"))
        .join(last_seen, "store_id", "left")
        .withColumn(
            "silent_hours", F.when(inactive_hours < 0, 0).otherwise(inactive_hours)
        )
        .withColumn(
            "is_silent", F.isnull("silent_hours") | (F.col("silent_hours") >= min_hours)
        )
        .drop("clock")
    )
