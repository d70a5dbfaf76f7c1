"""Ingestion latency metrics for the POS feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import (
    histogram_percentile,
    build_cumulative_histogram,
)
from tillroll.operators.versions import arrival_order
from tillroll.policy import EXPECTED_DELAY_HOURS, GRACE_HOURS

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def delay_micros() -> Column:
    """Return the event-to-load delay in microseconds. POS clock skew can make it negative."""
    return F.unix_micros("load_timestamp") - F.unix_micros("event_ts")


def feed_delay_profile(
    feed: DataFrame,
    thresholds_hours: tuple[int, ...] = (EXPECTED_DELAY_HOURS, GRACE_HOURS),
) -> DataFrame:
    """Compute the exact median, p95 and maximum first-arrival delay of receipts per store.

    Also counts the receipts over each threshold, to show whether the grace window is long enough.
    """

    def count_receipts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    first_arrival = F.min_by(
        F.struct("store_id", delay_micros().alias("delay")), arrival_order()
    )
    arrivals = (
        feed.groupBy("transaction_id")
        .agg(first_arrival.alias("first"))
        .select("first.*")
    )
    delay = F.col("delay")
    return (
        build_cumulative_histogram(
            arrivals, "store_id", "delay", band_width=_MICROS_PER_SECOND
        )
        .groupBy("store_id")
        .agg(
            F.sum("frequency").alias("receipts"),
            (histogram_percentile("delay", 0.5) / _MICROS_PER_MINUTE).alias(
                "median_minutes"
            ),
            (histogram_percentile("delay", 0.95) / _MICROS_PER_MINUTE).alias(
                "p95_minutes"
            ),
            (F.max(delay) / _MICROS_PER_MINUTE).alias("max_minutes"),
            *(
                count_receipts_where(delay > hours * MICROS_PER_HOUR).alias(
                    f"over_{hours}h"
                )
                for hours in thresholds_hours
            ),
            count_receipts_where(delay < 0).alias("clock_ahead"),
        )
    )


def load_log(staging: DataFrame) -> DataFrame:
    """Summarise row, message and receipt counts and the event time range per load and store."""
    # Rows sharing a feed_id are duplicates, so pre-aggregating them leaves only one distinct count.
    messages = staging.groupBy(
        "load_timestamp", "store_id", "transaction_id", "event_ts", "feed_id"
    ).agg(F.count("*").alias("copies"))
    return messages.groupBy("load_timestamp", "store_id").agg(
        F.sum("copies").alias("staged_rows"),
        F.count("*").alias("messages"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
