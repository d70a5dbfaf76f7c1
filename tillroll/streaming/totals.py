"""Incremental aggregates. Each micro-batch retracts its receipts' old values and adds the new ones.

The aggregates have only a few rows per store and day at any volume, so are partitioned by month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import epoch_hour, hour_start, month_start, utc_date
from tillroll.functions.exact import percent, ratio, total
from tillroll.operators.feed.delays import MICROS_PER_HOUR, delay_micros
from tillroll.operators.sales.valid import is_valid_sale
from tillroll.operators.versions import ARRIVAL_COLUMNS
from tillroll.plans.merge import apply_total_deltas, logged_versions
from tillroll.policy import GRACE_HOURS, LOAD_INTERVAL
from tillroll.sources.warehouse import Release, Warehouse
from tillroll.streaming.landing import start_microbatch_publisher

DAILY_TOTALS_TABLE = "daily_totals"
HEADER_VERSIONS_TABLE = "header_versions"
HOURLY_VOLUME_TABLE = "hourly_volume"
RECEIPT_ARRIVALS_TABLE = "receipt_arrivals"


def _aggregate_daily_totals(headers: DataFrame) -> DataFrame:
    return (
        headers.where(is_valid_sale())
        .groupBy(
            "store_id",
            "transaction_date",
            month_start("transaction_date").alias("month"),
        )
        .agg(
            F.count("*").alias("receipts"),
            total("total_amount").alias("gmv"),
            F.count_if("loyalty_card").alias("card_receipts"),
        )
    )


def apply_daily_gmv(release: Release, batch_df: DataFrame) -> None:
    """Update the daily totals with one micro-batch."""
    headers = batch_df.select(
        "transaction_id",
        "transaction_date",
        "store_id",
        "loyalty_card",
        "total_amount",
        "status",
        *ARRIVAL_COLUMNS,
    )
    key_columns = ["transaction_id"]
    measures = ("receipts", "gmv", "card_receipts")
    with logged_versions(
        release, HEADER_VERSIONS_TABLE, headers, key_columns, "transaction_date"
    ) as change:
        before_df, after_df = map(_aggregate_daily_totals, change)
        apply_total_deltas(
            release, DAILY_TOTALS_TABLE, before_df, after_df, measures, "month"
        )


def maintain_daily_gmv(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Maintain daily sales per store, accounting for returns and date or amount corrections."""
    return start_microbatch_publisher(
        feed_df, warehouse, DAILY_TOTALS_TABLE, apply_daily_gmv, every
    )


def read_daily_gmv(warehouse: Warehouse) -> DataFrame:
    """Read the latest receipt count, GMV, average ticket and loyalty share per store and day."""
    return warehouse.read(DAILY_TOTALS_TABLE).select(
        "store_id",
        "transaction_date",
        "receipts",
        "gmv",
        ratio("gmv", "receipts").alias("avg_ticket"),
        percent("card_receipts", "receipts").alias("loyalty_pct"),
    )


def _aggregate_hourly_volume(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy(
        "store_id", "hour_start", month_start("day").alias("month")
    ).agg(
        F.count_if("on_time").alias("receipts"),
        F.count_if(~F.col("on_time")).alias("late_receipts"),
    )


def apply_hourly_volume(release: Release, batch_df: DataFrame) -> None:
    """Update the hourly counts with one micro-batch. A receipt is on time if any of its rows is."""
    arrivals_df = batch_df.select(
        "transaction_id",
        "store_id",
        hour_start(epoch_hour("event_ts")).alias("hour_start"),
        utc_date("event_ts").alias("day"),
        (delay_micros() <= GRACE_HOURS * MICROS_PER_HOUR).alias("on_time"),
    )
    key_columns = ["transaction_id", "store_id", "hour_start"]
    with logged_versions(
        release,
        RECEIPT_ARRIVALS_TABLE,
        arrivals_df,
        key_columns,
        "day",
        F.col("on_time"),
    ) as change:
        before_df, after_df = map(_aggregate_hourly_volume, change)
        apply_total_deltas(
            release,
            HOURLY_VOLUME_TABLE,
            before_df,
            after_df,
            ("receipts", "late_receipts"),
            "month",
        )


def maintain_hourly_volume(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Count receipts per store and event hour, separating arrivals after the grace period."""
    return start_microbatch_publisher(
        feed_df, warehouse, HOURLY_VOLUME_TABLE, apply_hourly_volume, every
    )


def read_hourly_volume(warehouse: Warehouse) -> DataFrame:
    """Read on-time and late receipt counts per store and hour, as of the latest micro-batch."""
    return warehouse.read(HOURLY_VOLUME_TABLE).drop("month")
