"""Point-in-time sales reporting and restatements caused by late-arriving data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    SECONDS_PER_HOUR,
    epoch_hour_to_date,
    date_to_epoch_hour,
    epoch_hour,
    hour_start,
)
from tillroll.functions.exact import amount, ratio, total, sum_or_zero
from tillroll.operators.sales.valid import is_valid_sale
from tillroll.operators.versions import (
    ARRIVAL_COLUMNS,
    arrival_order,
    get_latest_records,
)
from tillroll.policy import GRACE_HOURS
from tillroll.sources.partitioning import hint_sort_merge

# Dashboard refresh hours (UTC). Morning covers the previous day; noon covers the current morning.
MORNING_REFRESH_HOUR = 6
NOON_REFRESH_HOUR = 12

_HEADER_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "store_id",
    "status",
    "total_amount",
    *ARRIVAL_COLUMNS,
)


def settled_sales(
    feed: DataFrame, as_of: datetime | None = None, grace_hours: int = GRACE_HOURS
) -> DataFrame:
    """Aggregate daily sales by store from loads that are more than ``grace_hours`` old.

    Newer loads would bias the result towards stores that report promptly. ``data_up_to`` is the
    load time cutoff. Without ``as_of``, each day is reported as of its own noon refresh.
    """
    if as_of is None:
        load_cutoff = hour_start(
            date_to_epoch_hour("transaction_date") + NOON_REFRESH_HOUR - grace_hours
        )
    else:
        load_cutoff = F.lit(as_of - timedelta(hours=grace_hours))
    settled_rows = feed.where(F.col("load_timestamp") < load_cutoff).select(
        *_HEADER_COLUMNS
    )
    return (
        get_latest_records(settled_rows, ["transaction_date", "transaction_id"])
        .where(is_valid_sale())
        .groupBy("transaction_date", "store_id")
        .agg(F.count("*").alias("receipts"), total("total_amount").alias("gmv"))
        .withColumns(
            {"avg_ticket": ratio("gmv", "receipts"), "data_up_to": load_cutoff}
        )
    )


def refresh_restatements(
    feed: DataFrame, refresh_hour: int = MORNING_REFRESH_HOUR
) -> DataFrame:
    """Return store-days whose GMV changed after the next morning's refresh published it.

    Each receipt version is valid from the first refresh that includes it until the refresh that
    supersedes it. It was published if its transaction date falls in that interval, so a single pass
    covers all refreshes. Receipts are deduplicated to the latest version per refresh.
    """
    first_report_date = epoch_hour_to_date(epoch_hour("load_timestamp") - refresh_hour)
    versions = get_latest_records(
        feed.select(*_HEADER_COLUMNS, first_report_date.alias("seen_for")),
        ["transaction_id", "seen_for"],
    )
    superseded_date = F.lead("seen_for").over(
        Window.partitionBy("transaction_id").orderBy("seen_for")
    )
    day = F.col("transaction_date")
    is_final = F.isnull("replaced_for")
    was_published = (F.col("seen_for") <= day) & (
        is_final | (day < F.col("replaced_for"))
    )
    return (
        versions.withColumn("replaced_for", superseded_date)
        .where(is_valid_sale())
        .groupBy("store_id", "transaction_date")
        .agg(
            sum_or_zero(F.when(was_published, F.col("total_amount"))).alias(
                "gmv_published"
            ),
            sum_or_zero(F.when(is_final, F.col("total_amount"))).alias("gmv_final"),
        )
        .withColumn("restatement", amount(F.col("gmv_final") - F.col("gmv_published")))
        .where(F.col("restatement") != 0)
    )


def feed_corrections(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count feed receipts that differ from their first version, per store and changed field.

    The first version comes from ``history`` when present. ``slowest_hours`` is the maximum time
    between the initial loads of the first and current versions. If the first version never appeared
    in the feed, the start of its transaction date is used instead. This indicates how long a
    store's figures remain subject to change.
    """
    tracked_fields = {
        "status": "status",
        "total": "total_amount",
        "date": "transaction_date",
    }
    version = F.struct(*tracked_fields.values())
    versions = feed.groupBy("transaction_id", version.alias("version")).agg(
        F.min(arrival_order()).alias("first_arrival"),
        F.max(F.struct(*ARRIVAL_COLUMNS, "store_id")).alias("last_arrival"),
    )
    originals = history.select("transaction_id", version.alias("original"))
    first_load_ts = F.col("first_arrival.load_timestamp")
    is_original_candidate = F.isnull("original") | (
        F.col("version") == F.col("original")
    )
    receipts = (
        versions.join(hint_sort_merge(originals), "transaction_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.min_by(F.coalesce("original", "version"), "first_arrival").alias("first"),
            F.min(F.when(is_original_candidate, first_load_ts)).alias("began"),
            F.max_by("version", "last_arrival").alias("last"),
            F.max_by(first_load_ts, "last_arrival").alias("reached"),
            F.max("last_arrival")["store_id"].alias("store_id"),
        )
    )
    first, last = F.col("first"), F.col("last")
    change_flags = {
        name: ~first[field].eqNullSafe(last[field])
        for name, field in tracked_fields.items()
    }
    start_ts = F.coalesce(
        "began", hour_start(date_to_epoch_hour(first["transaction_date"]))
    )
    delay_seconds = F.unix_seconds("reached") - F.unix_seconds(start_ts)
    return receipts.groupBy("store_id").agg(
        F.count("*").alias("receipts"),
        F.count_if(first != last).alias("corrected"),
        *(
            F.count_if(has_changed).alias(f"{name}_changed")
            for name, has_changed in change_flags.items()
        ),
        (F.max(F.when(first != last, delay_seconds)) / SECONDS_PER_HOUR).alias(
            "slowest_hours"
        ),
    )
