"""Detect staged data that a scheduled job has not yet processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import epoch_hour, hour_start
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Release

PROCESSED_LOADS_TABLE = "loads_taken"


def consume_new_loads(release: Release, staged_df: DataFrame) -> DataFrame:
    """Return rows from load hours that changed since the last call, and mark them as processed.

    Changes are detected by each hour's message count and checksum, so late-arriving rows with an
    old load timestamp are not missed. This scans two columns and does not shuffle the staged rows.
    """
    load_hour = epoch_hour("load_timestamp")
    checksum = F.sum(F.hash("feed_id").cast("decimal(10,0)")).alias("checksum")
    previous_stats = (
        release.read(PROCESSED_LOADS_TABLE)
        if release.has(PROCESSED_LOADS_TABLE)
        else None
    )
    hourly_stats = staged_df.groupBy(load_hour.alias("hour")).agg(
        F.count("*").alias("messages"), checksum
    )
    release.replace(PROCESSED_LOADS_TABLE, hourly_stats)
    if previous_stats is None:
        return staged_df
    changed_hours = materialize(
        release.read(PROCESSED_LOADS_TABLE).subtract(previous_stats).select("hour"),
        "new_hours",
    )
    (earliest_hour,) = changed_hours.agg(F.min("hour")).first()
    recent_df = staged_df.where(
        F.col("load_timestamp") >= hour_start(F.lit(earliest_hour).cast("long"))
    )
    return recent_df.join(
        changed_hours, load_hour == changed_hours["hour"], "left_semi"
    )
