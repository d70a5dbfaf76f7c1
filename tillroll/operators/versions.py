"""Deduplicate redelivered and corrected records by version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import POS_FEED_SCHEMA

ARRIVAL_COLUMNS = ("load_timestamp", "feed_id")


def arrival_order() -> Column:
    """Return a sort key of load timestamp, then feed ID. Rows not from the feed sort first."""
    return F.struct(*ARRIVAL_COLUMNS)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: Column | None = None
) -> DataFrame:
    """Return the row with the highest ``version`` per key, using arrival order by default.

    Uses an aggregation so that each task deduplicates its own rows before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_values = F.max_by(values, arrival_order() if version is None else version)
    latest_df = df.groupBy(*keys).agg(latest_values.alias("winner"))
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def with_baseline_arrival(history: DataFrame) -> DataFrame:
    """Add null arrival columns so that historical rows sort before any feed row."""
    return history.withColumns(
        {
            name: F.lit(None).cast(POS_FEED_SCHEMA[name].dataType)
            for name in ARRIVAL_COLUMNS
        }
    )
