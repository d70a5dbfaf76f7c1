"""Exact percentiles for groups too large to sort in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_cumulative_histogram(
    df: DataFrame, group_col: str, value_col: str, band_width: int
) -> DataFrame:
    """Build a cumulative histogram of the distinct integer values in each group.

    Adds ``frequency`` (rows with the value), ``rows_below`` (rows with a smaller value) and
    ``group_rows``. The cumulative count is computed in two stages, within buckets of
    ``band_width`` consecutive values and then across bucket totals, so no task sorts an entire
    group. ``group_col`` and ``value_col`` must not contain nulls.
    """
    histogram = (
        df.groupBy(group_col, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn("band", F.floor(F.col(value_col) / band_width))
    )
    group_window = Window.partitionBy(group_col)
    band_offsets = (
        histogram.groupBy(group_col, "band")
        .agg(F.sum("frequency").alias("band_rows"))
        .select(
            group_col,
            "band",
            (
                F.sum("band_rows").over(group_window.orderBy("band"))
                - F.col("band_rows")
            ).alias("below_band"),
            F.sum("band_rows").over(group_window).alias("group_rows"),
        )
    )
    band_running_count = F.sum("frequency").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    return histogram.join(band_offsets, [group_col, "band"]).select(
        group_col,
        value_col,
        "frequency",
        (F.col("below_band") + band_running_count - F.col("frequency")).alias(
            "rows_below"
        ),
        "group_rows",
    )


def histogram_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate :func:`build_cumulative_histogram` rows into a linearly interpolated percentile."""
    position = (F.col("group_rows") - 1) * fraction

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("rows_below") <= index, F.col(value_col)))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
