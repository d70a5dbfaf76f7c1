"""Aggregates that are joined back to their source rows on a potentially skewed key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that joins on the result can use Spark's skew join optimisation.

    A join that reuses an aggregation's partitioning cannot be split, so a hot key would land in one
    task, as it does with a window. Deriving the key from an aggregate expression forces a separate
    shuffle of the totals, which is cheaper than materialising them as one file per partition.
    """
    grouped = df.groupBy(F.col(key).alias("grouping_key"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("grouping_key")
