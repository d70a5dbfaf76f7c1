"""DataFrame transformations, grouped by domain.

Each domain's ``queries`` module applies its operators to a folder of source tables with the
retail chain's default settings.

Spark broadcasts a master table when its measured size allows, and otherwise shuffles it and splits
skewed partitions. See ``tillroll.sources.partitioning`` for how receipts are joined to their lines.
Window functions run only on pre-aggregated rows, so window partition size is bounded by the
calendar or a master table.

Most operators are lazy. Those that fit a model or reuse an intermediate result trigger Spark jobs
when called.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
