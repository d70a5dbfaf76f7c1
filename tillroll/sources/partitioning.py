"""Partitioning and join tuning for tables that grow with sales volume. Does not affect results."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# A task can group and sort this many rows in a few hundred megabytes without spilling.
ROWS_PER_TASK = 500_000

# Below this row count, an extra task is not worth the overhead, even if cores are idle.
_MIN_ROWS_PER_TASK = 50_000


def estimate_num_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks from the row count. Triggers a ``count`` action.

    Spark sizes partitions by compressed shuffle size, but narrow rows take ten times that in memory.
    """
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(row_count / ROWS_PER_TASK),
        min(cores, row_count // _MIN_ROWS_PER_TASK),
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class ShuffleStrategy:
    """Controls how rows are distributed across tasks for a write partitioned by date or bucket.

    ``narrow`` drops columns that ``widen`` can recompute after the shuffle. ``in_place`` skips the
    shuffle; use it when each task already holds few dates or an even share of every bucket.
    """

    narrow: Callable[[DataFrame], DataFrame] = _identity
    widen: Callable[[DataFrame], DataFrame] = _identity
    in_place: bool = False

    def arranged(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Distribute the rows for writing and sort them within partitions."""
        # Rebalancing writes one file for a low-volume date and splits a high-volume date across
        # tasks. Sorting on the leading column lets ID lookups skip row groups.
        projected = self.narrow(rows)
        sort_column = next(
            column for column in projected.columns if column != partition_column
        )
        distributed = (
            projected
            if self.in_place
            else projected.hint("rebalance", partition_column)
        )
        return self.widen(
            distributed.sortWithinPartitions(partition_column, sort_column)
        )


REBALANCED = ShuffleStrategy()
IN_PLACE = ShuffleStrategy(in_place=True)


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint one side of a large join to use a sort-merge join, which can spill to disk.

    Based on compressed size, Spark would otherwise broadcast millions of receipts and hold them
    in memory on every executor.
    """
    return df.hint("merge")


def join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join lines to their receipt headers, which must have one row per receipt.

    No partitioning is enforced before or after the join, so AQE can split skewed partitions.
    """
    return lines.join(hint_sort_merge(headers), "transaction_id")
