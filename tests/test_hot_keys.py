"""Data skew tests: a hot key holding a third of the rows must be spread across tasks."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillroll.operators.sales.valid import sold_lines
from tillroll.operators.star.fact import headed_items, receipt_items
from tillroll.sources.schemas import MONEY

NUM_ROWS = 120_000


@pytest.fixture(scope="module")
def numbers(spark):
    """Return an ID range in a session with kilobyte-scale AQE thresholds and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.range(NUM_ROWS, numPartitions=8)


def skewed_key(num_keys: int):
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % num_keys).cast("int")


@pytest.fixture
def lines(numbers):
    return numbers.select(
        skewed_key(100).cast("string").alias("transaction_id"),
        F.md5(F.col("id").cast("string")).alias("item_id"),
        F.lit(1).alias("quantity"),
        F.lit(1).cast(MONEY).alias("unit_price"),
        F.lit(False).alias("was_on_promo"),
    )


def test_item_aggregation_spreads_hot_key_across_partitions(lines):
    items_df = receipt_items(lines)
    partition_sizes = [
        size for _, size in rows(items_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10


@pytest.mark.parametrize("join", [sold_lines, headed_items])
def test_header_join_spreads_hot_key_across_partitions(numbers, lines, join):
    receipts_df = numbers.where("id < 100").selectExpr(
        "string(id) AS transaction_id",
        "'S1' AS store_id",
        "DATE '2025-04-01' AS transaction_date",
    )
    by_partition = join(receipts_df, lines).groupBy(F.spark_partition_id())
    partition_sizes = [
        size for _, size in rows(by_partition.agg(F.count_distinct("item_id")))
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10


def test_writes_multiple_files_for_skewed_partition_and_one_for_small_partition(
    numbers, warehouse
):
    hot_date = date(2025, 1, 1)
    sales_df = numbers.select(
        F.md5(F.col("id").cast("string")).alias("transaction_id"),
        F.date_add(F.lit(hot_date), skewed_key(200)).alias("day"),
    )
    with warehouse.publish() as release:
        release.replace(
            "sales", sales_df.where(F.datediff("day", F.lit(hot_date)) < 3), "day"
        )

    def get_file_row_counts(day):
        files = warehouse.read("sales", {day}).inputFiles()
        return [
            pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
        ]

    assert (
        max(get_file_row_counts(hot_date))
        < NUM_ROWS / 10
        < NUM_ROWS / 3
        <= sum(get_file_row_counts(hot_date))
    )
    assert len(get_file_row_counts(date(2025, 1, 2))) == 1
