"""Table profiling: row counts, completeness and key uniqueness."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import percent
from tillroll.functions.logic import is_blank
from tillroll.operators import union_all
from tillroll.sources.partitioning import estimate_num_tasks

# Join and merge keys, plus keys whose duplicates indicate a one-to-many relationship.
AUDITED_KEYS = (
    ("pos_transactions", ("transaction_id",)),
    ("transaction_items", ("transaction_id",)),
    ("transaction_items", ("transaction_id", "item_id")),
    ("pos_feed", ("transaction_id", "item_id")),
    ("stores", ("store_id",)),
    ("products", ("item_id",)),
    ("vendor_master", ("vendor_id",)),
    ("store_promotions", ("store_id", "promo_name")),
)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for table_name, df in tables.items()
    )


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and percentage of null or empty values per column, in one pass per table."""

    def count_blanks(table_name: str, df: DataFrame) -> DataFrame:
        blank_counts = [
            F.count_if(
                is_blank(column) if dtype == "string" else F.isnull(column)
            ).alias(column)
            for column, dtype in df.dtypes
        ]
        summary = df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            *blank_counts
        )
        return summary.unpivot(
            ["table_name", "row_count"], None, "column_name", "blank_count"
        )

    return union_all(
        count_blanks(table_name, df) for table_name, df in tables.items()
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "blank_count",
        percent("blank_count", "row_count").alias("blank_pct"),
    )


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count in ``rows``, including null keys.

    Most keys are distinct, so a plain ``groupBy`` would hold every key of an input split in memory.
    Pre-aggregating each Arrow batch avoids this and still combines hot keys before the shuffle.
    The partial counts are then summed, with the number of partitions scaled to the input size.
    """
    key_cols = list(keys)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                key_cols, use_threads=False
            )
            counts = groups.aggregate([([], "count_all")]).select(
                [*key_cols, "count_all"]
            )
            yield from counts.rename_columns([*key_cols, "rows"]).to_batches()

    keys_df = df.select(*key_cols)
    counts = keys_df.mapInArrow(
        count_per_batch, keys_df.withColumn("rows", F.lit(0).cast("long")).schema
    )
    repartitioned = counts.repartition(estimate_num_tasks(df), *key_cols)
    return repartitioned.groupBy(*key_cols).agg(F.sum("rows").alias("rows"))


def key_uniqueness(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether ``keys`` are unique, with duplicate key statistics."""
    return (
        count_rows_per_key(df, keys)
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.coalesce(F.max("rows"), F.lit(0)).alias("max_rows_per_key"),
        )
        .withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))
    )
