"""Incrementally merge the feed into the receipts table and the line-level fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.exact import line_amount
from tillroll.operators.star.fact import headed_items
from tillroll.operators.star.privacy import pseudonymize
from tillroll.operators.versions import ARRIVAL_COLUMNS, with_baseline_arrival
from tillroll.plans.merge import insert_missing, id_range_filter, seed_table, upsert
from tillroll.sources.partitioning import IN_PLACE, hint_sort_merge
from tillroll.sources.schemas import POS_FEED_SCHEMA, RECEIPTS_SCHEMA
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

RECEIPT_TABLE = "receipts"
LINE_FACT_TABLE = "fact_lines"
QUARANTINE_TABLE = "feed_quarantine"

_ID_AND_DATE_COLUMNS = ("transaction_id", "transaction_date")
_LINE_FACT_COLUMNS = (
    "transaction_id",
    "item_id",
    "transaction_date",
    "store_id",
    "customer_hash",
    "payment_method",
    "status",
    "total_amount",
    "quantity",
    "unit_price",
    "line_amount",
    "was_on_promo",
    *ARRIVAL_COLUMNS,
)


def seed_receipts(history: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the merge target from the receipt history, unless the table already exists."""
    with warehouse.publish() as release:
        if not release.has(RECEIPT_TABLE):
            seed_table(
                release,
                RECEIPT_TABLE,
                with_baseline_arrival(history),
                history.select(*_ID_AND_DATE_COLUMNS),
            )


def merge_receipts(staged_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest header of each staged receipt, along with its load metadata."""
    with warehouse.publish() as release:
        headers = staged_df.select(*RECEIPTS_SCHEMA.names, *ARRIVAL_COLUMNS)
        upsert(release, RECEIPT_TABLE, headers, ["transaction_id"], "transaction_date")


def classify_merge_actions(merged_df: DataFrame, history: DataFrame) -> DataFrame:
    """Label each merged receipt as INSERTED, UPDATED or UNCHANGED relative to the history.

    Only receipts from the feed need to be compared, so the rest are never shuffled.
    """
    header = F.struct(*RECEIPTS_SCHEMA.names)
    is_from_feed = F.col("load_timestamp").isNotNull()
    feed_receipts = merged_df.where(is_from_feed)
    history_in_range = history.where(
        id_range_filter(feed_receipts, "transaction_id", "transaction_date")
    )
    original_headers = history_in_range.select(
        "transaction_id", header.alias("original")
    )
    action = (
        F.when(F.isnull("original"), "INSERTED")
        .when(F.col("original") == header, "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined_df = feed_receipts.join(
        hint_sort_merge(original_headers), "transaction_id", "left"
    )
    return joined_df.select(
        *RECEIPTS_SCHEMA.names, action.alias("merge_action")
    ).unionByName(
        merged_df.where(~is_from_feed).select(
            *RECEIPTS_SCHEMA.names, F.lit("UNCHANGED").alias("merge_action")
        )
    )


def build_line_fact(data: Sources, salt: str = "") -> DataFrame:
    """Build the feed's merge target from the history, with one row per receipt and item.

    The result is already partitioned by date, so it can be written without another shuffle.
    """
    # A unique row ID prevents duplicate headers from double-counting their item totals.
    headers = data.receipts.drop("loyalty_card").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    fact = pseudonymize(headed_items(headers, data.lines, by_date=True), salt)
    return with_baseline_arrival(fact).select(*_LINE_FACT_COLUMNS)


def seed_line_fact(data: Sources, warehouse: Warehouse, salt: str = "") -> None:
    """Write the output of :func:`build_line_fact` partitioned by date, unless the table exists."""
    with warehouse.publish() as release:
        if not release.has(LINE_FACT_TABLE):
            seed_table(
                release,
                LINE_FACT_TABLE,
                build_line_fact(data, salt),
                data.receipts.select(*_ID_AND_DATE_COLUMNS),
                IN_PLACE,
            )


def apply_staged_lines(release: Release, staged_df: DataFrame, salt: str = "") -> None:
    """Upsert staged rows by receipt and item, and quarantine those with a null ``item_id``.

    Rows are never deleted, because a line missing from a later load may just be arriving late.
    """
    pseudonymized_df = pseudonymize(staged_df.select(*POS_FEED_SCHEMA.names), salt)
    has_item = F.col("item_id").isNotNull()
    measures = {
        "quantity": F.col("quantity").cast("long"),
        "line_amount": line_amount(),
    }
    lines = (
        pseudonymized_df.where(has_item)
        .withColumns(measures)
        .select(*_LINE_FACT_COLUMNS)
    )
    keys = ["transaction_id", "item_id"]
    steps = [
        partial(upsert, release, LINE_FACT_TABLE, lines, keys, "transaction_date"),
        partial(
            insert_missing,
            release,
            QUARANTINE_TABLE,
            pseudonymized_df.where(~has_item).distinct(),
        ),
    ]
    run_concurrently(release.spark, steps)


def merge_lines(staged_df: DataFrame, warehouse: Warehouse, salt: str = "") -> None:
    """Apply one staged load and publish the updated line fact and quarantine tables."""
    with warehouse.publish() as release:
        apply_staged_lines(release, staged_df, salt)
