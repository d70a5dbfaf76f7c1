"""Streaming feed monitors: store heartbeats, audit rule violations and receipt reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import utc_date
from tillroll.operators.feed.checks import find_rule_violations, unbalanced_receipts
from tillroll.operators.feed.volume import build_heartbeat_status, get_last_seen
from tillroll.operators.versions import ARRIVAL_COLUMNS
from tillroll.plans.merge import logged_versions, swap_rows, upsert
from tillroll.policy import LOAD_INTERVAL
from tillroll.sources.scratch import cached
from tillroll.sources.warehouse import Release, Warehouse
from tillroll.streaming.landing import start_microbatch_publisher

HEARTBEAT_TABLE = "store_heartbeat"
AUDIT_ALERTS_TABLE = "audit_alerts"
UNBALANCED_RECEIPTS_TABLE = "unbalanced_receipts"
LINE_VERSIONS_TABLE = "line_versions"


def maintain_heartbeat(
    feed_df: DataFrame,
    stores: DataFrame,
    warehouse: Warehouse,
    every: str | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Republish every store's heartbeat status after each micro-batch. State is one row per store."""

    def apply_batch(release: Release, last_seen_df: DataFrame) -> None:
        with cached(last_seen_df):
            release.replace(
                HEARTBEAT_TABLE, build_heartbeat_status(last_seen_df, stores)
            )

    return start_microbatch_publisher(
        get_last_seen(feed_df),
        warehouse,
        HEARTBEAT_TABLE,
        apply_batch,
        every,
        "complete",
    )


def read_heartbeat(warehouse: Warehouse) -> DataFrame:
    """Read each store's last sale time and heartbeat status, as of the latest micro-batch."""
    return warehouse.read(HEARTBEAT_TABLE)


def apply_breaches(release: Release, violations_df: DataFrame) -> None:
    """Upsert one alert per receipt and rule, keeping the earliest ``first_seen``."""
    alerts_df = violations_df.withColumnRenamed("load_timestamp", "first_seen")
    dated_alerts_df = alerts_df.withColumn("alert_date", utc_date("first_seen"))
    earliest_first = -F.unix_micros("first_seen")
    upsert(
        release,
        AUDIT_ALERTS_TABLE,
        dated_alerts_df,
        ["transaction_id", "rule_name"],
        "alert_date",
        earliest_first,
    )


def maintain_audit_alerts(
    feed_df: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    every: str | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Validate every incoming row, even if corrected later, and alert once per receipt and rule."""
    violations_df = find_rule_violations(feed_df, stores, products)
    return start_microbatch_publisher(
        violations_df, warehouse, AUDIT_ALERTS_TABLE, apply_breaches, every
    )


def read_audit_alerts(warehouse: Warehouse) -> DataFrame:
    """Read one alert per receipt and violated rule, with the earliest load timestamp."""
    return warehouse.read(AUDIT_ALERTS_TABLE).drop("alert_date")


def apply_balance_check(release: Release, batch_df: DataFrame) -> None:
    """Reconcile receipts changed by a micro-batch, adding new mismatches and clearing fixed ones."""
    key_columns = ["transaction_id", "item_id"]
    lines_df = batch_df.select(
        *key_columns,
        "transaction_date",
        "store_id",
        "total_amount",
        "quantity",
        "unit_price",
        *ARRIVAL_COLUMNS
    )
    with logged_versions(
        release, LINE_VERSIONS_TABLE, lines_df, key_columns, "transaction_date"
    ) as change:
        before_df, after_df = map(unbalanced_receipts, change)
        swap_rows(
            release,
            UNBALANCED_RECEIPTS_TABLE,
            before_df,
            after_df,
            ["transaction_id"],
            "transaction_date",
        )


def maintain_balance_check(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Maintain the table of receipts whose line items do not sum to the header total."""
    return start_microbatch_publisher(
        feed_df, warehouse, UNBALANCED_RECEIPTS_TABLE, apply_balance_check, every
    )


def read_unbalanced(warehouse: Warehouse) -> DataFrame:
    """Read the receipts that fail reconciliation, as of the latest micro-batch."""
    return warehouse.read(UNBALANCED_RECEIPTS_TABLE).drop("transaction_date")
