"""Publish customer tables. Raw IDs are written only to a separate, access-restricted warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.loyalty.sketches import active_customers, customer_sketches
from tillroll.operators.star.privacy import customer_mapping, pseudonymize
from tillroll.operators.versions import ARRIVAL_COLUMNS, with_baseline_arrival
from tillroll.plans.customer_dimension import (
    update_customer_dimension,
    write_customer_dimension,
)
from tillroll.plans.decisions import claim_table_ownership
from tillroll.plans.merge import append_by_id, insert_missing, logged_versions
from tillroll.sources.partitioning import hint_sort_merge
from tillroll.sources.schemas import RECEIPTS_SCHEMA
from tillroll.sources.warehouse import Warehouse

MAPPING_TABLE = "customer_mapping"
PSEUDONYMOUS_RECEIPTS_TABLE = "pseudonymous_receipts"
HEADER_VERSIONS_TABLE = "customer_receipt_versions"
SKETCHES_TABLE = "customer_sketches"

_OWNER_JOB = "merge-customers"


def _extend_mapping(
    df: DataFrame,
    restricted_warehouse: Warehouse,
    shared_warehouse: Warehouse,
    salt: str,
) -> None:
    """Insert new IDs into the mapping. It is committed first so published hashes are traceable."""
    if f"{restricted_warehouse.path}/".startswith(f"{shared_warehouse.path}/"):
        raise ValueError(
            "the customer mapping must be stored outside the analysts' warehouse"
        )
    with restricted_warehouse.publish() as release:
        mapping = customer_mapping(df, salt).select("customer_hash", "customer_id")
        insert_missing(release, MAPPING_TABLE, mapping)


def publish_pseudonymous_receipts(
    receipts: DataFrame,
    warehouse: Warehouse,
    restricted_warehouse: Warehouse,
    salt: str = "",
) -> DataFrame:
    """Publish and return the receipts with hashed customer IDs."""
    _extend_mapping(receipts, restricted_warehouse, warehouse, salt)
    with warehouse.publish() as release:
        release.replace(PSEUDONYMOUS_RECEIPTS_TABLE, pseudonymize(receipts, salt))
    return release.read(PSEUDONYMOUS_RECEIPTS_TABLE)


def _get_pseudonymized_headers(df: DataFrame, salt: str) -> DataFrame:
    versions = df.select(*RECEIPTS_SCHEMA.names, *ARRIVAL_COLUMNS).drop(
        "store_id", "payment_method"
    )
    return pseudonymize(versions, salt)


def seed_customers(
    history: DataFrame,
    warehouse: Warehouse,
    restricted_warehouse: Warehouse,
    salt: str = "",
) -> None:
    """Initialize the customer dimension and mapping from the history, unless already seeded."""
    with warehouse.publish() as release:
        claim_table_ownership(release, _OWNER_JOB)
        if not release.has(HEADER_VERSIONS_TABLE):
            headers = _get_pseudonymized_headers(with_baseline_arrival(history), salt)
            steps = [
                lambda: _extend_mapping(history, restricted_warehouse, warehouse, salt),
                lambda: append_by_id(release, HEADER_VERSIONS_TABLE, headers),
                lambda: write_customer_dimension(release, headers),
            ]
            run_concurrently(release.spark, steps)


def merge_customers(
    staged_df: DataFrame,
    warehouse: Warehouse,
    restricted_warehouse: Warehouse,
    salt: str = "",
) -> None:
    """Insert a load's new customers and update first sale dates for those with changed receipts.

    The history is not rescanned. Existing keys are preserved, and a replay publishes nothing.
    """
    headers = _get_pseudonymized_headers(staged_df, salt)
    keys = ["transaction_id"]
    with warehouse.publish() as release:
        claim_table_ownership(release, _OWNER_JOB)
        _extend_mapping(staged_df, restricted_warehouse, warehouse, salt)
        with logged_versions(
            release, HEADER_VERSIONS_TABLE, headers, keys, "transaction_date"
        ) as header_changes:
            update_customer_dimension(release, *header_changes, seen=headers)


def diff_customer_dimension(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return the identified customers in ``new_dim``, flagging those absent from ``old_dim``."""
    existing_customers = old_dim.select("customer_id", F.lit(True).alias("known"))
    return (
        new_dim.where("is_identified")
        .join(hint_sort_merge(existing_customers), "customer_id", "left")
        .select(
            "customer_key",
            F.col("customer_id").alias("customer_hash"),
            F.isnull("known").alias("is_new"),
            "first_tx_date",
            "cohort_month",
        )
    )


def publish_customer_counts(receipts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish a customer sketch per store and month, and return the counts rolled up from them."""
    with warehouse.publish() as release:
        release.replace(SKETCHES_TABLE, customer_sketches(receipts))
    return active_customers(release.read(SKETCHES_TABLE))
