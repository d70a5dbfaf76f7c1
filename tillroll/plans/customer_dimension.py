"""Maintain the customer dimension incrementally, processing only the customers a load affects.

A companion ledger tracks daily loyalty card sales per customer, with corrections appended as
negative deltas. A return can therefore change a customer's cohort without a scan of the history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.customers import is_identified
from tillroll.functions.keys import UNKNOWN_KEY
from tillroll.functions.logic import has_multiple_values
from tillroll.operators.star.dimensions import (
    card_sale_date,
    customer_members,
    with_anonymous_member,
)
from tillroll.operators.star.privacy import pseudonymize
from tillroll.plans.merge import BUCKET, append_by_id, bucketed, lookup_by_id, swap_rows
from tillroll.sources.partitioning import IN_PLACE, estimate_num_tasks
from tillroll.sources.scratch import cached, materialize
from tillroll.sources.warehouse import Release

CUSTOMER_DIM_TABLE = "dim_customer"
CARD_SALES_TABLE = "customer_card_sales"
KEY_REPLACEMENTS_TABLE = "customer_key_replacements"


def read_replacement_keys(release: Release) -> DataFrame | None:
    """Return the replacement keys assigned after key collisions, or None if there are none."""
    return (
        release.read(KEY_REPLACEMENTS_TABLE)
        if release.has(KEY_REPLACEMENTS_TABLE)
        else None
    )


def write_customer_dimension(
    release: Release, headers: DataFrame, salt: str | None = None
) -> bool:
    """Rebuild the dimension from pseudonymized headers. Return True if any keys collided.

    If ``salt`` is given, the headers still contain raw customer IDs. These are much shorter than
    their hashes, so hashing is deferred until after the shuffles.
    """
    customer_col = "customer_hash" if salt is None else "customer_id"
    daily_sales = _sum_deltas(_card_sale_deltas(headers, 1, customer_col), customer_col)
    # Partition by customer so that one task stores the hash once and finds the first sale date.
    daily_sales = daily_sales.repartition(estimate_num_tasks(headers), customer_col)
    existing_members = (
        release.read(CUSTOMER_DIM_TABLE) if release.has(CUSTOMER_DIM_TABLE) else None
    )

    def ensure_pseudonymized(df: DataFrame) -> DataFrame:
        return df if salt is None else pseudonymize(df, salt)

    def write_dimension() -> None:
        customers = ensure_pseudonymized(
            _get_first_sale_dates(daily_sales, customer_col)
        )
        members = with_anonymous_member(
            customer_members(customers, read_replacement_keys(release))
        )
        release.replace(CUSTOMER_DIM_TABLE, bucketed(members), BUCKET, IN_PLACE)

    with cached(daily_sales):
        release.replace(
            CARD_SALES_TABLE,
            bucketed(ensure_pseudonymized(daily_sales)),
            BUCKET,
            IN_PLACE,
        )
        write_dimension()
    members = release.read(CUSTOMER_DIM_TABLE)
    # On the initial load, collisions appear as duplicate keys, so the check can skip the long IDs.
    if (
        existing_members is None
        and members.groupBy("customer_key").count().where("count > 1").isEmpty()
    ):
        return False
    if has_collisions := _resolve_key_collisions(release, members, existing_members):
        write_dimension()
    return has_collisions


def update_customer_dimension(
    release: Release, old_headers: DataFrame, new_headers: DataFrame, seen: DataFrame
) -> None:
    """Apply pseudonymized header changes and insert any new identified customers in ``seen``."""
    deltas = _sum_deltas(
        _card_sale_deltas(new_headers, 1).union(_card_sale_deltas(old_headers, -1))
    )
    delta_hashes = append_by_id(release, CARD_SALES_TABLE, deltas, IN_PLACE).select(
        "customer_hash"
    )
    affected_hashes = (
        seen.where(is_identified("customer_hash"))
        .select("customer_hash")
        .union(delta_hashes)
    )
    with cached(affected_hashes.distinct()) as affected_hashes:
        first_sales = _get_first_sale_dates(
            _sum_deltas(lookup_by_id(release, CARD_SALES_TABLE, affected_hashes))
        )
        customers = materialize(
            affected_hashes.join(first_sales, "customer_hash", "left"), "customers"
        )

    members = customer_members(customers, read_replacement_keys(release))
    with cached(lookup_by_id(release, CUSTOMER_DIM_TABLE, members)) as existing_members:
        if _resolve_key_collisions(release, members, existing_members):
            members = customer_members(customers, read_replacement_keys(release))
        # Each key now maps to one customer, so comparing dates is enough to detect a change.
        comparison_key = F.struct("customer_key", "first_tx_date")
        upserts = members.join(
            existing_members.select(comparison_key.alias("was")),
            comparison_key == F.col("was"),
            "anti",
        )
        upserts = materialize(bucketed(upserts), "changed_customers")
        updates = upserts.join(existing_members, "customer_key", "left_semi")
        swap_rows(
            release,
            CUSTOMER_DIM_TABLE,
            updates,
            upserts,
            ["customer_key"],
            BUCKET,
            IN_PLACE,
        )


def _card_sale_deltas(
    headers: DataFrame, delta: int, customer_col: str = "customer_hash"
) -> DataFrame:
    """Return one delta per identified receipt. ``day`` is null except for loyalty card sales."""
    identified_headers = headers.where(is_identified(customer_col))
    day = card_sale_date().alias("day")
    return identified_headers.select(customer_col, day, F.lit(delta).alias("sales"))


def _sum_deltas(deltas: DataFrame, customer_col: str = "customer_hash") -> DataFrame:
    daily_sales = deltas.groupBy(customer_col, "day").agg(F.sum("sales").alias("sales"))
    return daily_sales.where(F.col("sales") != 0)


def _get_first_sale_dates(
    daily_sales: DataFrame, customer_col: str = "customer_hash"
) -> DataFrame:
    return daily_sales.groupBy(customer_col).agg(F.min("day").alias("first_tx_date"))


def _resolve_key_collisions(
    release: Release, members: DataFrame, existing_members: DataFrame | None
) -> bool:
    """Assign new keys to all but one customer per colliding key. Return True if any collided.

    A customer in ``existing_members`` has priority for the original key. Replacement keys count
    down from ``UNKNOWN_KEY``, outside the hash range. With a billion customers, the probability
    of any collision is 5%.
    """
    key_assignments = members.select(
        "customer_key", "customer_id", F.lit(True).alias("is_new")
    )
    if existing_members is not None:
        key_assignments = key_assignments.union(
            existing_members.select("customer_key", "customer_id", F.lit(False))
        )
    owner_id = F.min(F.struct("is_new", "customer_id"))["customer_id"].alias("keeper")
    key_owners = key_assignments.groupBy("customer_key").agg(
        has_multiple_values("customer_id").alias("is_shared"), owner_id
    )
    collisions = key_owners.where("is_shared")
    if collisions.isEmpty():
        return False
    customers_to_rekey = key_assignments.join(collisions, "customer_key").where(
        F.col("customer_id") != F.col("keeper")
    )
    used_key_count = (
        release.read(KEY_REPLACEMENTS_TABLE).count()
        if release.has(KEY_REPLACEMENTS_TABLE)
        else 0
    )
    replacement_key = (
        UNKNOWN_KEY
        - used_key_count
        - F.row_number().over(Window.orderBy("customer_hash")).cast("long")
    )
    hashes = customers_to_rekey.select(
        F.col("customer_id").alias("customer_hash")
    ).distinct()
    release.append(
        KEY_REPLACEMENTS_TABLE, hashes.withColumn("replacement_key", replacement_key)
    )
    return True
