"""Incrementally merge the POS feed into the star schema, per load or on a schedule."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.logic import is_true
from tillroll.operators import union_all
from tillroll.operators.star.dimensions import with_customer_key
from tillroll.operators.star.fact import (
    ITEM_COLUMNS,
    ITEM_KEY,
    NARROW_FACT_SHUFFLE,
    feed_to_items,
    build_fact_rows,
    narrow_fact,
    widen_fact,
)
from tillroll.operators.star.privacy import pseudonymize
from tillroll.operators.star.views import daily_store_report
from tillroll.operators.versions import ARRIVAL_COLUMNS, get_latest_records
from tillroll.plans.customer_dimension import (
    read_replacement_keys,
    update_customer_dimension,
)
from tillroll.plans.decisions import claim_table_ownership, get_active_rules
from tillroll.plans.incremental import QUARANTINE_TABLE
from tillroll.plans.loads import consume_new_loads
from tillroll.plans.merge import (
    insert_missing,
    logged_versions,
    collect_partitions,
    swap_rows,
)
from tillroll.plans.star_schema import (
    FACT_TABLE,
    OWNER_JOB,
    REFRESHED_AT,
    VERSIONS_TABLE,
    check_new_rows,
    extend_date_dimension,
    read_star,
    register_views,
    read_master_tables,
)
from tillroll.plans.summaries import DAILY_REPORT_TABLE, refresh_summary
from tillroll.policy import GRACE_HOURS
from tillroll.sources.partitioning import join_headers
from tillroll.sources.schemas import POS_FEED_SCHEMA, TRANSACTION_ITEMS_SCHEMA
from tillroll.sources.scratch import cached, materialize
from tillroll.sources.warehouse import Release, Warehouse


def merge_feed(
    batch: DataFrame, warehouse: Warehouse, salt: str = ""
) -> dict[str, DataFrame]:
    """Upsert a load into the star schema, publish it, register its views and return its tables.

    The latest record per item replaces its fact row, and the latest record per receipt supplies the
    header for all its items. Nothing is deleted, and rows with a null ``item_id`` are also
    quarantined. New dates and customers are added in the same release. The merge is idempotent and
    accepts loads in any order.
    """
    with warehouse.publish() as release:
        apply_feed(release, batch, salt)
    register_views(star := read_star(release))
    return star


def refresh_star(
    staging: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    grace_hours: int = GRACE_HOURS,
    salt: str = "",
) -> DataFrame:
    """Merge rows loaded before ``as_of``, then publish and return the daily store report.

    Some stores report late, so recent loads are biased towards those that report on time. Rows for
    the current day loaded within the last ``grace_hours`` are deferred to the next refresh. The
    refresh is a no-op unless ``as_of`` is later than that of the previous one.
    """
    as_of = as_of.astimezone(UTC)
    cutoff = as_of - timedelta(hours=grace_hours)
    loaded_at = F.col("load_timestamp")
    is_today = F.col("transaction_date") == as_of.date()
    eligible_rows = staging.where(
        (loaded_at < as_of) & (~is_today | (loaded_at < cutoff))
    )
    with warehouse.publish() as release:
        if release.notes.get(REFRESHED_AT, "") < as_of.isoformat():
            release.notes[REFRESHED_AT] = as_of.isoformat()
            apply_feed(release, consume_new_loads(release, eligible_rows), salt)
            report = refresh_summary(release, DAILY_REPORT_TABLE, daily_store_report)
            columns = (
                F.lit(as_of).alias("as_of"),
                "*",
                F.lit(cutoff).alias("data_up_to"),
            )
            release.replace(DAILY_REPORT_TABLE, report.select(*columns))
    register_views(read_star(release))
    return release.read(DAILY_REPORT_TABLE)


def apply_feed(release: Release, batch: DataFrame, salt: str = "") -> None:
    """Merge a load into an open release without publishing it. See :func:`merge_feed`."""
    require_star(release)
    feed = pseudonymize(batch.select(*POS_FEED_SCHEMA.names), salt)
    null_item_rows = feed.where(F.isnull("item_id")).distinct()
    versions = feed.drop("event_ts")

    def merge_versions() -> None:
        with logged_versions(
            release, VERSIONS_TABLE, versions, ITEM_KEY, "transaction_date"
        ) as change:
            restate_receipts(release, *change, seen=feed)

    run_concurrently(
        release.spark,
        [
            merge_versions,
            lambda: insert_missing(release, QUARANTINE_TABLE, null_item_rows),
        ],
    )


def require_star(release: Release) -> None:
    """Raise unless the release contains a star schema built from the sales history."""
    claim_table_ownership(release, OWNER_JOB)
    if not release.has(VERSIONS_TABLE):
        raise LookupError(f"no star has been built in {release.path}")


def restate_receipts(
    release: Release,
    old_versions: DataFrame,
    new_versions: DataFrame,
    seen: DataFrame,
    source_items: DataFrame | None = None,
) -> None:
    """Update the star schema for receipts that changed from ``old_versions`` to ``new_versions``.

    Items absent from the feed keep their stored values, or come from ``source_items`` if provided.
    """
    old_headers = _get_latest_headers(old_versions)
    new_headers = _get_latest_headers(new_versions)
    with cached(old_headers), cached(new_headers):
        steps = [
            lambda: update_customer_dimension(release, old_headers, new_headers, seen),
            lambda: extend_date_dimension(release, new_headers),
            lambda: widen_fact(
                materialize(_read_fact_rows(release, old_headers), "stored_rows")
            ),
        ]
        *_, existing = run_concurrently(release.spark, steps)
        feed_items = feed_to_items(new_versions.where(F.isnotnull("item_id"))).select(
            *ITEM_COLUMNS
        )
        if source_items is None:
            non_feed_items = existing.join(
                feed_items.join(old_headers, "transaction_id", "left_semi"),
                ITEM_KEY,
                "anti",
            )
        else:
            non_feed_items = source_items.join(feed_items, ITEM_KEY, "anti")
        headers = with_customer_key(new_headers, read_replacement_keys(release))
        # Feed items are co-partitioned with their headers. A union before the join would shuffle them.
        joined = [
            join_headers(items, headers)
            for items in (feed_items, non_feed_items.select(*ITEM_COLUMNS))
        ]
        with cached(
            union_all(joined).drop("customer_hash", *ARRIVAL_COLUMNS)
        ) as current:
            replace_fact_rows(release, existing, current)


def replace_fact_rows(
    release: Release, existing: DataFrame, current: DataFrame
) -> None:
    """Build fact rows from ``current``; upsert and validate those that differ from ``existing``."""
    master_data = read_master_tables(release)
    master_tables = master_data.stores, master_data.products, master_data.promotions
    fact_rows = narrow_fact(
        build_fact_rows(current, *master_tables, get_active_rules(release))
    )
    # Diff only existing dates: rows can only match within a date, and most of a load is for new dates.
    partition_column = "transaction_date"
    is_existing_date = is_true(
        F.col(partition_column).isin(collect_partitions(existing, partition_column))
    )
    diff = fact_rows.where(is_existing_date).exceptAll(
        narrow_fact(existing).select(*fact_rows.columns)
    )
    changed = widen_fact(
        materialize(diff.union(fact_rows.where(~is_existing_date)), "changed_rows")
    )
    if not changed.isEmpty():
        outdated = existing.join(changed, ITEM_KEY, "left_semi")
        steps = [
            lambda: swap_rows(
                release,
                FACT_TABLE,
                outdated,
                changed,
                ITEM_KEY,
                partition_column,
                NARROW_FACT_SHUFFLE,
            ),
            lambda: check_new_rows(release, changed),
        ]
        run_concurrently(release.spark, steps)


def _get_latest_headers(versions: DataFrame) -> DataFrame:
    return get_latest_records(
        versions.drop(*TRANSACTION_ITEMS_SCHEMA.names[1:]), ["transaction_id"]
    )


def _read_fact_rows(release: Release, headers: DataFrame) -> DataFrame:
    fact = narrow_fact(
        release.read(FACT_TABLE, collect_partitions(headers, "transaction_date"))
    )
    return fact.join(headers.select("transaction_id"), "transaction_id", "left_semi")
