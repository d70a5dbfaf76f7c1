"""Backfill historical sales and new master records into a published star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.star.fact import (
    ITEM_KEY,
    narrow_fact,
    receipt_items,
    widen_fact,
)
from tillroll.operators.versions import get_latest_records
from tillroll.plans.merge import append_by_id, lookup_by_id, id_range_filter
from tillroll.plans.star_merge import replace_fact_rows, require_star, restate_receipts
from tillroll.plans.star_schema import (
    FACT_TABLE,
    VERSIONS_TABLE,
    build_initial_versions,
    build_master_dimensions,
    read_star,
    register_views,
    read_master_tables,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse


def backfill_star(
    history: Sources,
    extracts: Sources,
    warehouse: Warehouse,
    order: Sequence[str] = ("file_name", "line_no"),
    salt: str = "",
) -> dict[str, DataFrame]:
    """Publish and return the star schema as if built from the history plus loaded ``extracts``.

    Existing receipts and master records take precedence; new ones are deduplicated to the first
    record by ``order``. Lines are loaded only for the added receipts. Existing keys and feed
    corrections are preserved, and customer cohorts are recomputed. The backfill is idempotent.
    """
    with warehouse.publish() as release:
        require_star(release)
        _backfill_dimensions(release, extracts, order)
        _backfill_sales(release, history, extracts, order, salt)
    register_views(star := read_star(release))
    return star


def _deduplicate_extract(
    extracts: Sources, table: str, order: Sequence[str]
) -> DataFrame:
    key, *value_cols = extracts.table(table).columns
    first_record = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("first")
    return extracts.stored(table).groupBy(key).agg(first_record).select(key, "first.*")


def _backfill_dimensions(
    release: Release, extracts: Sources, order: Sequence[str]
) -> None:
    """Extend the dimensions and recompute fact keys and flags for the affected stores and items."""
    existing_sources = read_master_tables(release)
    new_records = {}
    for table in ("stores", "products", "vendor_master"):
        records = _deduplicate_extract(extracts, table, order)
        new_records[table] = records.join(
            existing_sources.table(table), records.columns[0], "left_anti"
        )
    store_promotions = extracts.promotions.dropna(subset=["promo_name", "start_date"])
    new_records["store_promotions"] = store_promotions.subtract(
        existing_sources.promotions
    )
    if all(records.isEmpty() for records in new_records.values()):
        return
    combined_sources = Sources(
        lambda table: existing_sources.table(table).union(new_records[table])
    )
    release.replace_all(build_master_dimensions(combined_sources))

    store_ids = (
        new_records["stores"]
        .select("store_id")
        .union(new_records["store_promotions"].select("store_id"))
    )
    store_ids = materialize(store_ids, "new_stores")
    item_ids = materialize(new_records["products"].select("item_id"), "new_items")
    fact = narrow_fact(release.read(FACT_TABLE))
    item_only_matches = fact.join(item_ids, "item_id", "left_semi").join(
        store_ids, "store_id", "left_anti"
    )
    affected_df = fact.join(store_ids, "store_id", "left_semi").unionByName(
        item_only_matches
    )
    rows_to_rekey = widen_fact(materialize(affected_df, "rekeyed"))
    replace_fact_rows(release, rows_to_rekey, rows_to_rekey)


def _backfill_sales(
    release: Release,
    history: Sources,
    extracts: Sources,
    order: Sequence[str],
    salt: str,
) -> None:
    join_key = "transaction_id"
    in_id_range = id_range_filter(extracts.receipts, join_key, "transaction_date")
    incoming_receipts = _deduplicate_extract(extracts, "pos_transactions", order)
    receipts = incoming_receipts.join(
        history.receipts.where(in_id_range), join_key, "left_anti"
    )
    receipts = materialize(build_initial_versions(receipts, salt), "older_receipts")
    lines = extracts.lines.union(history.lines.where(in_id_range)).join(
        receipts, join_key, "left_semi"
    )

    existing_versions = get_latest_records(
        lookup_by_id(release, VERSIONS_TABLE, receipts, "transaction_date"), ITEM_KEY
    )
    existing_versions = materialize(existing_versions, "known_versions")
    new_versions = append_by_id(
        release, VERSIONS_TABLE, receipts.join(existing_versions, join_key, "left_anti")
    )
    restate_receipts(
        release,
        existing_versions,
        existing_versions.unionByName(new_versions),
        receipts,
        receipt_items(lines),
    )
