"""Build the star schema from the sales history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.calendar import Period
from tillroll.functions.keys import UNKNOWN_KEY
from tillroll.operators.star import dimensions, views
from tillroll.operators.star.exclusions import EXCLUSION_RULES
from tillroll.operators.star.fact import fact_transactions
from tillroll.operators.star.integrity import FOREIGN_KEYS, key_tests
from tillroll.operators.star.privacy import pseudonymize
from tillroll.operators.versions import with_baseline_arrival
from tillroll.plans.customer_dimension import (
    read_replacement_keys,
    write_customer_dimension,
)
from tillroll.plans.decisions import claim_table_ownership, get_active_rules
from tillroll.plans.loads import PROCESSED_LOADS_TABLE
from tillroll.plans.merge import BUCKET, bucketed, lookup_by_id, id_range_filter
from tillroll.sources.partitioning import IN_PLACE, REBALANCED, ShuffleStrategy
from tillroll.sources.schemas import TRANSACTION_ITEMS_SCHEMA
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

FACT_TABLE = "fact_transactions"
STAR_TABLES = (FACT_TABLE, *FOREIGN_KEYS)
KEY_TESTS_TABLE = "key_tests"

# Log of every ingested receipt version: the historical header and all feed rows.
VERSIONS_TABLE = "receipt_versions"
OWNER_JOB = "build-star"
REFRESHED_AT = "refreshed_at"

_DIMENSION_BY_SOURCE = {
    "stores": "dim_store",
    "products": "dim_product",
    "vendor_master": "dim_vendor",
    "store_promotions": "dim_promotion",
}


class IntegrityError(RuntimeError):
    """Newly written tables failed their integrity checks and were not published."""


def build_history_fact(
    data: Sources,
    salt: str = "",
    period: Period | None = None,
    release: Release | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Build the fact table for the full sales history, or for ``period`` if provided.

    Applies the rule withdrawals and replacement keys of the target ``release``, if any.
    """
    receipts, lines = data.receipts, data.lines
    if period is not None:
        receipts = receipts.where(period.covers("transaction_date"))
        # Lines have no date column, so filter by ID range to avoid shuffling all of them.
        lines = lines.where(
            id_range_filter(receipts, "transaction_id", "transaction_date")
        )
    rules = get_active_rules(release) if release else EXCLUSION_RULES
    replacement_keys = read_replacement_keys(release) if release else None
    master_tables = data.stores, data.products, data.promotions
    return fact_transactions(
        receipts, lines, *master_tables, salt, rules, replacement_keys, by_date
    )


def build_initial_versions(receipts: DataFrame, salt: str = "") -> DataFrame:
    """Convert headers to baseline feed rows with null item columns, superseded by any real row."""
    null_item_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in TRANSACTION_ITEMS_SCHEMA.fields[1:]
    }
    return with_baseline_arrival(
        pseudonymize(receipts, salt).withColumns(null_item_columns)
    )


def build_master_dimensions(data: Sources) -> dict[str, DataFrame]:
    """Build the store, product, promotion and vendor dimensions from the master tables."""
    return {
        "dim_store": dimensions.dim_store(data.stores),
        "dim_product": dimensions.dim_product(data.products, data.vendors),
        "dim_promotion": dimensions.dim_promotion(data.promotions),
        "dim_vendor": dimensions.dim_vendor(data.vendors),
    }


def read_master_tables(release: Release) -> Sources:
    """Read the master tables back from the dimensions, excluding the unknown members."""

    def read_table(name: str) -> DataFrame:
        dimension = release.read(_DIMENSION_BY_SOURCE[name])
        known_members = dimension.where(F.col(dimension.columns[0]) != UNKNOWN_KEY)
        return known_members.withColumnRenamed("named_vendor_id", "vendor_id")

    return Sources(read_table)


def read_star(release: Release) -> dict[str, DataFrame]:
    """Read the fact table and the six dimensions from a release."""
    return {name: release.read(name).drop(BUCKET) for name in STAR_TABLES}


def extend_date_dimension(release: Release, df: DataFrame) -> None:
    """Extend the date dimension to cover every ``transaction_date`` in ``df``."""
    existing = release.read("dim_date")
    dates = df.select("transaction_date").union(existing.select("full_date"))
    release.append(
        "dim_date", dimensions.dim_date(dates).join(existing, "date_key", "left_anti")
    )


def check_keys(
    release: Release, star: Mapping[str, DataFrame], headers: DataFrame | None = None
) -> None:
    """Write the key test results and raise ``IntegrityError`` if any test failed."""
    release.replace(KEY_TESTS_TABLE, key_tests(star, headers))
    if failed := release.read(KEY_TESTS_TABLE).where(F.col("failures") > 0).collect():
        raise IntegrityError(
            ", ".join(f"{name}: {count}" for name, count in sorted(failed))
        )


def check_new_rows(release: Release, fact_rows: DataFrame) -> None:
    """Run the key tests on newly written fact rows, their customers and the other dimensions."""
    star = {name: release.read(name) for name in FOREIGN_KEYS if name != "dim_customer"}
    customers = lookup_by_id(release, "dim_customer", fact_rows.select("customer_key"))
    check_keys(release, {**star, FACT_TABLE: fact_rows, "dim_customer": customers})


def register_views(star: dict[str, DataFrame]) -> None:
    """Register ``rpt_receipts`` and ``rpt_lines`` as temporary views over a star schema."""
    for name in views.REPORTING_VIEWS:
        views.register_and_read_view(name, star)


def build_star_schema(
    data: Sources, warehouse: Warehouse, salt: str = ""
) -> dict[str, DataFrame]:
    """Publish the star schema if its key tests pass, register its views and return its tables.

    A rebuild preserves all keys and rule withdrawals. It contains only historical data until the
    next refresh reprocesses all of staging.
    """
    data.check()
    headers = build_initial_versions(data.receipts, salt)
    small_dimensions = {
        "dim_date": dimensions.dim_date(data.receipts),
        **build_master_dimensions(data),
    }
    with warehouse.publish() as release:
        claim_table_ownership(release, OWNER_JOB)
        release.drop(PROCESSED_LOADS_TABLE)
        release.notes.pop(REFRESHED_AT, None)

        def write_facts() -> None:
            fact = build_history_fact(data, salt, release=release, by_date=True)
            release.replace(FACT_TABLE, fact, "transaction_date", IN_PLACE)

        def write_versions() -> None:
            # Add the customer hash after sorting, as it is larger than the rest of the header.
            sorted_receipts = IN_PLACE.arranged(bucketed(data.receipts), BUCKET)
            versions = build_initial_versions(sorted_receipts, salt).select(
                *headers.columns, BUCKET
            )
            release.replace(VERSIONS_TABLE, versions, BUCKET, IN_PLACE)

        steps = [
            write_facts,
            write_versions,
            lambda: release.replace_all(small_dimensions),
            lambda: write_customer_dimension(release, data.receipts, salt),
        ]
        *_, keys_were_replaced = run_concurrently(release.spark, steps)
        if keys_were_replaced:
            write_facts()
        star = read_star(release)
        check_keys(release, star, headers)
    register_views(star)
    return star


def write_fact(
    fact: DataFrame,
    warehouse: Warehouse,
    period: Period | None = None,
    name: str = FACT_TABLE,
    route: ShuffleStrategy = REBALANCED,
) -> None:
    """Overwrite a standalone date-partitioned fact table, or only its partitions in ``period``."""
    with warehouse.publish() as release:
        claim_table_ownership(release, "write-fact")
        if period is None:
            release.replace(name, fact, "transaction_date", route)
        else:
            period_rows = fact.where(period.covers("transaction_date"))
            release.replace_dates(name, period_rows, "transaction_date", emptied=period)
