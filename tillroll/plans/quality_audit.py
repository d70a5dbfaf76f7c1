"""Data quality audit: nine checks, each reporting its violations and the required action."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.concurrency import once, run_concurrently
from tillroll.functions.calendar import Period
from tillroll.functions.logic import is_blank
from tillroll.operators import union_all
from tillroll.operators.audit.amounts import with_header_line_difference
from tillroll.operators.audit.coverage import (
    find_orphan_products,
    find_pre_opening_receipts,
    sales_day_coverage,
)
from tillroll.operators.audit.profile import count_rows_per_key
from tillroll.operators.experiments.assignments import find_assignment_conflicts
from tillroll.policy import HISTORY_PERIOD
from tillroll.sources.partitioning import estimate_num_tasks
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Warehouse

FINDINGS_TABLE = "audit_findings"

# The action to take when a check finds violations.
ACTION_BY_CHECK = {
    "completeness": "CORRECT",
    "consistency": "ALERT",
    "uniqueness": "ALERT",
    "validity": "ALERT_EXCLUDE",
    "store_integrity": "ALERT_CORRECT",
    "vendor_integrity": "ALERT_CORRECT",
    "freshness": "ALERT",
    "temporal_integrity": "ALERT_EXCLUDE",
    "ab_test": "ALERT_EXCLUDE",
}


def build_violation_queries(
    data: Sources, period: Period = HISTORY_PERIOD
) -> dict[str, Callable[[], DataFrame]]:
    """Map each check to a callable that returns its violations. No result includes customer ids.

    Five checks share a single scan of the receipts, which selects the few that fail any of them.
    """
    output_cols = (
        "transaction_id",
        "transaction_date",
        "store_id",
        "total_amount",
        "status",
    )
    receipts = data.receipts.select(*output_cols)
    anonymous_receipts = data.receipts.where(is_blank("customer_id"))
    get_suspect_receipts = once(
        lambda: materialize(_find_suspect_receipts(receipts, data), "suspects")
    )

    def get_suspect_headers() -> DataFrame:
        return get_suspect_receipts().select(*output_cols)

    return {
        "completeness": lambda: anonymous_receipts.select(*output_cols, "loyalty_card"),
        "consistency": lambda: get_suspect_receipts().where(F.col("difference") != 0),
        "uniqueness": lambda: count_rows_per_key(
            get_suspect_headers(), ["transaction_id"]
        ).where(F.col("rows") > 1),
        "validity": lambda: get_suspect_headers().where(F.col("total_amount") <= 0),
        "store_integrity": lambda: get_suspect_headers().join(
            data.stores, "store_id", "left_anti"
        ),
        "vendor_integrity": lambda: find_orphan_products(data.products, data.vendors),
        "freshness": lambda: (
            sales_day_coverage(receipts, data.stores, period).where(
                ~F.col("is_complete")
            )
        ),
        "temporal_integrity": lambda: find_pre_opening_receipts(
            get_suspect_headers(), data.stores
        ),
        "ab_test": lambda: find_assignment_conflicts(data.promotions),
    }


def _find_suspect_receipts(receipts: DataFrame, data: Sources) -> DataFrame:
    """Return receipts that fail a check. The line join sorts by id, so duplicates are adjacent."""
    with_difference = with_header_line_difference(
        receipts, data.lines, estimate_num_tasks(receipts)
    )
    id_window = Window.partitionBy("transaction_id").orderBy("transaction_id")
    duplicate_id = F.coalesce(
        *(offset_fn("transaction_id").over(id_window) for offset_fn in (F.lag, F.lead))
    )
    stores = data.stores.select("store_id", "opening_date", F.lit(True).alias("listed"))
    has_violation = (
        (F.col("difference") != 0)
        | F.isnotnull("twin")
        | (F.col("total_amount") <= 0)
        | F.isnull("listed")
        | (F.col("transaction_date") < F.col("opening_date"))
    )
    joined = with_difference.withColumn("twin", duplicate_id).join(
        stores, "store_id", "left"
    )
    return joined.where(has_violation).select(*with_difference.columns)


def _summarize_violations(check: str, violations: DataFrame) -> DataFrame:
    # For a duplicated id, every row after the first counts as affected.
    weight = F.col("rows") - 1 if check == "uniqueness" else F.lit(1)
    affected_count = F.coalesce(F.sum(weight), F.lit(0))
    return violations.agg(
        F.lit(check).alias("check_name"),
        affected_count.alias("affected"),
        F.when(affected_count == 0, "NONE")
        .otherwise(ACTION_BY_CHECK[check])
        .alias("action"),
    )


def run_quality_audit(
    data: Sources, warehouse: Warehouse, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Publish each check's violations as ``audit_<check>``; publish and return the findings."""
    with warehouse.publish() as release:

        def write_violations(check: str, query: Callable[[], DataFrame]) -> None:
            # Most receipts lack a customer. Rebalance the rare violations to avoid small files.
            violations = (
                query() if check == "completeness" else query().hint("rebalance")
            )
            release.replace(f"audit_{check}", violations)

        checks = build_violation_queries(data, period).items()
        run_concurrently(
            release.spark, [partial(write_violations, *check) for check in checks]
        )
        findings = union_all(
            _summarize_violations(check, release.read(f"audit_{check}"))
            for check in ACTION_BY_CHECK
        )
        release.replace(FINDINGS_TABLE, findings)
    return release.read(FINDINGS_TABLE)
