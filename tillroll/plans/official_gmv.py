"""Store KPIs based on the official GMV, and their restatement when its definition changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.kpis.customers import average_ticket
from tillroll.operators.kpis.stores import comp_growth, gmv_per_sqm
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets
from tillroll.operators.sales.official import (
    HEADER_TOTAL,
    LINE_SUM,
    with_official_amount,
    with_line_sum,
)
from tillroll.operators.sales.valid import aggregate_daily_receipts, valid_sales
from tillroll.plans.decisions import official_gmv, set_official_gmv
from tillroll.policy import EXCLUDED_STORES
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Release, Warehouse

RECEIPT_AMOUNTS_TABLE = "receipt_amounts"
STORE_KPIS_TABLE = "store_kpis"
RESTATEMENT_TABLE = "gmv_restatement"

_KPI_KEY = ["kpi_no", "store_id", "period_start"]


def publish_store_kpis(
    data: Sources,
    warehouse: Warehouse,
    targets: KpiTargets = DEFAULT_TARGETS,
    excluded_stores: Collection[str] = EXCLUDED_STORES,
) -> DataFrame:
    """Write each receipt's header total and line sum; publish and return the three GMV KPIs."""
    with warehouse.publish() as release:
        amounts = with_line_sum(data.receipts.drop("customer_id"), data.lines)
        release.replace(RECEIPT_AMOUNTS_TABLE, amounts)
        _write_kpis(release, data.stores, targets, excluded_stores)
    return release.read(STORE_KPIS_TABLE)


def switch_official_gmv(
    stores: DataFrame,
    warehouse: Warehouse,
    definition: str,
    targets: KpiTargets = DEFAULT_TARGETS,
    excluded_stores: Collection[str] = EXCLUDED_STORES,
) -> DataFrame | None:
    """Switch the official GMV definition, republish the KPIs, and return their restatement.

    Stored amounts are unchanged, so switching back restores the previous values. Later runs and
    scorecards in this warehouse use the new definition. Returns None if it is already official.
    """
    with warehouse.publish() as release:
        previous_definition = official_gmv(release)
        if definition == previous_definition:
            return None
        set_official_gmv(release, definition)
        kpis = {previous_definition: release.read(STORE_KPIS_TABLE)}
        _write_kpis(release, stores, targets, excluded_stores)
        kpis[definition] = release.read(STORE_KPIS_TABLE)
        release.replace(
            RESTATEMENT_TABLE, _build_restatement(kpis[HEADER_TOTAL], kpis[LINE_SUM])
        )
    return release.read(RESTATEMENT_TABLE)


def _write_kpis(
    release: Release,
    stores: DataFrame,
    targets: KpiTargets,
    excluded_stores: Collection[str],
) -> None:
    definition = official_gmv(release)
    receipts = with_official_amount(release.read(RECEIPT_AMOUNTS_TABLE), definition)
    daily_totals = materialize(aggregate_daily_receipts(receipts), "takings")
    sales = valid_sales(daily_totals, excluded_stores)

    def to_kpi_rows(kpi_no: int, kpi: DataFrame) -> DataFrame:
        tagged = kpi.withColumns(
            {"kpi_no": F.lit(kpi_no), "gmv_definition": F.lit(definition)}
        )
        return tagged.select(
            *_KPI_KEY, "kpi_value", "target_status", "data_alert", "gmv_definition"
        )

    parts = [
        lambda: to_kpi_rows(1, gmv_per_sqm(sales, stores, targets)),
        lambda: to_kpi_rows(2, comp_growth(sales, stores, targets, ("month",))),
        lambda: to_kpi_rows(3, average_ticket(daily_totals, stores, targets, ("day",))),
    ]
    release.replace_in_parts(STORE_KPIS_TABLE, parts)


def _build_restatement(header_kpis: DataFrame, line_kpis: DataFrame) -> DataFrame:
    def prefix_columns(kpis: DataFrame, prefix: str) -> DataFrame:
        metrics = kpis.select(*_KPI_KEY, "kpi_value", "target_status")
        return metrics.toDF(*_KPI_KEY, f"{prefix}_value", f"{prefix}_status")

    status_changed = ~F.col("header_status").eqNullSafe(F.col("line_status"))
    metric_cols = "header_value", "line_value", "header_status", "line_status"
    joined = prefix_columns(header_kpis, "header").join(
        prefix_columns(line_kpis, "line"), _KPI_KEY, "full"
    )
    return joined.select(
        *_KPI_KEY, *metric_cols, status_changed.alias("status_changed")
    )
