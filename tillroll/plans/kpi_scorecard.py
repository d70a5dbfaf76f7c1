"""Compute and publish the KPI scorecard."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tillroll.concurrency import once
from tillroll.operators.kpis.customers import (
    average_ticket,
    loyalty_penetration,
    loyalty_retention,
)
from tillroll.operators.kpis.scorecard import to_scorecard_rows
from tillroll.operators.kpis.stores import comp_growth, gmv_per_sqm, stockout_rate
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets
from tillroll.operators.kpis.vendors import category_margin, vendor_gmroi
from tillroll.operators.sales.official import (
    LINE_SUM,
    with_official_amount,
    with_line_sum,
)
from tillroll.operators.sales.valid import aggregate_daily_receipts, valid_sales
from tillroll.plans.decisions import official_gmv
from tillroll.plans.item_days import lazy_daily_item_sales
from tillroll.policy import EXCLUDED_STORES
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Warehouse

SCORECARD_TABLE = "kpi_scorecard"


def publish_scorecard(
    data: Sources,
    warehouse: Warehouse,
    targets: KpiTargets = DEFAULT_TARGETS,
    excluded_stores: Collection[str] = EXCLUDED_STORES,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Compute all eight KPIs, overwrite the scorecard table and return it.

    Four KPIs share one scan of the receipts, and three share one join of lines and receipts,
    or one scan of the stored ``fact`` if it is given. KPIs 1-3 use the warehouse's
    official GMV definition.
    """
    filter_valid_sales = partial(valid_sales, excluded_stores=excluded_stores)
    get_daily_item_sales = lazy_daily_item_sales(data, excluded_stores, fact)

    @once
    def get_daily_receipt_totals() -> DataFrame:
        receipts = data.receipts
        if official_gmv(warehouse.current()) == LINE_SUM:
            receipts = with_official_amount(
                with_line_sum(receipts, data.lines), LINE_SUM
            )
        return materialize(aggregate_daily_receipts(receipts), "takings")

    kpi_builders = {
        1: lambda: gmv_per_sqm(
            filter_valid_sales(get_daily_receipt_totals()), data.stores, targets
        ),
        2: lambda: comp_growth(
            filter_valid_sales(get_daily_receipt_totals()),
            data.stores,
            targets,
            ("month",),
        ),
        3: lambda: average_ticket(
            get_daily_receipt_totals(), data.stores, targets, ("day",)
        ),
        4: lambda: loyalty_retention(data.receipts, targets),
        5: lambda: vendor_gmroi(
            get_daily_item_sales(), data.products, data.vendors, targets
        ),
        6: lambda: stockout_rate(get_daily_item_sales(), targets),
        7: lambda: loyalty_penetration(
            get_daily_receipt_totals(), data.stores, targets
        ),
        8: lambda: category_margin(get_daily_item_sales(), data.products, targets),
    }

    def build_kpi_rows(kpi_number: int) -> DataFrame:
        return to_scorecard_rows(kpi_number, kpi_builders[kpi_number]())

    with warehouse.publish() as release:
        release.replace_in_parts(
            SCORECARD_TABLE,
            [partial(build_kpi_rows, kpi_number) for kpi_number in kpi_builders],
        )
    return release.read(SCORECARD_TABLE)
