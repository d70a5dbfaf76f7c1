"""Build and publish the six analytical reports."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import policy
from tillroll.concurrency import run_concurrently
from tillroll.functions.calendar import Period
from tillroll.functions.exact import sum_or_zero
from tillroll.operators import union_all
from tillroll.operators.baskets.uplift import fact_basket_uplift, promo_basket_uplift
from tillroll.operators.inventory.stockouts import stockout_gaps
from tillroll.operators.loyalty.cohorts import cohort_retention, loyalty_sales
from tillroll.operators.sales.margins import vendor_gmroi
from tillroll.operators.sales.stores import comp_sales, store_productivity
from tillroll.operators.sales.valid import valid_sales
from tillroll.plans.item_days import lazy_daily_item_sales
from tillroll.sources.tables import Sources
from tillroll.sources.warehouse import Warehouse

# Control total column for each report. Consumers sum it to verify that the table is complete.
CONTROL_COLUMNS = {
    "comp_sales": "gmv_anio_actual",
    "store_productivity": "gmv_trimestre",
    "cohort_retention": "cohort_size",
    "vendor_gmroi": "gmv_total",
    "stockout_gaps": "gmv_estimado_perdido",
    "promo_basket_uplift": "tx_con_promo",
}


@dataclass(frozen=True)
class ReportSettings:
    """Periods, thresholds and store exclusions for the reports."""

    excluded_stores: tuple[str, ...] = policy.EXCLUDED_STORES
    compared_period: Period = policy.COMPARISON_PERIOD
    min_tenure_months: int = policy.MIN_TENURE_MONTHS
    quarter: Period = policy.LAST_QUARTER
    low_percentile: float = 0.25
    cohort_offsets: tuple[int, ...] = (0, 1, 2, 3, 6)
    history_days: int = policy.HISTORY_PERIOD.days
    gmroi_alert_below: float = 1
    min_gap_days: int = policy.MIN_GAP_DAYS
    lookback_days: int = policy.LOOKBACK_DAYS


DEFAULT_SETTINGS = ReportSettings()


def _report_builders(
    sources: Sources, settings: ReportSettings, fact: DataFrame | None
) -> dict[str, Callable[[], DataFrame]]:
    sales = valid_sales(sources.receipts, settings.excluded_stores)
    get_daily_item_sales = lazy_daily_item_sales(
        sources, settings.excluded_stores, fact
    )
    return {
        "comp_sales": lambda: comp_sales(
            sales, sources.stores, settings.compared_period, settings.min_tenure_months
        ),
        "store_productivity": lambda: store_productivity(
            sales, sources.stores, settings.quarter, settings.low_percentile
        ),
        "cohort_retention": lambda: cohort_retention(
            loyalty_sales(sources.receipts), settings.cohort_offsets
        ),
        "vendor_gmroi": lambda: vendor_gmroi(
            get_daily_item_sales(),
            sources.products,
            sources.vendors,
            settings.history_days,
            settings.gmroi_alert_below,
        ),
        "stockout_gaps": lambda: stockout_gaps(
            get_daily_item_sales(),
            sources.products,
            settings.min_gap_days,
            settings.lookback_days,
        ),
        "promo_basket_uplift": lambda: (
            promo_basket_uplift(sales, sources.lines, sources.products)
            if fact is None
            else fact_basket_uplift(
                valid_sales(fact, settings.excluded_stores), sources.products
            )
        ),
    }


def run_sales_reports(
    sources: Sources,
    warehouse: Warehouse,
    names: Collection[str] = tuple(CONTROL_COLUMNS),
    settings: ReportSettings = DEFAULT_SETTINGS,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Publish the named reports, replacing their previous versions.

    Returns each report's row count and control total, read back from the published table. Passing
    a stored ``fact`` table of the same sales makes the three item-level reports cheaper to compute.
    """
    if not names or not set(names) <= set(CONTROL_COLUMNS):
        raise ValueError(
            f"cannot run {list(names)}; choose from {', '.join(CONTROL_COLUMNS)}"
        )
    sources.check()
    builders = _report_builders(sources, settings, fact)
    with warehouse.publish() as release:

        def write_report(name: str) -> None:
            release.replace(name, builders[name]())

        run_concurrently(release.spark, [partial(write_report, name) for name in names])
    return union_all(
        release.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name in names
    )
