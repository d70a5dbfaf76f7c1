"""Compute the scorecard rows for a date range from the stored star schema.

Each KPI reads only the dates in its own periods and their comparison periods. From the rest of the
history it only needs to know whether a store or item had earlier or later sales. That is read from
a table of selling spans and added to the KPI's input as one marker row on each side of the range.
"""

from collections.abc import Callable, Collection, Container
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import once
from tillroll.functions.calendar import Period, month_start
from tillroll.functions.logic import switch_on_value
from tillroll.operators.kpis.customers import (
    average_ticket,
    loyalty_penetration,
    loyalty_retention,
)
from tillroll.operators.kpis.scorecard import KPI_GRAINS, to_scorecard_rows
from tillroll.operators.kpis.stores import comp_growth, gmv_per_sqm, stockout_rate
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets
from tillroll.operators.kpis.vendors import category_margin, vendor_gmroi
from tillroll.operators.sales.official import HEADER_TOTAL, with_official_amount
from tillroll.operators.sales.valid import (
    daily_fact_sales,
    aggregate_daily_receipts,
    get_sold_fact_rows,
    valid_sales,
)
from tillroll.operators.star.views import aggregate_fact_by_receipt
from tillroll.plans.decisions import official_gmv
from tillroll.plans.kpi_scorecard import SCORECARD_TABLE
from tillroll.plans.star_schema import FACT_TABLE, read_master_tables
from tillroll.plans.summaries import refresh_summary
from tillroll.policy import EXCLUDED_STORES, MIN_GAP_DAYS
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Warehouse, partition_of

SELLING_SPANS_TABLE = "selling_spans"


def refresh_period_kpis(
    warehouse: Warehouse,
    period: Period,
    targets: KpiTargets = DEFAULT_TARGETS,
    excluded_stores: Collection[str] = EXCLUDED_STORES,
) -> DataFrame:
    """Replace and return the scorecard rows whose day, week, month or quarter overlaps ``period``.

    Each row covers its full period and matches the result of a run over the entire star schema.
    Receipts without lines are not in the fact table, so they are not counted here.
    """
    weeks = period.whole("week", earlier=1)
    months = period.whole("month")
    stockout_period = weeks.widened(MIN_GAP_DAYS)
    prior_year_months = months.year_earlier()
    filter_valid = partial(valid_sales, excluded_stores=excluded_stores)
    with warehouse.publish() as release:
        read_fact = partial(release.read, FACT_TABLE)
        master_tables = read_master_tables(release)
        stores = master_tables.stores
        products = master_tables.products
        last_day = max(
            map(partition_of, release.tables[FACT_TABLE].folders), default=None
        )
        definition = official_gmv(release)

        def to_official_receipts(rows: DataFrame) -> DataFrame:
            return with_official_amount(aggregate_fact_by_receipt(rows), definition)

        def refresh_spans(
            name: str, summarize: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            release.replace(
                name, refresh_summary(release, name, summarize, monthly=True)
            )
            return release.read(name).where(~F.col("store_id").isin([*excluded_stores]))

        @once
        def get_item_spans() -> DataFrame:
            return refresh_spans(
                SELLING_SPANS_TABLE,
                lambda rows: _monthly_selling_spans(rows, "store_id", "item_id"),
            )

        @once
        def get_store_spans() -> DataFrame:
            if definition == HEADER_TOTAL:
                return get_item_spans()
            name = f"{SELLING_SPANS_TABLE}_by_{definition}"
            return refresh_spans(
                name,
                lambda rows: _monthly_selling_spans(
                    to_official_receipts(rows), "store_id"
                ),
            )

        @once
        def get_daily_totals() -> DataFrame:
            receipts = to_official_receipts(
                read_fact({*weeks, *months, *prior_year_months})
            )
            return materialize(aggregate_daily_receipts(receipts), "takings")

        def get_weekly_sales() -> DataFrame:
            sales = filter_valid(get_daily_totals()).where(
                weeks.covers("transaction_date")
            )
            return _union_markers(
                sales, _build_boundary_markers(get_store_spans(), weeks, "store_id")
            )

        def get_monthly_sales() -> DataFrame:
            latest_sale = get_store_spans().agg(
                F.max("last_day").alias("transaction_date")
            )
            return _union_markers(filter_valid(get_daily_totals()), latest_sale)

        def get_customer_visits() -> DataFrame:
            customer_id = F.when(
                F.col("is_identified_customer"), F.col("customer_key").cast("string")
            )
            rows = read_fact(period.whole("month", earlier=1)).withColumn(
                "customer_id", customer_id
            )
            end_date = F.lit(last_day).cast("date").alias("transaction_date")
            return _union_markers(rows, release.spark.range(1).select(end_date))

        def get_item_sales(dates: Container[date]) -> DataFrame:
            return get_sold_fact_rows(filter_valid(read_fact(dates)))

        def get_daily_item_sales() -> DataFrame:
            markers = _build_boundary_markers(
                get_item_spans(), stockout_period, "store_id", "item_id"
            )
            return _union_markers(
                daily_fact_sales(filter_valid(read_fact(stockout_period))), markers
            )

        quarters = period.whole("quarter")
        kpi_builders = {
            1: lambda: gmv_per_sqm(get_weekly_sales(), stores, targets),
            2: lambda: comp_growth(get_monthly_sales(), stores, targets, ("month",)),
            3: lambda: average_ticket(get_daily_totals(), stores, targets, ("day",)),
            4: lambda: loyalty_retention(get_customer_visits(), targets),
            5: lambda: vendor_gmroi(
                get_item_sales(quarters), products, master_tables.vendors, targets
            ),
            6: lambda: stockout_rate(get_daily_item_sales(), targets),
            7: lambda: loyalty_penetration(get_daily_totals(), stores, targets),
            8: lambda: category_margin(get_item_sales(months), products, targets),
        }

        def build_kpi_rows(kpi_no: int) -> DataFrame:
            return to_scorecard_rows(kpi_no, kpi_builders[kpi_no]()).where(
                _overlaps_period(period)
            )

        parts = [partial(build_kpi_rows, kpi_no) for kpi_no in kpi_builders]
        if release.has(SCORECARD_TABLE):
            parts.append(
                partial(release.read(SCORECARD_TABLE).where, ~_overlaps_period(period))
            )
        release.replace_in_parts(SCORECARD_TABLE, parts)
    return release.read(SCORECARD_TABLE).where(_overlaps_period(period))


def _overlaps_period(period: Period) -> Column:
    periods_by_kpi = {
        kpi_no: period.whole(grain) for kpi_no, grain in KPI_GRAINS.items()
    }
    return switch_on_value(
        "kpi_no",
        {
            kpi_no: dates.covers("period_start")
            for kpi_no, dates in periods_by_kpi.items()
        },
    )


def _monthly_selling_spans(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the first and last sale date for each key and month."""
    sale_date = F.col("transaction_date")
    sales = valid_sales(rows, excluded_stores=()).withColumn(
        "month", month_start(sale_date)
    )
    by_month = sales.groupBy(*keys, "month")
    return by_month.agg(
        F.min(sale_date).alias("first_day"), F.max(sale_date).alias("last_day")
    )


def _build_boundary_markers(spans: DataFrame, period: Period, *keys: str) -> DataFrame:
    """Build a marker row on the day before/after ``period`` for keys with earlier/later sales."""
    padded_period = period.widened(1)
    before = F.when(F.min("first_day") < period.first, padded_period.first)
    after = F.when(F.max("last_day") > period.last, padded_period.last)
    boundaries = spans.groupBy(*keys).agg(
        F.array_compact(F.array(before, after)).alias("sides")
    )
    return boundaries.select(*keys, F.explode("sides").alias("transaction_date"))


def _union_markers(rows: DataFrame, markers: DataFrame) -> DataFrame:
    return rows.unionByName(markers, allowMissingColumns=True)
