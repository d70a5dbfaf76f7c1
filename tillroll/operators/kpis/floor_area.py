"""Sales density based on each store's point-in-time floor area.

The store master holds only the current area. After a store expands, using that area understates
density for all earlier weeks and lowers the benchmark for the store's whole format.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import ratio
from tillroll.functions.logic import is_true
from tillroll.operators.kpis.stores import gmv_per_sqm
from tillroll.operators.kpis.targets import DEFAULT_TARGETS, KpiTargets, target_status
from tillroll.operators.versions import get_latest_records
from tillroll.policy import AREA_TYPO_FACTOR

_DAYS_PER_WEEK = 7


def build_floor_area_history(
    sizes: DataFrame, typo_factor: int = AREA_TYPO_FACTOR
) -> DataFrame:
    """Build an SCD Type 2 history of each store's ``size_sqm``.

    Each row applies from ``valid_from`` until ``replaced_on`` (exclusive, null if current). Records
    are deduplicated to the last entry per store and day. That entry is dropped if its area is not
    positive or is at least ``typo_factor`` times the next positive area, in which case the previous
    area remains in effect.
    """
    store_window = Window.partitionBy("store_id").orderBy("valid_from")
    size = F.col("size_sqm")
    is_typo = is_true(
        size >= F.lead(size).over(store_window).cast("long") * typo_factor
    )
    return (
        get_latest_records(sizes, ["store_id", "valid_from"], F.col("size_id"))
        .where(size > 0)
        .withColumn("is_typo", is_typo)
        .where(~F.col("is_typo"))
        .withColumn("replaced_on", F.lead("valid_from").over(store_window))
        .select("store_id", "valid_from", "replaced_on", "size_sqm")
    )


def density_by_dated_area(
    sales: DataFrame,
    stores: DataFrame,
    sizes: DataFrame,
    targets: KpiTargets = DEFAULT_TARGETS,
) -> DataFrame:
    """Return weekly :func:`gmv_per_sqm`, as reported and restated using the week's mean floor area.

    ``recorded_days`` counts the days covered by :func:`build_floor_area_history`; other days fall
    back to the store master. ``kpi_value`` is null if any day has no positive area in either.
    """
    day = F.col("day")
    area_history = build_floor_area_history(sizes).withColumnRenamed(
        "store_id", "sized_store"
    )
    join_condition = (
        (F.col("store_id") == F.col("sized_store"))
        & (day >= F.col("valid_from"))
        & ~is_true(day >= F.col("replaced_on"))
    )
    master_size = F.when(F.col("size_sqm") > 0, F.col("size_sqm")).alias("master_size")
    reported = gmv_per_sqm(sales, stores, targets).select(
        "store_id",
        "period_start",
        "gmv",
        F.col("kpi_value").alias("reported_value"),
        F.col("target_status").alias("reported_status"),
    )
    week_dates = F.array(
        *(F.date_add("period_start", offset) for offset in range(_DAYS_PER_WEEK))
    )
    area = F.coalesce("size_sqm", "master_size")
    format_week_window = Window.partitionBy("format", "period_start")
    return (
        reported.join(stores.select("store_id", "format", master_size), "store_id")
        .withColumn("day", F.explode(week_dates))
        .join(area_history, join_condition, "left")
        .groupBy(*reported.columns, "format")
        .agg(
            F.count("size_sqm").alias("recorded_days"),
            F.when(F.count(area) == _DAYS_PER_WEEK, F.sum(area)).alias("sqm_days"),
        )
        .withColumn("kpi_value", ratio(F.col("gmv") * _DAYS_PER_WEEK, "sqm_days"))
        .withColumn(
            "format_p25",
            F.percentile("kpi_value", targets.density_percentile).over(
                format_week_window
            ),
        )
        .select(
            *reported.columns,
            "recorded_days",
            ratio("sqm_days", F.lit(_DAYS_PER_WEEK)).alias("mean_size_sqm"),
            "format_p25",
            "kpi_value",
            target_status(F.col("kpi_value") > F.col("format_p25")),
        )
    )
