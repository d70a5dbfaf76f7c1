"""KPI targets and data quality alert thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tillroll.functions.logic import first_matching_label


@dataclass(frozen=True)
class KpiTargets:
    """The chain's KPI targets and data quality thresholds. Percentages use a 0 to 100 scale."""

    # Sales per square metre: format percentile to exceed; maximum weekly drop before alerting.
    density_percentile: float = 0.25
    density_max_fall: float = 50

    # Comparable growth: minimum for the monthly grain.
    growth: float = 3

    # Average ticket: value to exceed, by format; alert outside the plausible range.
    ticket: Mapping[str, float] = field(
        default_factory=lambda: {
            "HIPERMERCADO": 80,
            "SUPERMERCADO": 50,
            "EXPRESS": 25,
            "DESCUENTO": 20,
        }
    )
    ticket_plausible: tuple[float, float] = (1, 5000)

    # Loyalty retention: minimum rate; maximum monthly drop in percentage points before alerting.
    retention: float = 40
    retention_max_drop: float = 5

    # Vendor GMROI: minimum target; review below gmroi_review; alert above gmroi_plausible.
    gmroi: float = 1.5
    gmroi_review: float = 1
    gmroi_plausible: float = 10

    # Stock-out rate: on target below stockout; critical above stockout_critical; alert on a weekly
    # increase of more than stockout_max_jump percentage points.
    stockout: float = 2
    stockout_critical: float = 5
    stockout_max_jump: float = 50

    # Loyalty penetration: minimum rate, chain-wide and by format.
    penetration: float = 45
    format_penetration: Mapping[str, float] = field(
        default_factory=lambda: {"HIPERMERCADO": 55, "EXPRESS": 30}
    )

    # Gross margin: target range by category; alert outside the plausible range.
    margin: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: {
            "Alimentos": (18, 25),
            "Electrónica": (12, 18),
            "Ropa": (35, 45),
            "Hogar": (28, 35),
        }
    )
    margin_plausible: tuple[float, float] = (0, 80)


DEFAULT_TARGETS = KpiTargets()


def target_status(meets_target: Column, **failure_statuses: Column) -> Column:
    """Return MET if on target, else the first match in ``failure_statuses``, else MISSED.

    The result is null if ``meets_target`` is null and no failure status matches.
    """
    return first_matching_label(
        {"MET": meets_target, **failure_statuses, "MISSED": ~meets_target}
    ).alias("target_status")
