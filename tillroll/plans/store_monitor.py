"""Hourly monitoring for stores that have stopped sending data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillroll.functions.calendar import Period, month_start, utc_date
from tillroll.operators.feed.volume import (
    hourly_volume_baseline,
    find_inactivity_periods,
)
from tillroll.plans.merge import swap_rows
from tillroll.policy import MIN_SILENT_HOURS, MONITORING_PERIOD
from tillroll.sources.scratch import cached
from tillroll.sources.warehouse import Warehouse

ALERTS_TABLE = "silent_store_alerts"


def monitor_stores(
    staging: DataFrame,
    stores: DataFrame,
    warehouse: Warehouse,
    period: Period = MONITORING_PERIOD,
    until: datetime | None = None,
    min_hours: int = MIN_SILENT_HOURS,
    lead_in_days: int = 0,
) -> DataFrame:
    """Refresh the store inactivity alerts for ``period`` and return the alerts for all periods.

    Run hourly with ``until`` set to the current time. Ongoing inactivity extends an alert, and
    late-arriving sales shorten, split or remove it. Alerts outside the period are unchanged.
    The volume baseline also includes the ``lead_in_days`` before the period.
    """
    baseline_period = Period(period.first - timedelta(lead_in_days), period.last)
    gaps = find_inactivity_periods(
        hourly_volume_baseline(staging, stores, baseline_period, until), min_hours
    )
    start_date = utc_date("run_start")
    keys = ["store_id", "run_start"]
    alerts = gaps.where(period.covers(start_date)).withColumn(
        "month", month_start(start_date)
    )
    with warehouse.publish() as release:
        if release.has(ALERTS_TABLE):
            months = {day.replace(day=1) for day in period}
            existing = release.read(ALERTS_TABLE, months).where(
                period.covers(start_date)
            )
            with cached(alerts):
                outdated = existing.subtract(alerts)
                changed = alerts.subtract(existing)
                swap_rows(release, ALERTS_TABLE, outdated, changed, keys, "month")
        else:
            release.replace(ALERTS_TABLE, alerts, "month")
    return release.read(ALERTS_TABLE).drop("month")
