"""Incrementally refresh summary tables from the fact partitions that have changed."""

from collections.abc import Callable, Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.plans.star_schema import FACT_TABLE
from tillroll.sources.warehouse import Release, partition_of

DAILY_REPORT_TABLE = "daily_store_report"


def refresh_summary(
    release: Release,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    monthly: bool = False,
) -> DataFrame:
    """Return the refreshed summary, by ``transaction_date`` or, if ``monthly``, by ``month``.

    The fact folders it covers are tracked in ``release.notes``. Only the days or months whose
    folders have since changed are read, regardless of which job changed them. The caller must
    write the result to table ``name``.
    """

    def get_period(folder: str) -> date:
        return partition_of(folder).replace(day=1) if monthly else partition_of(folder)

    state_key = f"{name}_covers"
    folders = release.tables[FACT_TABLE].folders
    stale_periods = set(
        map(get_period, set(folders) ^ set(release.notes.get(state_key, [])))
    )
    release.notes[state_key] = folders
    dates = {
        partition_of(folder)
        for folder in folders
        if get_period(folder) in stale_periods
    }
    recomputed = aggregate(
        _read_fact_by_month(release, dates)
        if monthly
        else release.read(FACT_TABLE, dates)
    )
    if not release.has(name):
        return recomputed
    unchanged = release.read(name).where(
        ~F.col("month" if monthly else "transaction_date").isin(stale_periods)
    )
    return recomputed.union(unchanged.select(*recomputed.columns))


def _read_fact_by_month(release: Release, dates: Iterable[date]) -> DataFrame:
    """Read the given fact partitions with one scan per month, so that no task spans months.

    A single scan assigns files to tasks by size. Each task would get a day or two from many months,
    so partial aggregation by month would barely reduce its row count.
    """
    monthly_dates = [
        set(group)
        for _, group in groupby(sorted(dates), lambda day: day.replace(day=1))
    ]
    return union_all(
        release.read(FACT_TABLE, partitions) for partitions in monthly_dates or [()]
    )
