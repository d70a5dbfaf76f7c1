"""Calendar period and UTC epoch hour helpers, all independent of the session time zone."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, to_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(self.days))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, day: ColumnOrName) -> Column:
        """Return a range filter on a date column that supports predicate pushdown."""
        return to_column(day).between(self.first, self.last)

    def widened(self, days: int) -> "Period":
        """Return the period extended by ``days`` at both ends."""
        return Period(self.first - timedelta(days), self.last + timedelta(days))

    def whole(self, grain: str, earlier: int = 0) -> "Period":
        """Expand to full days, weeks, months or quarters, plus ``earlier`` preceding ones."""
        if grain == "day":
            return Period(self.first - timedelta(earlier), self.last)
        if grain == "week":
            monday = self.first - timedelta(self.first.weekday(), weeks=earlier)
            return Period(monday, self.last + timedelta(6 - self.last.weekday()))
        grain_months = {"month": 1, "quarter": 3}[grain]
        first_index, last_index = (
            _month_index(day) // grain_months for day in (self.first, self.last)
        )
        return _month_range_period(
            (first_index - earlier) * grain_months, (last_index + 1) * grain_months
        )

    def year_earlier(self) -> "Period":
        """Return the full months that the period overlaps, shifted back by one year."""
        return _month_range_period(
            _month_index(self.first) - 12, _month_index(self.last) - 11
        )


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _month_range_period(start: int, stop: int) -> Period:
    first, end_exclusive = (
        date(index // 12, index % 12 + 1, 1) for index in (start, stop)
    )
    return Period(first, end_exclusive - timedelta(1))


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def is_whole_week(monday: ColumnOrName, sales_df: DataFrame) -> Column:
    """Return whether a week falls entirely within the ``transaction_date`` range of ``sales_df``."""
    min_date, max_date = (
        sales_df.select(agg_fn("transaction_date")).scalar()
        for agg_fn in (F.min, F.max)
    )
    return to_column(monday).between(min_date, F.date_sub(max_date, 6))


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def quarter_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(day, "quarter")


def explode_periods(day: ColumnOrName, grains: tuple[str, ...]) -> Column:
    """Explode a date into one row per grain, with ``grain`` and ``period_start`` columns."""
    unknown_grains = set(grains) - {"day", "week", "month", "quarter", "year"}
    if unknown_grains:
        raise ValueError(f"unknown grains: {sorted(unknown_grains)}")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (to_column(day) if grain == "day" else F.trunc(day, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def week_start_sequence(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of week start dates from the Monday ``first`` through ``last``."""
    day_offsets = F.sequence(F.lit(0), F.datediff(last, first), F.lit(7))
    return F.transform(day_offsets, lambda offset: F.date_add(first, offset))


def calendar_months_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the calendar months between two dates, e.g. 1 from 31 January to 1 February."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def date_to_epoch_hour(day: ColumnOrName) -> Column:
    """Return the epoch hour of midnight UTC on a date."""
    return F.unix_date(day).cast("long") * HOURS_PER_DAY


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(to_column(hour) * SECONDS_PER_HOUR)


def hour_of_day(hour: ColumnOrName) -> Column:
    """Return the UTC hour of day (0 to 23) of an epoch hour."""
    return F.pmod(to_column(hour), F.lit(HOURS_PER_DAY))


def epoch_hour_to_date(hour: ColumnOrName) -> Column:
    """Return the UTC date of an epoch hour."""
    return F.date_from_unix_date(F.floor(to_column(hour) / HOURS_PER_DAY).cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_hour_to_date(epoch_hour(timestamp))
