"""Date ranges and date filter expressions."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit

# Partition column for stored shipments, and the partition value for rows with a null date.
MONTH_COLUMN = "ship_month"
UNDATED_MONTH = 0


def ship_date() -> Column:
    """Return the shipment timestamp cast to a date."""
    return expr("CAST(date_generated AS DATE)")


def ship_month() -> Column:
    """Return the shipment month as a yyyyMM integer, or `UNDATED_MONTH` if the date is null."""
    month = F.year(ship_date()) * 100 + F.month(ship_date())
    return coalesce(month, lit(UNDATED_MONTH)).alias(MONTH_COLUMN)


def in_months(*month_ranges: range) -> Column:
    """Return true where `ship_month` is in any of `month_ranges`. Supports partition pruning."""
    month = col(MONTH_COLUMN)
    unique_ranges = dict.fromkeys(month_ranges)
    return reduce(
        or_, ((month >= span.start) & (month < span.stop) for span in unique_ranges)
    )


def dated_before(day: date, column: str = "date_generated") -> Column:
    """Return true for timestamps before `day`. The column is not cast, to allow filter pushdown."""
    return expr(f"{column} < TIMESTAMP_NTZ '{day}'")


def dated_from(day: date, column: str = "date_generated") -> Column:
    """Return true for timestamps on or after `day`."""
    return expr(f"{column} >= TIMESTAMP_NTZ '{day}'")


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    @classmethod
    def before(cls, day: date, num_days: int) -> "Period":
        """Return the period of `num_days` days ending the day before `day`."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def year_until(cls, year: int, cutoff: date) -> "Period":
        """Return `year` through the month and day of `cutoff`, clamping Feb 29 in non-leap years."""
        day = min(cutoff.day, monthrange(year, cutoff.month)[1])
        return cls(date(year, 1, 1), date(year, cutoff.month, day))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def months(self) -> range:
        """The `ship_month` range covering exactly the months that overlap the period."""
        first, last = (day.year * 100 + day.month for day in (self.start, self.end))
        return range(first, last + 1)

    @property
    def whole_months(self) -> range:
        """The subset of `months` fully covered by the period."""
        ends_mid_month = self.end.day < monthrange(self.end.year, self.end.month)[1]
        return range(
            self.months.start + (self.start.day > 1), self.months.stop - ends_mid_month
        )

    def holds(self, column: str = "date_generated") -> Column:
        """Return true for timestamps within the period, regardless of time of day."""
        return dated_from(self.start, column) & dated_before(
            self.end + timedelta(1), column
        )

    def day_index(self, day: Column) -> Column:
        """Return the zero-based offset of `day` from the start of the period."""
        return datediff(day, lit(self.start))


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the start dates of `count` consecutive months, ending with the month of `end_date`."""
    end_index = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_index - count + 1, end_index + 1)
    ]
