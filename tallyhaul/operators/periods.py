"""The five period-over-period comparisons and their date ranges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, lit, map_from_arrays

from tallyhaul.functions.dates import MONTH_COLUMN, Period, in_months, ship_date
from tallyhaul.functions.literals import literal_rows, literal_table

# A company is active if it last shipped at most this many days before the recent period's last day.
ACTIVE_DAYS = 30


@dataclass(frozen=True)
class Run:
    """The as-of date of a comparison run.

    A run that starts after midnight keeps its time of day in every period boundary, while shipments
    are timestamped at midnight. Such a run therefore excludes the first day of each period.
    """

    day: date
    missed_days: int = 0

    @classmethod
    def at(cls, as_of: date) -> "Run":
        """Create a run from a `date`, or from a `datetime` taking its time of day into account."""
        if isinstance(as_of, datetime):
            return cls(as_of.date(), missed_days=int(as_of.time() > time.min))
        return cls(as_of)

    @property
    def max_idle_days(self) -> int:
        """Maximum number of days between an active company's last shipment and the run."""
        return ACTIVE_DAYS + 1 - self.missed_days

    def counted(self, period: Period) -> Period:
        """Return the part of `period` whose shipments are included in this run."""
        return Period(period.start + timedelta(self.missed_days), period.end)


@dataclass(frozen=True)
class Alert:
    """A comparison of the last `days` days with the same number of days `lag` days earlier.

    A gated alert tests only companies that shipped before both periods and are still active.
    """

    label: str
    column: str
    days: int
    lag: int
    gated: bool = True

    def __post_init__(self):
        if not 2 <= self.days <= self.lag:
            raise ValueError(
                f"{self.label}: periods need two days or more and must not overlap."
            )

    def recent(self, run_date: date) -> Period:
        """Return the period that ends the day before `run_date`."""
        return Period.before(run_date, self.days)

    def previous(self, run_date: date) -> Period:
        """Return the baseline period, `lag` days before the recent one."""
        return Period.before(run_date - timedelta(self.lag), self.days)

    def periods(self, run_date: date) -> dict[str, Period]:
        """Return both periods keyed by name, in chronological order."""
        return {"previous": self.previous(run_date), "recent": self.recent(run_date)}


# The standard comparisons: report label, status column, period length and lag in days.
MONTHLY_YOY_ALERT = Alert("Monthly YOY Alert", "monthly_yoy_alert", days=30, lag=365)
YOY = Alert("YOY Alert", "yoy_alert", days=365, lag=365)
SIX_MONTHLY_ALERT = Alert("Six-Monthly Alert", "six_monthly_alert", days=182, lag=182)
THREE_MONTHLY_ALERT = Alert(
    "Three-Monthly Alert", "three_monthly_alert", days=90, lag=90
)
MONTHLY_ALERT = Alert("Monthly Alert", "monthly_alert", days=30, lag=30, gated=False)

COMPARISONS = (
    MONTHLY_YOY_ALERT,
    YOY,
    SIX_MONTHLY_ALERT,
    THREE_MONTHLY_ALERT,
    MONTHLY_ALERT,
)
REPORT_ORDER = (
    MONTHLY_ALERT,
    MONTHLY_YOY_ALERT,
    THREE_MONTHLY_ALERT,
    SIX_MONTHLY_ALERT,
    YOY,
)
STATUS_COLUMNS = tuple(alert.column for alert in REPORT_ORDER)


def in_any_period(periods: Sequence[Period]) -> Column:
    """Return a predicate that matches shipment rows dated in any of `periods`."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda period: period.start):
        if merged and period.start <= merged[-1].end + timedelta(1):
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return reduce(or_, (period.holds() for period in merged))


def filter_period(shipments: DataFrame, *periods: Period) -> DataFrame:
    """Return the rows dated in any of `periods`.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet. If the data is partitioned by
    month, the month column is filtered too, so partition pruning skips the other months.
    """
    if MONTH_COLUMN in shipments.columns:
        shipments = shipments.filter(in_months(*(period.months for period in periods)))
    return shipments.filter(in_any_period(periods))


def all_periods(run_date: date, comparisons: Sequence[Alert]) -> list[Period]:
    """Return the previous and recent periods of every alert."""
    return [
        period for alert in comparisons for period in alert.periods(run_date).values()
    ]


def comparison_windows(
    as_of: date, comparisons: Sequence[Alert] = COMPARISONS
) -> Column:
    """Return a generator column that emits one row per alert, with the bounds of both periods.

    The bounds are dates, unless the run starts after midnight, when they keep its time of day.
    """
    run = Run.at(as_of)
    run_start = as_of if run.missed_days else run.day
    return literal_rows(
        {
            "alert": alert.label,
            "recent_start": alert.recent(run_start).start,
            "recent_end": alert.recent(run_start).end,
            "previous_start": alert.previous(run_start).start,
            "previous_end": alert.previous(run_start).end,
        }
        for alert in comparisons
    )


def _explode_periods(run: Run, comparisons: Sequence[Alert]) -> Column:
    return literal_rows(
        {
            "alert": alert.label,
            "period": name,
            "first_day": run.counted(period).start,
            "last_day": period.end,
        }
        for alert in comparisons
        for name, period in alert.periods(run.day).items()
    )


def explode_by_period(
    shipments: DataFrame, as_of: date, comparisons: Sequence[Alert] = COMPARISONS
) -> DataFrame:
    """Repeat each shipment row for every `alert` and `period` that it falls in."""
    run = Run.at(as_of)
    return (
        filter_period(shipments, *all_periods(run.day, comparisons))
        .withColumn("ship_date", ship_date())
        .select("*", _explode_periods(run, comparisons))
        .filter("ship_date BETWEEN first_day AND last_day")
        .select("alert", "period", *shipments.columns)
    )


def period_calendar(
    shipments: DataFrame, run_date: date, comparisons: Sequence[Alert] = COMPARISONS
) -> DataFrame:
    """Return one row per alert, period and day, with that day's shipment row count."""
    calendar = (
        shipments.sparkSession.range(1, numPartitions=1)
        .select(_explode_periods(Run(run_date), comparisons))
        .selectExpr(
            "*", "posexplode(sequence(first_day, last_day)) AS (day_index, ship_date)"
        )
    )
    daily_counts = (
        filter_period(shipments, *all_periods(run_date, comparisons))
        .groupBy(ship_date().alias("ship_date"))
        .count()
    )
    return calendar.join(daily_counts, "ship_date", "left").selectExpr(
        "alert",
        "period",
        "day_index",
        "ship_date",
        "coalesce(count, 0) AS shipment_rows",
    )


def period_row_counts(
    as_of: date, comparisons: Sequence[Alert] = COMPARISONS
) -> dict[str, Column]:
    """Return `recent` and `previous` aggregates, each a map of alert label to row count."""
    run = Run.at(as_of)

    def count_rows_per_alert(name: str) -> Column:
        counts = [
            count_if(run.counted(a.periods(run.day)[name]).holds()) for a in comparisons
        ]
        return map_from_arrays(
            lit([alert.label for alert in comparisons]), array(*counts)
        )

    return {
        name: count_rows_per_alert(name).alias(name) for name in ("recent", "previous")
    }


def interval_row_counts(
    shipments: DataFrame,
    as_of: date,
    comparisons: Sequence[Alert] = COMPARISONS,
    counted: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Return the comparison windows with each period's shipment row count, using a single scan.

    The scan is skipped if `counted` provides precomputed `period_row_counts` results.
    """
    if counted is None:
        filtered = filter_period(
            shipments, *all_periods(Run.at(as_of).day, comparisons)
        )
        counts = filtered.agg(*period_row_counts(as_of, comparisons).values())
    else:
        schema = "recent MAP<STRING, LONG>, previous MAP<STRING, LONG>"
        row = (counted["recent"], counted["previous"])
        counts = literal_table(shipments.sparkSession, [row], schema)
    return counts.select(comparison_windows(as_of, comparisons), "*").selectExpr(
        "* EXCEPT (recent, previous)",
        "recent[alert] AS recent_rows",
        "previous[alert] AS previous_rows",
    )
