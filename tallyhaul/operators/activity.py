"""Daily, weekly and monthly shipment volume.

Window functions here run over daily or coarser aggregates, so partition size is bounded by the
date range regardless of a company's shipment count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhaul.functions.dates import Period, ship_date
from tallyhaul.functions.literals import literal_rows
from tallyhaul.functions.numbers import volume_measures
from tallyhaul.operators.periods import Alert, filter_period, in_any_period

HAS_COMPANY_AND_DATE = "company IS NOT NULL AND date_generated IS NOT NULL"


def daily_activity(shipments: DataFrame) -> DataFrame:
    """Aggregate bill counts and charges by company and day. Days without rows are omitted."""
    return (
        shipments.filter(HAS_COMPANY_AND_DATE)
        .groupBy("company", ship_date().alias("ship_date"))
        .agg(*volume_measures())
    )


def weekly_counts(shipments: DataFrame, year: int) -> DataFrame:
    """Count rows by company and reported week number in a calendar year, including null bills."""
    return (
        filter_period(shipments, Period.year(year))
        .filter("company IS NOT NULL AND week_num IS NOT NULL")
        .groupBy("company", "week_num")
        .agg(count("*").alias("shipment_count"))
    )


def latest_weeks(shipments: DataFrame, year: int, weeks: int = 2) -> DataFrame:
    """Return the `weekly_counts` rows for each company's highest week numbers."""
    rank = row_number().over(Window.partitionBy("company").orderBy(desc("week_num")))
    return (
        weekly_counts(shipments, year)
        .select("company", "week_num", rank.alias("week_rank"), "shipment_count")
        .filter(col("week_rank") <= weeks)
    )


def rolling_volume(shipments: DataFrame, days: int = 30) -> DataFrame:
    """Compute the current, prior-period and prior-year rolling counts for each shipping day."""
    company_window = Window.partitionBy("company").orderBy("day_number")

    def running_total(days_ago: int) -> Column:
        frame = company_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum("shipment_count").over(frame), lit(0))

    # Subtracting running totals is O(1) per row, whereas a sliding frame is O(days).
    lags = {"recent_count": 0, "previous_count": days, "year_ago_count": 365}
    counts = [
        (running_total(lag) - running_total(lag + days)).alias(name)
        for name, lag in lags.items()
    ]
    daily_totals = daily_activity(shipments).withColumn(
        "day_number", unix_date("ship_date")
    )
    return daily_totals.select("company", "ship_date", *counts)


def cohort_retention(shipments: DataFrame) -> DataFrame:
    """Compute monthly company retention, with cohorts defined by first shipment month."""
    cohort_activity = (
        shipments.filter(HAS_COMPANY_AND_DATE)
        .select("company", trunc(ship_date(), "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("company")))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_companies"))
    )
    cohort_size = F.max("active_companies").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "INT(months_between(month, cohort_month)) AS months_since",
        "cohort_size",
        "active_companies",
        "active_companies / cohort_size AS retention",
    )


def fill_calendar_gaps(shipments: DataFrame, alert: Alert, run_date: date) -> DataFrame:
    """Return one row per company and day in the alert's two periods, zero-filling missing days."""
    periods = alert.periods(run_date)
    period_starts = literal_rows(
        {"period": name, "start": period.start} for name, period in periods.items()
    )
    return (
        _build_daily_maps(shipments, list(periods.values()))
        .select("*", period_starts)
        .selectExpr(
            "*",
            f"posexplode(sequence(start, start + {alert.days - 1})) AS (day_index, ship_date)",
        )
        .selectExpr(
            "company",
            "ship_date",
            "period",
            "day_index",
            "coalesce(calendar[ship_date].shipment_count, 0) AS shipment_count",
            "coalesce(calendar[ship_date].total_charge, 0) AS total_charge",
        )
    )


def pair_periods(shipments: DataFrame, alert: Alert, run_date: date) -> DataFrame:
    """Pair each company's daily counts from the alert's two periods by day index."""
    previous = alert.previous(run_date)
    recent = alert.recent(run_date)
    return (
        _build_daily_maps(shipments, [previous, recent], measures=("shipment_count",))
        .selectExpr("*", f"explode(sequence(0, {alert.days - 1})) AS day_index")
        .selectExpr(
            "company",
            "day_index",
            f"DATE '{previous.start}' + day_index AS previous_date",
            f"DATE '{recent.start}' + day_index AS recent_date",
            "coalesce(calendar[previous_date].shipment_count, 0) AS previous_count",
            "coalesce(calendar[recent_date].shipment_count, 0) AS recent_count",
            "previous_count - recent_count AS difference",
        )
    )


def _build_daily_maps(
    shipments: DataFrame,
    periods: list[Period],
    measures: tuple[str, ...] = ("shipment_count", "total_charge"),
) -> DataFrame:
    """Build a map for every company from each ship date in `periods` to that day's measures.

    Missing days are filled in from this map after the last shuffle, so they are never shuffled.
    """
    entry = when(col("day").isNotNull(), struct("day", struct(*measures)))
    return (
        shipments.filter("company IS NOT NULL")
        .groupBy("company", when(in_any_period(periods), ship_date()).alias("day"))
        .agg(*volume_measures())
        .groupBy("company")
        .agg(map_from_entries(collect_list(entry)).alias("calendar"))
    )
