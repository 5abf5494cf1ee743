"""Company summaries and activity over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhaul.operators import activity, companies, trends
from tallyhaul.operators.ordering import first_per_key
from tallyhaul.operators.periods import THREE_MONTHLY_ALERT, YOY, filter_period
from tallyhaul.plans.common import KEY_ACCOUNT, RUN_DATE, format_result, read_shipments
from tallyhaul.sources.tables import SHIPMENT_COLUMNS

TREND_DECIMALS = 8


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company that has ever shipped, including inactive ones."""
    return companies.distinct_companies(read_shipments(spark, data_dir))


def company_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last shipment timestamps."""
    return companies.company_lifespan(read_shipments(spark, data_dir))


def shipments_with_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the company's first and last shipment timestamps to each shipment row."""
    shipments = read_shipments(spark, data_dir).select(*SHIPMENT_COLUMNS)
    return format_result(companies.with_lifespan(shipments))


def first_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's earliest shipment, breaking ties by taking the row that sorts first."""
    shipments = read_shipments(spark, data_dir).filter(activity.HAS_COMPANY_AND_DATE)
    return format_result(
        first_per_key(
            shipments.select(*SHIPMENT_COLUMNS), ["company"], ["date_generated"]
        )
    )


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's bills, charges, first and last date, first mode and last week."""
    return format_result(companies.company_summary(read_shipments(spark, data_dir)))


def volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin companies into three volume classes at the exact tertiles of lifetime shipment counts."""
    return companies.with_volume_rank(
        companies.company_volume(read_shipments(spark, data_dir))
    )


def company_drilldown(
    spark: SparkSession,
    data_dir: str,
    company: str = KEY_ACCOUNT,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return one company's shipments in the 90 days before `run_date`, to investigate an alert."""
    recent_shipments = filter_period(
        read_shipments(spark, data_dir), THREE_MONTHLY_ALERT.recent(run_date)
    )
    return format_result(
        recent_shipments.filter(col("company") == company).select(*SHIPMENT_COLUMNS)
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bill counts and charges by company and day."""
    return format_result(activity.daily_activity(read_shipments(spark, data_dir)))


def weekly_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count shipment rows by company and reported week number in the year of `run_date`."""
    return activity.weekly_counts(read_shipments(spark, data_dir), run_date.year)


def latest_weeks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each company's two highest-numbered shipping weeks in the year of `run_date`."""
    return activity.latest_weeks(read_shipments(spark, data_dir), run_date.year)


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipping day's trailing 30-day count with those a month and a year earlier."""
    return activity.rolling_volume(read_shipments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies in each monthly cohort that are still shipping in each later month."""
    return activity.cohort_retention(read_shipments(spark, data_dir))


def overall_trend(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit all-time and year-to-date linear trends to each company's daily counts."""
    trend_lines = trends.fit_trend_lines(read_shipments(spark, data_dir), run_date)
    fit_columns = ("slope", "intercept", "r_squared")
    return trend_lines.withColumns(
        {name: F.round(name, TREND_DECIMALS) for name in fit_columns}
    )


def volume_change_points(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the strongest change point in each company's daily volume over the last year."""
    return trends.detect_change_points(
        read_shipments(spark, data_dir), YOY.recent(run_date)
    )
