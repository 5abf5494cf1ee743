"""Machine learning queries, each evaluated on a holdout set of the most recent data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.dates import month_starts
from tallyhaul.models import (
    arrivals,
    charges,
    modes,
    name_matching,
    outlook,
    renames,
    seasonality,
    segments,
)
from tallyhaul.operators.periods import MONTHLY_ALERT, THREE_MONTHLY_ALERT
from tallyhaul.plans.common import RUN_DATE, format_result, read_shipments
from tallyhaul.sources.tables import read_table

# Number of full months before the run date held out by the shipment detail models and the nowcast.
HELD_OUT_MONTHS = 3


def _get_holdout_start(run_date: date) -> date:
    return month_starts(run_date, HELD_OUT_MONTHS + 1)[0]


def volume_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each company's forecast, actual and baseline volume for the last 30 days."""
    return outlook.forecast_volume(
        read_shipments(spark, data_dir), MONTHLY_ALERT.recent(run_date).start
    )


def churn_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each active company's churn risk as of 90 days ago, along with the actual outcome."""
    cutoff = THREE_MONTHLY_ALERT.recent(run_date).start
    return outlook.predict_churn_risk(read_shipments(spark, data_dir), cutoff)


def expected_charge_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the expected charge for recent bills from weight, mode, carrier and company."""
    details = read_table(spark, data_dir, "shipment_details")
    return format_result(charges.predict_charges(details, _get_holdout_start(run_date)))


def fill_missing_modes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Impute missing modes in the shipment details, and score recent rows for validation."""
    details = read_table(spark, data_dir, "shipment_details")
    return format_result(modes.predict_modes(details, _get_holdout_start(run_date)))


def company_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster companies into six segments by yearly pattern (e.g. growing, declining, seasonal)."""
    return segments.segment_companies(read_shipments(spark, data_dir), run_date)


def seasonally_adjusted_alert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the monthly alert, adjusted for each company's weekday, holiday and seasonal effects."""
    return format_result(
        seasonality.seasonally_adjusted_alert(read_shipments(spark, data_dir), run_date)
    )


def learned_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match roster, account and shipment names to a higher-volume name for the same company."""
    rosters, accounts = (
        read_table(spark, data_dir, name) for name in ("rosters", "accounts")
    )
    return name_matching.match_names(
        read_shipments(spark, data_dir),
        rosters.select("company").unionByName(accounts.select("company")),
        read_table(spark, data_dir, "company_aliases"),
    )


def renamed_company_detection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Detect likely renames of dormant companies and flag those confirmed by an alias rule."""
    accounts = read_table(spark, data_dir, "accounts")
    candidates = renames.detect_company_renames(
        read_shipments(spark, data_dir), accounts, run_date
    )
    return renames.with_confirmation(
        candidates, read_table(spark, data_dir, "company_aliases")
    )


def late_arrival_nowcast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare a past month's daily bill counts at month end with the nowcast and final counts."""
    return arrivals.nowcast(
        read_shipments(spark, data_dir), _get_holdout_start(run_date)
    )
