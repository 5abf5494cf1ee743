"""Billing, charge and data quality checks on the shipment exports."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators import bills, outliers, trends
from tallyhaul.operators.periods import THREE_MONTHLY_ALERT
from tallyhaul.operators.quantiles import group_quantiles
from tallyhaul.plans.common import RUN_DATE, format_result, read_shipments
from tallyhaul.sources.tables import read_table


def charge_quantiles_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and median of charges for each mode."""
    probabilities = {
        "q1": Fraction(1, 4),
        "median": Fraction(1, 2),
        "q3": Fraction(3, 4),
    }
    return format_result(
        group_quantiles(
            read_shipments(spark, data_dir), ["mode"], "charge", probabilities
        )
    )


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail rows with weights outside their mode's IQR fences to find data entry errors."""
    weights = read_table(spark, data_dir, "shipment_details").select(
        "mode", "company", "bill_of_lading", "total_weight"
    )
    outlier_rows = outliers.group_outliers(weights, ["mode"], "total_weight")
    return outlier_rows.select(*weights.columns, "lower_fence", "upper_fence")


def charge_outliers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charge quartiles and outlier counts per company and mode to find billing errors."""
    charges = read_shipments(spark, data_dir).select("company", "mode", "charge")
    counts = outliers.group_outlier_counts(charges, ["company", "mode"], "charge")
    return format_result(counts.withColumnRenamed("value_count", "charges"))


def charge_bridge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose each company's 90-day change in charges into volume, mode mix and price effects."""
    return format_result(
        trends.charge_bridge(
            read_shipments(spark, data_dir), THREE_MONTHLY_ALERT, run_date
        )
    )


def bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills whose row counts or charges differ between the main and detail exports."""
    details = read_table(spark, data_dir, "shipment_details")
    return format_result(
        bills.reconcile_bills(read_shipments(spark, data_dir), details)
    )


def carrier_mode_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bills, charges, weight and price per pound by mode and carrier, with subtotals."""
    return format_result(
        bills.carrier_mode_rollup(read_table(spark, data_dir, "shipment_details"))
    )


def shipment_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, late-arriving rows and week number mismatches per load month."""
    return bills.profile_data_quality(read_shipments(spark, data_dir))
