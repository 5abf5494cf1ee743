"""Queries for shipment volume checks, alert reports and their supporting data."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.jobs import volume_report as job
from tallyhaul.operators import activity, periods, reports, volume_checks
from tallyhaul.operators.volume_checks import TOTALS, VERDICT
from tallyhaul.plans.common import (
    REP_NAME_FIXES,
    RUN_DATE,
    resolve_output_dir,
    format_result,
    read_shipments,
)
from tallyhaul.sources.tables import get_table_path

DAYTIME_RUN = datetime.combine(RUN_DATE, time(9, 30))


def company_alert_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the alert job and return each company's summary, five statuses, volume rank and rep."""
    report = job.run_alert_job(
        spark,
        get_table_path(data_dir, "shipments"),
        get_table_path(data_dir, "rosters"),
        resolve_output_dir(spark, output_dir),
        run_date,
        manual_assignments=get_table_path(data_dir, "manual_assignments"),
        aliases=get_table_path(data_dir, "company_aliases"),
        rep_name_fixes=REP_NAME_FIXES,
    )
    return format_result(report)


def volume_alert_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return totals, test statistics and status per company for each of the five alerts."""
    results = volume_checks.check_volumes(read_shipments(spark, data_dir), run_date)
    return format_result(results.select("company", "alert", *TOTALS, *VERDICT))


def period_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return both periods' bill counts and charges per company and alert, without test results."""
    results = volume_checks.check_volumes(read_shipments(spark, data_dir), run_date)
    return format_result(results.select("company", "alert", *TOTALS))


def alert_run_at_clock_time(
    spark: SparkSession, data_dir: str, run_date: datetime = DAYTIME_RUN
) -> DataFrame:
    """Run the five checks as of an intraday timestamp, which excludes each period's first day."""
    return volume_alert_results(spark, data_dir, run_date)


def _run_single_alert(
    spark: SparkSession, data_dir: str, run_date: date, alert: periods.Alert
) -> DataFrame:
    results = volume_checks.check_volumes(
        read_shipments(spark, data_dir), run_date, [alert]
    )
    return format_result(results.select("company", *TOTALS, *VERDICT))


def alert_monthly_yoy(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare volume in the last 30 days with the same 30 days a year earlier."""
    return _run_single_alert(spark, data_dir, run_date, periods.MONTHLY_YOY_ALERT)


def alert_yoy(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare volume in the last 365 days with the previous 365 days."""
    return _run_single_alert(spark, data_dir, run_date, periods.YOY)


def alert_six_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare volume in the last 182 days with the previous 182 days."""
    return _run_single_alert(spark, data_dir, run_date, periods.SIX_MONTHLY_ALERT)


def alert_three_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare volume in the last 90 days with the previous 90 days."""
    return _run_single_alert(spark, data_dir, run_date, periods.THREE_MONTHLY_ALERT)


def alert_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare volume in the last 30 days with the previous 30 days, including new companies."""
    return _run_single_alert(spark, data_dir, run_date, periods.MONTHLY_ALERT)


def alert_monthly_by_mode(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the monthly alert per company and mode to detect a lost line of business."""
    keys = ["company", "mode"]
    shipments = read_shipments(spark, data_dir)
    results = volume_checks.check_volumes(
        shipments, run_date, [periods.MONTHLY_ALERT], keys
    )
    return format_result(
        results.select(*keys, "previous_count", "recent_count", *VERDICT)
    )


def history_eligibility(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each company's eligibility for each alert that has a history requirement."""
    return volume_checks.history_eligibility(read_shipments(spark, data_dir), run_date)


def attach_alert_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich shipments with their company's active date range and statuses for dashboards."""
    shipments = read_shipments(spark, data_dir)
    statuses = volume_checks.company_statuses(shipments, run_date)
    return format_result(reports.attach_alert_status(shipments, statuses))


def date_intervals_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each alert's two date ranges and their shipment row counts."""
    shipments = read_shipments(spark, data_dir)
    return job.write_date_intervals(
        shipments, resolve_output_dir(spark, output_dir), run_date
    )


def export_period_extracts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the shipment rows in both periods of every alert so statuses can be audited."""
    shipments = read_shipments(spark, data_dir)
    observed_shipments, observed_count = job.observe_compared_row_count(
        shipments, run_date
    )
    statuses = volume_checks.company_statuses(observed_shipments, run_date)
    export_dir = resolve_output_dir(spark, output_dir)
    extracts = job.write_period_extracts(
        shipments, statuses, export_dir, run_date, counted=observed_count
    )
    non_status_columns = extracts.drop(*periods.STATUS_COLUMNS).columns
    return format_result(extracts.select(*non_status_columns, *periods.STATUS_COLUMNS))


def period_calendar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count shipment rows for each day of every comparison period to reveal missing exports."""
    return periods.period_calendar(read_shipments(spark, data_dir), run_date)


def fill_calendar_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a zero-filled daily series per company for both three-monthly alert periods."""
    shipments = read_shipments(spark, data_dir)
    return format_result(
        activity.fill_calendar_gaps(shipments, periods.THREE_MONTHLY_ALERT, run_date)
    )


def pair_periods(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the paired daily counts used by the monthly year-over-year alert."""
    return activity.pair_periods(
        read_shipments(spark, data_dir), periods.MONTHLY_YOY_ALERT, run_date
    )
