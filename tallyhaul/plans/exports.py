"""Queries that load and audit the raw CSV files archived in the landing table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.dates import MONTH_COLUMN
from tallyhaul.functions.numbers import volume_measures
from tallyhaul.jobs.loading import (
    LoadedTables,
    run_load_job,
    run_record_job,
    write_sorted_shipments,
)
from tallyhaul.jobs.tier_changes import run_tier_job
from tallyhaul.jobs.typed_loading import run_schema_inference_job
from tallyhaul.jobs.volume_report import run_alert_job_on_landing_dir
from tallyhaul.operators.periods import (
    STATUS_COLUMNS,
    THREE_MONTHLY_ALERT,
    filter_period,
)
from tallyhaul.plans.common import (
    REP_NAME_FIXES,
    RUN_DATE,
    resolve_output_dir,
    format_result,
    read_shipments,
)
from tallyhaul.sources import audits, layouts
from tallyhaul.sources.csv_files import scan_csv_folder, write_csv_report
from tallyhaul.sources.exports import write_quarantine
from tallyhaul.sources.tables import read_table, get_table_path

LANDING_TABLE = "export_lines"


def _load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: layouts.Layout
) -> LoadedTables:
    landing_path = get_table_path(data_dir, LANDING_TABLE)
    return run_load_job(
        spark, landing_path, resolve_output_dir(spark, output_dir), layout
    )


def load_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load shipment exports with differing layouts into one validated, typed table."""
    shipments = _load_exports(spark, data_dir, output_dir, layouts.SHIPMENTS).accepted
    return format_result(shipments.drop(MONTH_COLUMN))


def recent_export_volume(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the shipment exports and aggregate the last 90 days, pruning partitions by month."""
    shipments = _load_exports(spark, data_dir, output_dir, layouts.SHIPMENTS).accepted
    recent_shipments = filter_period(shipments, THREE_MONTHLY_ALERT.recent(run_date))
    return format_result(
        recent_shipments.groupBy("company", MONTH_COLUMN).agg(*volume_measures())
    )


def load_folders_inferring_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each folder with an inferred schema and return its values, flagging type mismatches."""
    landing_path = get_table_path(data_dir, LANDING_TABLE)
    folders = run_schema_inference_job(
        spark, landing_path, resolve_output_dir(spark, output_dir)
    )
    return reduce(DataFrame.union, (folder.values() for folder in folders))


def shipment_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return quarantined shipment lines with their file name, line number and rejection reason."""
    return _load_exports(spark, data_dir, output_dir, layouts.SHIPMENTS).quarantine


def load_account_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the account files and union them by column name."""
    return _load_exports(spark, data_dir, output_dir, layouts.ACCOUNTS).accepted


def load_roster_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the roster files by column name and number the rows in order of precedence."""
    return _load_exports(spark, data_dir, output_dir, layouts.ROSTERS).accepted


def shipment_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the record job end to end, parsing detail exports into typed bill-of-lading records."""
    landing_path = get_table_path(data_dir, LANDING_TABLE)
    return format_result(
        run_record_job(spark, landing_path, resolve_output_dir(spark, output_dir))
    )


def raw_shipment_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the shipment files as strings, keeping source headers and undeclared columns."""
    landing_path = get_table_path(data_dir, LANDING_TABLE)
    known_headers = layouts.SHIPMENTS.headers.values()
    scan_result = scan_csv_folder(
        spark, landing_path, layouts.SHIPMENTS.name, list(known_headers)
    )
    write_quarantine(scan_result, resolve_output_dir(spark, output_dir))
    return scan_result.accepted


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types and count the values that force a fallback to string."""
    return audits.infer_types(read_table(spark, data_dir, LANDING_TABLE))


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and distinct header positions for each column in each export folder."""
    return audits.audit_headers(read_table(spark, data_dir, LANDING_TABLE))


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum charges per shipment file for source reconciliation, treating invalid values as zero."""
    return format_result(
        audits.control_totals(read_table(spark, data_dir, LANDING_TABLE))
    )


def export_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment file's date range and count of unparseable dates."""
    return audits.compute_date_coverage(read_table(spark, data_dir, LANDING_TABLE))


def alert_run_from_csv_exports(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the company report from raw shipment and roster files that may contain bad records."""
    report = run_alert_job_on_landing_dir(
        spark,
        get_table_path(data_dir, LANDING_TABLE),
        resolve_output_dir(spark, output_dir),
        run_date,
        manual_assignments=get_table_path(data_dir, "manual_assignments"),
        aliases=get_table_path(data_dir, "company_aliases"),
        rep_name_fixes=REP_NAME_FIXES,
        report_only=True,
    )
    total_columns = ("shipment_count", "total_charge")
    return format_result(
        report.select(
            "company", *total_columns, *STATUS_COLUMNS, "volume_rank", "sales_rep"
        )
    )


def tier_changes_from_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tier report from raw account files; undeclared columns are written, not returned."""
    landing_path = get_table_path(data_dir, LANDING_TABLE)
    report = run_tier_job(spark, landing_path, resolve_output_dir(spark, output_dir))
    label_columns = ("tier_status", "flagged_tiers", "margin_outliers")
    return report.select(*layouts.ACCOUNTS.headers, *label_columns)


def sorted_shipment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six core columns of all shipments, sorted by date."""
    shipments = read_shipments(spark, data_dir)
    return format_result(
        write_sorted_shipments(shipments, resolve_output_dir(spark, output_dir))
    )


def roster_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sales rosters, including notes, as one CSV report in order of precedence."""
    return write_csv_report(
        read_table(spark, data_dir, "rosters"),
        f"{resolve_output_dir(spark, output_dir)}/roster_export",
        layouts.ROSTERS.headers | {"source_order": "Source Order"},
        order_by=["source_order"],
    )
