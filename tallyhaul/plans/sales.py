"""Sales reports on shipment volume changes and which companies to contact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.dates import Period
from tallyhaul.jobs.archive import ShipmentArchive
from tallyhaul.operators import companies, reports, roster, tiers, volume_checks
from tallyhaul.operators.outliers import Fences
from tallyhaul.operators.periods import YOY
from tallyhaul.plans.common import RUN_DATE, format_result, read_reps, read_shipments
from tallyhaul.session import run_concurrently
from tallyhaul.sources.tables import read_table
from tallyhaul.workspace import create_scratch_folder, scratch_table


def rep_alert_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count growing and shrinking companies and sum lost charges per sales rep and alert."""
    results = volume_checks.check_volumes(read_shipments(spark, data_dir), run_date)
    return format_result(
        reports.build_rep_scorecard(results, read_reps(spark, data_dir))
    )


def rep_call_list(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each rep's ten largest top-ranked companies with declining volume."""
    return format_result(
        reports.build_call_list(_build_company_report(spark, data_dir, run_date))
    )


def call_briefing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Archive shipments and summarize the last two years by mode for each call list company."""
    archive = ShipmentArchive(create_scratch_folder(spark, "archive"))
    report, _ = run_concurrently(
        spark,
        lambda: _build_company_report(spark, data_dir, run_date),
        lambda: archive.add(read_shipments(spark, data_dir), load=1),
    )
    call_list = scratch_table(reports.build_call_list(report), "calls")
    shipments = archive.look_up_all(
        call_list, Period.before(run_date, YOY.days + YOY.lag)
    )
    return format_result(
        reports.build_call_briefing(call_list, shipments, YOY, run_date)
    )


def dormant_companies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return companies that have stopped shipping, with their sales rep and final-year totals."""
    dormant = companies.dormant_companies(read_shipments(spark, data_dir), run_date)
    return format_result(
        roster.assign_sales_rep(dormant, read_reps(spark, data_dir)).drop("origin")
    )


def tier_review_list(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return accounts entering a new tier, with their rep, volume rank and YoY alert status."""
    accounts = read_table(spark, data_dir, "accounts")
    changes = tiers.tier_changes(accounts, Fences.of(accounts, "margin"))
    return reports.build_tier_review(
        changes, _build_company_report(spark, data_dir, run_date)
    )


def _build_company_report(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    overview, reps = run_concurrently(
        spark,
        lambda: reports.build_company_overview(
            read_shipments(spark, data_dir), run_date
        ),
        lambda: read_reps(spark, data_dir),
    )
    return reports.company_report(overview, reps)
