"""Queries for historical volume checks and incrementally loaded tables."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.dates import Period, month_starts
from tallyhaul.jobs.alert_history import backfill_history
from tallyhaul.jobs.archive import ShipmentArchive
from tallyhaul.jobs.incremental import CurrentBills
from tallyhaul.jobs.monthly_history import MonthlyHistory
from tallyhaul.jobs.status_feed import StatusFeed
from tallyhaul.operators import revisions, volume_checks
from tallyhaul.operators.periods import (
    MONTHLY_ALERT,
    MONTHLY_YOY_ALERT,
    THREE_MONTHLY_ALERT,
)
from tallyhaul.plans.common import (
    KEY_ACCOUNT,
    RUN_DATE,
    resolve_output_dir,
    format_result,
    read_shipments,
)
from tallyhaul.streaming.replay import split_into_loads

# One year of monthly runs, including both endpoints.
HISTORY_RUNS = 13
BACKTEST_DAYS = 90

CHECK_COLUMNS = ("company", "alert", *volume_checks.TOTALS, *volume_checks.VERDICT)

# Start dates of the second and third incremental loads.
LOAD_CUTOFFS = tuple(month_starts(RUN_DATE, 2))


def alert_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a year of monthly alert history, using only shipments dated before each run."""
    run_dates = month_starts(run_date, HISTORY_RUNS)
    shipments = read_shipments(spark, data_dir)
    return backfill_history(shipments, resolve_output_dir(spark, output_dir), run_dates)


def alert_status_spells(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each company's status intervals and their durations over a year of monthly runs."""
    return revisions.compute_status_intervals(
        _compute_monthly_alert_runs(spark, data_dir, run_date)
    )


def alert_status_transitions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count status transitions between consecutive monthly runs, including unchanged statuses."""
    return revisions.count_status_transitions(
        _compute_monthly_alert_runs(spark, data_dir, run_date)
    )


def alert_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest a year of monthly alert statuses against volume in the 90 days after each run."""
    max_run_date = run_date - timedelta(BACKTEST_DAYS)
    run_dates = [
        day for day in month_starts(run_date, HISTORY_RUNS) if day <= max_run_date
    ]
    shipments = read_shipments(spark, data_dir)
    history = volume_checks.alert_history(shipments, run_dates)
    return revisions.backtest(shipments, history, run_dates, BACKTEST_DAYS)


def _compute_monthly_alert_runs(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    run_dates = month_starts(run_date, HISTORY_RUNS)
    return volume_checks.alert_history(read_shipments(spark, data_dir), run_dates)


def late_row_restatement(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the alert results changed by late-arriving rows loaded after the run."""
    return revisions.late_row_restatement(read_shipments(spark, data_dir), run_date)


def upsert_latest_bills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert each load in order into a table that holds the latest record per bill."""
    bills = CurrentBills(resolve_output_dir(spark, output_dir))
    for load_number, load_df in _iter_shipment_loads(spark, data_dir, load_cutoffs):
        bills.upsert(load_df, load_number)
    return format_result(bills.read(spark))


def bucketed_status_feed(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    load_cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Write the loads to a bucketed table and add alert statuses without reshuffling its rows."""
    feed = StatusFeed(resolve_output_dir(spark, output_dir))
    for load_number, load_df in _iter_shipment_loads(spark, data_dir, load_cutoffs):
        feed.add(load_df, load_number)
    return format_result(feed.with_statuses(spark, run_date))


def archived_company_check(
    spark: SparkSession,
    data_dir: str,
    company: str = KEY_ACCOUNT,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    load_cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Archive the loads and run one company's five volume checks, skipping unrelated files."""
    archive = ShipmentArchive(resolve_output_dir(spark, output_dir))
    for load_number, load_df in _iter_shipment_loads(spark, data_dir, load_cutoffs):
        archive.add(load_df, load_number)
    return format_result(
        archive.check(spark, company, run_date).statuses.select(*CHECK_COLUMNS)
    )


def short_term_checks_from_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    load_cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Store the loads by month and run the three short-term checks with partition pruning."""
    history = _build_monthly_history(spark, data_dir, output_dir, load_cutoffs)
    results = history.check(
        spark, run_date, [MONTHLY_ALERT, MONTHLY_YOY_ALERT, THREE_MONTHLY_ALERT]
    )
    return format_result(results.select(*CHECK_COLUMNS))


def year_to_date_comparison(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
    load_cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Compare each company's current and prior year-to-date totals using monthly summaries."""
    end_date = run_date - timedelta(1)
    previous, recent = (
        Period.year_until(year, end_date) for year in (end_date.year - 1, end_date.year)
    )
    history = _build_monthly_history(spark, data_dir, output_dir, load_cutoffs)
    return format_result(history.compare(spark, previous, recent))


def _build_monthly_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, cutoffs: Sequence[date]
) -> MonthlyHistory:
    history = MonthlyHistory(resolve_output_dir(spark, output_dir))
    for load_number, load_df in _iter_shipment_loads(spark, data_dir, cutoffs):
        history.add(load_df, load_number)
    return history


def _iter_shipment_loads(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    return enumerate(
        split_into_loads(read_shipments(spark, data_dir), "loaded_at", cutoffs), start=1
    )
