"""The volume alert job: a company report, the comparison intervals and ten period extracts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhaul.functions.csv_text import NULL_WORDS
from tallyhaul.functions.dates import dated_before
from tallyhaul.functions.literals import literal_table
from tallyhaul.operators.periods import (
    COMPARISONS,
    Alert,
    Run,
    all_periods,
    filter_period,
    in_any_period,
    interval_row_counts,
    period_row_counts,
    explode_by_period,
)
from tallyhaul.operators.reports import (
    attach_alert_status,
    company_report,
    build_company_overview,
)
from tallyhaul.operators.roster import build_roster_entries, resolve_sales_reps
from tallyhaul.session import run_concurrently
from tallyhaul.sources import layouts
from tallyhaul.sources.csv_files import as_text, write_csv_report, write_split_report
from tallyhaul.sources.exports import read_input
from tallyhaul.sources.lines import get_export_path
from tallyhaul.sources.tables import SCHEMAS, SHIPMENT_COLUMNS
from tallyhaul.workspace import materialize_with_metrics, observe_metrics, scratch_scope

# Extracts are compressed when their periods contain more shipment rows than a spreadsheet can open.
PLAIN_ROWS_SETTING = "spark.tallyhaul.maxPlainExtractRows"
DEFAULT_PLAIN_ROWS = 1_000_000

# CSV headers expected by consumers of the report, the intervals and the extracts.
HEADERS = {
    **layouts.SHIPMENTS.headers,
    **{alert.column: alert.label for alert in COMPARISONS},
    "shipment_count": "Bill of Lading",
    "first_date": "First Date",
    "last_date": "Last Date",
    "total_charge": "Charge",
    "first_mode": "Mode",
    "last_week_num": "Week Num",
    "overall_trend": "Overall Trend",
    "volume_rank": "Rank",
    "sales_rep": "Sales Rep",
    "recent_start": "Recent Start Date",
    "recent_end": "Recent End Date",
    "previous_start": "Previous Start Date",
    "previous_end": "Previous End Date",
    "alert": "Alert",
    "recent_rows": "Recent Rows",
    "previous_rows": "Previous Rows",
}

# Columns of the date intervals report, in output order.
INTERVAL_BOUNDS = ("recent_start", "recent_end", "previous_start", "previous_end")
INTERVAL_COLUMNS = (*INTERVAL_BOUNDS, "alert", "recent_rows", "previous_rows")

# Columns of a period extract, in output order.
EXTRACT_COLUMNS = (
    *SHIPMENT_COLUMNS,
    "first_date",
    "last_date",
    "overall_trend",
    "yoy_alert",
    "monthly_yoy_alert",
    "six_monthly_alert",
    "three_monthly_alert",
    "monthly_alert",
)


def run_alert_job(
    spark: SparkSession,
    shipments: str,
    rosters: str | None,
    output_dir: str,
    as_of: date,
    *,
    manual_assignments: str | None = None,
    aliases: str | None = None,
    rep_name_fixes: Mapping[str, str] | None = None,
    date_formats: Sequence[str] = (),
    null_words: Sequence[str] = NULL_WORDS,
    loaded_before: date | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Run all five comparisons and return the company report as it was written.

    Each input is a CSV file, a folder of CSV files or a Parquet table. The job overwrites
    `company_report` in `output_dir` and, unless `report_only` is set, `date_intervals` and
    `period_extracts`. Malformed CSV lines are written to `quarantine`. Without `rosters`, sales
    reps come only from the manual assignments.

    If `date_formats` are given (e.g. `M/d/yyyy H:mm`), each shipment CSV is parsed with the format
    that matches most of its dates, and the selected formats are written to `date_formats`.
    `null_words` are read as null in the shipment files. If the shipments have a `loaded_at` column,
    `loaded_before` excludes rows loaded on or after that date.

    Raises:
        InputError: If an input is missing or lacks a required column. No report is modified.
    """

    def read_optional(path: str | None, layout: layouts.Layout) -> DataFrame | None:
        return read_input(spark, path, layout, output_dir)[0] if path else None

    parse_options = {
        "date_formats": tuple(date_formats),
        "null_words": tuple(null_words),
    }
    df, rosters_df, manual_df, aliases_df = run_concurrently(
        spark,
        lambda: read_optional(shipments, replace(layouts.SHIPMENTS, **parse_options)),
        lambda: read_optional(rosters, layouts.ROSTERS),
        lambda: read_optional(manual_assignments, layouts.MANUAL_ASSIGNMENTS),
        lambda: read_optional(aliases, layouts.ALIASES),
    )
    if loaded_before and "loaded_at" in df.columns:
        df = df.filter(dated_before(loaded_before, "loaded_at") | isnull("loaded_at"))
    if rosters_df is None:
        rosters_df = literal_table(spark, [], SCHEMAS["rosters"])
    rosters_df = rosters_df.select("source_order", "sales_rep", "company")
    observed_df, observation = (
        (df, None) if report_only else observe_compared_row_count(df, as_of)
    )
    overview_df, reps_df = run_concurrently(
        spark,
        lambda: build_company_overview(observed_df, as_of),
        lambda: resolve_sales_reps(
            build_roster_entries(rosters_df, manual_df, aliases_df, rep_name_fixes)
        ),
    )
    writers = [
        lambda: write_company_report(company_report(overview_df, reps_df), output_dir)
    ]
    if not report_only:
        writers.append(
            lambda: _write_extracts_and_intervals(
                df, overview_df, output_dir, as_of, observation
            )
        )
    return run_concurrently(spark, *writers)[0]


def _write_extracts_and_intervals(
    shipments: DataFrame,
    statuses: DataFrame,
    output_dir: str,
    as_of: date,
    counted: Observation,
) -> None:
    """Write the extracts, then reuse their observed row counts for the intervals to save a scan."""
    observation = Observation()
    write_period_extracts(
        shipments, statuses, output_dir, as_of, counted=counted, by_period=observation
    )
    write_date_intervals(shipments, output_dir, as_of, counted=observation.get)


def _filter_comparison_periods(
    shipments: DataFrame, as_of: date, comparisons: Sequence[Alert] = COMPARISONS
) -> DataFrame:
    periods = all_periods(Run.at(as_of).day, comparisons)
    return filter_period(shipments, *periods).select(*SHIPMENT_COLUMNS)


def observe_compared_row_count(
    shipments: DataFrame, as_of: date
) -> tuple[DataFrame, Observation]:
    """Return `shipments` and an observation whose `size` counts rows in any comparison period.

    The metric is populated by the first action on the returned DataFrame.
    """
    periods = all_periods(Run.at(as_of).day, COMPARISONS)
    return observe_metrics(shipments, size=count_if(in_any_period(periods)))


def run_alert_job_on_landing_dir(
    spark: SparkSession, drop: str, output_dir: str, as_of: date, **options
) -> DataFrame:
    """Call `run_alert_job` on the `shipments` and `rosters` folders of landing directory `drop`."""
    shipments_path = get_export_path(spark, drop, layouts.SHIPMENTS.name)
    rosters_path = get_export_path(spark, drop, layouts.ROSTERS.name)
    return run_alert_job(
        spark, shipments_path, rosters_path, output_dir, as_of, **options
    )


def write_company_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write the company report, sorted by company name."""
    return write_csv_report(
        report, f"{output_dir}/company_report", HEADERS, order_by=["company"]
    )


def write_date_intervals(
    shipments: DataFrame, output_dir: str, as_of: date, counted: Mapping | None = None
) -> DataFrame:
    """Write each alert's two date ranges with their shipment row counts.

    `counted` optionally supplies precomputed counts; see `interval_row_counts`.
    """
    intervals_df = interval_row_counts(shipments, as_of, counted=counted)
    output_df = intervals_df.select(*INTERVAL_COLUMNS)
    written_df = write_csv_report(output_df, f"{output_dir}/date_intervals", HEADERS)
    return written_df.select(*intervals_df.columns)


def write_period_extracts(
    shipments: DataFrame,
    statuses: DataFrame,
    output_dir: str,
    as_of: date,
    comparisons: Sequence[Alert] = COMPARISONS,
    *,
    counted: Observation | None = None,
    by_period: Observation | None = None,
) -> DataFrame:
    """Write the shipment rows underlying each alert, one extract per alert and period.

    The `Overall Trend` column is left blank. An empty period produces a header-only file. If the
    periods contain more shipment rows than `PLAIN_ROWS_SETTING`, all part files are `.csv.gz`.
    Checking this requires a scan of the dates, unless `statuses` was built from the output of
    `observe_compared_row_count` and its observation is passed as `counted`. `by_period` collects
    the `period_row_counts` of the written rows.
    """
    spark = shipments.sparkSession
    run_date = Run.at(as_of).day
    filtered_df = _filter_comparison_periods(shipments, as_of, comparisons)
    partitions = [
        (alert.label, name) for alert in comparisons for name in alert.periods(run_date)
    ]
    max_uncompressed_rows = int(
        spark.conf.get(PLAIN_ROWS_SETTING, str(DEFAULT_PLAIN_ROWS))
    )
    with scratch_scope(spark):
        # Format dates before the join, so it happens once per company instead of once per row.
        status_df, metrics = materialize_with_metrics(
            as_text(statuses), "statuses", companies=count("*")
        )
        # Spark discards the observed metrics if the query returns no companies.
        row_count = (
            counted.get["size"]
            if counted and metrics["companies"]
            else filtered_df.count()
        )
        extract_df = (
            attach_alert_status(filtered_df, status_df)
            .withColumn("overall_trend", lit(None).cast("string"))
            .select(*EXTRACT_COLUMNS)
        )
        if by_period:
            extract_df = extract_df.observe(
                by_period, *period_row_counts(as_of, comparisons).values()
            )
        written_df = write_split_report(
            explode_by_period(extract_df, as_of, comparisons),
            f"{output_dir}/period_extracts",
            HEADERS,
            split_by=["alert", "period"],
            groups=partitions,
            compressed=row_count > max_uncompressed_rows,
        )
    return written_df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("first_date", "last_date")}
    )
