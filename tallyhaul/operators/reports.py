"""The company report and sales team lists derived from the volume checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number, when

from tallyhaul.functions.labels import (
    SIGNIFICANTLY_LESS,
    SIGNIFICANTLY_MORE,
    NO_P_VALUE,
    NOT_ENOUGH_DATA,
    UNASSIGNED,
)
from tallyhaul.operators.companies import with_volume_rank
from tallyhaul.operators.joins import attach
from tallyhaul.operators.periods import STATUS_COLUMNS, Alert, filter_period
from tallyhaul.operators.roster import assign_sales_rep
from tallyhaul.operators.volume_checks import summary_with_statuses
from tallyhaul.sources.tables import SHIPMENT_COLUMNS

COMPANY_OVERVIEW_COLUMNS = (
    "company",
    "shipment_count",
    "date_generated",
    "first_date",
    "last_date",
    "total_charge",
    "first_mode",
    "last_week_num",
    *STATUS_COLUMNS,
    "volume_rank",
)


def build_company_overview(
    shipments: DataFrame, as_of: date, outside: DataFrame | None = None
) -> DataFrame:
    """Return one row per company with its summary, five alert statuses and volume rank.

    `outside` is passed through to `summary_with_statuses`.
    """
    ranked = with_volume_rank(summary_with_statuses(shipments, as_of, outside=outside))
    return ranked.withColumn("date_generated", col("last_date")).select(
        *COMPANY_OVERVIEW_COLUMNS
    )


def company_report(overview: DataFrame, reps: DataFrame) -> DataFrame:
    """Add each company's sales rep to the output of `build_company_overview`."""
    return assign_sales_rep(overview, reps).select(*overview.columns, "sales_rep")


def attach_alert_status(shipments: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each company's first and last dates and alert statuses onto its shipment rows."""
    company_columns = ("first_date", "last_date", *STATUS_COLUMNS)
    return attach(
        shipments.select(*SHIPMENT_COLUMNS),
        statuses.select("company", *company_columns),
        ["company"],
    )


def build_rep_scorecard(results: DataFrame, reps: DataFrame) -> DataFrame:
    """Count growing and shrinking companies per rep and alert, and sum the latter's lost charge."""
    status = col("status")
    lost_charge = when(
        status == SIGNIFICANTLY_LESS, expr("previous_charge - recent_charge")
    ).otherwise(0)
    return (
        assign_sales_rep(results, reps)
        .groupBy("sales_rep", "alert")
        .agg(
            count("*").alias("companies"),
            count_if(status == SIGNIFICANTLY_MORE).alias("growing"),
            count_if(status == SIGNIFICANTLY_LESS).alias("shrinking"),
            count_if(status.isin(NOT_ENOUGH_DATA, NO_P_VALUE)).alias("untested"),
            F.sum("recent_charge").alias("recent_charge"),
            F.sum(lost_charge).alias("lost_charge"),
        )
    )


def build_call_list(report: DataFrame, max_calls: int = 10) -> DataFrame:
    """Return each rep's largest top-ranked companies with falling volume, numbered in call order.

    Spark applies the limit within each task before the shuffle, so even a rep with many companies
    contributes at most `max_calls` rows per task.
    """
    falling_count = sum(
        (col(column) == SIGNIFICANTLY_LESS).cast("int") for column in STATUS_COLUMNS
    )
    rep_window = Window.partitionBy("sales_rep").orderBy(
        desc("total_charge"), "company"
    )
    return (
        report.withColumn("falling_alert_count", falling_count)
        .filter("volume_rank = 1 AND falling_alert_count > 0")
        .select(
            "sales_rep",
            row_number().over(rep_window).alias("call_order"),
            "company",
            "falling_alert_count",
            "shipment_count",
            "total_charge",
        )
        .filter(col("call_order") <= max_calls)
    )


def build_call_briefing(
    calls: DataFrame, shipments: DataFrame, alert: Alert, as_of: date
) -> DataFrame:
    """Break down each `build_call_list` row by the modes its company used in either period.

    The totals for both periods and the mode's `last_date` within them show a rep which business
    was lost, and when. Rows with a null mode are grouped together.
    """
    by_mode = (
        filter_period(shipments, alert.previous(as_of), alert.recent(as_of))
        .withColumn("is_recent", alert.recent(as_of).holds())
        .groupBy("company", "mode")
        .agg(
            expr(
                "count(bill_of_lading) FILTER (WHERE NOT is_recent) AS previous_count"
            ),
            expr("count(bill_of_lading) FILTER (WHERE is_recent) AS recent_count"),
            expr(
                "coalesce(sum(charge) FILTER (WHERE NOT is_recent), 0) AS previous_charge"
            ),
            expr("coalesce(sum(charge) FILTER (WHERE is_recent), 0) AS recent_charge"),
            expr("max(date_generated) AS last_date"),
        )
    )
    return calls.join(by_mode, "company").select(
        "sales_rep", "call_order", *by_mode.columns
    )


def build_tier_review(changes: DataFrame, report: DataFrame) -> DataFrame:
    """Enrich each tier change with the company's volume rank, year-over-year status and rep."""
    columns = ("company", "report_month", "flagged_tiers", "margin_outliers")
    overview = report.select("company", "volume_rank", "yoy_alert", "sales_rep")
    return attach(changes.select(*columns), overview, ["company"]).fillna(
        {"sales_rep": UNASSIGNED}
    )
