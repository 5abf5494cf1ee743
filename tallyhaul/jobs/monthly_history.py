"""Shipment history partitioned by month, with pre-aggregated summaries for pruned months.

An alert needs daily data for its two periods plus every company's lifespan, and annual totals need
a full year of rows, so partition pruning alone would save little. Rows are therefore aggregated by
company and month on ingestion, and queries scan only the months that need daily granularity.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhaul.functions.dates import MONTH_COLUMN, Period, in_months, ship_month
from tallyhaul.operators.companies import (
    PARTIAL_MERGE_EXPRS,
    PARTIAL_SUMMARY_SCHEMA,
    SUMMARY_EXPRS,
    summary_parts,
)
from tallyhaul.operators.periods import COMPARISONS, Alert, Run, all_periods
from tallyhaul.operators.reports import build_company_overview
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.session import run_concurrently
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.monthly import MonthlySnapshot
from tallyhaul.sources.segments import SegmentedTable
from tallyhaul.sources.tables import SCHEMAS, conform_to_schema
from tallyhaul.workspace import scratch_scope, scratch_table


class MonthlyHistory:
    """All shipment rows and their monthly summaries, stored in `<output_dir>/monthly_history`.

    Nothing expires, so any run date or period can be queried, with the same result as a full scan.
    Rows and summaries are committed atomically, so readers never see one without the other.
    Undated rows are treated as a separate month that falls outside every period.
    """

    def __init__(self, output_dir: str):
        self._path = f"{output_dir}/monthly_history"
        self._summaries = _MonthSummaries(f"{self._path}/summaries")

    def add(self, shipments: DataFrame, load: int) -> None:
        """Add a numbered load unless already committed. Late rows are appended to their months."""
        spark = shipments.sparkSession
        commit = Commit.latest(spark, self._path)
        if commit.has(load):
            return
        rows = conform_to_schema(shipments, SCHEMAS["shipments"])

        def stage_summaries() -> dict:
            partials = scratch_table(
                _merge_monthly_summaries(summary_parts(rows, ship_month())),
                "month-summaries",
            )
            return self._summaries.stage(commit.part("summaries"), partials)

        with scratch_scope(spark):
            row_folders, summary_folders = run_concurrently(
                spark, lambda: _rows(commit).stage(rows), stage_summaries
            )
        commit.follow_with({**row_folders, "summaries": summary_folders}, load)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows, including undated ones."""
        return _rows(Commit.latest(spark, self._path)).read()

    def look_up(self, spark: SparkSession, period: Period) -> DataFrame:
        """Return the rows in `period`, scanning only the months it overlaps."""
        return (
            _rows(Commit.latest(spark, self._path))
            .read(period.months)
            .filter(period.holds())
        )

    def check(
        self,
        spark: SparkSession,
        as_of: date,
        comparisons: Sequence[Alert] = COMPARISONS,
    ) -> DataFrame:
        """Run `check_volumes` on all companies, even dormant ones, scanning only compared months."""
        rows, other_summaries = self._split(spark, as_of, comparisons)
        return check_volumes(rows, as_of, comparisons, outside=other_summaries)

    def standing(self, spark: SparkSession, as_of: date) -> DataFrame:
        """Run `build_company_overview` on all history, scanning only the two compared years."""
        rows, other_summaries = self._split(spark, as_of, COMPARISONS)
        return build_company_overview(rows, as_of, other_summaries)

    def summary(self, spark: SparkSession, period: Period) -> DataFrame:
        """Return the `company_summary` of the rows in `period`.

        Only partially covered months are scanned: at most two, and none for a calendar year.
        """
        partials = self._parts(Commit.latest(spark, self._path), period)
        merged = partials.groupBy("company").agg(*map(expr, PARTIAL_MERGE_EXPRS))
        return merged.selectExpr("company", *SUMMARY_EXPRS)

    def compare(
        self, spark: SparkSession, previous: Period, recent: Period
    ) -> DataFrame:
        """Compare bill counts and charges across two periods for each company with rows in either.

        `presence` is `new` for companies only in the recent period, `lost` for those only in the
        previous period, and `kept` otherwise. As in `summary`, only partial months are scanned.
        """
        commit = Commit.latest(spark, self._path)
        previous_partials = self._parts(commit, previous).withColumn(
            "is_recent", lit(False)
        )
        recent_partials = self._parts(commit, recent).withColumn("is_recent", lit(True))
        presence = "IF(every(is_recent), 'new', IF(some(is_recent), 'kept', 'lost')) AS presence"
        return (
            previous_partials.unionByName(recent_partials)
            .groupBy("company")
            .agg(
                expr("sum(IF(is_recent, 0, shipment_count)) AS previous_count"),
                expr("sum(IF(is_recent, shipment_count, 0)) AS recent_count"),
                expr("sum(IF(is_recent, 0, total_charge)) AS previous_charge"),
                expr("sum(IF(is_recent, total_charge, 0)) AS recent_charge"),
                expr(presence),
            )
        )

    def _split(
        self, spark: SparkSession, as_of: date, comparisons: Sequence[Alert]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for the compared months and the summaries for all other months."""
        commit = Commit.latest(spark, self._path)
        month_ranges = [
            period.months for period in all_periods(Run.at(as_of).day, comparisons)
        ]
        other_summaries = self._summaries.as_of(commit.part("summaries")).filter(
            ~in_months(*month_ranges)
        )
        return _rows(commit).read(set().union(*month_ranges)), other_summaries

    def _parts(self, commit: Commit, period: Period) -> DataFrame:
        """Return partial summaries that together cover each row in `period` exactly once."""
        whole_months = period.whole_months
        boundary_rows = _rows(commit).read(
            {month for month in period.months if month not in whole_months}
        )
        stored_summaries = self._summaries.as_of(commit.part("summaries")).filter(
            in_months(whole_months)
        )
        boundary_summaries = summary_parts(boundary_rows.filter(period.holds()))
        return stored_summaries.drop(MONTH_COLUMN).unionByName(
            boundary_summaries.drop("mode")
        )


class _MonthSummaries(SegmentedTable):
    """Partial summaries, with one row per company and month in each segment."""

    def __init__(self, path: str):
        super().__init__(path, f"{PARTIAL_SUMMARY_SCHEMA}, {MONTH_COLUMN} INT")

    def _write(self, rows: DataFrame, size: int, folder: str) -> None:
        super()._write(
            _merge_monthly_summaries(rows).sortWithinPartitions(MONTH_COLUMN),
            size,
            folder,
        )


def _merge_monthly_summaries(partials: DataFrame) -> DataFrame:
    return partials.groupBy("company", MONTH_COLUMN).agg(
        *map(expr, PARTIAL_MERGE_EXPRS)
    )


def _rows(commit: Commit) -> MonthlySnapshot:
    return MonthlySnapshot(commit, SCHEMAS["shipments"])
