"""A shipment store with a rolling retention window that covers the comparison periods."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tallyhaul.errors import InputError
from tallyhaul.functions.dates import Period, dated_before
from tallyhaul.operators.companies import (
    PARTIAL_MERGE_EXPRS,
    PARTIAL_SUMMARY_SCHEMA,
    summary_parts,
)
from tallyhaul.operators.periods import COMPARISONS, Run, all_periods
from tallyhaul.operators.reports import build_company_overview
from tallyhaul.session import run_concurrently
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.monthly import MonthlySnapshot
from tallyhaul.sources.tables import SCHEMAS, conform_to_schema

log = logging.getLogger(__name__)


def retention_start_date(run_date: date) -> date:
    """Return the earliest date needed by any comparison, 730 days before `run_date`."""
    return min(
        period.start for period in all_periods(Run.at(run_date).day, COMPARISONS)
    )


class RollingStore:
    """Two years of shipment rows partitioned by month, stored in `<output_dir>/rolling_store`.

    Expired rows are rolled up into one summary per company with everything the company report
    needs, so expiry does not affect totals, dates, statuses or ranks. Undated rows never expire.
    Later loads reuse the directories of expired months, so the store stops growing after two years.
    """

    def __init__(self, output_dir: str):
        self._path = f"{output_dir}/rolling_store"

    def add(self, shipments: DataFrame, load: int, run_date: date) -> None:
        """Add a numbered load and apply retention as of `run_date`, unless already committed.

        Late rows older than the cutoff go directly into the summaries. Only stored months that
        fully or partially expire are read. An earlier run date does not restore expired rows.
        """
        commit = Commit.latest(shipments.sparkSession, self._path)
        if commit.has(load):
            return
        snapshot = _rows(commit)
        cutoff = max(_get_retention_cutoff(commit), retention_start_date(run_date))
        expiring_months = (
            Period(date.min, cutoff).months
            if cutoff > _get_retention_cutoff(commit)
            else ()
        )
        rows = conform_to_schema(shipments, SCHEMAS["shipments"]).union(
            snapshot.read(expiring_months)
        )
        is_expired = dated_before(cutoff).eqNullSafe(True)
        folders, slot = run_concurrently(
            commit.spark,
            lambda: snapshot.stage(rows.filter(~is_expired), dropping=expiring_months),
            lambda: self._fold(commit, rows.filter(is_expired)),
        )
        commit.follow_with(
            {**folders, "summaries": slot, "kept_from": str(cutoff)}, load
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all retained rows, including undated ones."""
        return _rows(Commit.latest(spark, self._path)).read()

    def look_up(self, spark: SparkSession, period: Period | int) -> DataFrame:
        """Return retained rows in a period or calendar year, scanning only overlapping months."""
        commit = Commit.latest(spark, self._path)
        period = Period.year(period) if isinstance(period, int) else period
        if period.start < _get_retention_cutoff(commit):
            log.warning(
                "The rows before %s have expired and are left out.",
                _get_retention_cutoff(commit),
            )
        return _rows(commit).read(period.months).filter(period.holds())

    def summaries(self, spark: SparkSession) -> DataFrame:
        """Return the `row_count`, totals and lifespan of the expired rows, per company."""
        return self._summaries(Commit.latest(spark, self._path)).drop(
            "earliest", "latest"
        )

    def row_counts(self, spark: SparkSession, recent: Period) -> DataFrame:
        """Count each company's expired rows, retained rows, and retained rows within `recent`."""
        commit = Commit.latest(spark, self._path)
        expired = self._summaries(commit).select("company", "row_count")
        retained = _rows(commit).read().filter("company IS NOT NULL")
        return (
            retained.unionByName(expired, allowMissingColumns=True)
            .groupBy("company")
            .agg(
                expr("coalesce(sum(row_count), 0) AS expired_rows"),
                expr("count_if(row_count IS NULL) AS kept_rows"),
                count_if(recent.holds()).alias("recent_rows"),
            )
        )

    def standing(self, spark: SparkSession, run_date: date) -> DataFrame:
        """Run `build_company_overview` on all history, using the retained rows and the summaries.

        Raises:
            InputError: If the comparisons for `run_date` need rows that have expired.
        """
        commit = Commit.latest(spark, self._path)
        if retention_start_date(run_date) < _get_retention_cutoff(commit):
            raise InputError(
                f"A run on {run_date} needs rows from before {_get_retention_cutoff(commit)}."
            )
        return build_company_overview(
            _rows(commit).read(), run_date, outside=self._summaries(commit)
        )

    def _fold(self, commit: Commit, expired: DataFrame) -> int | None:
        """Merge `expired` into the summaries and return the slot to commit.

        Writes to the inactive one of two slots, or keeps the current slot if `expired` is empty.
        """
        if expired.isEmpty():
            return commit.folders.get("summaries")
        slot = int(commit.folders.get("summaries") == 0)
        partials = self._summaries(commit).unionByName(
            summary_parts(expired).drop("mode")
        )
        merged = partials.groupBy("company").agg(*map(expr, PARTIAL_MERGE_EXPRS))
        conform_to_schema(merged, PARTIAL_SUMMARY_SCHEMA).write.parquet(
            f"{self._path}/summaries-{slot}", "overwrite"
        )
        return slot

    def _summaries(self, commit: Commit) -> DataFrame:
        slot = commit.folders.get("summaries")
        folders = [] if slot is None else [f"{self._path}/summaries-{slot}"]
        return commit.spark.read.schema(PARTIAL_SUMMARY_SCHEMA).parquet(*folders)


def _rows(commit: Commit) -> MonthlySnapshot:
    return MonthlySnapshot(commit, SCHEMAS["shipments"])


def _get_retention_cutoff(commit: Commit) -> date:
    return date.fromisoformat(commit.folders.get("kept_from", str(date.min)))
