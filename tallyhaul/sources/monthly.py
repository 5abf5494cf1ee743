"""Shipment storage partitioned by month, so date range queries read only the relevant months."""

from collections.abc import Container, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays

from tallyhaul.functions.dates import ship_month
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.segments import (
    Segment,
    plan_segment_replacement,
    select_segments_to_merge,
    get_live_segments,
)
from tallyhaul.sources.tables import overwrite_partitions


@dataclass(frozen=True)
class MonthlySnapshot:
    """A table snapshot as of `commit`, with separate segments for each month and for undated rows.

    A load adds one segment per affected month, so late-arriving rows do not rewrite a whole month.
    """

    commit: Commit
    schema: str

    def months(self) -> set[int]:
        """Return the distinct `ship_month` values in the table."""
        return {segment.month for segment in get_live_segments(self.commit)}

    def read(self, months: Container[int] | None = None) -> DataFrame:
        """Read the given `months` (all by default) without listing other months' directories."""
        segments = get_live_segments(self.commit)
        return self._read(
            segment for segment in segments if months is None or segment.month in months
        )

    def stage(self, df: DataFrame, dropping: Container[int] = ()) -> dict:
        """Write `df` without committing and return the folder metadata for the next commit.

        That commit also removes the existing data for the months in `dropping`.
        """
        live_segments = get_live_segments(self.commit)
        to_drop = [segment for segment in live_segments if segment.month in dropping]
        # Safe to collect: there is only one row per month.
        row_counts = dict(sorted(df.groupBy(ship_month()).count().collect()))
        to_merge = []
        for month in (month for month in row_counts if month not in dropping):
            selected = select_segments_to_merge(
                (s for s in live_segments if s.month == month), row_counts[month]
            )
            row_counts[month] += sum(segment.rows for segment in selected)
            to_merge += selected

        new_segments, folders = plan_segment_replacement(
            self.commit, [*to_drop, *to_merge], row_counts
        )
        if new_segments:
            segment_by_month = map_from_arrays(
                lit(list(row_counts)), lit([s.number for s in new_segments])
            )
            df = self._read(to_merge).unionByName(df)
            output_df = df.withColumn("segment", segment_by_month[ship_month()]).hint(
                "rebalance", "segment"
            )
            overwrite_partitions(output_df, f"{self.commit.path}/data", "segment")
        return folders

    def _read(self, segments: Iterable[Segment]) -> DataFrame:
        paths = (segment.folder(self.commit.path) for segment in segments)
        return self.commit.spark.read.schema(self.schema).parquet(*paths)
