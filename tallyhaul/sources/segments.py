"""Tables that append one segment per load and use size-tiered compaction.

Each row is rewritten O(log n) times, and a table of n rows has O(log n) segments. A load writes to
unused directories, reusing freed ones in FIFO order, and becomes visible on commit. A load
interrupted before its commit leaves the table unchanged.
"""

import math
from collections.abc import Collection, Iterable, Mapping
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.sources.commits import Commit
from tallyhaul.sources.tables import conform_to_schema

# Number of segments in a size tier that triggers a merge. Tier boundaries are powers of this value.
MERGE_FACTOR = 4


class Segment(NamedTuple):
    """A data directory and its row count. In monthly tables, it holds a single `month`."""

    number: int
    rows: int
    month: int | None = None

    def folder(self, path: str) -> str:
        """Return this segment's directory within the table at `path`."""
        return f"{path}/data/segment={self.number}"


def get_live_segments(commit: Commit) -> list[Segment]:
    """Return the table's live segments as of `commit`."""
    return [Segment(*segment) for segment in commit.folders.get("live", [])]


def select_segments_to_merge(
    segments: Iterable[Segment], row_count: int
) -> list[Segment]:
    """Select the existing segments to merge into a new segment of `row_count` rows."""
    remaining, selected = set(segments), []
    while True:
        tier = _get_size_tier(row_count + sum(segment.rows for segment in selected))
        same_tier = {
            segment for segment in remaining if _get_size_tier(segment.rows) == tier
        }
        if len(same_tier) + 1 < MERGE_FACTOR:
            return selected
        remaining, selected = remaining - same_tier, [*selected, *sorted(same_tier)]


def _get_size_tier(row_count: int) -> int:
    return int(math.log(row_count + 0.5, MERGE_FACTOR))


def plan_segment_replacement(
    commit: Commit, to_remove: Collection[Segment], row_counts: Mapping[int | None, int]
) -> tuple[list[Segment], dict]:
    """Return one new segment per month, and folder metadata in which they replace `to_remove`."""
    live_segments = get_live_segments(commit)
    free_ids = commit.folders.get("free", [])
    available_ids = chain(free_ids, count(len(live_segments) + len(free_ids)))
    new_segments = [
        Segment(segment_id, rows, month)
        for (month, rows), segment_id in zip(row_counts.items(), available_ids)
    ]
    return new_segments, {
        **commit.folders,
        "live": [
            *(segment for segment in live_segments if segment not in to_remove),
            *new_segments,
        ],
        "free": [
            *free_ids[len(new_segments) :],
            *(segment.number for segment in to_remove),
        ],
    }


class SegmentedTable:
    """An append-only table that tracks loads by ID. Subclasses define the segment file layout."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def add(self, df: DataFrame, load: int) -> None:
        """Append a load idempotently. Already applied loads are skipped, even after compaction."""
        commit = Commit.latest(df.sparkSession, self.path)
        if not commit.has(load):
            commit.follow_with(self.stage(commit, df), load)

    def stage(self, commit: Commit, df: DataFrame) -> dict:
        """Write `df` without committing and return the folder metadata for the next commit."""
        row_count = df.count()
        if not row_count:
            return commit.folders
        to_merge = select_segments_to_merge(get_live_segments(commit), row_count)
        return self._merge(
            commit, conform_to_schema(df, self.schema), row_count, to_merge
        )

    def compact(self, spark: SparkSession) -> None:
        """Merge all segments into one without changing the data."""
        commit = Commit.latest(spark, self.path)
        if len(segments := get_live_segments(commit)) > 1:
            commit.follow_with(self._merge(commit, self._read(spark, []), 0, segments))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest snapshot, which is empty for a new table."""
        return self.as_of(Commit.latest(spark, self.path))

    def as_of(self, commit: Commit) -> DataFrame:
        """Read the table snapshot as of `commit`."""
        return self._read(commit.spark, get_live_segments(commit))

    def folders(self, spark: SparkSession) -> list[str]:
        """Return the directory of each live segment."""
        segments = get_live_segments(Commit.latest(spark, self.path))
        return [segment.folder(self.path) for segment in segments]

    def _write(self, df: DataFrame, row_count: int, folder: str) -> None:
        """Write `df` as Parquet to the `rows` subdirectory, overwriting any existing data."""
        df.write.parquet(f"{folder}/rows", mode="overwrite")

    def _merge(
        self, commit: Commit, df: DataFrame, row_count: int, to_merge: list[Segment]
    ) -> dict:
        row_count += sum(segment.rows for segment in to_merge)
        (segment,), folders = plan_segment_replacement(
            commit, to_merge, {None: row_count}
        )
        self._write(
            df.union(self._read(commit.spark, to_merge)),
            row_count,
            segment.folder(self.path),
        )
        return folders

    def _read(self, spark: SparkSession, segments: Iterable[Segment]) -> DataFrame:
        paths = (f"{segment.folder(self.path)}/rows" for segment in segments)
        return spark.read.schema(self.schema).parquet(*paths)
