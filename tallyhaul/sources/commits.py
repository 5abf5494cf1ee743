"""Commit log that tracks a table's applied loads and active data directories.

Each commit is a small, sequentially numbered file that holds the full table state and is written
after the data. The latest commit is found by binary search, so loads stay cheap as the log grows.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallyhaul import filesystem


@dataclass(frozen=True)
class Commit:
    """State of the table at `path` after `number` commits. Assumes a single writer.

    Attributes:
        loads: Applied load IDs, stored as inclusive ranges.
        folders: Metadata describing the active data directories, in a table-specific format.
    """

    spark: SparkSession
    path: str
    number: int
    loads: list[list[int]]
    folders: dict

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Commit":
        """Return the latest commit, or an empty commit for a new table."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(spark, _get_commit_path(path, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return cls.numbered(spark, path, version)

    @classmethod
    def numbered(cls, spark: SparkSession, path: str, version: int) -> "Commit":
        """Return the commit for `version`. Version 0 is the empty table."""
        if not version:
            return cls(spark, path, 0, [], {})
        metadata = json.loads(
            filesystem.read_text(spark, _get_commit_path(path, version))
        )
        return cls(spark, path, version, metadata["loads"], metadata["folders"])

    def has(self, load_id: int) -> bool:
        """Return whether the load has already been applied."""
        return any(start <= load_id <= end for start, end in self.loads)

    def part(self, name: str) -> "Commit":
        """Return the state of the secondary table `name`, which is committed with this table."""
        return replace(self, folders=self.folders.get(name, {}))

    def read_by_load(self, path: str, schema: str, load_column: str) -> DataFrame:
        """Read an auxiliary table partitioned by `load_column`, excluding uncommitted loads."""
        reader = self.spark.read.schema(f"{schema}, {load_column} INT")
        df = reader.parquet(path) if self.loads else reader.parquet()
        predicates = (
            f"{load_column} BETWEEN {start} AND {end}" for start, end in self.loads
        )
        return df.filter(" OR ".join(predicates) or "false").select(
            load_column, *df.columns[:-1]
        )

    def follow_with(self, folders: dict, load_id: int | None = None) -> "Commit":
        """Write the next commit, atomically activating `folders` and marking `load_id` applied."""
        load_ranges: list[list[int]] = []
        for start, end in sorted(
            self.loads if load_id is None else [*self.loads, [load_id, load_id]]
        ):
            if load_ranges and start == load_ranges[-1][1] + 1:
                load_ranges[-1][1] = end
            else:
                load_ranges.append([start, end])
        payload = json.dumps({"loads": load_ranges, "folders": folders})
        filesystem.write_text(
            self.spark, _get_commit_path(self.path, self.number + 1), payload
        )
        return Commit(self.spark, self.path, self.number + 1, load_ranges, folders)


def _get_commit_path(path: str, version: int) -> str:
    return f"{path}/commits/{version:010}.json"
