"""Parquet tables that append each load as a new layer and are compacted periodically.

A load writes only its own rows, so its cost is independent of table size. Compaction merges all
layers into a new base, alternating between two base directories, and later loads reuse the old
layer directories. An operation interrupted before its commit leaves the table unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.sources.commits import Commit

MAX_LAYERS = 24


@dataclass(frozen=True)
class LayeredTable:
    """A table with idempotent appends. Each load ID is applied once, even across compactions.

    Attributes:
        path: Root directory of the table.
        schema: Table schema as a DDL string.
        arrange: Transformation applied before writing a load or a compacted base.
        max_layers: Number of layers above the base at which an append triggers compaction.
    """

    path: str
    schema: str
    arrange: Callable[[DataFrame], DataFrame]
    max_layers: int = MAX_LAYERS

    def layers(self, spark: SparkSession) -> list[DataFrame]:
        """Return the base (empty for a new table), followed by each layer appended since."""
        return self._layers(Commit.latest(spark, self.path))

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append a load unless it has already been applied."""
        commit = Commit.latest(df.sparkSession, self.path)
        if commit.has(load_id):
            return
        folders = {
            "base": commit.folders.get("base", 0),
            "layers": commit.folders.get("layers", -1) + 1,
        }
        self._write(df, _get_layer_folder_names(folders)[-1])
        commit.follow_with(folders, load_id)
        if folders["layers"] >= self.max_layers:
            self.compact(df.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Merge all layers into a new base."""
        commit = Commit.latest(spark, self.path)
        if commit.folders.get("layers"):
            folders = {"base": 1 - commit.folders["base"], "layers": 0}
            self._write(
                reduce(DataFrame.union, self._layers(commit)),
                _get_layer_folder_names(folders)[0],
            )
            commit.follow_with(folders)

    def _write(self, df: DataFrame, folder_name: str) -> None:
        self.arrange(df).write.parquet(f"{self.path}/{folder_name}", mode="overwrite")

    def _layers(self, commit: Commit) -> list[DataFrame]:
        reader = commit.spark.read.schema(self.schema)
        if not commit.folders:
            return [reader.parquet()]
        return [
            reader.parquet(f"{self.path}/{name}")
            for name in _get_layer_folder_names(commit.folders)
        ]


def _get_layer_folder_names(folders: dict[str, int]) -> list[str]:
    return [
        f"base-{folders['base']}",
        *(f"layer-{i + 1}" for i in range(folders["layers"])),
    ]
