"""A nearest-neighbour index that supports incremental loads without a full rebuild."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.llm.batches import LARGE_ROW_OPTIONS
from tallyhaul.llm.neighbours import NeighbourIndex, build_shards, shard_schema
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.segments import Segment, SegmentedTable, get_live_segments


class NeighbourStore(SegmentedTable):
    """A table of `vec_id` and `embedding` rows at `path`, stored only as index shards.

    `add` builds separate shards for each load and commits them atomically. Segments of similar size
    are compacted, so small loads leave few small shards to search and each vector is inserted into
    a graph only a few times overall. Invalid and duplicate rows are handled as in `NeighbourIndex`,
    including duplicates across loads.

    Args:
        component_type: Storage type of the vector components, `FLOAT` or `DOUBLE`.
        shape: The `links`, `beam` and `shard_values` options passed to `build_shards`.
    """

    def __init__(self, path: str, component_type: str = "FLOAT", **shape: int):
        super().__init__(path, f"vec_id LONG, embedding ARRAY<{component_type}>")
        self._shard_schema = shard_schema(f"ARRAY<{component_type}>")
        self._shape = shape

    def index(self, spark: SparkSession) -> NeighbourIndex:
        """Return the index over all committed loads. A new store returns an empty index."""
        return self._index(spark, get_live_segments(Commit.latest(spark, self.path)))

    def _index(
        self, spark: SparkSession, segments: Iterable[Segment]
    ) -> NeighbourIndex:
        folders = (f"{segment.folder(self.path)}/shards" for segment in segments)
        return NeighbourIndex(spark.read.schema(self._shard_schema).parquet(*folders))

    def _write(self, df: DataFrame, size: int, folder: str) -> None:
        writer = build_shards(df, **self._shape).write.options(**LARGE_ROW_OPTIONS)
        writer.parquet(f"{folder}/shards", mode="overwrite")

    def _read(self, spark: SparkSession, segments: Iterable[Segment]) -> DataFrame:
        return self._index(spark, segments).rows()
