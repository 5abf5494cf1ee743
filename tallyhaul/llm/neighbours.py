"""Approximate nearest neighbours by Euclidean distance, using one small-world graph per shard.

Vectors are hash-partitioned into shards, so a cluster of identical or similar vectors is spread
across all of them. A shard is one row of the index table, with its vectors and graph stored as flat
arrays. Shards have a fixed size, so per-task memory and recall stay constant as the table grows.

A search never shuffles the index. Queries are broadcast in blocks of bounded size, each shard
returns its local top k, scored in double precision on the original vectors, and those results are
merged. The cost is therefore proportional to the number of queries times the number of shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    dense_rank,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyhaul.llm.batches import LARGE_ROW_OPTIONS
from tallyhaul.llm.small_world import BATCH_VALUES, SmallWorld
from tallyhaul.llm.vectors import as_matrix, is_finite, is_nonzero, slice_batches
from tallyhaul.operators.joins import attach
from tallyhaul.workspace import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_table,
)

# Approximate number of vector components per shard and per query block: 16,384 64-d vectors.
SHARD_VALUES = 1 << 20
QUERY_BLOCK_VALUES = 1 << 20

# Shorter vectors count as this many components, to cover the overhead of their id and links.
MIN_ROW_VALUES = 64

LINKS = 24
BUILD_BEAM = 48
SEARCH_BEAM = 200

RESULT_SCHEMA = "query_id LONG, id LONG, score DOUBLE"

# Yields candidate graph nodes for a matrix of queries, one batch at a time.
CandidateGenerator = Callable[
    [SmallWorld, np.ndarray], Iterator[tuple[slice, np.ndarray]]
]


@dataclass(frozen=True)
class NeighbourIndex:
    """A persisted approximate nearest neighbour index.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have a null id
    are excluded from both the index and the queries. Vectors of different dimensions are never
    compared. Rows are deduplicated on id and vector, and other columns are ignored regardless of
    name. An empty input produces an index that returns no results.

    Attributes:
        shards: One row per shard. Identical vectors share a node, whose sorted `ids` start at its
            entry in `id_offsets`. The other arrays are the fields of a `SmallWorld`.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        path: str | None = None,
        links: int = LINKS,
        beam: int = BUILD_BEAM,
        shard_values: int = SHARD_VALUES,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "NeighbourIndex":
        """Index `rows` into a new table at `path`, or by default an application-scoped folder."""
        spark = rows.sparkSession
        shards = build_shards(rows, links, beam, shard_values, id_column, vector_column)
        mode, path = (
            ("error", path)
            if path
            else ("append", create_scratch_folder(spark, "neighbours"))
        )
        shards.write.options(**LARGE_ROW_OPTIONS).parquet(path, mode)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load the index stored at `path`."""
        return cls(spark.read.parquet(path))

    def rows(
        self, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> DataFrame:
        """Return the indexed rows with their original values."""
        nodes_sql = """inline(transform(sequence(0, size(id_offsets) - 2), node -> struct(
            slice(ids, INT(id_offsets[node]) + 1, INT(id_offsets[node + 1] - id_offsets[node])),
            slice(vectors, node * size + 1, size)))) AS (ids, vector)"""
        unpacked = self.shards.selectExpr(nodes_sql).selectExpr(
            "explode(ids)", "vector"
        )
        return unpacked.toDF(id_column, vector_column)

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM, **options
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours, or all rows if there are fewer.

        The result has `query_id`, a 1-based `rank`, the row's id, and its distance as `score`. Ties
        go to the smaller id. A query never matches a row with its own id, and queries with the same
        id share one result list. A wider `beam` improves recall but takes longer. Supported
        `options` are `id_column`, `vector_column` and `block_values`.
        """
        beam_search = partial(SmallWorld.search, beam=max(beam, k + 1))
        return self._answer(queries, k, beam_search, **options)

    def scan(self, queries: DataFrame, k: int = 10, **options) -> DataFrame:
        """Return the exact `k` nearest neighbours by brute force, in the format of `search`."""
        return self._answer(queries, k, _brute_force_candidates, **options)

    def recall(
        self, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM, **options
    ) -> float:
        """Return the recall@k of `search` on `queries`, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k, beam, **options).drop("rank")
        exact = self.scan(queries, k, **options).drop("rank")
        return 1 - exact.exceptAll(approximate).count() / max(exact.count(), 1)

    def _answer(
        self,
        queries: DataFrame,
        k: int,
        generate_candidates: CandidateGenerator,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_values: int = QUERY_BLOCK_VALUES,
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in slice_batches(batches, 1):
                yield from _search_shard(shard, k, generate_candidates)

        spark = queries.sparkSession
        path = create_scratch_folder(queries.sparkSession, "answers")
        # Spark also applies the rank limit within each task, before the shuffle.
        rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "id"))
        for block in _iter_query_blocks(
            _filter_valid_vectors(queries, id_column, vector_column), block_values
        ):
            results = self.shards.join(broadcast(block), "size").mapInArrow(
                search_partition, RESULT_SCHEMA
            )
            top_k = results.withColumn("rank", rank).filter(col("rank") <= k)
            # Deduplicate, since separately built shards may contain the same row.
            top_k.distinct().write.parquet(path, mode="append")
        merged = spark.read.schema(f"{RESULT_SCHEMA}, rank INT").parquet(path)
        return merged.select("query_id", "rank", col("id").alias(id_column), "score")


def build_shards(
    rows: DataFrame,
    links: int = LINKS,
    beam: int = BUILD_BEAM,
    shard_values: int = SHARD_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build the index shards for `rows` without persisting them."""
    if links < 2:
        raise ValueError("A node needs at least two links.")
    vectors = _filter_valid_vectors(rows, id_column, vector_column)
    shard_counts, metrics = materialize_with_metrics(
        _count_groups_per_dimension(vectors, shard_values),
        "vector-lengths",
        shards=F.sum("groups"),
    )
    num_partitions = metrics["shards"] or 1
    sharded = attach(vectors.distinct(), shard_counts, ["size"]).selectExpr(
        "*",
        f"INT(pmod(xxhash64(id, vector), groups) + size) % {num_partitions} AS shard",
    )
    schema = shard_schema(dict(vectors.dtypes)["vector"])
    return (
        sharded.repartitionById(num_partitions, "shard")
        .groupBy("shard", "size")
        .applyInArrow(lambda table: _build_shard(table, links, beam), schema)
    )


def shard_schema(vector_type: str) -> str:
    """Return the DDL schema of a shard whose vectors have the given SQL type."""
    return f"""size INT, ids ARRAY<LONG>, id_offsets ARRAY<LONG>, layer_sizes ARRAY<LONG>,
               neighbours ARRAY<INT>, vectors {vector_type}"""


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column)
    if rows.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_valid = (
        col("id").isNotNull() & is_finite(col("vector")) & is_nonzero(col("vector"))
    )
    return vectors.filter(is_valid).withColumn("size", size("vector"))


def _count_groups_per_dimension(vectors: DataFrame, values_per_group: int) -> DataFrame:
    """Count the `groups` of about `values_per_group` components needed for each vector `size`."""
    num_groups = ceil(F.sum(greatest("size", lit(MIN_ROW_VALUES))) / values_per_group)
    return vectors.groupBy("size").agg(num_groups.alias("groups"))


def _iter_query_blocks(queries: DataFrame, block_values: int) -> Iterator[DataFrame]:
    """Split `queries` into blocks of about `block_values` components, with one row per `size`."""
    (total_values,) = queries.agg(F.sum(greatest("size", lit(MIN_ROW_VALUES)))).first()
    num_blocks = math.ceil((total_values or 0) / block_values)
    block = pmod(xxhash64("id", "vector"), lit(max(num_blocks, 1))).alias("block")
    grouped = queries.groupBy(block, "size").agg(
        collect_set(struct("id", "vector")).alias("queries")
    )
    write_options = {
        **LARGE_ROW_OPTIONS,
        "parquet.column.statistics.enabled#block": "true",
    }
    blocks = scratch_table(grouped, "query-blocks", **write_options)
    return (blocks.filter(col("block") == block_id) for block_id in range(num_blocks))


def _build_shard(table: pa.Table, links: int, beam: int) -> pa.Table:
    dim = table["size"][0]
    ids = table["id"].to_numpy()
    matrix = as_matrix(table["vector"].combine_chunks(), dim.as_py())
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    _, unique_indices, inverse_indices = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    # Permute the sorted vectors with a fixed seed, so a retried task builds the same graph.
    order = np.random.default_rng(0).permutation(len(unique_indices))
    nodes = np.argsort(order)[inverse_indices]
    with np.errstate(over="ignore", invalid="ignore"):
        graph = SmallWorld.build(matrix[unique_indices[order]], links, beam)
    arrays = {
        "ids": ids[np.lexsort((ids, nodes))],
        "id_offsets": np.append(0, np.cumsum(np.bincount(nodes))),
        "layer_sizes": np.array(graph.layer_sizes),
        "neighbours": graph.neighbours,
        "vectors": graph.vectors.ravel(),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"size": pa.repeat(dim, 1), **row})


def _brute_force_candidates(
    graph: SmallWorld, queries: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = BATCH_VALUES // graph.vectors.size + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        yield batch, np.tile(np.arange(len(graph.vectors)), (len(queries[batch]), 1))


def _search_shard(
    shard: pa.RecordBatch, k: int, generate_candidates: CandidateGenerator
) -> Iterator[pa.RecordBatch]:
    dim = shard["size"][0].as_py()
    ids, offsets, layer_sizes, neighbours, vectors = (
        shard[name].flatten().to_numpy()
        for name in ("ids", "id_offsets", "layer_sizes", "neighbours", "vectors")
    )
    graph = SmallWorld(vectors.reshape(-1, dim), layer_sizes.tolist(), neighbours)
    query_ids, query_vectors = shard["queries"].flatten().flatten()
    query_ids = query_ids.to_numpy()
    query_vectors = as_matrix(query_vectors, dim)

    with np.errstate(over="ignore"):
        for batch, nodes in generate_candidates(graph, query_vectors):
            differences = (
                graph.vectors[nodes].astype(np.float64) - query_vectors[batch, None]
            )
            scores = np.sqrt(np.square(differences).sum(axis=2))
            # Take up to k + 1 ids per node, since one may be the query's own id.
            hit_indices, id_indices = _repeat_indices(
                np.minimum(np.diff(offsets), k + 1)[nodes].ravel()
            )
            hit_query_ids, hit_nodes = query_ids[batch][
                hit_indices // nodes.shape[1]
            ], nodes.take(hit_indices)
            yield _top_k(
                hit_query_ids,
                ids[offsets[hit_nodes] + id_indices],
                scores.take(hit_indices),
                k,
            )


def _repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and the 0-based ordinal of each repeat."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, scores, query_ids))
    order = order[query_ids[order] != ids[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_indices = order[ranks < k]
    return pa.record_batch(
        {
            "query_id": query_ids[top_indices],
            "id": ids[top_indices],
            "score": scores[top_indices],
        }
    )
