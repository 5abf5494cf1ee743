"""Exact near-duplicate detection for embeddings, using a tiled self-join on the principal axes.

Unit vectors are rotated so that the highest-energy dimensions come first, which preserves cosine
similarity. Their dot products are accumulated a few dimensions at a time. By the Cauchy-Schwarz
inequality, the remaining dimensions can add at most the product of the two suffix norms, so a
pair is pruned as soon as its upper bound falls below the threshold.

Vectors are partitioned into evenly sized blocks along the first axis. A tile is a pair of blocks
close enough on that axis to contain a match, and it emits one row per matched vector rather than
one per pair. The cost therefore depends on the eigenvalue spectrum: with nearly isotropic vectors
few tiles can be skipped, and runtime is quadratic in the number of distinct vectors. A block is
shuffled once per tile, so blocks are as large as task memory allows while keeping every core busy.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    forall,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhaul.functions.literals import literal_table
from tallyhaul.llm.duplicates import UnionFind, class_node_key, assign_duplicate_groups
from tallyhaul.workspace import materialize_with_metrics, scratch_table

THRESHOLD = 0.9

# Approximate maximum number of vector components per block, which bounds task memory.
BLOCK_VALUES = 4_000_000
TILES_PER_CORE = 2

# Each tile is processed in subtiles of this many rows and columns.
PATCH_ROWS = 128
PATCH_COLUMNS = 8192
DIMENSIONS_PER_STEP = 16

# Switch from matrix to per-pair products once at most this fraction of a subtile's pairs remains.
SPARSE_SHARE = 0.005

# Number of slabs (bins on the first axis) spanning the maximum distance of matching unit vectors.
SLABS_PER_REACH = 16

# Rotate at most this many leading dimensions to bound the size of the rotation matrix. This is
# still a rotation of the whole vector, so results are unaffected.
MAX_ROTATED = 2048

# Bounds are computed in single precision. This tolerance far exceeds their rounding error.
ROUNDING = 1e-4


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    rows_per_block: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least `threshold`.

    Each output row has the id, `n_links` (number of other matching rows), `component_id` (minimum
    id in its connected component) and `kept` (whether that is the row's own id). Vectors that are
    null, empty or zero, or contain a null or non-finite value, never match; nor do vectors of
    different dimensions. Duplicate rows are preserved and match each other. Rows with a null id
    are matched, but never identify a component and are never kept. Vectors may have any dimension.
    Other columns are ignored regardless of name, and empty input returns no rows.

    `rows_per_block` overrides the block size and does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    embeddings = vectors.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    content_hash = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    hashed = embeddings.withColumn(
        "content", when(_is_valid_vector(col("vector")), content_hash)
    )

    vector_counts = (
        hashed.filter("content IS NOT NULL")
        .groupBy("content", "vector")
        .agg(
            class_node_key(F.min("id"), col("content")).alias("node"),
            count("*").alias("uses"),
        )
    )
    classes, metrics = materialize_with_metrics(
        vector_counts, "distinct-vectors", uses=F.sum("uses")
    )
    size_counts = (
        classes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    links_by_size = (
        _link_similar_vectors(classes, size, threshold, rows_per_block)
        for size, _ in size_counts
    )
    links = scratch_table(
        reduce(
            DataFrame.union,
            links_by_size,
            _select_tile_result_columns(classes).limit(0),
        ),
        "tile-links",
    )

    match_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    link_counts = classes.join(match_counts, "node", "left").selectExpr(
        "content", "node", "uses", "coalesce(partners, 0) + uses - 1 AS n_links"
    )
    grouped = assign_duplicate_groups(
        hashed.drop("vector"), link_counts, links, metrics["uses"] or 0
    )
    component_id = coalesce("root.id", "id")
    return grouped.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _select_tile_result_columns(classes: DataFrame) -> DataFrame:
    """Project to the tile result schema: a node, its root, and its match count within the tile."""
    return classes.selectExpr("node AS a", "node AS b", "0L AS partners")


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as float64 rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.vecdot(a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the normalized vectors' principal axes as orthonormal columns, by descending energy.

    The `vector` column is not mean-centred, as that would change cosine similarities.
    """
    size = min(size, MAX_ROTATED)

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            _l2_normalize(_rescale_vectors(batch["vector"]))[:, :size]
            for batch in batches
            if len(batch)
        )
        total = sum(
            (matrix.T @ matrix for matrix in normalized), np.zeros((size, size))
        )
        yield pa.record_batch({"cell": np.arange(size * size), "moment": total.ravel()})

    partial_moments = vectors.select("vector").mapInArrow(
        compute_second_moments, "cell LONG, moment DOUBLE"
    )
    moments = (
        partial_moments.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(moments["moment"].to_numpy().reshape(size, size))[1][
        :, ::-1
    ].copy()


def _link_similar_vectors(
    classes: DataFrame, size: int, threshold: float, rows_per_block: int | None
) -> DataFrame:
    members = classes.filter(F.size("vector") == size).select("node", "uses", "vector")
    axes = classes.sparkSession.sparkContext.broadcast(principal_axes(members, size))
    slab_width = (math.sqrt(2 - 2 * threshold) + ROUNDING) / SLABS_PER_REACH

    @arrow_udf("long")
    def assign_slab(vectors: pa.Array) -> pa.Array:
        projection = (
            _l2_normalize(_rescale_vectors(vectors))[:, : len(axes.value)]
            @ axes.value[:, 0]
        )
        return pa.array((projection // slab_width).astype(np.int64))

    tiles = _build_tiles(
        members.withColumn("slab", assign_slab("vector")), size, rows_per_block
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _link_tile(tile, axes.value, threshold),
        _select_tile_result_columns(classes).schema,
    )


def choose_block_rows(vectors: int, size: int, cores: int) -> int:
    """Return the rows per block for the fewest blocks that fit in memory and use all cores."""
    # Apply a minimum size to account for the per-vector overhead of the id and counts.
    total_values = vectors * max(size, DIMENSIONS_PER_STEP)
    num_blocks = math.ceil(
        max(total_values / BLOCK_VALUES, math.sqrt(2 * TILES_PER_CORE * cores))
    )
    return math.ceil(vectors / num_blocks)


def _build_tiles(
    members: DataFrame, size: int, rows_per_block: int | None
) -> DataFrame:
    """Group `members` into one row per block, replicated for each of its tiles (`low`, `high`)."""
    spark = members.sparkSession
    slab_ranges, total_rows = {}, 0
    # Safe to collect: unit vectors lie in [-1, 1] on any axis, so the threshold caps the slab count.
    for slab, row_count in sorted(members.groupBy("slab").count().collect()):
        slab_ranges[slab] = range(total_rows, total_rows := total_rows + row_count)
    cores = spark.sparkContext.defaultParallelism
    rows_per_block = rows_per_block or choose_block_rows(total_rows, size, cores)
    layout = []
    for slab, row_range in slab_ranges.items():
        neighbors = [
            other_range
            for other, other_range in slab_ranges.items()
            if abs(other - slab) <= SLABS_PER_REACH
        ]
        first_block = neighbors[0][0] // rows_per_block
        last_block = neighbors[-1][-1] // rows_per_block
        layout.append((slab, row_range.start, len(row_range), first_block, last_block))
    slabs = literal_table(
        spark, layout, "slab LONG, seat LONG, seats LONG, first LONG, last LONG"
    )

    # Hash each vector into its slab's row range to limit skew: large slabs split, small ones merge.
    block_id = expr(
        f"(seat + pmod(node.content.low, seats)) DIV {rows_per_block} AS block"
    )
    blocks = (
        members.join(broadcast(slabs), "slab")
        .groupBy(block_id)
        .agg(
            collect_list(struct("node", "uses", "vector")).alias("members"),
            sequence(F.min("first"), F.max("last")).alias("others"),
        )
    )
    block_pairs = blocks.selectExpr("block", "members", "explode(others) AS other")
    return block_pairs.selectExpr(
        "least(block, other) AS low", "greatest(block, other) AS high", "members"
    )


def _iter_subtiles(rows: range, columns: range) -> Iterator[tuple[slice, slice]]:
    """Yield the subtiles that cover the upper triangle (row < column)."""
    for top, left in product(rows[::PATCH_ROWS], columns[::PATCH_COLUMNS]):
        bottom = min(top + PATCH_ROWS, rows.stop)
        right = min(left + PATCH_COLUMNS, columns.stop)
        if top < right:
            yield slice(top, bottom), slice(max(left, top), right)


def _link_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    blocks = tile["members"].combine_chunks()
    nodes, row_counts, vectors = blocks.flatten().flatten()
    row_counts = row_counts.to_numpy()
    first_block_size = len(blocks[0])
    originals = _rescale_vectors(vectors)
    head, tail = np.hsplit(_l2_normalize(originals), [len(axes)])
    rotated = RotatedVectors(np.hstack([head @ axes, tail]))

    union_find = UnionFind(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    first_column = 0 if tile["low"][0] == tile["high"][0] else first_block_size
    for rows, columns in _iter_subtiles(
        range(first_block_size), range(first_column, len(nodes))
    ):
        left, right, similarities = rotated.close_pairs(
            rows, columns, threshold - ROUNDING
        )
        # Recheck borderline pairs on the original vectors so rounding cannot affect the result.
        is_link = left < right
        borderline = np.flatnonzero(is_link & (similarities < threshold + ROUNDING))
        for batch in np.array_split(borderline, len(borderline) // PATCH_COLUMNS + 1):
            is_link[batch] = (
                _cosine_similarities(originals[left[batch]], originals[right[batch]])
                >= threshold
            )
        left, right = left[is_link], right[is_link]
        np.add.at(match_counts, left, row_counts[right])
        np.add.at(match_counts, right, row_counts[left])
        union_find.link(left, right)

    linked, roots = union_find.stars(nodes)
    return pa.table(
        {
            "a": nodes.take(linked),
            "b": nodes.take(roots),
            "partners": match_counts[linked],
        }
    )


class RotatedVectors:
    """Unit vectors split into chunks of dimensions to incrementally tighten a similarity bound.

    Each chunk has two extra coordinates: the suffix norms after and before it. A plain dot product
    then adds the chunk's dimensions to the upper bound and replaces the previous suffix term with
    the new, smaller one. After the last chunk, the bound equals the cosine similarity.
    """

    def __init__(self, matrix: np.ndarray):
        self._steps, prev_suffix_norms = [], np.zeros(len(matrix))
        for start in range(0, matrix.shape[1], DIMENSIONS_PER_STEP):
            end = start + DIMENSIONS_PER_STEP
            values, suffix_norms = matrix[:, start:end], np.linalg.norm(
                matrix[:, end:], axis=1
            )
            operands = (
                np.column_stack([values, suffix_norms, sign * prev_suffix_norms])
                for sign in (1, -1)
            )
            self._steps.append([operand.astype(np.float32) for operand in operands])
            prev_suffix_norms = suffix_norms
        self.products = 0

    def close_pairs(
        self, rows: slice, columns: slice, min_similarity: float
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices, column indices and similarities of pairs >= `min_similarity`.

        Adds the number of scalar multiplications performed to `products`.
        """
        steps, bounds = iter(self._steps), None
        for left_chunk, right_chunk in steps:
            delta = left_chunk[rows] @ right_chunk[columns].T
            bounds = delta if bounds is None else np.add(bounds, delta, out=delta)
            self.products += bounds.size * left_chunk.shape[1]
            is_candidate = bounds >= min_similarity
            if np.count_nonzero(is_candidate) <= SPARSE_SHARE * is_candidate.size:
                break
        left, right = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        left, right, bounds = (
            left + rows.start,
            right + columns.start,
            bounds[left, right],
        )
        for left_chunk, right_chunk in steps:
            bounds += np.einsum(
                "ij,ij->i",
                left_chunk.take(left, axis=0),
                right_chunk.take(right, axis=0),
            )
            self.products += bounds.size * left_chunk.shape[1]
            is_candidate = bounds >= min_similarity
            left = left[is_candidate]
            right = right[is_candidate]
            bounds = bounds[is_candidate]
        return left, right, bounds
