"""Product quantization in exact integer arithmetic, encoding each subvector as one byte.

Components are scaled and floored to integers, and k-means trains one codebook per subspace.
Distances use limb-split matrix products and sums are integers, so rounding never affects a code:
results are deterministic across machines and partitionings.

Each iteration is one scan. Tasks assign their vectors to centroids and emit only partial sums per
centroid, so vectors are never shuffled and only the codebooks are collected to the driver.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.errors import InputError
from tallyhaul.llm.limbs import Limbs, find_nearest
from tallyhaul.llm.vectors import as_matrix, is_finite, slice_batches
from tallyhaul.operators.joins import attach
from tallyhaul.workspace import scratch_table

PARTS = 8
ENTRIES = 16
ITERATIONS = 6
SCALE = 4096

# Approximate number of vector components a task processes at a time.
SLICE_VALUES = 1 << 19

MAX_ERROR = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks, one per subspace.

    Attributes:
        entries: Per subspace, a matrix of Python integers with one row per centroid.
        scale: A component x is quantized to the integer floor(`scale` * x).
    """

    entries: tuple[np.ndarray, ...]
    scale: int

    @property
    def size(self) -> int:
        """The dimension of the vectors these codebooks encode."""
        return sum(codebook.shape[1] for codebook in self.entries)

    @property
    def sha256(self) -> str:
        """The checksum of all values as comma-separated decimals, by subspace, centroid, position."""
        serialized = ",".join(
            str(value) for codebook in self.entries for value in codebook.flat
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    def encode(self, rows: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Replace vectors with `code`, one byte per subvector, and squared `error` in scaled units.

        Ties resolve to the lowest centroid index. Both columns are null if the vector is null, has
        the wrong dimension, or contains a null or non-finite component. The error is capped at
        `MAX_ERROR`. Existing `code` and `error` columns are overwritten.
        """
        vector = col(vector_column)
        valid_vector = when(
            _is_quantizable(vector, self.scale) & (F.size(vector) == self.size), vector
        )
        inputs = (
            rows.drop("code", "error")
            .withColumn("code", valid_vector)
            .drop(vector_column)
        )
        renamed = inputs.toDF(*(f"c{i}" for i in range(len(inputs.columns))))
        schema = (
            StructType(renamed.schema.fields[:-1])
            .add("code", "binary")
            .add("error", "long")
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, self._slice_rows):
                *passthrough, vectors = batch.columns
                yield pa.record_batch(
                    [*passthrough, *self._encode(vectors)], schema.names
                )

        return renamed.mapInArrow(encode_partition, schema).toDF(
            *inputs.columns, "error"
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the vector for `code`, using the midpoint of each quantization interval."""
        centroids = [
            ((codebook + 0.5) / self.scale).tolist() for codebook in self.entries
        ]
        hex_bytes = (
            F.hex(substring(code, subspace + 1, 1))
            for subspace in range(len(centroids))
        )
        indices = (conv(hex_byte, 16, 10).cast("int") for hex_byte in hex_bytes)
        return concat(
            *(lit(codebook)[index] for codebook, index in zip(centroids, indices))
        )

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Run one k-means iteration on the `vector` column. Empty clusters keep their centroid."""
        keys = ["part", "entry", "position", "shift"]
        schema = ", ".join(f"{name} LONG" for name in (*keys, "total"))
        partial_sums = vectors.mapInArrow(self._tally, schema)
        # Safe to collect: the number of cells depends only on the shape of the codebooks.
        cells = (
            partial_sums.groupBy(*keys)
            .agg(F.sum(col("total").cast("decimal(28, 0)")))
            .collect()
        )
        sums = [
            np.zeros((len(codebook), codebook.shape[1] + 1), object)
            for codebook in self.entries
        ]
        for subspace, cluster, position, shift, total in cells:
            sums[subspace][cluster, position] += int(total) << shift

        def update_centroids(codebook: np.ndarray, totals: np.ndarray) -> np.ndarray:
            counts = totals[:, -1:]
            return np.where(
                counts > 0, totals[:, :-1] // np.maximum(counts, 1), codebook
            )

        return replace(self, entries=tuple(map(update_centroids, self.entries, sums)))

    @property
    def _slice_rows(self) -> int:
        return SLICE_VALUES // max(self.size, len(self.entries[0]), 1) + 1

    def _assign(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[Limbs, np.ndarray, np.ndarray]]:
        """Yield the subvector limbs, nearest centroid indices and distances for each subspace."""
        quantized = _quantize(as_matrix(vectors, self.size), self.scale)
        for subvectors, codebook in zip(
            _split_subvectors(quantized, len(self.entries)), self.entries
        ):
            limbs = Limbs.of(subvectors)
            yield limbs, *find_nearest(limbs, Limbs.of(codebook))

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sums per cluster and limb. An extra last position holds the count."""
        sums = Counter()
        for batch in slice_batches(batches, self._slice_rows):
            for subspace, (limbs, assignments, _) in enumerate(
                self._assign(batch["vector"])
            ):
                one_hot = np.eye(len(self.entries[subspace]))[assignments].T
                for i, limb in enumerate(limbs.digits):
                    with_count = np.column_stack([limb, np.full(len(limb), i == 0)])
                    sums[subspace, i * limbs.bits] += (one_hot @ with_count).astype(
                        np.int64
                    )
        for (subspace, shift), totals in sums.items():
            cluster, position = np.nonzero(totals)
            columns = np.broadcast_arrays(
                subspace, cluster, position, shift, totals[cluster, position]
            )
            yield pa.record_batch(
                list(columns), ["part", "entry", "position", "shift", "total"]
            )

    def _encode(self, vectors: pa.ListArray) -> tuple[pa.Array, pa.Array]:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any() or not len(self.entries[0]):
            return pa.nulls(len(vectors), pa.binary()), pa.nulls(
                len(vectors), pa.int64()
            )
        _, assignments, distances = zip(*self._assign(vectors.drop_null()))
        errors = np.zeros(is_valid.sum(), np.int64)
        for distance in distances:
            errors += np.minimum(distance, MAX_ERROR - errors).astype(np.int64)
        packed = pa.py_buffer(np.column_stack(assignments).astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(assignments)), len(errors), [None, packed]
        )
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return codes.cast(pa.binary()).take(indices), pa.array(errors).take(indices)


def train_codebooks(
    rows: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    iterations: int = ITERATIONS,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train codebooks on all finite vectors, seeding centroids from those with the smallest ids.

    `rows` is scanned once per iteration, so it should be materialized. If dimensions differ, only
    the most common is used, with ties going to the larger. If `parts` does not divide the
    dimension, subvector sizes differ by one. Rows are not deduplicated. For seeding, null ids sort
    last and equal ids are ordered by vector. With fewer vectors than `entries`, each codebook has
    one centroid per vector and may be empty.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError(
            "Codes need at least one part, and between 1 and 256 entries for each."
        )
    inputs = rows.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    finite = inputs.filter(_is_quantizable(col("vector"), scale))
    dim_counts = finite.groupBy(F.size("vector").alias("size")).count()
    dim = dim_counts.agg(F.max(struct("count", "size"))["size"]).first()[0] or 0

    training = finite.filter(F.size("vector") == dim)
    seed_rows = (
        training.orderBy(asc_nulls_last("id"), "vector").limit(entries).collect()
    )
    seeds = _quantize(
        np.array([row.vector for row in seed_rows]).reshape(len(seed_rows), dim), scale
    )
    codebooks = Codebooks(
        tuple(_split_subvectors(np.frompyfunc(int, 1, 1)(seeds), parts)), scale
    )
    for _ in range(iterations if seed_rows else 0):
        codebooks = codebooks.refined(training.select("vector"))
    return codebooks


def compress(
    rows: DataFrame,
    codebooks: Codebooks,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each id with its `code`, `error` and `label_error`, the total error for its label.

    Rows whose vector is null or contains a null or non-finite component are dropped. Vectors whose
    dimension does not match the codebooks are kept with a null code and error. Null labels form
    one group. Duplicate rows and null ids are preserved, other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    finite = rows.filter(_is_quantizable(col(vector_column), codebooks.scale)).select(
        col(id_column).alias("id"),
        struct(label_column).alias("label"),
        col(vector_column).alias("vector"),
    )
    encoded = scratch_table(codebooks.encode(finite, "vector"), "vector-codes")
    total_error = coalesce(F.sum(col("error").cast("decimal(28, 0)")), lit(0))
    label_errors = encoded.groupBy("label").agg(
        least(total_error, lit(MAX_ERROR)).cast("long").alias("label_error")
    )
    return attach(encoded, label_errors, ["label"]).select(
        col("id").alias(id_column), "code", "error", "label_error"
    )


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a single JSON file. They are required to decode stored codes.

    Raises:
        InputError: If `path` already exists, since other codes may depend on it.
    """
    if filesystem.exists(spark, path):
        raise InputError(f"{path} exists already.")
    parts = [
        {"shape": codebook.shape, "values": list(codebook.flat)}
        for codebook in codebooks.entries
    ]
    payload = {"scale": codebooks.scale, "sha256": codebooks.sha256, "parts": parts}
    filesystem.write_text(spark, path, json.dumps(payload))


def load(spark: SparkSession, path: str) -> Codebooks:
    """Load the codebooks saved at `path`, with no loss of precision at any magnitude.

    Raises:
        InputError: If the centroids do not match the saved checksum.
    """
    payload = json.loads(filesystem.read_text(spark, path))
    centroids = (
        np.array(part["values"], object).reshape(part["shape"])
        for part in payload["parts"]
    )
    codebooks = Codebooks(tuple(centroids), payload["scale"])
    if codebooks.sha256 != payload["sha256"]:
        raise InputError(f"The codebooks at {path} have been altered.")
    return codebooks


def _is_quantizable(vector: Column, scale: int) -> Column:
    """Return true if the vector is finite both before and after scaling."""
    max_abs = greatest(array_max(vector), -array_min(vector), lit(0.0))
    return is_finite(vector) & (max_abs * scale < float("inf"))


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale)


def _split_subvectors(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    offsets = (vectors.shape[1] * i // parts for i in range(parts + 1))
    return [vectors[:, start:end] for start, end in pairwise(offsets)]
