"""Merge rows with duplicate keys without shuffling the many rows whose key is unique."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from tallyhaul.operators.bloom import BloomFilter
from tallyhaul.operators.joins import get_broadcast_threshold
from tallyhaul.workspace import materialize_with_metrics

# Estimated row size. Inputs small enough to broadcast are not worth two extra passes.
BYTES_PER_ROW = 100

HASHES_PER_TASK = 1_000_000


def merge_repeats(
    rows: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    row_count: int,
) -> DataFrame:
    """Compute `merge(rows)` for a per-key `merge` that leaves rows with a unique key unchanged.

    `rows` is scanned three times and must be deterministic. `row_count` may be an estimate. Only
    key hashes are shuffled to find duplicates. A Bloom filter of the duplicate hashes then selects
    the rows for `merge`, and all others pass through. Hash collisions only send extra rows through
    `merge`. Null keys compare as equal.
    """
    spark = rows.sparkSession
    if row_count * BYTES_PER_ROW <= get_broadcast_threshold(spark):
        return merge(rows)
    hashed = rows.withColumn("_key", xxhash64(*keys))
    num_partitions = max(
        math.ceil(row_count / HASHES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    # Most hashes are unique, so partial aggregation before the shuffle would only waste memory.
    counts = (
        hashed.select("_key")
        .repartition(num_partitions, "_key")
        .groupBy("_key")
        .count()
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        counts.filter("count > 1").select("_key"), "repeated", size=count("*")
    )
    bloom_filter = BloomFilter(duplicate_hashes, metrics["size"])
    merged = merge(bloom_filter.suspects(hashed).drop("_key"))
    return bloom_filter.strangers(hashed).drop("_key").unionByName(merged)
