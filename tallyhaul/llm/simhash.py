"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

Each fingerprint has a table of Hamming distances to 48 reference fingerprints (pivots). By the
triangle inequality, the difference between two tables in any coordinate is a lower bound on the
distance between their fingerprints. Pairs whose largest difference exceeds the threshold are
pruned, and the few remaining candidates are verified exactly. There are no false negatives.

The table also provides blocking keys, which avoids an all-pairs comparison. The first 33 pivots
form a chain in which each sets two more bits than the previous one, so flipping a bit changes
exactly one delta between adjacent distances. With the deltas split into k + 3 bands, fingerprints
within k bits match on at least three bands. Each combination of three bands is hashed to a
blocking key (`cell`).
"""

import math
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)

from tallyhaul.llm.duplicates import UnionFind, class_node_key, assign_duplicate_groups
from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.operators.joins import attach, join_sparse_lookup
from tallyhaul.workspace import materialize_with_metrics, scratch_table

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

CHAIN_PIVOTS = [4**step - 1 for step in range(33)]
RANDOM_PIVOTS = [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(15)]
PIVOTS = np.array(CHAIN_PIVOTS + RANDOM_PIVOTS, np.uint64)
PIVOT_GROUPS_PER_CELL = 3

# Cells larger than this are split into slices, and each pair of slices forms a separate tile.
SLICE_ROWS = 1024

# Small cells are batched for comparison into buckets of about this many rows.
BUCKET_ROWS = 100_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`, the minimum id in its group.

    Groups are connected components, with an edge between fingerprints whose Hamming distance is at
    most `max_distance`. Null and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. Rows with null ids are grouped too, but `component_id` is null
    only if every id in the group is null. Other columns are ignored regardless of name, and empty
    input returns no rows.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("id").alias(id_column),
        lower(lpad(F.hex("content"), 16, "0")).alias("fingerprint"),
        col("root.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each `near_duplicates` group.

    Exactly one row is kept per group, even with duplicate rows, duplicate ids or null ids; ties are
    broken by text hash. All columns pass through unchanged, and retained rows without exact
    duplicates are never shuffled.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    versions = grouped.groupBy("content", "id", "text_hash").agg(
        F.count("*").alias("copies"),
        expr("bool_or(content = root.content AND id <=> root.id) AS is_root"),
    )
    versions = scratch_table(versions, "text-versions")
    canonical = (
        versions.filter("is_root").groupBy("content", "id").agg(F.min("text_hash"))
    )
    canonical = canonical.toDF("content", "id", "text_hash").select(
        _key(), lit(True).alias("leads")
    )
    flagged_keys = (
        versions.select(_key(), "copies").join(canonical, "key", "left").fillna(False)
    )
    duplicate_keys, metrics = materialize_with_metrics(
        flagged_keys.filter("NOT leads OR copies > 1").drop("copies"),
        "contested",
        repeats=count_if("leads"),
    )

    text_hash = xxhash64(sanitize_text(text_column))
    keyed = docs.select(_key(text_hash, id_column), struct("*").alias("doc"))
    flagged_docs = join_sparse_lookup(keyed, duplicate_keys, ["key"])
    deduplicated = flagged_docs.filter("leads IS NULL")
    if metrics["repeats"]:
        # Spark also applies the one-row-per-key limit before the shuffle, avoiding hot key skew.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(lit(0)))
        deduplicated = deduplicated.union(
            flagged_docs.filter("leads")
            .withColumn("n", row_number)
            .filter("n = 1")
            .drop("n")
        )
    return deduplicated.select("doc.*")


def _key(text_hash: Column | str = "text_hash", id_column: str = "id") -> Column:
    return concat_ws(":", text_hash, id_column).alias("key")


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    text = sanitize_text(text_column)
    fingerprinted = docs.select(
        col(id_column).alias("id"),
        xxhash64(text).alias("text_hash"),
        fingerprint(text, shingle_words).alias("content"),
    )
    fingerprints = scratch_table(fingerprinted, "fingerprints")
    fingerprint_counts = fingerprints.groupBy("content").agg(
        class_node_key(F.min("id"), col("content")).alias("node"),
        F.count("*").alias("uses"),
    )
    classes, metrics = materialize_with_metrics(
        fingerprint_counts, "classes", classes=F.count("*"), uses=F.sum("uses")
    )
    edges = find_similarity_edges(
        classes.select("node"), metrics["classes"], max_distance
    )
    return assign_duplicate_groups(fingerprints, classes, edges, metrics["uses"] or 0)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Text shorter than one shingle is treated as a
    single shingle.
    """

    def compute_simhash(utf8: bytes) -> int:
        words = utf8.lower().split()
        shifted_words = (
            words[start:] for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array((compute_simhash(utf8.as_py()) for utf8 in texts), pa.int64())

    return simhash_udf(text.cast("binary"))


def find_similarity_edges(
    nodes: DataFrame, node_count: int, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of similar fingerprints."""
    cell_members = _assign_cells(nodes, max_distance)
    slice_counts = cell_members.groupBy("cell").agg(
        ceil(F.count("*") / slice_rows).alias("slices")
    )
    sliced = attach(cell_members, slice_counts.filter("slices > 1"), ["cell"]).fillna(
        {"slices": 1}
    )
    tiled = sliced.selectExpr(
        "node",
        "cell",
        "pmod(xxhash64(node.content), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    ).selectExpr(
        "node", "xxhash64(cell, least(own, other), greatest(own, other)) AS tile"
    )

    cells_per_node = math.comb(
        max_distance + PIVOT_GROUPS_PER_CELL, PIVOT_GROUPS_PER_CELL
    )
    num_buckets = max(
        math.ceil(node_count * cells_per_node / BUCKET_ROWS),
        4 * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = nodes.selectExpr("node AS a", "node AS b").schema
    bucketed = tiled.withColumn("bucket", pmod("tile", lit(num_buckets))).groupBy(
        "bucket"
    )
    return bucketed.applyInArrow(
        lambda bucket: _find_edges_in_tiles(bucket, max_distance), schema
    )


def _assign_cells(nodes: DataFrame, max_distance: int) -> DataFrame:
    chain = PIVOTS[: len(CHAIN_PIVOTS)].view(np.int64)
    if not 0 <= max_distance < len(chain) - PIVOT_GROUPS_PER_CELL:
        raise ValueError(
            f"max_bits must be between 0 and {len(chain) - PIVOT_GROUPS_PER_CELL - 1}."
        )
    distances = [
        f"bit_count(node.content ^ {pivot}L) AS d{i}" for i, pivot in enumerate(chain)
    ]
    band_indices = np.array_split(
        range(len(chain) - 1), max_distance + PIVOT_GROUPS_PER_CELL
    )
    bands = {
        f"run{band_id}": ", ".join(f"d{i + 1} - d{i}" for i in band)
        for band_id, band in enumerate(band_indices)
    }
    cells = [
        f"xxhash64({', '.join(band_names)})"
        for band_names in combinations(bands, PIVOT_GROUPS_PER_CELL)
    ]
    return (
        nodes.selectExpr("node", *distances)
        .selectExpr(
            "node",
            *(
                f"xxhash64('{band}', {deltas}) AS {band}"
                for band, deltas in bands.items()
            ),
        )
        .selectExpr("node", f"explode(array({', '.join(cells)})) AS cell")
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], 1
    ).astype(np.int8)


def _find_edges_in_tiles(bucket: pa.Table, max_distance: int) -> pa.Table:
    """Find edges in each tile with a sweep over rows sorted by distance to the first pivot.

    Row i is compared with rows i + 1, i + 2, ... while that distance differs by at most
    `max_distance`.
    """
    nodes = bucket["node"].combine_chunks()
    tiles = bucket["tile"].to_numpy()
    fingerprints = nodes.field("content").to_numpy().view(np.uint64)
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort((distances[:, 0], tiles))

    union_find = UnionFind(len(nodes))
    active = np.arange(len(nodes))
    for offset in count(1):
        active = active[active + offset < len(nodes)]
        left = order[active]
        right = order[active + offset]
        in_window = (tiles[left] == tiles[right]) & (
            distances[right, 0] - distances[left, 0] <= max_distance
        )
        if not in_window.any():
            break
        active = active[in_window]
        left = left[in_window]
        right = right[in_window]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.link(left[is_match], right[is_match])

    members, roots = union_find.stars(nodes)
    return pa.table({"a": nodes.take(members), "b": nodes.take(roots)})
