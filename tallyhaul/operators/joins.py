"""Skew-resistant joins for data in which a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhaul.operators.bloom import BloomFilter
from tallyhaul.workspace import (
    checkpoint,
    materialize_with_metrics,
    observe_metrics,
    scratch_table,
)

BROADCAST_SETTING = "spark.tallyhaul.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, which caps the hot key count.
MAX_HOT_KEYS = 10_000

# Keys with at most this many rows are not worth skew handling, however small the table.
MIN_HOT_ROWS = 1000

# Number of consecutive positions per window partition in `with_next_marked_position`.
POSITIONS_PER_BLOCK = 65_536


def text_size_bytes() -> Column:
    """Return an aggregate expression for the size of the rows in bytes of uncompressed JSON."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size, as measured by `text_size_bytes`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows`, measured as uncompressed JSON, fit within the broadcast threshold."""
    renamed = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    (size_bytes,) = renamed.select(text_size_bytes()).first()
    return size_bytes <= get_broadcast_threshold(rows.sparkSession)


def attach(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to `lookup`, which has one row per key. `how` is "left" or "inner".

    The lookup is measured first and broadcast if it fits. Otherwise the facts are counted per key
    and only the lookup entries for hot keys are broadcast, so no hot key lands in a single task.
    """
    keys = list(keys)
    lookup, observation = observe_metrics(lookup, size=text_size_bytes())
    lookup = checkpoint(lookup)
    if observation.get["size"] <= get_broadcast_threshold(lookup.sparkSession):
        return facts.join(broadcast(lookup), keys, how)

    entries = _entries(lookup, keys)
    hot_keys = _hot_keys(facts, keys).select(*keys)
    hot_entries = entries.join(broadcast(hot_keys), keys, "left_semi")
    return _skew_join(
        facts, entries, hot_keys.join(hot_entries, keys, "left"), keys, how, ()
    )


def join_sparse_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like `attach`, optimized for wide fact tables with few matching rows.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. The
    facts are then scanned twice, but only candidate matches are shuffled; the rest skip the join.
    """
    lookup, observation = observe_metrics(
        lookup, size=text_size_bytes(), entries=count("*")
    )
    lookup = checkpoint(lookup)
    if observation.get["size"] <= get_broadcast_threshold(lookup.sparkSession):
        return facts.join(broadcast(lookup), list(keys), "left")
    bloom_filter = BloomFilter(lookup.select(*keys), observation.get["entries"])
    joined = attach(
        scratch_table(bloom_filter.suspects(facts), "suspects"), lookup, keys
    )
    return joined.unionByName(bloom_filter.strangers(facts), allowMissingColumns=True)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a skew-resistant semi join of `rows` with `keys`, on all columns of `keys`."""
    distinct_keys = keys.distinct().withColumn("_listed", lit(True))
    return attach(rows, distinct_keys, keys.columns, "inner").select(*rows.columns)


def attach_counted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    total: int,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join like `attach`, scanning `facts` once and broadcasting only the hot keys.

    `lookup` must contain every non-null key of the `total` fact rows, with its row count in `uses`.
    Hot keys are salted by input partition ID and the `spread_by` columns.
    """
    hot_lookup = lookup.filter(col("uses") > _hot_key_threshold(total))
    entries, hot_entries = (
        _entries(rows.drop("uses"), [key]) for rows in (lookup, hot_lookup)
    )
    return _skew_join(facts, entries, hot_entries, [key], "left", spread_by)


def _entries(lookup: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = [f"`{name}`" for name in lookup.columns if name not in keys]
    return lookup.select(*keys, struct(*value_cols).alias("_entry"))


def _skew_join(
    facts: DataFrame,
    entries: DataFrame,
    hot_entries: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    hot_lookup = hot_entries.selectExpr(*keys, "_entry AS _hot_entry", "true AS _hot")
    # Rows with hot or null keys need no match from the shuffle join, so salt them across tasks.
    is_hot_or_null = F.expr(
        " OR ".join(["_hot IS NOT NULL", *(f"{key} IS NULL" for key in keys)])
    )
    salt = when(is_hot_or_null, xxhash64(spark_partition_id(), *spread_by)).otherwise(0)
    salted_facts = facts.join(broadcast(hot_lookup), keys, "left").withColumn(
        "_detour", salt
    )
    # Use explode: Spark would fold a plain literal into a filter and drop it from the shuffle key.
    salted_entries = entries.withColumn("_detour", explode(array(lit(0).cast("long"))))
    joined = salted_facts.join(salted_entries.hint("merge"), [*keys, "_detour"], "left")
    joined = joined.withColumn("_entry", coalesce("_hot_entry", "_entry"))
    result = joined if how == "left" else joined.filter("_entry IS NOT NULL")
    return result.select("*", "_entry.*").drop(
        "_entry", "_hot_entry", "_hot", "_detour"
    )


def match_rows(large: DataFrame, smaller: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized tables, handling hot keys on either side.

    If `smaller` cannot be broadcast, each hot key is salted into buckets, and the other side's
    matching rows are replicated to every bucket. The salt comes from a row's position in the scan,
    so even exact duplicates are spread out, and a retried task assigns the same salts.
    """
    keys = list(keys)
    if fits_broadcast(smaller):
        return large.join(broadcast(smaller), keys)

    hot_in_large = _hot_keys(large, keys)
    hot_in_smaller = _hot_keys(smaller, keys)
    salt_sql = (
        "(spark_partition_id() + monotonically_increasing_id()) % coalesce(_slices, 1)"
    )
    replicate_sql = "explode(sequence(0, coalesce(_slices, 1) - 1))"

    def add_salt(
        rows: DataFrame, hot_keys: DataFrame, salt_col: str, expr: str
    ) -> DataFrame:
        with_bucket_count = rows.join(broadcast(hot_keys), keys, "left")
        return with_bucket_count.withColumn(salt_col, F.expr(expr)).drop("_slices")

    large = add_salt(
        add_salt(large, hot_in_large, "_row", salt_sql),
        hot_in_smaller,
        "_column",
        replicate_sql,
    )
    smaller = add_salt(
        add_salt(smaller, hot_in_smaller, "_column", salt_sql),
        hot_in_large,
        "_row",
        replicate_sql,
    )
    return large.join(smaller.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def join_with_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `match_rows` to materialized tables that are mostly unmatched on one or both sides.

    A Bloom filter built from the smaller table prefilters the larger one without a shuffle. If few
    rows pass, a filter built from them prefilters the smaller table in turn. Only the remaining
    rows are shuffled.
    """

    def prefilter(
        rows: DataFrame, build_side: DataFrame, capacity: int
    ) -> tuple[DataFrame, int]:
        candidates = BloomFilter(build_side.select(*keys), capacity).suspects(rows)
        candidates, metrics = materialize_with_metrics(
            candidates, "suspects", size=count("*")
        )
        return candidates, metrics["size"]

    empty_result = left.limit(0).join(right.limit(0), list(keys))
    sides_with_counts = ((rows.count(), rows) for rows in (left, right))
    (small_count, small_side), (_, large_side) = sorted(
        sides_with_counts, key=lambda side: side[0]
    )
    if not small_count:
        return empty_result
    candidates, candidate_count = prefilter(large_side, small_side, small_count)
    if candidate_count < small_count / 2:
        small_side, small_count = prefilter(small_side, candidates, candidate_count)
    large, smaller = (
        (candidates, small_side)
        if candidate_count > small_count
        else (small_side, candidates)
    )
    return match_rows(large, smaller, keys).select(*empty_result.columns)


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return each hot key with the number of salt buckets (`_slices`) needed to remove its skew."""
    key_counts, observation = observe_metrics(
        rows.groupBy(*keys).agg(count("*").alias("_rows")), all=F.sum("_rows")
    )
    key_counts = checkpoint(key_counts.filter(col("_rows") > MIN_HOT_ROWS))
    bucket_count = ceil(col("_rows") / _hot_key_threshold(observation.get["all"] or 0))
    return key_counts.select(*keys, bucket_count.alias("_slices")).filter("_slices > 1")


def _hot_key_threshold(total: int) -> float:
    return max(total / MAX_HOT_KEYS, MIN_HOT_ROWS)


def with_next_marked_position(
    rows: DataFrame, keys: Sequence[str], position_col: str, condition: str
) -> DataFrame:
    """Add `next_mark`: the next greater `position_col` with the same keys where `condition` holds.

    This is a forward as-of join. Each row searches its own block of positions first and then
    one summary row per later block, so a hot key is spread over many tasks.
    """
    block_keys = [*keys, "_block"]
    rows_with_block = rows.selectExpr(
        "*",
        f"{position_col} DIV {POSITIONS_PER_BLOCK} AS _block",
        f"IF({condition}, {position_col}, NULL) AS _mark",
    )

    def find_next_mark(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(desc(order_by))
        return F.min("_mark").over(window.rangeBetween(Window.unboundedPreceding, -1))

    block_summaries = (
        rows_with_block.groupBy(*block_keys)
        .agg(F.min("_mark").alias("_mark"))
        .select(*block_keys, find_next_mark(keys, "_block").alias("_beyond"))
    )
    return rows_with_block.join(block_summaries, block_keys).select(
        *rows.columns,
        coalesce(find_next_mark(block_keys, position_col), "_beyond").alias(
            "next_mark"
        ),
    )
