"""A Spark SQL Bloom filter for pruning non-matching rows before a join's shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from tallyhaul.workspace import scratch_table

MAX_FILTER_BYTES_KEY = "spark.tallyhaul.maxFilterBytes"
DEFAULT_FILTER_BYTES = 256 * 1024 * 1024

# Each key sets one bit per hash in a single 64-bit word. The false positive rate is about 0.5%.
BITS_PER_KEY = 16
HASHES_PER_KEY = 5

WORDS_PER_BLOCK = 1024


class BloomFilter:
    """A Bloom filter built from the `count` rows of `keys`, using all columns as the key.

    Matching is null-safe. The filter is broadcast and capped by the `MAX_FILTER_BYTES_KEY` setting.
    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    def __init__(self, keys: DataFrame, count: int):
        spark = keys.sparkSession
        max_bytes = int(spark.conf.get(MAX_FILTER_BYTES_KEY, str(DEFAULT_FILTER_BYTES)))
        size_bytes = min(count * BITS_PER_KEY / 8, max_bytes)
        num_words = (
            max(math.ceil(size_bytes / 8 / WORDS_PER_BLOCK), 1) * WORDS_PER_BLOCK
        )

        typed_keys = (col(field.name).try_cast(field.dataType) for field in keys.schema)
        self._hash = xxhash64(*typed_keys).alias("_hash")
        self._word = f"shiftrightunsigned(_hash, {6 * HASHES_PER_KEY}) % {num_words}"
        bit_positions = (
            f"INT(shiftright(_hash, {6 * i}) & 63)" for i in range(HASHES_PER_KEY)
        )
        self._marks = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )
        bitmasks = (
            keys.select(self._hash)
            .selectExpr(self._word, self._marks)
            .toDF("word", "bits")
        )
        blocks = (
            bitmasks.union(spark.range(num_words).selectExpr("id", "0L"))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(expr(f"word DIV {WORDS_PER_BLOCK} AS _block"))
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS _words"))
        )
        self._blocks = scratch_table(blocks, "bloom-filter")

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the filter, plus any false positives, without a shuffle."""
        return self._probe(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter (the complement of `suspects`)."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = f"""
            _block = {self._word} DIV {WORDS_PER_BLOCK}
            AND ({self._marks}) & ~_words[INT({self._word} % {WORDS_PER_BLOCK})] = 0
        """
        hashed = df.select("*", self._hash)
        return hashed.join(broadcast(self._blocks), expr(might_contain), how).drop(
            "_hash"
        )
