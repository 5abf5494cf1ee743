"""Bucketed fact tables that can be joined to a lookup of any size without shuffling the facts.

Bucketing by key alone would put all rows of a hot key in one bucket, so hot keys are salted and
rows are bucketed by key and salt (the `slice` column). Each segment stores a salt count per key.
A join replicates lookup rows for each salt and shuffles only those; the facts are just scanned.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhaul import filesystem
from tallyhaul.operators.joins import attach
from tallyhaul.sources.segments import SegmentedTable
from tallyhaul.sources.tables import write_table
from tallyhaul.workspace import scratch_table

# Each bucket is sorted in memory and written by one task, using about 130 bytes per shipment row.
ROWS_PER_BUCKET = 1_000_000

# Give each segment a bucket per core, provided each bucket still has at least this many rows.
MIN_ROWS_PER_BUCKET = 10_000

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Each salted key holds at most 1 / SLICES_PER_BUCKET of an average bucket's rows.
SLICES_PER_BUCKET = 16


class BucketedTable(SegmentedTable):
    """An append-only table bucketed for joins on the `key` column."""

    def __init__(
        self, path: str, schema: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(path, schema)
        self._key = key
        self._rows_per_bucket = rows_per_bucket

    def attach(self, lookup: DataFrame) -> DataFrame:
        """Left join the table to `lookup`, which must have one row per join key."""
        spark = lookup.sparkSession
        join_keys = [self._key, "slice"]
        segment_dirs = self.folders(spark)
        if not segment_dirs:
            return self.read(spark).join(lookup, self._key, "left")
        lookup = scratch_table(lookup, "lookup")

        def join_segment(segment_dir: str) -> DataFrame:
            key_stats = spark.read.parquet(f"{segment_dir}/keys")
            num_buckets = key_stats.first().buckets
            salted_lookup = key_stats.join(lookup, self._key).select(
                *lookup.columns, expr("explode(sequence(0, slices - 1)) AS slice")
            )
            # A bucket never has more lookup rows than fact rows, so hash join to avoid a sort.
            salted_lookup = salted_lookup.repartition(num_buckets, *join_keys).hint(
                "shuffle_hash"
            )
            with self._named(spark, segment_dir, num_buckets) as table_name:
                return (
                    spark.table(table_name)
                    .join(salted_lookup, join_keys, "left")
                    .drop("slice")
                )

        return reduce(DataFrame.union, map(join_segment, segment_dirs))

    def _write(self, df: DataFrame, row_count: int, segment_dir: str) -> None:
        spark = df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_BUCKET
        )
        num_buckets = min(
            max(math.ceil(row_count / self._rows_per_bucket), parallelism, 2),
            MAX_BUCKETS,
        )
        num_salts = ceil(
            count("*") * (num_buckets * SLICES_PER_BUCKET / row_count)
        ).cast("int")
        key_stats = df.groupBy(self._key).agg(
            num_salts.alias("slices"), lit(num_buckets).alias("buckets")
        )
        hot_keys = write_table(key_stats, f"{segment_dir}/keys").filter("slices > 1")

        # Salt by scan position so that even duplicate rows and null keys spread across buckets.
        null_safe_key = struct(self._key).alias("whole_key")
        salt_index = (spark_partition_id() + monotonically_increasing_id()).alias(
            "turn"
        )
        indexed_df = df.select("*", null_safe_key, salt_index)
        salted_df = attach(
            indexed_df, hot_keys.select(null_safe_key, "slices"), ["whole_key"]
        ).select(*df.columns, expr("INT(turn % coalesce(slices, 1)) AS slice"))
        with self._named(spark, segment_dir, num_buckets) as table_name:
            salted_df.repartition(num_buckets, self._key, "slice").write.insertInto(
                table_name, overwrite=True
            )

    @contextmanager
    def _named(
        self, spark: SparkSession, segment_dir: str, num_buckets: int
    ) -> Iterator[str]:
        """Temporarily register the segment as an external table and yield its name.

        Spark only supports bucketing on catalog tables. Dropping the table keeps its files.
        """
        table_name = f"tallyhaul_{uuid.uuid4().hex}"
        location = f"{segment_dir}/rows"
        filesystem.make_folder(spark, location)
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}, slice INT) USING parquet "
            f"CLUSTERED BY ({self._key}, slice) INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": filesystem.qualify_path(spark, location)},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
