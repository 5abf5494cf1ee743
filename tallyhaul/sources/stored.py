"""Partitioned Parquet tables that are updated incrementally by a single writer at a time.

A load rewrites only the affected partitions. Each partition has two slots, and the load writes
to the inactive one. A small commit file, written last, then records the active slots. An
interrupted load therefore leaves the table unchanged and is safe to retry.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.operators.joins import fits_broadcast
from tallyhaul.operators.ordering import last_per_key
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.tables import overwrite_partitions
from tallyhaul.workspace import checkpoint


def by_month(column: str) -> str:
    """Return a SQL expression that partitions by the year and month of a date column."""
    return f"year({column}) * 100 + month({column})"


def partition_by_year(column: str) -> str:
    """Return a SQL expression that partitions by the year of a date column."""
    return f"year({column})"


def partition_by_hash(columns: Sequence[str], num_buckets: int = 16) -> str:
    """Return a hash partition expression for keys with no date. Large buckets span many files."""
    return f"pmod(hash({', '.join(columns)}), {num_buckets})"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key. Writes are idempotent: each load number is applied once.

    Attributes:
        path: The table's root directory.
        keys: The non-null primary key columns.
        partition: An integer SQL expression over the keys. Must not change after the first write.
    """

    path: str
    keys: tuple[str, ...]
    partition: str

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the latest committed snapshot with the given `schema`. A new table is empty."""
        return self._read(
            spark, schema, _get_active_slots(Commit.latest(spark, self.path))
        )

    def upsert(self, df: DataFrame, load: int, newest_by: Sequence[str]) -> None:
        """Upsert `df`, keeping the latest existing or incoming row per key by `newest_by`."""
        self._merge(
            df,
            load,
            lambda versions_df: last_per_key(versions_df, self.keys, newest_by),
        )

    def add(self, df: DataFrame, load: int) -> None:
        """Add the measures in `df` to the stored totals and record each key's `last_load`."""
        df = df.withColumn("last_load", lit(load))
        totals = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in df.drop(*self.keys, "last_load").schema
        ]
        last_load = F.max("last_load").alias("last_load")
        self._merge(
            df,
            load,
            lambda partials: partials.groupBy(*self.keys).agg(*totals, last_load),
        )

    def _merge(
        self, df: DataFrame, load: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge and commit a load. `merge_fn` reduces existing and new rows to one row per key."""
        commit = Commit.latest(df.sparkSession, self.path)
        if commit.has(load):
            return
        slots = _get_active_slots(commit)
        if slots:
            slots |= self._write_changes(checkpoint(merge_fn(df)), slots, merge_fn)
        else:
            slots = self._write_first(merge_fn(df))
        commit.follow_with({str(part): slot for part, slot in slots.items()}, load)

    def _write_first(self, df: DataFrame) -> dict[int, int]:
        out_df = (
            self._with_part(df).hint("rebalance", "part").withColumn("slot", lit(0))
        )
        writer = out_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "part", "slot"
        )
        writer.parquet(f"{self.path}/data", mode="overwrite")
        partition_paths = filesystem.glob_paths(
            df.sparkSession, f"{self.path}/data/part=*"
        )
        return {int(path.rpartition("=")[2]): 0 for path in partition_paths}

    def _write_changes(
        self,
        df: DataFrame,
        slots: Mapping[int, int],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> dict[int, int]:
        affected_parts = [
            part for (part,) in df.selectExpr(self.partition).distinct().collect()
        ]
        active_slots = {part: slots[part] for part in affected_parts if part in slots}
        existing_df = self._read(df.sparkSession, df.schema, active_slots)

        keys_df = df.select(*self.keys)
        unchanged_df = existing_df.limit(0)
        if fits_broadcast(keys_df):
            # Broadcast the incoming keys so that unchanged rows are copied without a shuffle.
            unchanged_df = existing_df.join(
                broadcast(keys_df), keys_df.columns, "left_anti"
            )
            existing_df = existing_df.join(
                broadcast(keys_df), keys_df.columns, "left_semi"
            )
        merged_df = self._with_part(merge_fn(existing_df.unionByName(df))).hint(
            "rebalance", "part"
        )

        slot_one_parts = [part for part, slot in active_slots.items() if slot == 0]
        out_df = merged_df.unionByName(self._with_part(unchanged_df))
        out_df = out_df.withColumn("slot", col("part").isin(slot_one_parts).cast("int"))
        overwrite_partitions(out_df, f"{self.path}/data", "part", "slot")
        return {part: int(part in slot_one_parts) for part in affected_parts}

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", expr(self.partition))

    def _read(
        self, spark: SparkSession, schema: StructType | str, slots: Mapping[int, int]
    ) -> DataFrame:
        paths = [
            f"{self.path}/data/part={part}/slot={slot}" for part, slot in slots.items()
        ]
        return spark.read.schema(schema).parquet(*paths)


def _get_active_slots(commit: Commit) -> dict[int, int]:
    """Return the active slot for each partition."""
    return {int(part): slot for part, slot in commit.folders.items()}
