"""Shared utilities for streaming jobs: sources, checkpointing and query startup."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.session import is_local, temporary_settings
from tallyhaul.sources.stored import UpsertTable
from tallyhaul.sources.tables import SCHEMAS, write_table
from tallyhaul.workspace import scratch_scope

log = logging.getLogger(__name__)

# No job drops late rows, so state is never evicted and must be kept on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

POLL_SECONDS = 10

_STARTING = Lock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_table_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from `inbox` with the declared schema of `table`."""
    filesystem.make_folder(spark, inbox)
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(inbox, recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the current result.

    After a failure, Spark retries the last batch with the same batch ID. Every `store` callback
    is idempotent per batch ID, so a job can be stopped and restarted at any point. Scratch tables
    are cleaned up after each batch. The optional `poll` callback runs before the query starts,
    and then periodically while the query runs with a processing-time trigger.
    """

    rows: DataFrame
    output_dir: str
    output_mode: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    poll: Callable[[], None] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 hour", or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
        )
        spark = self.rows.sparkSession
        if self.poll:
            self.poll()
        with _STARTING, temporary_settings(spark, _get_state_store_defaults(spark)):
            query = writer.start()
        if self.poll and every:
            Thread(target=self._keep_polling, args=[query], daemon=True).start()
        return query

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _store_and_tidy(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.rows.sparkSession):
            self.store(rows, batch_id)

    def _keep_polling(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self.poll()
            except (OSError, Py4JJavaError):
                log.exception("Polling failed, and will be tried again.")
            time.sleep(POLL_SECONDS)


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state configs, applied while a starting query copies its config."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is slow in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def append_batch(
    rows: DataFrame, path: str, batch_id: int, split_by: Sequence[str] = ()
) -> None:
    """Append to a table partitioned by `batch`. A retried batch overwrites its own partition."""
    rows.write.partitionBy(*split_by).parquet(
        f"{path}/batch={batch_id}", mode="overwrite"
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all rows written by `append_batch`, including the `batch` partition column."""
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    filesystem.make_folder(spark, path)
    return spark.read.schema(f"{schema_ddl}, batch LONG").parquet(path)


def build_upsert_job(
    aggregated_df: DataFrame, output_dir: str, table: UpsertTable
) -> StreamJob:
    """Build a job that upserts each updated group of a streaming aggregation into `table`."""
    spark = aggregated_df.sparkSession
    changes_path = f"{output_dir}/latest_changes"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Writing the batch commits its state even if the table has already applied it. Reading it
        # back in the outer session avoids the stream's session, where adaptive execution is off.
        schema = write_table(
            batch_df.withColumn("batch", lit(batch_id)), changes_path
        ).schema
        table.upsert(
            spark.read.schema(schema).parquet(changes_path),
            batch_id,
            newest_by=["batch"],
        )

    def read_result() -> DataFrame:
        return table.read(spark, aggregated_df.schema)

    return StreamJob(aggregated_df, output_dir, "update", write_batch, read_result)
