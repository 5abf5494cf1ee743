"""Streaming ingestion jobs: raw export loading, deduplication, and shipment-to-detail joins."""

import hashlib
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, expr, lit

from tallyhaul import filesystem
from tallyhaul.functions.dates import ship_date, ship_month
from tallyhaul.functions.numbers import nan_to_null
from tallyhaul.operators.bills import BILL_KEY
from tallyhaul.operators.bloom import BloomFilter
from tallyhaul.operators.joins import join_with_bloom_filter
from tallyhaul.operators.repeats import merge_repeats
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.exports import load_export
from tallyhaul.sources.layouts import SHIPMENTS
from tallyhaul.sources.lines import tag_file_splits, number_lines, scan_hidden_files
from tallyhaul.sources.monthly import MonthlySnapshot
from tallyhaul.sources.stored import by_month
from tallyhaul.sources.tables import (
    SHIPMENT_COLUMNS,
    SHIPMENT_SCHEMA,
    conform_to_schema,
)
from tallyhaul.streaming.runner import (
    StreamJob,
    append_batch,
    read_batches,
    create_file_stream_reader,
)
from tallyhaul.workspace import scratch_table


def build_export_ingest_job(
    spark: SparkSession, inbox: str, output_dir: str
) -> StreamJob:
    """Build a job that ingests each shipment CSV in `inbox` exactly once, using its own header.

    Accepted rows are appended to `shipments` and rejected lines to `quarantine`. The result has
    one row per file, with its accepted and rejected counts and total accepted charge. Files must
    appear atomically, so a file's name must not end in `.csv` until its upload is complete.

    Spark ignores files whose names start with `.` or `_`. Each gets a marker file in
    `hidden_files`, which the stream does read, and the batch that reads the marker loads the file.
    """
    accepted_path = f"{output_dir}/shipments"
    quarantine_path = f"{output_dir}/quarantine"
    marker_dir = f"{output_dir}/hidden_files"

    def write_markers() -> None:
        existing = {
            file.rpartition("/")[2]
            for file in filesystem.glob_paths(spark, f"{marker_dir}/*.txt")
        }
        for file in filesystem.glob_paths(spark, f"{inbox}/[._]*.csv"):
            marker = (
                hashlib.sha256(file.rpartition("/")[2].encode()).hexdigest() + ".txt"
            )
            if marker not in existing:
                filesystem.write_text(spark, f"{marker_dir}/{marker}", quote(file))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.filter("ticket IS NULL").drop("ticket")
        if filesystem.exists(spark, marker_dir):
            paths = (
                unquote(file)
                for (file,) in batch_df.select("ticket").dropna().collect()
            )
            if hidden_files := [
                file for file in paths if filesystem.exists(spark, file)
            ]:
                tagged_df = tagged_df.union(
                    scan_hidden_files(batch_df.sparkSession, hidden_files)
                )
        export = load_export(number_lines(tagged_df, SHIPMENTS.name), SHIPMENTS)
        append_batch(export.accepted, accepted_path, batch_id)
        append_batch(export.rejected, quarantine_path, batch_id)

    def read_result() -> DataFrame:
        accepted_df = read_batches(
            spark, accepted_path, "file_name STRING, charge DECIMAL(18, 2)"
        )
        rejected_df = read_batches(
            spark, quarantine_path, "file_name STRING, reason STRING"
        )
        return (
            accepted_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                expr("count_if(reason IS NULL) AS accepted_rows"),
                expr("count(reason) AS rejected_rows"),
                expr("coalesce(sum(charge), 0) AS total_charge"),
            )
        )

    lines_df = tag_file_splits(
        create_file_stream_reader(spark).text(f"{inbox}/[^._]*.csv")
    )
    markers_df = (
        create_file_stream_reader(spark).text(f"{marker_dir}/*.txt").toDF("ticket")
    )
    stream_df = lines_df.unionByName(markers_df, allowMissingColumns=True)
    return StreamJob(
        stream_df, output_dir, "append", write_batch, read_result, poll=write_markers
    )


def distinct_shipments(shipments: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate shipments into `distinct_shipments`, no matter how late a duplicate arrives.

    Batches are checked against the output table, so there is no streaming state to grow.
    Duplicates share a date, so each batch reads only the months it contains. A Bloom filter built
    from the batch prefilters those months without a shuffle, leaving few candidates to compare.
    Duplicates are detected by hash first, so unique rows are shuffled only to partition by month.
    """
    spark = shipments.sparkSession
    path = f"{output_dir}/distinct_shipments"

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*SHIPMENT_COLUMNS).agg(bool_and("is_new").alias("is_new"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = MonthlySnapshot(
            Commit.latest(batch_df.sparkSession, path), SHIPMENT_SCHEMA
        )
        if snapshot.commit.has(batch_id):
            return
        incoming_df = conform_to_schema(batch_df, SHIPMENT_SCHEMA)
        # Safe to collect: there is only one row per month.
        counts = dict(incoming_df.groupBy(ship_month()).count().collect())
        flagged_df = incoming_df.withColumn("is_new", lit(True))
        if months := counts.keys() & snapshot.months():
            overlap_df = incoming_df.filter(ship_month().isin(*months))
            bloom_filter = BloomFilter(
                overlap_df, sum(counts[month] for month in months)
            )
            candidates_df = bloom_filter.suspects(snapshot.read(months))
            flagged_df = flagged_df.union(
                candidates_df.withColumn("is_new", lit(False))
            )
        deduped_df = merge_repeats(
            flagged_df, SHIPMENT_COLUMNS, deduplicate, sum(counts.values())
        )
        new_df = scratch_table(
            deduped_df.filter("is_new").drop("is_new"), "unseen", compression="zstd"
        )
        snapshot.commit.follow_with(snapshot.stage(new_df), batch_id)

    def read_result() -> DataFrame:
        return MonthlySnapshot(Commit.latest(spark, path), SHIPMENT_SCHEMA).read()

    return StreamJob(
        shipments.select(*SHIPMENT_COLUMNS),
        output_dir,
        "append",
        write_batch,
        read_result,
    )


def bill_matching(
    shipments: DataFrame, details: DataFrame, output_dir: str
) -> StreamJob:
    """Join shipments to their carrier and weight details, appending matches to `matched_bills`.

    The join key is company, bill and ship date, with no limit on the delay between the two sides.
    A stream-stream join would keep both tables in its state store indefinitely and cannot split a
    hot key. Instead, input rows are persisted in `bill_sides`, and each batch joins only against
    the affected months. Bloom filters prefilter both sides, so few unmatched rows are shuffled.
    """
    spark = shipments.sparkSession
    history_path = f"{output_dir}/bill_sides"
    matched_path = f"{output_dir}/matched_bills"
    join_keys = [*BILL_KEY, "ship_date"]
    bill_cols = ["shipment_charge"]
    detail_cols = ["detail_charge", "cleaned_carrier", "total_weight"]
    stream_df = (
        shipments.selectExpr("*", "0 AS is_detail", "charge AS shipment_charge")
        .unionByName(
            details.selectExpr("*", "1 AS is_detail", "charge AS detail_charge"),
            allowMissingColumns=True,
        )
        .withColumns(
            {"ship_date": ship_date(), "total_weight": nan_to_null("total_weight")}
        )
        .dropna(subset=join_keys)
        .selectExpr(
            *join_keys,
            *bill_cols,
            *detail_cols,
            "is_detail",
            f"{by_month('ship_date')} AS month",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, history_path, batch_id, split_by=["is_detail", "month"])
        history_df = read_batches(spark, history_path, stream_df.schema)
        is_new = col("batch") == batch_id
        is_detail = col("is_detail") == 1
        new_partitions = (
            history_df.filter(is_new).select("is_detail", "month").distinct().collect()
        )
        in_bill_months, in_detail_months = (
            col("month").isin(
                [row.month for row in new_partitions if row.is_detail == side]
            )
            for side in (0, 1)
        )

        def join_sides(bills: Column, details: Column) -> DataFrame:
            left_df = history_df.filter(bills & ~is_detail).select(
                *join_keys, *bill_cols
            )
            return join_with_bloom_filter(
                left_df,
                history_df.filter(details & is_detail).select(*join_keys, *detail_cols),
                join_keys,
            )

        matched_df = join_sides(in_detail_months, is_new).union(
            join_sides(is_new, ~is_new & in_bill_months)
        )
        append_batch(matched_df, matched_path, batch_id)

    def read_result() -> DataFrame:
        schema = stream_df.drop("is_detail", "month").schema
        return read_batches(spark, matched_path, schema).drop("batch")

    return StreamJob(stream_df, output_dir, "append", write_batch, read_result)
