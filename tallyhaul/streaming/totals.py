"""Streaming jobs that maintain additive totals. The output table is their only state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from tallyhaul.functions.dates import ship_date
from tallyhaul.functions.numbers import volume_measures
from tallyhaul.jobs.incremental import DailyTotals
from tallyhaul.operators.activity import HAS_COMPANY_AND_DATE
from tallyhaul.operators.bills import ON_TIME_DAYS, is_late
from tallyhaul.operators.roster import assign_sales_rep
from tallyhaul.sources.stored import UpsertTable, partition_by_year
from tallyhaul.streaming.runner import StreamJob, append_batch
from tallyhaul.workspace import scratch_table


def daily_totals(
    shipments: DataFrame, output_dir: str, on_time_days: int = ON_TIME_DAYS
) -> StreamJob:
    """Update `daily_activity` incrementally and route late-arriving rows to `late_rows`.

    Lateness is based on each row's own load time. A watermark would make it depend on batch
    boundaries, and a single future-dated row would close days that are still open.
    """
    totals = DailyTotals(output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter(is_late(on_time_days)), f"{output_dir}/late_rows", batch_id
        )
        totals.merge(batch_df.filter(~is_late(on_time_days)), batch_id)

    def read_result() -> DataFrame:
        return totals.read(shipments.sparkSession).drop("last_load")

    return StreamJob(
        shipments.filter(HAS_COMPANY_AND_DATE),
        output_dir,
        "append",
        write_batch,
        read_result,
    )


def rep_weekly_volume(
    shipments: DataFrame, reps: DataFrame, output_dir: str
) -> StreamJob:
    """Aggregate shipments by sales rep and week into `rep_weekly_volume`. Weeks start on Monday.

    Each batch is pre-aggregated by company and week to avoid skew in the roster join.
    """
    keys = ("sales_rep", "week_start")
    table = UpsertTable(
        f"{output_dir}/rep_weekly_volume", keys, partition_by_year("week_start")
    )
    reps = scratch_table(reps.select("company", "sales_rep"), "reps")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        week_start = trunc(ship_date(), "week").alias("week_start")
        weekly_df = batch_df.groupBy("company", week_start).agg(*volume_measures())
        table.add(assign_sales_rep(weekly_df, reps).drop("company"), batch_id)

    def read_result() -> DataFrame:
        return table.read(
            shipments.sparkSession,
            "sales_rep STRING, week_start DATE, shipment_count LONG, total_charge DECIMAL(28, 2)",
        )

    dated_df = shipments.filter("date_generated IS NOT NULL")
    stream_df = dated_df.select("company", "bill_of_lading", "charge", "date_generated")
    return StreamJob(stream_df, output_dir, "append", write_batch, read_result)
