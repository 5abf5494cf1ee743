"""Streaming jobs, backfilled by replaying historical data from a data directory.

Each query keeps its input directories, checkpoint and tables in the output directory, so the same
job can resume from the checkpoint with live files.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.plans.common import (
    RUN_DATE,
    resolve_output_dir,
    format_result,
    read_reps,
)
from tallyhaul.sources.tables import read_table
from tallyhaul.streaming import ingest, monitors, totals
from tallyhaul.streaming.replay import replay_loads, split_into_loads
from tallyhaul.streaming.runner import StreamJob, read_table_stream

# History is replayed in three loads, split at these dates on each table's arrival column.
REPLAY_CUTOFFS = (date(2022, 7, 1), date(2023, 9, 15))
ARRIVAL_COLUMNS = {
    "shipments": "loaded_at",
    "shipment_details": "date_generated",
    "accounts": "report_month",
}


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_factory: Callable[..., StreamJob],
    *tables: str,
    **options,
) -> DataFrame:
    job_dir = resolve_output_dir(spark, output_dir)
    streams, loads = [], {}
    for table in tables:
        input_dir = f"{job_dir}/inbox/{table}"
        streams.append(read_table_stream(spark, input_dir, table))
        history = read_table(spark, data_dir, table)
        loads[input_dir] = split_into_loads(
            history, ARRIVAL_COLUMNS[table], REPLAY_CUTOFFS
        )
    return format_result(
        replay_loads(job_factory(*streams, output_dir=job_dir, **options), loads)
    )


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream daily company totals, routing rows over a week late to a separate output."""
    return _run_replay(spark, data_dir, output_dir, totals.daily_totals, "shipments")


def stream_rep_weekly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the shipment stream into weekly totals per sales rep."""
    reps = read_reps(spark, data_dir)
    return _run_replay(
        spark, data_dir, output_dir, totals.rep_weekly_volume, "shipments", reps=reps
    )


def stream_monthly_alert(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the monthly alert as shipments arrive."""
    job_factory = monitors.monthly_alert
    return _run_replay(
        spark, data_dir, output_dir, job_factory, "shipments", run_date=run_date
    )


def stream_shipping_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's shipments, ending a session after a gap of more than 30 days."""
    return _run_replay(
        spark, data_dir, output_dir, monitors.shipping_spells, "shipments"
    )


def stream_tier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one notification per company and new tier from the account report stream."""
    return _run_replay(spark, data_dir, output_dir, monitors.tier_notices, "accounts")


def stream_distinct_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the shipment stream."""
    return _run_replay(
        spark, data_dir, output_dir, ingest.distinct_shipments, "shipments"
    )


def stream_bill_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join bills to their carrier and weight details, regardless of which side arrives first."""
    tables = ("shipments", "shipment_details")
    return _run_replay(spark, data_dir, output_dir, ingest.bill_matching, *tables)
