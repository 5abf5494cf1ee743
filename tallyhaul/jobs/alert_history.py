"""Jobs that persist alert results: a backfill of monthly runs and a resumable single run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhaul import filesystem
from tallyhaul.operators.periods import COMPARISONS, Alert, Run
from tallyhaul.operators.revisions import OUTCOME_COLUMNS
from tallyhaul.operators.volume_checks import (
    TOTALS,
    VERDICT,
    alert_history,
    check_volumes,
)
from tallyhaul.sources.tables import overwrite_date_partitions, write_table
from tallyhaul.workspace import checkpoint

FINISHED_MARKER = "_FINISHED"


def backfill_history(
    shipments_df: DataFrame, output_dir: str, run_dates: Sequence[date]
) -> DataFrame:
    """Backfill the `alert_history` table for `run_dates` and return the full table.

    The table is partitioned by `run_date`. Partitions for other dates are left unchanged.
    """
    spark = shipments_df.sparkSession
    path = f"{output_dir}/alert_history"
    history_df = alert_history(shipments_df, run_dates).select(
        "run_date", "company", "alert", *OUTCOME_COLUMNS
    )
    overwrite_date_partitions(history_df, path, "run_date", run_dates)
    return (
        spark.read.schema(history_df.schema).parquet(path).select(*history_df.columns)
    )


def saved_alert_path(output_dir: str, as_of: date, alert: Alert) -> str:
    """Return the path that `save_alert_results` writes for the given run and alert."""
    run = Run.at(as_of)
    run_name = f"{run.day}-daytime" if run.missed_days else f"{run.day}"
    return f"{output_dir}/alert_results/{run_name}/{alert.column}"


def save_alert_results(
    shipments_df: DataFrame,
    output_dir: str,
    as_of: date,
    alerts: Sequence[Alert] = COMPARISONS,
) -> DataFrame:
    """Save each alert's results, skipping alerts completed by an earlier attempt.

    A completion marker is written after all of an alert's rows. Output without a marker comes from
    an interrupted attempt and is overwritten. Returns all saved rows for the run.
    """
    spark = shipments_df.sparkSession
    paths = {alert: saved_alert_path(output_dir, as_of, alert) for alert in alerts}
    pending = [
        a
        for a in alerts
        if not filesystem.exists(spark, f"{paths[a]}/{FINISHED_MARKER}")
    ]
    if pending:
        results_df = check_volumes(shipments_df, as_of, pending)
        results_df = checkpoint(
            results_df.select("company", "alert", *TOTALS, *VERDICT)
        )
        for alert in pending:
            write_table(results_df.filter(col("alert") == alert.label), paths[alert])
            filesystem.write_marker(spark, f"{paths[alert]}/{FINISHED_MARKER}")
    return spark.read.parquet(*paths.values())


def summarize_results(results_df: DataFrame) -> DataFrame:
    """Aggregate company and shipment counts by alert and status."""
    return results_df.groupBy("alert", "status").agg(
        count("*").alias("companies"),
        F.sum("previous_count").alias("previous_count"),
        F.sum("recent_count").alias("recent_count"),
    )
