"""Streaming jobs that monitor each company's alert status, tier and activity.

All three are standard streaming aggregations. Partial aggregation within each input task handles
hot keys, and the state per company stays small regardless of its shipment volume.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lag,
    lit,
    unix_date,
    when,
)

from tallyhaul.functions.dates import ship_date
from tallyhaul.functions.labels import (
    NOT_ENOUGH_DATA,
    alert_status,
    is_tier_entry,
    tier_change_flag,
)
from tallyhaul.functions.numbers import nan_to_null
from tallyhaul.functions.significance import paired_t_from_sums, student_p_value
from tallyhaul.operators.activity import HAS_COMPANY_AND_DATE
from tallyhaul.operators.ordering import last_per_key
from tallyhaul.operators.periods import MONTHLY_ALERT
from tallyhaul.sources.stored import UpsertTable, partition_by_hash
from tallyhaul.streaming.runner import (
    StreamJob,
    append_batch,
    read_batches,
    build_upsert_job,
)


def monthly_alert(shipments: DataFrame, output_dir: str, run_date: date) -> StreamJob:
    """Update the monthly alert for `run_date` as rows arrive, no matter how late.

    Each batch appends revisions for the affected companies to `monthly_alert_revisions`. The
    result is the latest revision per company. The state holds 30 daily differences per company.
    """
    path = f"{output_dir}/monthly_alert_revisions"
    days = MONTHLY_ALERT.days
    bill_date = when(col("bill_of_lading").isNotNull(), ship_date())
    offsets = {
        name: p.day_index(bill_date)
        for name, p in MONTHLY_ALERT.periods(run_date).items()
    }
    sum_of_squares = " + ".join(
        f"pow(sum(CASE {day} WHEN previous THEN 1 WHEN recent THEN -1 ELSE 0 END), 2)"
        for day in range(days)
    )
    t = paired_t_from_sums(
        lit(days), expr("previous_count - recent_count"), col("squares")
    )
    status = alert_status(col("t_stat"), col("p_value"), lit(NOT_ENOUGH_DATA))
    revisions_df = (
        shipments.filter("company IS NOT NULL")
        .withColumns(offsets)
        .groupBy("company")
        .agg(
            *(
                count_if(col(p).between(0, days - 1)).alias(f"{p}_count")
                for p in offsets
            ),
            expr(sum_of_squares).alias("squares"),
        )
        .withColumn("t_stat", t)
        .withColumn("p_value", student_p_value(col("t_stat"), lit(days - 1)))
        .select(
            "company",
            "previous_count",
            "recent_count",
            "t_stat",
            status.alias("status"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, path, batch_id)

    def read_result() -> DataFrame:
        history_df = read_batches(shipments.sparkSession, path, revisions_df.schema)
        return last_per_key(history_df, ["company"], ["batch"]).drop("batch")

    return StreamJob(revisions_df, output_dir, "update", write_batch, read_result)


def tier_notices(accounts: DataFrame, output_dir: str) -> StreamJob:
    """Upsert one notice per company and new tier into `tier_notices`, deduplicating reports."""
    keys = ("company", "flagged_tiers")
    notices_df = (
        accounts.filter(
            col("company").isNotNull() & is_tier_entry(col("active_months"))
        )
        .withColumn("flagged_tiers", tier_change_flag(col("active_months")))
        .groupBy(*keys)
        .agg(
            F.min("report_month").alias("first_month"),
            count("*").alias("flagged_rows"),
            F.min(nan_to_null("margin")).alias("lowest_margin"),
        )
    )
    table = UpsertTable(
        f"{output_dir}/tier_notices", keys, partition_by_hash(["company"])
    )
    return build_upsert_job(notices_df, output_dir, table)


def shipping_spells(
    shipments: DataFrame, output_dir: str, max_gap_days: int = 30
) -> StreamJob:
    """Sessionize each company's shipments. A gap over `max_gap_days` ends a session (spell).

    Dates are bucketed into fixed intervals too short to contain such a gap, so each belongs to one
    session. The stream upserts each interval's first day, last day and count into
    `shipping_stretches`, and the result merges intervals into sessions. A late row updates only
    one interval, even when it bridges two sessions.
    """
    keys = ("company", "stretch")
    intervals_df = (
        shipments.filter(HAS_COMPANY_AND_DATE)
        .withColumn("day", ship_date())
        .withColumn("stretch", floor(unix_date("day") / (max_gap_days + 1)))
        .groupBy(*keys)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("bill_of_lading").alias("bills"),
        )
    )
    approx_year_partition = f"INT(stretch * {max_gap_days + 1} DIV 365)"
    table = UpsertTable(f"{output_dir}/shipping_stretches", keys, approx_year_partition)
    job = build_upsert_job(intervals_df, output_dir, table)
    return replace(
        job, result=lambda: _merge_activity_intervals(job.result(), max_gap_days)
    )


def _merge_activity_intervals(intervals_df: DataFrame, max_gap_days: int) -> DataFrame:
    company_window = Window.partitionBy("company").orderBy("stretch")
    gap_days = datediff("first_day", lag("last_day").over(company_window))
    return (
        intervals_df.withColumn("after_gap", gap_days > max_gap_days)
        .withColumn("spell", count_if("after_gap").over(company_window))
        .groupBy("company", "spell")
        .agg(
            F.min("first_day").alias("spell_start"),
            F.max("last_day").alias("spell_end"),
            F.sum("bills").alias("shipment_count"),
        )
        .drop("spell")
    )
