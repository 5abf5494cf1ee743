"""Point-in-time backfill of the tier job, using the reports available as of each month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, trunc, when

from tallyhaul.functions.labels import is_tier_entry, tier_change_flag
from tallyhaul.functions.literals import literal_rows, literal_table
from tallyhaul.functions.numbers import nan_to_null
from tallyhaul.operators.outliers import Fences
from tallyhaul.operators.quantiles import QUARTILES, running_quantiles
from tallyhaul.session import run_concurrently
from tallyhaul.sources.exports import read_input
from tallyhaul.sources.layouts import MONTHLY_ACCOUNTS
from tallyhaul.sources.tables import overwrite_date_partitions
from tallyhaul.workspace import scratch_table

RUN_SCHEMA = "run_month DATE, lower_fence DOUBLE, upper_fence DOUBLE"


def backfill_tier_history(
    spark: SparkSession,
    accounts_path: str,
    output_dir: str,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Backfill the tier job for `months` (default: all reported months) and return flagged rows.

    Each run uses the rows reported up to its month plus undated rows, and computes its fences from
    their finite margins. A row is returned once for each run in which it enters a tier or is an
    outlier. In `<output_dir>/tier_history`, the tables `tier_entries`, `outliers` and `summary` are
    partitioned by `run_month`, and only the backfilled partitions are overwritten.

    Raises:
        InputError: If the input is missing or lacks a required column.
    """
    reports = read_input(spark, accounts_path, MONTHLY_ACCOUNTS, output_dir)[0].select(
        "company",
        col("report_month").cast("date").alias("report_month"),
        *(nan_to_null(name).alias(name) for name in ("active_months", "margin")),
    )
    month_start = trunc("report_month", "month")
    known_from = coalesce(month_start, expr("DATE '0001-01-01'"))
    report_months = {
        month for (month,) in reports.select(month_start).distinct().collect()
    }
    run_months = sorted(
        {month.replace(day=1) for month in months or report_months if month}
    )

    finite_reports = reports.filter("abs(margin) < DOUBLE('Infinity')").withColumn(
        "known_from", known_from
    )
    quartiles = running_quantiles(
        finite_reports, "margin", "known_from", run_months, QUARTILES
    )
    fence_rows = [(month, *Fences.around(*quartiles[month])) for month in run_months]
    exploded_runs = literal_rows(
        (
            dict(zip(("run_month", "lower_fence", "upper_fence"), row))
            for row in fence_rows
        ),
        RUN_SCHEMA,
    )

    # Pre-filter with the narrowest fences to avoid exploding rows that no run would flag.
    non_null_fences = [
        Fences(*bounds) for _, *bounds in fence_rows if None not in bounds
    ]
    narrowest_fences = Fences(
        max((fences.lower for fences in non_null_fences), default=None),
        min((fences.upper for fences in non_null_fences), default=None),
    )
    enters_tier = is_tier_entry(col("active_months"))
    is_outlier = expr("margin < lower_fence OR margin > upper_fence")
    history = scratch_table(
        reports.filter(enters_tier | narrowest_fences.exclude("margin"))
        .select("*", exploded_runs)
        .filter((known_from <= col("run_month")) & (enters_tier | is_outlier))
        .select(
            "run_month",
            *reports.columns,
            tier_change_flag(col("active_months")).alias("flagged_tiers"),
            when(is_outlier, col("margin")).alias("margin_outliers"),
            "lower_fence",
            "upper_fence",
        ),
        "tier-history",
    )

    outliers = history.filter("margin_outliers IS NOT NULL")
    outlier_stats = outliers.groupBy("run_month").agg(
        count("*").alias("outlier_count"),
        F.max("margin").alias("max_outlier"),
        F.min("margin").alias("min_outlier"),
    )
    summary = literal_table(spark, fence_rows, RUN_SCHEMA).join(
        outlier_stats, "run_month", "left"
    )

    def overwrite_partitions(rows: DataFrame, table_name: str) -> None:
        overwrite_date_partitions(
            rows, f"{output_dir}/tier_history/{table_name}", "run_month", run_months
        )

    run_concurrently(
        spark,
        lambda: overwrite_partitions(history.filter(enters_tier), "tier_entries"),
        lambda: overwrite_partitions(outliers, "outliers"),
        lambda: overwrite_partitions(summary.fillna({"outlier_count": 0}), "summary"),
    )
    return history
