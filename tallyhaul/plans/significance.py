"""Additional significance tests for changes between two periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators import activity, hypothesis_tests, volume_checks
from tallyhaul.operators.periods import MONTHLY_YOY_ALERT, THREE_MONTHLY_ALERT
from tallyhaul.plans.common import RUN_DATE, format_result, read_shipments

COUNT_COLUMNS = ("previous_count", "recent_count")
CHARGE_COLUMNS = ("previous_charge", "recent_charge")


def _pair_last_two_quarters(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return hypothesis_tests.build_sparse_pairs(
        read_shipments(spark, data_dir), THREE_MONTHLY_ALERT, run_date
    )


def ungated_monthly_yoy_test(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the monthly year-over-year paired t-test without the history eligibility check."""
    pairs = activity.pair_periods(
        read_shipments(spark, data_dir), MONTHLY_YOY_ALERT, run_date
    )
    return format_result(
        hypothesis_tests.paired_t_test(
            pairs, ["company"], *COUNT_COLUMNS, MONTHLY_YOY_ALERT.days
        )
    )


def charge_paired_t_test(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a paired t-test on daily charges (not counts) for the last two 90-day periods."""
    pairs = _pair_last_two_quarters(spark, data_dir, run_date)
    return format_result(
        hypothesis_tests.paired_t_test(
            pairs, ["company"], *CHARGE_COLUMNS, THREE_MONTHLY_ALERT.days
        )
    )


def unpaired_volume_test(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare mean daily volume in the last two 90-day periods with an unpaired t-test."""
    pairs = _pair_last_two_quarters(spark, data_dir, run_date)
    results = hypothesis_tests.unpaired_t_test(
        pairs, ["company"], *COUNT_COLUMNS, THREE_MONTHLY_ALERT.days
    )
    return format_result(results)


def signed_rank_volume_test(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Test the 90-day volume change with the outlier-robust Wilcoxon signed-rank test."""
    pairs = _pair_last_two_quarters(spark, data_dir, run_date)
    return format_result(
        hypothesis_tests.signed_rank_test(pairs, ["company"], *COUNT_COLUMNS)
    )


def false_discovery_correction(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Adjust volume check p-values to control the false discovery rate across companies."""
    results = volume_checks.check_volumes(read_shipments(spark, data_dir), run_date)
    p_values = results.select("company", "alert", "status", "p_value")
    return format_result(hypothesis_tests.apply_fdr_correction(p_values, "alert"))
