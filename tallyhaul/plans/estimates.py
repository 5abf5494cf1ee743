"""Approximate aggregations with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators import sketches
from tallyhaul.operators.companies import company_volume
from tallyhaul.plans.common import read_shipments
from tallyhaul.sources.tables import read_table


def approx_margin_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin quartiles (0.1% rank error), their IQR fences and the resulting outliers."""
    return sketches.approx_fences(read_table(spark, data_dir, "accounts"), "margin")


def approx_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign companies to three volume ranks using approximate tertiles (0.1% rank error)."""
    return sketches.with_approx_volume_rank(
        company_volume(read_shipments(spark, data_dir))
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and bill counts per month, per year and overall."""
    return sketches.approx_distinct_activity(read_shipments(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge quantiles per mode and month (0.5% rank error)."""
    return sketches.approx_charge_quantiles(read_shipments(spark, data_dir))


def heavy_shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for companies with at least 0.5% of a year's shipment rows."""
    return sketches.find_heavy_hitters(read_shipments(spark, data_dir))
