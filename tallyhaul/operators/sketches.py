"""Approximate aggregates from mergeable sketches, whose size does not grow with the row count."""

from collections.abc import Iterable
from typing import SupportsFloat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    year,
)

from tallyhaul.functions.dates import ship_date
from tallyhaul.operators.activity import HAS_COMPANY_AND_DATE
from tallyhaul.operators.companies import rank_by_thresholds
from tallyhaul.operators.outliers import Fences
from tallyhaul.operators.quantiles import QUARTILES, TERTILES
from tallyhaul.workspace import checkpoint

CHARGE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _approx_percentiles(
    column: str, probabilities: Iterable[SupportsFloat], rank_error: float
) -> Column:
    # Use half the allowed error to leave room for the error added by merging partial sketches.
    return percentile_approx(
        column, list(map(float, probabilities)), round(2 / rank_error)
    )


def approx_fences(rows: DataFrame, column: str, rank_error: float = 0.001) -> DataFrame:
    """Return one row with approximate quartiles, their fences and the exact count outside them."""
    values = rows.select(column).dropna()
    count, quartiles = values.agg(
        F.count("*"), _approx_percentiles(column, QUARTILES, rank_error)
    ).first()
    q1, q3 = quartiles or (None, None)
    fences = Fences.around(q1, q3)
    return values.filter(fences.exclude(column)).agg(
        lit(count).cast("long").alias("value_count"),
        lit(q1).cast("double").alias("q1"),
        lit(q3).cast("double").alias("q3"),
        *fences.as_columns(),
        F.count("*").alias("outlier_count"),
    )


def with_approx_volume_rank(
    companies: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Add approximate tertiles of `shipment_count` and each company's resulting `volume_rank`."""
    companies = checkpoint(companies)
    (tertiles,) = companies.agg(
        _approx_percentiles("shipment_count", TERTILES, rank_error)
    ).first()
    return rank_by_thresholds(
        companies, *(lit(t).cast("long") for t in tertiles or (None, None))
    )


def approx_charge_quantiles(
    shipments: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the `CHARGE_QUANTILES` of the charge per mode and month."""
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(CHARGE_QUANTILES)
    ]
    return (
        shipments.filter(
            "mode IS NOT NULL AND charge IS NOT NULL AND date_generated IS NOT NULL"
        )
        .withColumn("charge", col("charge").cast("double"))
        .groupBy("mode", trunc(ship_date(), "month").alias("ship_month"))
        .agg(
            F.count("*").alias("charges"),
            _approx_percentiles("charge", CHARGE_QUANTILES.values(), rank_error).alias(
                "estimates"
            ),
        )
        .select("mode", "ship_month", "charges", *quantile_columns)
    )


def approx_distinct_activity(shipments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct company and bill counts per month, per year and over all time.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    The default precision has a standard error below 1%.
    """
    monthly_sketches = (
        shipments.filter("date_generated IS NOT NULL")
        .groupBy(trunc(ship_date(), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg("company", precision).alias("companies"),
            hll_sketch_agg("bill_of_lading", precision).alias("bills"),
        )
    )
    spans = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({spans}) AS span")
        .groupBy("span")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("companies"),
            hll_sketch_estimate(hll_union_agg("bills")).alias("bills"),
        )
    )


def find_heavy_hitters(
    shipments: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find companies with at least `min_share` of a year's rows, using a frequent-items sketch.

    No company below `min_share - error` is returned, and counts are off by at most `error / 2`
    times the year's row count. Only sketches are shuffled, regardless of the number of companies.
    """
    threshold = min_share - error / 2
    top_k = int(1 / (min_share - error)) + 1
    # The sketch's count error is at most `3.5 / max_items_tracked` times the row count.
    max_items_tracked = round(3.5 / (error / 2))
    return (
        shipments.filter(HAS_COMPANY_AND_DATE)
        .groupBy(year(ship_date()).alias("ship_year"))
        .agg(
            F.count("*").alias("year_rows"),
            expr(f"approx_top_k(company, {top_k}, {max_items_tracked}) AS frequent"),
        )
        .selectExpr(
            "ship_year", "inline(frequent) AS (company, estimated_rows)", "year_rows"
        )
        .filter(col("estimated_rows") >= col("year_rows") * threshold)
    )
