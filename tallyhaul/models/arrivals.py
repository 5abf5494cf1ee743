"""Estimate late-arriving shipment records with the chain-ladder method.

For ship dates with enough history, the development factor at day d is the ratio of rows loaded
within d days to rows loaded within d - 1 days. The product of a recent date's remaining factors is
the expected growth of its count. Every historical date contributes up to its observed age.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from tallyhaul.functions.dates import Period, dated_before, ship_date
from tallyhaul.workspace import checkpoint


def nowcast(shipments: DataFrame, cutoff: date, days: int = 30) -> DataFrame:
    """Return the known, estimated and final bill counts for each of the `days` before `cutoff`.

    `known_count` and `estimated_count` use only rows loaded before the cutoff. One scan aggregates
    the shipments by day and delay, so all later steps are bounded by the date range.
    """
    delay = greatest(datediff("loaded_at", ship_date()), lit(0))
    triangle = checkpoint(
        shipments.filter(dated_before(cutoff) & isnotnull("bill_of_lading"))
        .groupBy(
            (datediff(lit(cutoff), ship_date()) - 1).alias("age"),
            when(dated_before(cutoff, "loaded_at"), delay).alias("delay"),
        )
        .agg(count("*").alias("bills"))
    )
    counts = triangle.groupBy("age").agg(
        expr("sum(IF(delay IS NULL, 0, bills)) AS known_count"),
        F.sum("bills").alias("final_count"),
    )
    factors = _estimate_growth_factors(triangle.filter("delay IS NOT NULL"), days)
    ages = shipments.sparkSession.range(days, numPartitions=1).selectExpr(
        "INT(id) AS age"
    )
    return (
        ages.join(counts, "age", "left")
        .fillna(0)
        .select(
            date_sub(lit(Period.before(cutoff, days).end), col("age")).alias(
                "ship_date"
            ),
            "known_count",
            (col("known_count") * lit(factors)[col("age")]).alias("estimated_count"),
            "final_count",
        )
    )


def _estimate_growth_factors(observed: DataFrame, days: int) -> list[float]:
    """Return the cumulative development factor for each age below `days`."""
    # A row counts towards the denominator from the day after it arrived up to its ship date's age.
    events_sql = "stack(3, delay, bills, 0L, delay + 1, 0L, bills, age + 1, 0L, -bills)"
    deltas = (
        observed.selectExpr(f"{events_sql} AS (delay, arrived, joined)")
        .groupBy("delay")
        .agg(F.sum("arrived"), F.sum("joined"))
    )
    factors, base_count = [1.0] * days, 0
    for delay, arrivals, base_delta in sorted(deltas.collect()):
        base_count += base_delta
        if base_count:
            factors[:delay] = [
                factor * (1 + arrivals / base_count) for factor in factors[:delay]
            ]
    return factors
