"""Per-company shipment summaries and volume classification."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from tallyhaul.functions.labels import volume_class
from tallyhaul.functions.numbers import volume_measures
from tallyhaul.operators.activity import daily_activity
from tallyhaul.operators.joins import attach
from tallyhaul.operators.periods import Run
from tallyhaul.operators.quantiles import TERTILES, Distribution
from tallyhaul.workspace import checkpoint

# Pack (timestamp, week number) into one decimal sort key, with null timestamps last. Taking the
# max of a struct instead would force a sort aggregate over all shipments, not a hash aggregate.
_WEEK_OFFSET = 2**31
_WEEK_RANGE = 2**32
_TIME_WEEK_SORT_KEY = f"""
    CAST(coalesce(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', date_generated),
                  {2**63 - 1}) AS DECIMAL(19, 0)) * {_WEEK_RANGE} + (week_num + {_WEEK_OFFSET})
"""

_TIME_MODE_SORT_KEY = (
    "struct(mode IS NULL AS no_mode, first_date IS NULL AS undated, first_date, mode)"
)

# Expressions that merge the partial aggregates from `summary_parts` and select the final summary.
LIFESPAN_MERGE_EXPRS = ("min(first_date) AS first_date", "max(last_date) AS last_date")
PARTIAL_MERGE_EXPRS = (
    "sum(row_count) AS row_count",
    "sum(shipment_count) AS shipment_count",
    "sum(total_charge) AS total_charge",
    *LIFESPAN_MERGE_EXPRS,
    "min(earliest) AS earliest",
    "max(latest) AS latest",
)
SUMMARY_EXPRS = (
    "shipment_count",
    "total_charge",
    "first_date",
    "last_date",
    "earliest.mode AS first_mode",
    f"INT(pmod(latest, {_WEEK_RANGE}) - {_WEEK_OFFSET}) AS last_week_num",
)

# Storage schema for the merged partial aggregates.
PARTIAL_SUMMARY_SCHEMA = """
    company STRING, row_count LONG, shipment_count LONG, total_charge DECIMAL(38, 2),
    first_date TIMESTAMP_NTZ, last_date TIMESTAMP_NTZ,
    earliest STRUCT<no_mode: BOOLEAN, undated: BOOLEAN, first_date: TIMESTAMP_NTZ, mode: STRING>,
    latest DECIMAL(38, 0)
"""


def lifespan_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest shipment timestamps."""
    return [
        expr("min(date_generated) AS first_date"),
        expr("max(date_generated) AS last_date"),
    ]


def distinct_companies(shipments: DataFrame) -> DataFrame:
    """Return the distinct non-null companies in `shipments`."""
    return shipments.select("company").dropna().distinct()


def company_lifespan(shipments: DataFrame) -> DataFrame:
    """Return each company's `first_date` and `last_date`, null if it has no dated rows."""
    return (
        shipments.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(*lifespan_aggregates())
    )


def with_lifespan(shipments: DataFrame) -> DataFrame:
    """Add the company's `first_date` and `last_date` to every shipment row."""
    return attach(shipments, company_lifespan(shipments), ["company"])


def company_volume(shipments: DataFrame) -> DataFrame:
    """Return each company's lifetime `shipment_count`."""
    totals = (
        shipments.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(*volume_measures())
    )
    return totals.select("company", "shipment_count")


def summary_parts(shipments: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute partial aggregates by company, mode and `extra_keys` for `PARTIAL_MERGE_EXPRS`."""
    return (
        shipments.filter("company IS NOT NULL")
        .groupBy("company", "mode", *extra_keys)
        .agg(
            count("*").alias("row_count"),
            *volume_measures(),
            *lifespan_aggregates(),
            expr(f"max({_TIME_WEEK_SORT_KEY}) AS latest"),
        )
        .withColumn("earliest", expr(_TIME_MODE_SORT_KEY))
    )


def company_summary(shipments: DataFrame) -> DataFrame:
    """Return each company's totals, lifespan, first non-null mode and last non-null week number.

    Null timestamps sort last. Timestamp ties are broken by the lowest mode and the highest week
    number, so the result is deterministic regardless of input order.
    """
    merged = (
        summary_parts(shipments).groupBy("company").agg(*map(expr, PARTIAL_MERGE_EXPRS))
    )
    return merged.selectExpr("company", *SUMMARY_EXPRS)


def with_volume_rank(companies: DataFrame) -> DataFrame:
    """Add the exact tertiles of `shipment_count` and each company's resulting `volume_rank`."""
    companies = checkpoint(companies)
    lower, upper = Distribution(companies, "shipment_count").quantiles(TERTILES)
    return rank_by_thresholds(
        companies, lit(lower).cast("double"), lit(upper).cast("double")
    )


def rank_by_thresholds(
    companies: DataFrame, lower_cut: Column, upper_cut: Column
) -> DataFrame:
    """Add the two given thresholds and each company's resulting `volume_rank`."""
    rank = volume_class(col("shipment_count"), lower_cut, upper_cut)
    return companies.withColumns(
        {"lower_cut": lower_cut, "upper_cut": upper_cut, "volume_rank": rank}
    )


def dormant_companies(shipments: DataFrame, as_of: date) -> DataFrame:
    """Return companies inactive too long for the gated comparisons, with final-year totals."""
    run = Run.at(as_of)
    return (
        daily_activity(shipments)
        .withColumn("last_date", F.max("ship_date").over(Window.partitionBy("company")))
        .withColumn("idle_days", datediff(lit(run.day), "last_date"))
        .filter(
            f"idle_days > {run.max_idle_days} AND datediff(last_date, ship_date) < 365"
        )
        .groupBy("company", "last_date", "idle_days")
        .agg(
            F.sum("shipment_count").alias("final_year_count"),
            F.sum("total_charge").alias("final_year_charge"),
        )
    )
