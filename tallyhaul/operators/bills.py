"""Bill-level reconciliation, rollups and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnull,
    lit,
    weekofyear,
    when,
)

from tallyhaul.functions.dates import ship_date
from tallyhaul.functions.numbers import is_valid_weight, volume_measures
from tallyhaul.operators.joins import attach

BILL_KEY = ("company", "bill_of_lading")

# A row is late if it is loaded more than this many days after its ship date.
ON_TIME_DAYS = 7


def is_late(on_time_days: int = ON_TIME_DAYS) -> Column:
    """Check whether a row was loaded over `on_time_days` after its ship date; null if undated."""
    return datediff(col("loaded_at").cast("date"), ship_date()) > on_time_days


def reconcile_bills(shipments: DataFrame, details: DataFrame) -> DataFrame:
    """Return bills that differ between the two exports, for companies with a detail export.

    Uses a union and aggregation instead of a join, so duplicate bills cannot cause fan-out.
    """
    shipments_in_scope = attach(
        shipments, details.select("company").distinct(), ["company"], "inner"
    )
    combined = shipments_in_scope.selectExpr(
        *BILL_KEY, "charge", "false AS is_detail"
    ).unionByName(details.selectExpr(*BILL_KEY, "charge", "true AS is_detail"))
    agg_exprs = (
        "count_if(NOT is_detail) AS shipment_rows",
        "count_if(is_detail) AS detail_rows",
        "coalesce(sum(charge) FILTER (WHERE NOT is_detail), 0) AS shipment_charge",
        "coalesce(sum(charge) FILTER (WHERE is_detail), 0) AS detail_charge",
    )
    finding_sql = """
        CASE WHEN detail_rows = 0 THEN 'only_in_shipments'
             WHEN shipment_rows = 0 THEN 'only_in_details'
             WHEN shipment_rows <> detail_rows THEN 'row_count_differs'
             WHEN shipment_charge <> detail_charge THEN 'charge_differs' END
    """
    return (
        combined.dropna(subset=list(BILL_KEY))
        .groupBy(*BILL_KEY)
        .agg(*map(expr, agg_exprs))
        .withColumn("finding", expr(finding_sql))
        .filter("finding IS NOT NULL")
    )


def carrier_mode_rollup(details: DataFrame) -> DataFrame:
    """Roll up bills, charges, weight and price per pound by mode and carrier, mode, and overall."""
    carrier_totals = (
        details.withColumn("pounds", when(is_valid_weight(), col("total_weight")))
        .groupBy("mode", "cleaned_carrier")
        .agg(
            *volume_measures(),
            expr("sum(pounds) AS total_weight"),
            expr("sum(charge) FILTER (WHERE pounds IS NOT NULL) AS priced_charge"),
            expr("sum(pounds) FILTER (WHERE charge IS NOT NULL) AS priced_pounds"),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(shipment_count), 0) AS shipment_count"),
        expr("coalesce(sum(total_charge), 0) AS total_charge"),
        expr("coalesce(sum(total_weight), 0) AS total_weight"),
        expr("sum(priced_charge) / sum(priced_pounds) AS charge_per_pound"),
    ]
    grain = expr("IF(grouping(cleaned_carrier) = 0, 'carrier', 'mode') AS grain")
    subtotals = carrier_totals.groupingSets(
        [["mode", "cleaned_carrier"], ["mode"]], "mode", "cleaned_carrier"
    ).agg(grain, *agg_exprs)
    # Unlike a rollup, a global aggregate returns one row even for empty input.
    grand_total = carrier_totals.agg(lit("all").alias("grain"), *agg_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def profile_data_quality(shipments: DataFrame) -> DataFrame:
    """Count nulls, exact duplicates, late arrivals and week number mismatches per load month."""
    null_checks = {
        "null_company": "company",
        "null_bill": "bill_of_lading",
        "null_mode": "mode",
        "null_charge": "charge",
        "null_date": "date_generated",
        "null_week": "week_num",
    }

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        shipments.groupBy(*shipments.columns)
        .agg(count("*").alias("copies"))
        .groupBy(expr("trunc(DATE(loaded_at), 'month') AS load_month"))
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                count_where(isnull(column)).alias(name)
                for name, column in null_checks.items()
            ),
            expr("sum(copies - 1) AS repeated_rows"),
            count_where(is_late()).alias("late_rows"),
            count_where(weekofyear(ship_date()) != col("week_num")).alias(
                "week_mismatches"
            ),
        )
    )
