"""Missing-value handling for numeric columns, and the two aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(column, lit(None))


def is_valid_weight(column: str = "total_weight") -> Column:
    """Return true for a finite, positive weight."""
    return expr(f"{column} > 0 AND {column} < DOUBLE('Infinity')")


def volume_measures() -> list[Column]:
    """Return aggregates for the non-null bill count and the exact total charge (0 if none)."""
    return [
        expr("count(bill_of_lading) AS shipment_count"),
        expr("coalesce(sum(charge), 0) AS total_charge"),
    ]
