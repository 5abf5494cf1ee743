"""Default settings and shared helpers for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tallyhaul.operators import roster
from tallyhaul.sources.tables import read_table
from tallyhaul.workspace import new_output_path

RUN_DATE = date(2023, 10, 1)

# Maps misspelled sales rep names in the rosters to their correct spellings.
REP_NAME_FIXES = {"Tavi Orrendal": "Tavian Orrendal"}

# Default company for drill-down queries.
KEY_ACCOUNT = "Quorvandel Home Supply"

PROBABILITY_COLUMNS = ("p_value", "q_value")
PROBABILITY_DECIMALS = 6


def format_result(df: DataFrame) -> DataFrame:
    """Format a result for output by casting decimals to doubles and rounding probabilities."""
    formatted_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, DecimalType):
            formatted_columns[field.name] = col(field.name).cast("double")
        elif field.name in PROBABILITY_COLUMNS:
            formatted_columns[field.name] = F.round(field.name, PROBABILITY_DECIMALS)
    return df.withColumns(formatted_columns) if formatted_columns else df


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path in the shared workspace."""
    return output_dir or new_output_path(spark, "output")


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main shipment export."""
    return read_table(spark, data_dir, "shipments")


def read_roster_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales rep rosters and manual assignments, applying name fixes and aliases."""
    return roster.build_roster_entries(
        read_table(spark, data_dir, "rosters"),
        read_table(spark, data_dir, "manual_assignments"),
        read_table(spark, data_dir, "company_aliases"),
        REP_NAME_FIXES,
    )


def read_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority roster entry for each company."""
    return roster.resolve_sales_reps(read_roster_entries(spark, data_dir))
