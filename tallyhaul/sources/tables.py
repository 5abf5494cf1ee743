"""Schemas and I/O helpers for the tables in a data directory, each stored as `<name>.parquet`."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.workspace import checkpoint

# Shipment columns used by the reports.
SHIPMENT_COLUMNS = (
    "company",
    "bill_of_lading",
    "mode",
    "charge",
    "date_generated",
    "week_num",
)
SHIPMENT_SCHEMA = """
    company STRING, bill_of_lading STRING, mode STRING, charge DECIMAL(18, 2),
    date_generated TIMESTAMP_NTZ, week_num INT"""

SCHEMAS = {
    "shipments": f"{SHIPMENT_SCHEMA}, remarks STRING, loaded_at TIMESTAMP_NTZ",
    "shipment_details": """
        bill_of_lading STRING, company STRING, mode STRING, cleaned_carrier STRING,
        charge DECIMAL(18, 2), total_weight DOUBLE, date_generated TIMESTAMP_NTZ""",
    "accounts": """
        company STRING, active_months DOUBLE, margin DOUBLE, report_month DATE, branch STRING""",
    "rosters": "source_order LONG, sales_rep STRING, company STRING, territory STRING, note STRING",
    "manual_assignments": "entry_order LONG, sales_rep STRING, company STRING",
    "company_aliases": "rule_order LONG, alias STRING, canonical STRING",
    "export_lines": "file_name STRING, line_no LONG, folder STRING, line_text STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match a DDL `schema`. Missing columns become null."""
    return df.to(StructType.fromDDL(schema))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions of the Parquet table at `path` that are present in `df`."""
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    )
    writer.parquet(path, mode="overwrite")


def overwrite_date_partitions(
    df: DataFrame, path: str, column: str, days: Iterable[date]
) -> None:
    """Overwrite `days` in a table partitioned by a date `column`, including days with no rows."""
    spark = df.sparkSession
    if existing_days := {
        day for day in days if filesystem.exists(spark, f"{path}/{column}={day}")
    }:
        # Dynamic partition overwrite would leave stale data for a day that now has no rows.
        df = checkpoint(df)
        for day in existing_days - {
            day for (day,) in df.select(column).distinct().collect()
        }:
            write_table(df.drop(column).limit(0), f"{path}/{column}={day}")
    overwrite_partitions(df.hint("rebalance", column), path, column)
