"""Jobs that load raw CSV exports into typed tables, and partition or sort tables by date."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyhaul import filesystem
from tallyhaul.errors import InputError
from tallyhaul.functions.dates import MONTH_COLUMN, ship_month
from tallyhaul.operators.ordering import sort_rows, with_row_number
from tallyhaul.sources.exports import store_export, write_quarantine
from tallyhaul.sources.layouts import SHIPMENT_DETAILS, Layout
from tallyhaul.sources.lines import read_lines
from tallyhaul.sources.tables import SHIPMENT_COLUMNS, write_table


class LoadedTables(NamedTuple):
    """The accepted and quarantined rows written by a load."""

    accepted: DataFrame
    quarantine: DataFrame


def run_load_job(
    spark: SparkSession, path: str, output_dir: str, layout: Layout
) -> LoadedTables:
    """Load the CSV files at `path` using each file's header. Invalid lines never fail the job.

    Overwrites the Parquet tables `tables/<layout name>` and `quarantine/<layout name>` in
    `output_dir`. Typed rows are written once, to the `outcome=accepted` partition, and are further
    partitioned by `ship_month` if they have a date.

    Raises:
        InputError: If there is no CSV file at `path`.
    """
    lines = read_lines(spark, path, layout.name)
    load = store_export(lines, layout, f"{output_dir}/tables/{layout.name}")
    return LoadedTables(load.accepted, write_quarantine(load, output_dir))


def run_record_job(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load shipment detail exports into a table of typed bill-of-lading records."""
    return run_load_job(spark, path, output_dir, SHIPMENT_DETAILS).accepted.drop(
        "file_name"
    )


def write_by_month(shipments: DataFrame, path: str) -> None:
    """Write the shipments to a new table at `path`, partitioned by `ship_month`.

    The table is a drop-in replacement for the original in every job and query, and enables
    partition pruning for date ranges. Undated rows get their own partition. Each month is sorted
    by company, so company filters also skip most row groups, and large months or companies are
    split across as many tasks as needed.

    Raises:
        InputError: If `path` already exists.
    """
    if filesystem.exists(shipments.sparkSession, path):
        raise InputError(f"{path} exists already.")
    with_month = shipments.withColumn(MONTH_COLUMN, ship_month())
    sort_rows(with_month, [MONTH_COLUMN, "company"]).write.partitionBy(
        MONTH_COLUMN
    ).parquet(path)


def write_sorted_shipments(shipments: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `sorted_shipments` with numbered rows sorted by date, nulls last.

    Reading the files in filename order returns the rows in `row_position` order.
    """
    sort_order = [asc_nulls_last("date_generated")]
    numbered = with_row_number(
        shipments.select(*SHIPMENT_COLUMNS), sort_order, "row_position"
    )
    return write_table(numbered, f"{output_dir}/sorted_shipments")
