"""An archive of all shipments, optimized for lookups by company."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallyhaul.functions.dates import Period, ship_date
from tallyhaul.operators.joins import semi_join
from tallyhaul.operators.ordering import sort_rows
from tallyhaul.operators.periods import explode_by_period
from tallyhaul.operators.ranges import count_in_ranges
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.sources.segments import SegmentedTable
from tallyhaul.sources.tables import SCHEMAS
from tallyhaul.workspace import scratch_table

ROWS_PER_FILE = 4_000_000

PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.enabled#company": "true",
    "parquet.bloom.filter.enabled#bill_of_lading": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}

FILE_RANGE_SCHEMA = "file STRING, first_company STRING, last_company STRING, first_day DATE, last_day DATE"


class CompanyCheckResult(NamedTuple):
    """One company's five `statuses` and the shipment `rows` for each comparison period."""

    statuses: DataFrame
    rows: DataFrame


class ShipmentArchive(SegmentedTable):
    """All shipment rows as ingested, stored in `<output_dir>/shipment_archive`.

    Each segment is sorted by company and timestamp and split into files of at most `rows_per_file`
    rows, so larger segments have more company ranges and a large company spans multiple files. A
    small index stores each file's min/max company and date. Lookups use it to prune down to about
    one file per segment, then use Bloom filters to skip row groups that lack the company.
    """

    def __init__(self, output_dir: str, rows_per_file: int = ROWS_PER_FILE):
        super().__init__(f"{output_dir}/shipment_archive", SCHEMAS["shipments"])
        self._rows_per_file = rows_per_file

    def look_up(
        self, spark: SparkSession, company: str, period: Period | None = None
    ) -> DataFrame:
        """Return the rows that match `company` exactly, optionally filtered to `period`."""
        in_range = lit(company).between(col("first_company"), col("last_company"))
        matching_ranges = self._ranges(spark, period).filter(in_range)
        return self._open(matching_ranges, period).filter(col("company") == company)

    def look_up_all(
        self, companies: DataFrame, period: Period | None = None
    ) -> DataFrame:
        """Look up every `company` in `companies`, reading each matching file once.

        `companies` stays distributed, so it can be any size. Nulls and duplicates are ignored.
        """
        names = scratch_table(
            companies.select("company").dropna().distinct(), "listed-companies"
        )
        ranges = self._ranges(companies.sparkSession, period)
        match_counts = count_in_ranges(
            ranges, ["file"], "first_company", "last_company", names
        )
        return semi_join(self._open(match_counts.filter("holds > 0"), period), names)

    def find_bill(self, spark: SparkSession, bill_of_lading: str) -> DataFrame:
        """Return this bill's rows across all companies, using Bloom filters to skip row groups."""
        return self.read(spark).filter(col("bill_of_lading") == bill_of_lading)

    def check(
        self, spark: SparkSession, company: str, run_date: date | None = None
    ) -> CompanyCheckResult:
        """Run the company's volume checks as of `run_date`, which defaults to today."""
        run_date = run_date or date.today()
        rows = self.look_up(spark, company)
        return CompanyCheckResult(
            check_volumes(rows, run_date), explode_by_period(rows, run_date)
        )

    def _ranges(self, spark: SparkSession, period: Period | None) -> DataFrame:
        """Return the index rows (`FILE_RANGE_SCHEMA`) for files that may have rows in `period`."""
        ranges = spark.read.schema(FILE_RANGE_SCHEMA).parquet(
            *(f"{folder}/ranges" for folder in self.folders(spark))
        )
        if not period:
            return ranges
        return ranges.filter(
            (ranges.first_day <= period.end) & (ranges.last_day >= period.start)
        )

    def _open(self, ranges: DataFrame, period: Period | None) -> DataFrame:
        files = (self.path + file for (file,) in ranges.select("file").collect())
        rows = ranges.sparkSession.read.schema(self.schema).parquet(*files)
        return rows.filter(period.holds()) if period else rows

    def _write(self, rows: DataFrame, size: int, folder: str) -> None:
        writer = sort_rows(rows, ["company", "date_generated"]).write.mode("overwrite")
        path = f"{folder}/rows/"
        writer.options(
            **PARQUET_WRITE_OPTIONS, maxRecordsPerFile=self._rows_per_file
        ).parquet(path)

        relative_path = concat(
            lit(path.removeprefix(self.path)), "_metadata.file_name"
        ).alias("file")
        ranges = (
            rows.sparkSession.read.schema(self.schema)
            .parquet(path)
            # Pre-aggregate by company: a direct min/max on names would make Spark re-sort all rows.
            .groupBy(relative_path, "company")
            .agg(
                F.min(ship_date()).alias("first_day"),
                F.max(ship_date()).alias("last_day"),
            )
            .groupBy("file")
            .agg(
                F.min("company").alias("first_company"),
                F.max("company").alias("last_company"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )
        ranges.write.parquet(f"{folder}/ranges", mode="overwrite")
