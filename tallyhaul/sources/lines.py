"""Read raw CSV files as numbered lines. Each line is one record, regardless of quoting.

Exports are read as text because Spark's CSV reader aligns columns by position across all files in
a scan and cannot report the line number of a malformed record. Lines come either from the source
files or from a landing table that archives them with the same schema; downstream processing is
identical for both. Use `csv_files.scan_csv` for trusted files with multiline fields.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    transform,
)

from tallyhaul import filesystem
from tallyhaul.errors import InputError
from tallyhaul.functions.csv_text import split_record, unquote
from tallyhaul.operators.joins import attach
from tallyhaul.sources.tables import SCHEMAS
from tallyhaul.workspace import checkpoint, observe_metrics

FILE_KEY = ("folder", "file_name")
LINE_COLUMNS = (*FILE_KEY, "line_no", "line_text")


class CsvLines(NamedTuple):
    """The lines and headers of a set of CSV files.

    Attributes:
        rows: One row per line, with the `LINE_COLUMNS`.
        files: One row per file, with the header's line number in `header_line` and its column
            names in `header`, which is null if the line is empty or not a valid record.
    """

    rows: DataFrame
    files: DataFrame


def is_csv_file() -> Column:
    """Return a predicate matching rows whose file name ends in `.csv`."""
    return col("file_name").endswith(".csv")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check if `path` is named `*.parquet`, or has Parquet files or partitions and no CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    for name in filesystem.names(spark, path):
        if name.endswith(".csv"):
            return False
        if name.endswith(".parquet") or (
            "=" in name and is_parquet(spark, f"{path}/{name}")
        ):
            return not filesystem.glob_exists(spark, f"{path}/*.csv")
    return False


def get_export_path(spark: SparkSession, drop: str, folder: str) -> str:
    """Return an export's path within `drop`, a directory of export folders or a landing table."""
    return drop if is_parquet(spark, drop) else f"{drop}/{folder}"


def find_csv_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the name of each folder containing CSV files to its location.

    `path` is a landing table or a directory to search recursively. Filesystem folders are named
    by their path relative to the parent of `path`.
    """

    def walk(folder: str, name: str) -> Iterator[tuple[str, str]]:
        if any(file.endswith(".csv") for file in filesystem.names(spark, folder)):
            yield name, folder
        for subfolder in filesystem.list_subfolders(spark, folder):
            yield from walk(f"{folder}/{subfolder}", f"{name}/{subfolder}")

    if filesystem.exists(spark, path) and is_parquet(spark, path):
        landing_df = (
            spark.read.schema(SCHEMAS["export_lines"])
            .parquet(path)
            .filter(is_csv_file())
        )
        return {
            name: path
            for (name,) in sorted(landing_df.select("folder").distinct().collect())
        }
    return dict(walk(path, filesystem.qualify_path(spark, path).rpartition("/")[2]))


def read_lines(spark: SparkSession, path: str, folder: str) -> CsvLines:
    """Read the lines of one export and label them with `folder`.

    `path` is a CSV file, a folder whose `.csv` files are read non-recursively, or a landing
    table, which is filtered to the `.csv` files of `folder`.

    Raises:
        InputError: If `path` does not exist or no CSV file is found.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"The {folder} input {path} does not exist.")
    if is_parquet(spark, path):
        landing_df = spark.read.schema(SCHEMAS["export_lines"]).parquet(path)
        rows, files = lines_from_landing_table(
            landing_df.filter((col("folder") == folder) & is_csv_file())
        )
        files, observation = observe_metrics(files, files=count("*"))
        lines = CsvLines(rows, checkpoint(files))
        if observation.get["files"]:
            return lines
    elif (tagged_df := _scan_files(spark, path)) is not None:
        return number_lines(tagged_df, folder)
    raise InputError(f"There is no {folder} CSV file in {path}.")


def lines_from_landing_table(rows: DataFrame) -> CsvLines:
    """Build `CsvLines` from landing table rows. Each file's lowest-numbered line is its header."""
    rows = rows.select(*LINE_COLUMNS)
    # collect_set enables ObjectHashAggregate; string buffers alone would use SortAggregate.
    first_lines = rows.groupBy(col("folder").alias("key"), "file_name").agg(
        collect_set("folder")[0].alias("folder"),
        F.min("line_no").alias("line_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    return CsvLines(rows, _parse_headers(first_lines))


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    column_names = transform(split_record(expr("nullif(line_text, '')")), unquote)
    return first_lines.select(
        *FILE_KEY, col("line_no").alias("header_line"), column_names.alias("header")
    )


def is_hidden(name: str) -> bool:
    """Check if Spark's readers silently skip files with this name."""
    return name.startswith((".", "_"))


def _scan_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a file or a folder's CSV files with `tag_file_splits`. Return None if there are none."""
    is_single_file = filesystem.is_file(spark, path)
    files = (
        [filesystem.qualify_path(spark, path)]
        if is_single_file
        else filesystem.glob_paths(spark, f"{path}/*.csv")
    )
    hidden_files = [file for file in files if is_hidden(file.rpartition("/")[2])]
    if len(hidden_files) == len(files):
        return scan_hidden_files(spark, hidden_files) if hidden_files else None
    tagged_df = tag_file_splits(
        spark.read.text(path if is_single_file else f"{path}/[^._]*.csv")
    )
    return (
        tagged_df.union(scan_hidden_files(spark, hidden_files))
        if hidden_files
        else tagged_df
    )


def scan_hidden_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read hidden files in place through a ViewFS mount table that gives them numeric aliases."""
    mount_table = f"csv{uuid.uuid4().hex}"
    mount_links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{index}": filesystem.as_uri(
            spark, file
        )
        for index, file in enumerate(files)
    }
    text_df = spark.read.options(**mount_links).text(
        [f"viewfs://{mount_table}/{n}" for n in range(len(files))]
    )
    file_names = lit([file.rpartition("/")[2] for file in files])
    return tag_file_splits(text_df).withColumn(
        "file_name", file_names[col("file_name").cast("int")]
    )


def tag_file_splits(text_df: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text scan with its file name and split start offset."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(tagged_df: DataFrame, folder: str) -> CsvLines:
    """Add 1-based, per-file line numbers to `tag_file_splits` rows without copying or sorting them.

    A large file is read in multiple splits. The first pass records each split's row count and
    first line. Each split then numbers its own lines, offset by the row counts of earlier splits.
    """
    split_key = [*FILE_KEY, "split_start"]
    scanned_df = _pin_file_splits(tagged_df).withColumns(
        {"folder": lit(folder), "scan_id": monotonically_increasing_id()}
    )
    # collect_set enables ObjectHashAggregate; string buffers alone would use SortAggregate.
    split_stats_df = checkpoint(
        scanned_df.groupBy("file_name", "split_start").agg(
            collect_set("folder")[0].alias("folder"),
            count("*").alias("size"),
            F.max("scan_id").alias("last_id"),
            min_by("line_text", "scan_id").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_key, (cumulative_lines - col("last_id")).alias("shift")
    )
    numbered_df = attach(scanned_df, offsets_df, split_key).withColumn(
        "line_no", expr("scan_id + shift")
    )
    first_lines = split_stats_df.filter("split_start = 0").withColumn(
        "line_no", lit(1).cast("long")
    )
    return CsvLines(numbered_df.select(*LINE_COLUMNS), _parse_headers(first_lines))


def _pin_file_splits(rows: DataFrame) -> DataFrame:
    """Plan the scan once so Spark does not recompute file splits if the cluster is resized."""
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )
