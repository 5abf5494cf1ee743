"""Checks on a drop of raw exports that are worth running before anything is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from tallyhaul.functions.csv_text import (
    matches_fully,
    null_if_missing,
    parse_amount,
    parse_number,
    parse_timestamp,
    unquote,
)
from tallyhaul.sources.exports import parse_lines, split_lines
from tallyhaul.sources.layouts import SHIPMENTS, Field, Layout
from tallyhaul.sources.lines import (
    FILE_KEY,
    CsvLines,
    is_csv_file,
    lines_from_landing_table,
)
from tallyhaul.workspace import checkpoint

VALUE_TYPES = ("null", "integer", "decimal", "date", "text")

_CHARGE_LAYOUT = Layout(SHIPMENTS.name, (Field("Charge", "charge", parse_amount),))
_DATE_LAYOUT = Layout(SHIPMENTS.name, (Field("Date Generated", "date_text"),))


def audit_headers(lines: DataFrame) -> DataFrame:
    """Schema drift per folder: how many files have each column, and at how many places."""
    rows, headers = lines_from_landing_table(lines.filter(is_csv_file()))
    filled = rows.groupBy(*FILE_KEY).agg(
        expr("count_if(line_text <> '') AS filled"),
        expr("min(line_no) FILTER (WHERE line_text <> '') AS first_filled"),
    )
    data_lines = expr("filled - INT(first_filled <=> header_line)")
    files = checkpoint(
        headers.join(filled, list(FILE_KEY)).withColumn("data_lines", data_lines)
    )
    folders = files.groupBy("folder").agg(
        count("*").alias("files"), F.sum("data_lines").alias("lines")
    )
    columns = (
        files.selectExpr("*", "posexplode(header) AS (place, column_name)")
        .filter("column_name <> ''")
        .withColumn("is_first", expr("array_position(header, column_name) = place + 1"))
        .groupBy("folder", "column_name")
        .agg(
            expr("count_if(is_first) AS files_with"),
            expr("count(DISTINCT place) AS positions"),
            expr("sum(data_lines) FILTER (WHERE is_first) AS lines_with"),
        )
    )
    return columns.join(folders, "folder").selectExpr(
        "folder",
        "column_name",
        "files_with",
        "files - files_with AS files_without",
        "positions",
        "lines - lines_with AS lines_without",
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Each shipment file's line count and total charge, to compare with the sender's figures.

    Unlike loading, this is lenient: a missing or unreadable amount counts as zero, and the other
    columns are not checked.
    """
    export = _select_shipment_files(lines)
    amounts = (
        parse_lines(export, _CHARGE_LAYOUT)
        .withColumn("amount", expr("IF(reason IS NULL, charge, NULL)"))
        .groupBy(*FILE_KEY)
        .agg(
            *map(
                expr,
                (
                    "count(*) AS lines",
                    "count(amount) AS amounts",
                    "sum(amount) AS total",
                ),
            )
        )
    )
    return export.files.join(amounts, list(FILE_KEY), "left").selectExpr(
        "file_name",
        "coalesce(lines, 0) AS data_lines",
        "coalesce(lines - amounts, 0) AS zeroed_lines",
        "coalesce(total, 0) AS total_charge",
    )


def compute_date_coverage(lines: DataFrame) -> DataFrame:
    """Per shipment file with dates: the days it covers, and how many of its dates are unreadable.

    A file that overlaps another, or stops early, would otherwise show up as a volume alert.
    """
    return (
        parse_lines(_select_shipment_files(lines), _DATE_LAYOUT)
        .select("file_name", expr("IF(reason IS NULL, date_text, NULL) AS date_text"))
        .groupBy("file_name", "date_text")
        .agg(count("date_text").alias("dates"))
        .filter("dates > 0")
        .withColumn("day", parse_timestamp(col("date_text")).cast("date"))
        .groupBy("file_name")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count_distinct("day").alias("days"),
            expr("sum(IF(day IS NULL, dates, 0)) AS unreadable_dates"),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and column: its values counted by `VALUE_KINDS`, and the type that holds them all.

    Lines that are not valid records are left out. A few `text_values` in a column of numbers or
    dates show what keeps it from being typed.
    """
    export = _select_csv_files(lines)
    text = col("text")
    tests = (
        text.isNull(),
        matches_fully(text, r"-?\d{1,18}"),
        parse_number(text).isNotNull(),
        parse_timestamp(text).isNotNull(),
        lit(True),
    )
    values = posexplode(when(col("is_record"), col("fields"))).alias("place", "field")
    counts = (
        split_lines(export)
        .select(*FILE_KEY, values)
        .withColumn("text", null_if_missing(unquote(col("field"))))
        .withColumn("kind", coalesce(*map(when, tests, VALUE_TYPES)))
        .groupBy(*FILE_KEY, "place")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"{kind}_values")
                for kind in VALUE_TYPES
            )
        )
    )
    inferred = """
        CASE WHEN text_values > 0 THEN 'string'
             WHEN date_values > 0 AND integer_values + decimal_values > 0 THEN 'string'
             WHEN date_values > 0 THEN 'timestamp'
             WHEN decimal_values > 0 THEN 'double'
             WHEN integer_values > 0 THEN 'bigint'
             ELSE 'empty' END
    """
    columns = export.files.selectExpr(
        *FILE_KEY, "posexplode(header) AS (place, column_name)"
    )
    return (
        columns.join(counts, [*FILE_KEY, "place"], "left")
        .fillna(0)
        .selectExpr(
            *FILE_KEY,
            "place + 1 AS column_position",
            "column_name",
            *(f"{kind}_values" for kind in VALUE_TYPES),
            f"{inferred} AS inferred_type",
        )
    )


def _select_csv_files(lines: DataFrame) -> CsvLines:
    rows, files = lines_from_landing_table(lines.filter(is_csv_file()))
    return CsvLines(rows, checkpoint(files))


def _select_shipment_files(lines: DataFrame) -> CsvLines:
    return _select_csv_files(lines.filter(col("folder") == SHIPMENTS.name))
