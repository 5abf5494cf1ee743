"""Load and validate CSV exports. Every data line is either accepted or rejected with a reason."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    forall,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from tallyhaul import filesystem
from tallyhaul.errors import InputError
from tallyhaul.functions.csv_text import (
    DateFormat,
    null_if_missing,
    parse_timestamp,
    split_record,
    unquote,
)
from tallyhaul.functions.dates import MONTH_COLUMN, UNDATED_MONTH, ship_month
from tallyhaul.operators.joins import attach
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.sources.layouts import DATE_COLUMN, Field, Layout
from tallyhaul.sources.lines import (
    FILE_KEY,
    LINE_COLUMNS,
    CsvLines,
    is_parquet,
    read_lines,
)
from tallyhaul.sources.tables import write_table
from tallyhaul.workspace import checkpoint, scratch_table

log = logging.getLogger(__name__)

# More distinct column names than this suggests that data rows are being read as headers.
MAX_COLUMNS = 10_000

SPLITS_PER_FILE = 16

REJECTED_COLUMNS = ("file_name", "line_no", "reason", "line_text")


@dataclass(frozen=True)
class LoadResult:
    """Result of loading an export.

    Attributes:
        layout: The applied layout, including any extra columns.
        accepted: Valid rows, with the order column if any, `file_name` and the typed columns.
        rejected: Invalid lines, with `file_name`, `line_no`, `reason` and the raw `line_text`.
        files: One row per file, with its detected `date_format` if the layout lists candidates.
    """

    layout: Layout
    accepted: DataFrame
    rejected: DataFrame
    files: DataFrame


def split_lines(lines: CsvLines, *file_columns: Column | str) -> DataFrame:
    """Split each non-empty data line into `fields`, keeping quotes, and join in `file_columns`.

    `is_record` flags valid records whose field count matches the file's header.
    """
    files_df = lines.files.select(
        *FILE_KEY, "header_line", array_size("header").alias("width"), *file_columns
    )
    return (
        attach(lines.rows.filter("line_text <> ''"), files_df, FILE_KEY)
        .filter("line_no > header_line")
        .withColumn("fields", split_record(col("line_text")))
        .withColumn("is_record", expr("(array_size(fields) = width) IS TRUE"))
    )


def parse_lines(lines: CsvLines, layout: Layout) -> DataFrame:
    """Parse non-empty data lines into the layout's columns and a `reason` (null if accepted)."""
    positions = [
        array_position("header", field.header).cast("int") - 1
        for field in layout.fields
    ]
    missing_headers = array_except(
        lit([field.header for field in layout.required]), "header"
    )
    file_columns = [
        array(*positions).alias("places"),
        array_size(missing_headers).eqNullSafe(0).alias("complete"),
        *(
            name
            for name in ("date_format", "has_header")
            if name in lines.files.columns
        ),
    ]
    raw_values = [
        unquote(expr(f"get(fields, places[{i}])")) for i in range(len(positions))
    ]
    return (
        split_lines(lines, *file_columns)
        .withColumns(
            {
                _raw_column_name(field.column): raw
                for field, raw in zip(layout.fields, raw_values)
            }
        )
        .withColumns({field.column: _value(field, layout) for field in layout.fields})
        .select(
            *LINE_COLUMNS,
            *layout.headers,
            _get_rejection_reason(lines, layout).alias("reason"),
        )
    )


def _raw_column_name(column: str) -> str:
    return f"raw_{column}"


def _get_nullable_text(column: str, layout: Layout) -> Column:
    return null_if_missing(col(_raw_column_name(column)), layout.null_words)


def _value(field: Field, layout: Layout) -> Column:
    text = _get_nullable_text(field.column, layout)
    if field.column == DATE_COLUMN and layout.date_formats:
        candidates = _parse_date_candidates(text, layout).items()
        return coalesce(
            *(when(col("date_format") == fmt, ts) for fmt, ts in candidates)
        )
    return field.parse(text) if field.parse else text


def _parse_date_candidates(text: Column, layout: Layout) -> dict[str, Column]:
    return {
        fmt: parse_timestamp(text, [DateFormat.of(fmt)]) for fmt in layout.date_formats
    }


def _get_rejection_reason(lines: CsvLines, layout: Layout) -> Column:
    reason = when(~col("complete") & layout.strict, "missing_column")
    if "has_header" in lines.files.columns:
        reason = reason.when(~col("has_header"), "no_header")
    reason = reason.when(~col("is_record"), "bad_record")
    for column, label in layout.rejections.items():
        reason = reason.when(
            isnull(column) & _get_nullable_text(column, layout).isNotNull(), label
        )
    return reason


def load_export(
    lines: CsvLines,
    layout: Layout,
    *,
    check_columns: bool = False,
    keep_extras: bool = False,
) -> LoadResult:
    """Parse an export into an intermediate table, resolving columns from each file's header.

    Args:
        check_columns: Raise `InputError` if a required column is missing from every file.
        keep_extras: Also return undeclared columns as strings. Lines from files that appear to
            have no header are then rejected as `no_header`.
    """
    if check_columns:
        required = [field.header for field in layout.required]
        headers_df = lines.files.withColumn(
            "header", array_intersect("header", lit(required))
        )
        _validate_required_columns(layout, required, collect_header_names(headers_df))
    if keep_extras:
        lines = lines._replace(
            files=lines.files.withColumn("has_header", _has_header(layout))
        )
        layout = layout.with_extras(
            filter(None, collect_header_names(lines.files.filter("has_header")))
        )
    lines = _detect_date_formats(lines, layout)

    parsed_df = scratch_table(
        _clear_accepted_line_text(parse_lines(lines, layout)), "parsed"
    )
    accepted_df = parsed_df.filter("reason IS NULL").select(
        "file_name", "line_no", *layout.headers
    )
    if layout.order_column:
        accepted_df = with_row_number(
            accepted_df, ["file_name", "line_no"], layout.order_column
        )
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS)
    return LoadResult(layout, accepted_df.drop("line_no"), rejected_df, lines.files)


def store_export(lines: CsvLines, layout: Layout, path: str) -> LoadResult:
    """Parse an export and write it directly to the table at `path` using `write_by_outcome`.

    Exports with dates are also partitioned by `ship_month` so `filter_period` can prune partitions.
    """
    if layout.order_column:
        load = load_export(lines, layout)
        parsed_df = load.accepted.unionByName(load.rejected, allowMissingColumns=True)
        files_df = load.files
        columns = load.accepted.columns
    else:
        lines = _detect_date_formats(lines, layout)
        parsed_df = parse_lines(lines, layout).drop("folder")
        files_df = lines.files
        columns = ["file_name", *layout.headers]
    partition_columns = [MONTH_COLUMN] if DATE_COLUMN in columns else []
    if partition_columns:
        month = when(isnull("reason"), ship_month()).otherwise(UNDATED_MONTH)
        parsed_df = parsed_df.withColumn(MONTH_COLUMN, month)
    accepted_df, rejected_df = write_by_outcome(parsed_df, path, *partition_columns)
    return LoadResult(
        layout, accepted_df.select(*columns, *partition_columns), rejected_df, files_df
    )


def write_by_outcome(
    parsed_df: DataFrame, path: str, *split_by: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the table at `path` with parsed lines and read back accepted and rejected rows.

    A single write produces both the `outcome=accepted` and `outcome=rejected` partitions.
    """
    outcome = expr("IF(reason IS NULL, 'accepted', 'rejected')")
    output_df = _clear_accepted_line_text(parsed_df).withColumn("outcome", outcome)
    if split_by:
        # Group adjacent input splits to limit the small files caused by late-arriving rows, while
        # still spreading a skewed partition value across many tasks.
        num_partitions = int(
            output_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        split_group = floor(spark_partition_id() / SPLITS_PER_FILE)
        output_df = output_df.repartition(num_partitions, *split_by, split_group)
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", ["outcome", *split_by])
    stored_df = parsed_df.sparkSession.read.schema(output_df.schema).parquet(path)
    rejected_df = stored_df.filter("outcome = 'rejected'").select(*REJECTED_COLUMNS)
    return accepted_rows(stored_df), rejected_df


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the accepted rows of a `write_by_outcome` table, or any other table unchanged."""
    if not {"outcome", *REJECTED_COLUMNS} <= set(df.columns):
        return df
    return df.filter("outcome = 'accepted'").drop("outcome", "reason", "line_text")


def _clear_accepted_line_text(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "line_text", expr("IF(reason IS NULL, NULL, line_text)")
    )


def collect_header_names(files: DataFrame) -> list[str]:
    """Collect the distinct column names from the headers of `files`.

    Raises:
        InputError: If there are more than `MAX_COLUMNS` distinct names.
    """
    name_rows = (
        files.select(explode("header")).distinct().limit(MAX_COLUMNS + 1).collect()
    )
    if len(name_rows) > MAX_COLUMNS:
        raise InputError(
            f"The files name over {MAX_COLUMNS} columns. Do they all have a header?"
        )
    return [name for (name,) in name_rows]


def _has_header(layout: Layout) -> Column:
    """Detect a header by a known name or, if the layout has none, by having no numbers or dates."""
    if known_headers := [*layout.headers.values(), *layout.familiar_headers]:
        return arrays_overlap("header", lit(known_headers)).eqNullSafe(True)
    return forall(
        "header", lambda name: ~name.rlike(r"\A[-+]?\d[\d .:/-]*\z")
    ).eqNullSafe(True)


def _detect_date_formats(lines: CsvLines, layout: Layout) -> CsvLines:
    """Select the candidate `date_format` that parses the most dates per file, the first on ties."""
    if not layout.date_formats:
        return lines
    date_layout = replace(
        layout,
        fields=(Field(layout.headers[DATE_COLUMN], "text"),),
        rejections={},
        date_formats=(),
    )
    dates_df = parse_lines(lines, date_layout).selectExpr(
        *FILE_KEY, "IF(reason IS NULL, text, NULL) AS text"
    )
    match_counts = [
        F.sum(when(ts.isNotNull(), col("count")).otherwise(0))
        for ts in _parse_date_candidates(col("text"), layout).values()
    ]
    counts_df = (
        dates_df.groupBy(*dates_df.columns)
        .count()
        .groupBy(*FILE_KEY)
        .agg(array(*match_counts).alias("read"))
    )
    best_index = coalesce(expr("INT(array_position(read, array_max(read)))"), lit(1))
    format_columns = {
        "date_format": element_at(
            lit(list(dict.fromkeys(layout.date_formats))), best_index
        ),
        "dates_read": coalesce(array_max("read"), lit(0)),
    }
    files_df = lines.files.join(counts_df, list(FILE_KEY), "left").withColumns(
        format_columns
    )
    return lines._replace(files=checkpoint(files_df))


def read_input(
    spark: SparkSession,
    path: str,
    layout: Layout,
    output_dir: str,
    *,
    keep_extras: bool = False,
) -> tuple[DataFrame, Layout]:
    """Read a job's input from a typed Parquet table or any source that `read_lines` supports.

    For CSV input, rejected lines are written by `write_quarantine`, and the returned layout
    includes the headers of any extra columns.

    Raises:
        InputError: If the input does not exist or is missing a required column.
    """
    if is_parquet(spark, path) and filesystem.exists(spark, path):
        df = accepted_rows(spark.read.parquet(path))
        if not set(LINE_COLUMNS) <= set(df.columns):
            required = [field.column for field in layout.required] + [
                layout.order_column
            ]
            _validate_required_columns(layout, filter(None, required), df.columns)
            return df, layout
    lines = read_lines(spark, path, layout.name)
    load = load_export(lines, layout, check_columns=True, keep_extras=keep_extras)
    write_quarantine(load, output_dir)
    return load.accepted.drop("file_name"), load.layout


def write_quarantine(load: LoadResult, output_dir: str) -> DataFrame:
    """Overwrite `quarantine/<layout name>` with the rejected lines and read it back.

    If the layout lists date formats, each file's format is written to `date_formats/<layout name>`.
    """
    if load.layout.date_formats:
        formats_df = load.files.select("file_name", "date_format", "dates_read")
        write_table(formats_df, f"{output_dir}/date_formats/{load.layout.name}")
    path = f"{output_dir}/quarantine/{load.layout.name}"
    quarantine_df = write_table(load.rejected, path)
    if log.isEnabledFor(logging.INFO) and (rejected_count := quarantine_df.count()):
        log.info(
            "Rejected %s lines: %d, listed in %s",
            load.layout.name,
            rejected_count,
            path,
        )
    return quarantine_df


def _validate_required_columns(
    layout: Layout, required: Iterable[str], present: Collection[str]
) -> None:
    if missing := [name for name in required if name not in present]:
        raise InputError(
            f"The {layout.name} input lacks required columns: {', '.join(missing)}."
        )
