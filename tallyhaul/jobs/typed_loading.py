"""Load folders of CSV files that have no declared schema, inferring column types across files."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, inline, lit, struct, when

from tallyhaul.errors import InputError
from tallyhaul.functions.csv_text import NULL_WORDS
from tallyhaul.functions.literals import literal_table
from tallyhaul.session import run_concurrently
from tallyhaul.sources.exports import (
    collect_header_names,
    parse_lines,
    write_by_outcome,
)
from tallyhaul.sources.inference import (
    STRING_TYPE,
    parse_as_type,
    count_value_types,
    elect_type,
)
from tallyhaul.sources.layouts import Layout
from tallyhaul.sources.lines import find_csv_folders, read_lines
from tallyhaul.sources.tables import write_table

MIN_TYPE_MATCH_RATIO = 0.95

SQL_TYPES = {
    "bigint": "LONG",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP_NTZ",
    STRING_TYPE: "STRING",
}

# Metadata columns of a typed table. CSV headers that collide with these are renamed.
RESERVED_COLUMNS = ("file_name", "line_no", "line_text", "reason", "outcome", "misfits")

_CAST_FAILURES_TYPE = (
    "ARRAY<STRUCT<column_name: STRING, column_type: STRING, string_value: STRING>>"
)


class TypedColumn(NamedTuple):
    """A CSV header with its output column `name`, inferred `type` and non-null value count.

    The name equals the header unless the header is empty, reserved or a case-insensitive duplicate.
    """

    header: str
    name: str
    type: str
    values: int


@dataclass(frozen=True)
class TypedLoadResult:
    """The outputs written for one folder.

    Attributes:
        rows: `file_name`, `line_no`, and one typed column for each of the `columns`.
        rejected_values: The location, column and raw text of each value nulled by a failed cast.
        malformed_lines: `file_name`, `line_no`, `reason` and the raw `line_text`.
    """

    folder: str
    columns: list[TypedColumn]
    rows: DataFrame
    rejected_values: DataFrame
    malformed_lines: DataFrame

    def values(self) -> DataFrame:
        """Unpivot to one row per non-null value, in its inferred type or as text if `rejected`."""
        fields = (
            f"{type_name}_value: {sql_type}"
            for type_name, sql_type in SQL_TYPES.items()
        )
        cells_type = f"ARRAY<STRUCT<column_name: STRING, column_type: STRING, {', '.join(fields)}>>"

        def build_cell(value: Column, column: TypedColumn) -> Column:
            typed_values = (
                value if dtype == column.type else lit(None) for dtype in SQL_TYPES
            )
            cell = struct(lit(column.header), lit(column.type), *typed_values)
            return array(when(value.isNotNull(), cell)).cast(cells_type)[0]

        indexed_df = self.rows.toDF(
            "file_name", "line_no", *map(str, range(len(self.columns)))
        )
        cells = array(
            *(build_cell(F.col(str(i)), col) for i, col in enumerate(self.columns))
        )
        valid_df = indexed_df.select(
            "file_name", "line_no", inline(cells.cast(cells_type))
        )
        valid_df = valid_df.filter("column_name IS NOT NULL").withColumn(
            "rejected", lit(False)
        )
        rejected_df = self.rejected_values.withColumn("rejected", lit(True))
        combined_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
        return combined_df.select(lit(self.folder).alias("folder"), "*")


def run_schema_inference_job(
    spark: SparkSession,
    path: str,
    output_dir: str,
    required_share: float = MIN_TYPE_MATCH_RATIO,
    null_words: Sequence[str] = NULL_WORDS,
) -> list[TypedLoadResult]:
    """Union the CSV files at or below `path` into one typed table per folder.

    `path` may also be a landing table. Columns are matched by exact name and are null for files
    that lack them. A column's inferred type must fit at least `required_share` of its values across
    the folder. Values that fail the cast are set to null and quarantined, but their rows are kept.
    With a `required_share` of 1, no values are rejected.

    Each folder overwrites `typed/folder=<name>` in `output_dir`, which contains `columns`,
    `rejected_values`, and `table` (partitioned by `outcome`).

    Raises:
        InputError: If there is no CSV file at or below `path`.
    """
    folders = find_csv_folders(spark, path)
    if not folders:
        raise InputError(f"There is no CSV file in or below {path}.")
    load = partial(_load_folder, spark, output_dir, required_share, tuple(null_words))
    return run_concurrently(
        spark, *(partial(load, *folder) for folder in folders.items())
    )


def _load_folder(
    spark: SparkSession,
    output_dir: str,
    required_share: float,
    null_words: tuple[str, ...],
    folder: str,
    path: str,
) -> TypedLoadResult:
    lines = read_lines(spark, path, folder)
    layout = Layout(folder, (), null_words=null_words).with_extras(
        collect_header_names(lines.files)
    )
    raw_df = parse_lines(lines, layout)
    type_counts = count_value_types(
        raw_df.filter("reason IS NULL").select(*layout.headers)
    )
    headers = layout.headers.values()
    columns = [
        TypedColumn(header, name, elect_type(counts, required_share), counts.total())
        for header, name, counts in zip(
            headers, _resolve_column_names(headers), type_counts
        )
    ]

    typed_cols, failure_cols = [], []
    for raw_col, column in zip(map(F.col, layout.headers), columns):
        value = parse_as_type(raw_col, column.type)
        typed_cols.append(value.alias(column.name))
        cast_failure = struct(
            lit(column.header), lit(column.type), raw_col.alias("text")
        )
        failure_cols.append(when(raw_col.isNotNull() & value.isNull(), cast_failure))
    failures = array_compact(array(*failure_cols).cast(_CAST_FAILURES_TYPE)).alias(
        "misfits"
    )
    parsed_df = raw_df.select(
        "file_name", "line_no", *typed_cols, failures, "reason", "line_text"
    )

    target_dir = f"{output_dir}/typed/folder={quote(folder, safe='')}"
    valid_df, malformed_df = write_by_outcome(parsed_df, f"{target_dir}/table")
    rejected_df = valid_df.select("file_name", "line_no", inline("misfits"))
    columns_schema = "header STRING, name STRING, type STRING, values LONG"
    write_table(literal_table(spark, columns, columns_schema), f"{target_dir}/columns")
    rejected_df = write_table(rejected_df, f"{target_dir}/rejected_values")
    return TypedLoadResult(
        folder, columns, valid_df.drop("misfits"), rejected_df, malformed_df
    )


def _resolve_column_names(headers: Iterable[str]) -> Iterator[str]:
    headers = list(headers)
    used_names = {"", *RESERVED_COLUMNS}
    source_names = {header.lower() for header in headers}
    for header in headers:
        suffixed = (f"{header}_{suffix}" for suffix in count(2))
        choices = chain(
            [header], (name for name in suffixed if name.lower() not in source_names)
        )
        name = next(name for name in choices if name.lower() not in used_names)
        used_names.add(name.lower())
        yield name
