"""Helpers for building small test inputs and comparing results."""

import csv
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.sources.tables import SCHEMAS, get_table_path

# Columns that are rounded may differ by one unit in the last place between two computations.
COLUMN_TOLERANCES = {
    "p_value": 1e-6,
    "q_value": 1e-6,
    "slope": 1e-8,
    "intercept": 1e-8,
    "r_squared": 1e-8,
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts, coercing dates, timestamps and decimals."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def coerce_value(value, data_type):
        if value is None:
            return None
        if pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(str(value))
        if pa.types.is_date(data_type):
            return date.fromisoformat(str(value))
        return Decimal(str(value)) if pa.types.is_decimal(data_type) else value

    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    data = {
        c.name: [coerce_value(row.get(c.name), c.type) for row in records]
        for c in arrow_schema
    }
    return pa.table(data, schema=arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a table name in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_data_folder(folder: Path, tables: Mapping[str, list]) -> str:
    """Write every table in `SCHEMAS` as Parquet, leaving those missing from `tables` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Create text files with exactly the given content."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_report(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read a CSV report with Python's `csv` module and return its header and rows."""
    headers, rows = set(), []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def make_shipment(company, day, bill="B", **overrides) -> dict:
    """Build one row of the shipments table."""
    row = {"company": company, "date_generated": day, "bill_of_lading": bill}
    return {"loaded_at": day or "2023-01-01", **row, **overrides}


def make_daily_shipments(
    company: str, start: str, counts: Iterable[int], **overrides
) -> list[dict]:
    """Build shipment rows for consecutive days from `start`, with `counts` giving the rows per day."""
    start_date = date.fromisoformat(start)
    return [
        make_shipment(company, start_date + timedelta(offset), **overrides)
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]


def make_series_df(
    spark: SparkSession, start: str, series: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Build a shipments DataFrame from each company's daily counts, beginning at `start`."""
    rows = [
        row
        for name, counts in series.items()
        for row in make_daily_shipments(name, start, counts)
    ]
    return frame(spark, "shipments", rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def collect_by_key(df: DataFrame, key: str = "company") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def collect_scan_metrics(df: DataFrame) -> Counter:
    """Run the query and sum `numFiles` and `numOutputRows` across its file scans."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            for name in ("numFiles", "numOutputRows"):
                totals[name] += node.metrics().apply(name).value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return totals


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is filled on exit with the task metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    attempts = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    stages += (stage for stage in attempts if stage.numCompleteTasks())


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def find_scans_below_shuffles(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of each file scan that is upstream of a shuffle."""
    stack = [(df._jdf.queryExecution().executedPlan().executedPlan(), False)]
    while stack:
        node, below_shuffle = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and below_shuffle:
            yield node.relation().location().rootPaths().toString()
        children = map(node.children().apply, range(node.children().size()))
        stack += (
            (child, below_shuffle or node_type == "ShuffleExchangeExec")
            for child in children
        )


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Make the final commit write fail and assert that the block raises `OSError`."""
    with patch.object(filesystem, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        yield


def make_store_spy(store_fn: Callable, captured_dfs: list[DataFrame]) -> Callable:
    """Wrap `store_fn` in a spy that appends each input DataFrame to `captured_dfs`."""

    def spy(df: DataFrame, *args, **kwargs):
        captured_dfs.append(df)
        return store_fn(df, *args, **kwargs)

    return spy


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(c.name, c.type) for c in actual_table.schema] == [
        (c.name, c.type) for c in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    tolerances = [
        1.01 * COLUMN_TOLERANCES.get(name, 1e-11) for name in actual_table.column_names
    ]
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        assert left == right or all(
            map(_is_close, left, right, tolerances)
        ), f"{left} != {right}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
