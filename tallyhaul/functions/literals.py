"""Small literal tables embedded in the query plan, so reading them needs no Python worker."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

_SQL_TYPES = {
    bool: "BOOLEAN",
    int: "INT",
    str: "STRING",
    date: "DATE",
    datetime: "TIMESTAMP_NTZ",
}


def literal_rows(
    rows: Iterable[Mapping[str, object]], schema: str | None = None
) -> Column:
    """Explode each input row into one row per literal row, without a join or shuffle.

    If `schema` is omitted, column types are inferred from the first literal row.
    """
    rows = list(rows)
    if schema is None:
        schema = ", ".join(
            f"{name} {_SQL_TYPES[type(value)]}" for name, value in rows[0].items()
        )
    return inline(
        from_json(lit(json.dumps(rows, default=str)), f"ARRAY<STRUCT<{schema}>>")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a summary, from rows computed on the driver."""
    column_names = StructType.fromDDL(schema).names
    generator = literal_rows((dict(zip(column_names, row)) for row in rows), schema)
    return spark.range(1, numPartitions=1).select(generator)
