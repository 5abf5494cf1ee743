"""Schema inference for string columns, based on all values rather than a sample.

Each value is classified as the narrowest type it parses as. Counts are aggregated across tasks and
files, and each column gets the narrowest type that covers enough of its values: integers widen to
doubles, and any type widens to string. A number with a leading zero, such as a bill of lading
number, forces its column to string.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhaul.errors import InputError
from tallyhaul.functions import csv_text

Parsers = Mapping[str, Callable[[Column], Column]]

# Parsers for the value formats used in the exports, narrowest type first.
EXPORT_TYPE_PARSERS: Parsers = {
    "bigint": csv_text.parse_integer,
    "double": csv_text.parse_number,
    "timestamp": csv_text.parse_timestamp,
}

# Files from other tools may also contain scientific notation, ISO timestamps and booleans.
COMMON_TYPE_PARSERS: Parsers = {
    **EXPORT_TYPE_PARSERS,
    "double": csv_text.parse_float,
    "timestamp": lambda text: csv_text.parse_timestamp(
        text, csv_text.COMMON_DATE_FORMATS
    ),
    "boolean": csv_text.parse_boolean,
}

STRING_TYPE = "string"
_CODE_TYPE = "code"
_COMPATIBLE_TYPES = {"double": ("bigint",)}


def count_value_types(
    df: DataFrame, parsers: Parsers = EXPORT_TYPE_PARSERS
) -> list[Counter]:
    """Count each column's non-null values by inferred type, in a single pass."""
    type_counts = [Counter() for _ in df.columns]
    value = col("value")
    candidates = (
        when(parse(value).isNotNull(), dtype) for dtype, parse in parsers.items()
    )
    value_type = coalesce(
        when(csv_text.matches_fully(value, r"0\d+"), _CODE_TYPE),
        *candidates,
        lit(STRING_TYPE),
    )
    values_df = df.selectExpr(
        "posexplode(CAST(array(*) AS ARRAY<STRING>)) AS (place, value)"
    )
    for position, dtype, count in (
        values_df.dropna().groupBy("place", value_type).count().collect()
    ):
        type_counts[position][dtype] = count
    return type_counts


def elect_type(votes: Counter, required_share: float = 1) -> str:
    """Return the type covering at least `required_share` of the values, falling back to string.

    A single decimal among integers widens the column to double, so no number is a type mismatch.
    """
    if not 0.5 < required_share <= 1:
        raise InputError("The required share must be above 0.5 and at most 1.")
    threshold = Fraction(str(required_share)) * votes.total()
    if not votes[_CODE_TYPE]:
        for dtype in sorted(+votes, key=lambda dtype: dtype not in _COMPATIBLE_TYPES):
            if (
                sum(votes[name] for name in (dtype, *_COMPATIBLE_TYPES.get(dtype, ())))
                >= threshold
            ):
                return dtype
    return STRING_TYPE


def parse_as_type(
    text: Column, dtype: str, parsers: Parsers = EXPORT_TYPE_PARSERS
) -> Column:
    """Parse a string column as `dtype`, returning null for unparseable values."""
    return text if dtype == STRING_TYPE else parsers[dtype](text)


def with_inferred_types(
    df: DataFrame, parsers: Parsers = EXPORT_TYPE_PARSERS, exclude: Sequence[str] = ()
) -> DataFrame:
    """Convert each column not in `exclude` to the narrowest type that fits all of its values."""
    aliased_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    target_columns = [
        alias
        for alias, name in zip(aliased_df.columns, df.columns)
        if name not in exclude
    ]
    dtypes = map(
        elect_type, count_value_types(aliased_df.select(*target_columns), parsers)
    )
    typed_columns = {
        name: parse_as_type(col(name), dtype, parsers)
        for name, dtype in zip(target_columns, dtypes)
    }
    return aliased_df.withColumns(typed_columns).toDF(*df.columns)
