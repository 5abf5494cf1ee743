"""Sorting, row numbering and deduplication without a single-partition sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhaul.workspace import checkpoint


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` globally, with no guaranteed order among ties.

    The source partition ID is used as a tiebreaker, which lets the sort split a skewed value
    across many tasks and gives the same split if a failed task is retried.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_origin").drop("_origin")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Sort `df` and add consecutive row numbers starting at 1.

    `materialize` persists the sorted rows. With the default, the result is ordered by row number
    across and within partitions. Only one summary row per partition is collected to the driver.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_rows(df, order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.select(expr(f"_id + {offset_sql}").alias(output_col), *df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by` ascending with nulls first."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by` ascending with nulls first."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregate reduces hot keys map-side, before the shuffle.
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
