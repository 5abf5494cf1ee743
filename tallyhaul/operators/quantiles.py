"""Exact, linearly interpolated quantiles of columns too large to sort in a single task.

Spark's `percentile` merges every distinct value in one task. This module instead builds a
histogram and repeatedly splits only the buckets that contain a target rank, until each holds one
distinct value. Each pass narrows a bucket by a factor of about 4,000 and shuffles only counts.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lead,
    map_from_entries,
    row_number,
    struct,
)

from tallyhaul.operators.joins import attach
from tallyhaul.workspace import scratch_table

QUARTILES = (Fraction(1, 4), Fraction(3, 4))
TERTILES = (Fraction(1, 3), Fraction(2, 3))

CELL_SPLITS = 4096

# Running quantiles count every bucket once per period, so they use fewer splits per pass.
RUNNING_SPLITS = 256

# Groups up to this size are sorted directly, each within a single task.
SORTABLE_GROUP_ROWS = 250_000

# Log-scale buckets about 1% wide, so the first pass does not need to know the value range.
_MAGNITUDE_CELL = ("signum(value)", "floor(least(log2(abs(value)), 1025) * 64)")


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class Distribution:
    """Exact order statistics of a numeric column, excluding null and NaN.

    Split buckets are cached, so later queries need fewer passes over the data, often none.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._values = rows.select(col(column).cast("double").alias("value")).dropna()
        self._cells = sorted(self._count(self._values, _MAGNITUDE_CELL))
        self.count = sum(bucket.size for bucket in self._cells)

    def quantiles(
        self, probabilities: Iterable[Fraction], ranks: range | None = None
    ) -> list[float | None]:
        """Return the quantiles of all values, or only of those at the zero-based `ranks`."""
        ranks = range(self.count) if ranks is None else ranks
        if not ranks:
            return [None for _ in probabilities]
        positions = [ranks.start + (len(ranks) - 1) * p for p in probabilities]
        values = self._values_at(
            {*map(math.floor, positions), *map(math.ceil, positions)}
        )
        return [
            _interpolate(
                values[math.floor(pos)], values[math.ceil(pos)], float(pos % 1)
            )
            for pos in positions
        ]

    def ranks_between(self, low: float, high: float) -> range:
        """Return the ranks of the values between `low` and `high`, inclusive."""
        while to_split := [
            b for b in self._cells if b.low < low <= b.high or b.low <= high < b.high
        ]:
            self._split(to_split)
        count_below = sum(bucket.size for bucket in self._cells if bucket.high < low)
        count_above = sum(bucket.size for bucket in self._cells if bucket.low > high)
        return range(count_below, self.count - count_above)

    def _values_at(self, ranks: set[int]) -> dict[int, float]:
        while True:
            cum_counts = list(accumulate(bucket.size for bucket in self._cells))
            bucket_by_rank = {
                rank: self._cells[bisect_right(cum_counts, rank)] for rank in ranks
            }
            to_split = sorted({b for b in bucket_by_rank.values() if b.low < b.high})
            if not to_split:
                return {rank: bucket.low for rank, bucket in bucket_by_rank.items()}
            self._split(to_split)

    def _split(self, buckets: list[_Bucket]) -> None:
        sub_buckets = self._count(
            _filter_to_buckets(self._values, buckets),
            ("low", *_sub_bucket_keys(CELL_SPLITS)),
        )
        self._cells = sorted({*self._cells}.difference(buckets).union(sub_buckets))

    @staticmethod
    def _count(values: DataFrame, cell: Sequence[str]) -> list[_Bucket]:
        counts = values.groupBy(*map(expr, cell)).agg(*bucket_aggregates())
        return [_Bucket(*row[len(cell) :]) for row in counts.collect()]


def running_quantiles(
    rows: DataFrame,
    column: str,
    period_col: str,
    cutoffs: Sequence,
    probabilities: Sequence[Fraction],
) -> dict[object, list[float | None]]:
    """Return, for each cutoff, the quantiles of the non-null values with `period_col` <= cutoff.

    Buckets are counted per period, so all cutoffs share each pass without duplicating rows.
    `period_col` should have low cardinality, such as a month column.
    """
    values = rows.select(
        col(column).cast("double").alias("value"), col(period_col).alias("stamp")
    )
    values = values.dropna()

    def count_by_period(df: DataFrame, keys: Sequence[str]) -> dict[_Bucket, dict]:
        partials = df.groupBy("stamp", struct(*map(expr, keys)).alias("key")).agg(
            *bucket_aggregates()
        )
        by_period = map_from_entries(collect_list(struct("stamp", "size")))
        buckets = partials.groupBy("key").agg(
            F.min("low"), F.max("high"), F.sum("size"), by_period
        )
        return {_Bucket(*row[1:-1]): row[-1] for row in buckets.collect()}

    def locate_quantiles(cutoff: object) -> list[tuple[_Bucket, _Bucket, float]]:
        sizes = (
            sum(n for period, n in histogram[b].items() if period <= cutoff)
            for b in buckets
        )
        cum_counts = list(accumulate(sizes))
        positions = (
            [(cum_counts[-1] - 1) * p for p in probabilities] if any(cum_counts) else []
        )
        return [
            (
                *(
                    buckets[bisect_right(cum_counts, fn(pos))]
                    for fn in (math.floor, math.ceil)
                ),
                pos % 1,
            )
            for pos in positions
        ]

    histogram = count_by_period(values, _MAGNITUDE_CELL)
    while True:
        buckets = sorted(histogram)
        locations_by_cutoff = {cutoff: locate_quantiles(cutoff) for cutoff in cutoffs}
        targets = {
            b for locs in locations_by_cutoff.values() for loc in locs for b in loc[:2]
        }
        if not (
            to_split := sorted(bucket for bucket in targets if bucket.low < bucket.high)
        ):
            break
        histogram = {
            bucket: histogram[bucket] for bucket in histogram.keys() - to_split
        }
        histogram |= count_by_period(
            _filter_to_buckets(values, to_split),
            ("low", *_sub_bucket_keys(RUNNING_SPLITS, RUNNING_SPLITS)),
        )
    return {
        cutoff: [
            _interpolate(lower.low, upper.low, float(weight))
            for lower, upper, weight in locs
        ]
        or [None] * len(probabilities)
        for cutoff, locs in locations_by_cutoff.items()
    }


def _filter_to_buckets(values: DataFrame, buckets: Sequence[_Bucket]) -> DataFrame:
    """Filter to values within `buckets` and add the matching bucket's `low`, `high` and `size`."""
    predicates = [f"value BETWEEN {low!r}D AND {high!r}D" for low, high, _ in buckets]
    when_clauses = " ".join(
        f"WHEN {predicate} THEN struct({low!r}D AS low, {high!r}D AS high, {size}L AS size)"
        for predicate, (low, high, size) in zip(predicates, buckets)
    )
    bucketed = values.filter(" OR ".join(predicates)).selectExpr(
        "*", f"CASE {when_clauses} END AS cell"
    )
    return bucketed.select(*values.columns, "cell.*")


def _interpolate(low: float, high: float, share: float) -> float:
    return low if low == high else low + (high - low) * share


def _sub_bucket_keys(size_threshold: int, splits: int = CELL_SPLITS) -> tuple[str, str]:
    """Return keys that split a bucket (`low`, `high`, `size`) by value if small, else equal widths.

    The min and max get their own buckets, so every split makes progress, even with infinite bounds.
    """
    return (
        f"IF(size <= {size_threshold} OR value = low OR value = high, value, NULL)",
        f"floor(nanvl(try_divide(DOUBLE(value - low), DOUBLE(high - low)), 0) * {splits})",
    )


def bucket_aggregates() -> list[Column]:
    """Return the aggregate expressions for a bucket's `low`, `high` and `size`."""
    return [
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("count(*) AS size"),
    ]


def group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with `value_count` and a quantile column per named probability.

    Rows with a null key, or a null or NaN value, are excluded. Decimal input gives decimal output.
    """
    small_rows, large_groups = _quantiles_by_group_size(
        _values(rows, keys, column), keys, probabilities
    )
    small_groups = small_rows.filter("below = 0").select(
        *keys, "value_count", *probabilities
    )
    return (
        small_groups if large_groups is None else small_groups.unionByName(large_groups)
    )


def with_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Add the `group_quantiles` results to each row, dropping the rows that it excludes."""
    values = _values(rows, keys, column)
    enriched, large_groups = _quantiles_by_group_size(values, keys, probabilities)
    if large_groups is not None:
        large_rows = attach(values, large_groups, keys, "inner")
        enriched = enriched.unionByName(large_rows, allowMissingColumns=True)
    return enriched.select(*rows.columns, "value_count", *probabilities)


class _QuantilePosition:
    """SQL expressions for a quantile's position in `value_count` values, in integer arithmetic."""

    def __init__(self, probability: Fraction):
        numerator = f"(value_count - 1) * {probability.numerator}"
        denominator = probability.denominator
        self.lower_rank = f"({numerator}) DIV {denominator}"
        self.upper_rank = f"({numerator} + {denominator - 1}) DIV {denominator}"
        self._remainder = f"INT(({numerator}) % {denominator})"
        self._parts = denominator

    def between(self, lower: str, upper: str) -> str:
        """Return SQL that interpolates between the value at the lower rank and the next value."""
        interpolated = (
            f"{lower} + ({upper} - {lower}) * {self._remainder} / {self._parts}"
        )
        return (
            f"IF({self._remainder} = 0 OR {lower} = {upper}, {lower}, {interpolated})"
        )


def _values(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return rows.dropna(subset=[*keys, column]).withColumn("value", col(column))


def _quantiles_by_group_size(
    values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, Fraction]
) -> tuple[DataFrame, DataFrame | None]:
    """Return per-row quantiles for small groups and per-group quantiles for large ones, if any."""
    positions = {name: _QuantilePosition(p) for name, p in probabilities.items()}
    groups = values.groupBy(*keys).agg(*bucket_aggregates())
    large_groups = scratch_table(
        groups.filter(col("size") > SORTABLE_GROUP_ROWS), "large-groups"
    )
    if large_groups.isEmpty():
        return _quantiles_by_sorting(values, keys, positions), None
    small_rows = attach(values, large_groups.select(*keys, "size"), keys).filter(
        "size IS NULL"
    )
    buckets = large_groups.selectExpr("*", "size AS value_count", "0L AS below")
    return _quantiles_by_sorting(small_rows, keys, positions), quantiles_from_buckets(
        values, buckets, keys, probabilities
    )


def _quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], places: Mapping[str, _QuantilePosition]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile_expr(pos: _QuantilePosition) -> Column:
        at_rank = (
            f"IF(below = {pos.lower_rank}, {pos.between('value', 'next_value')}, NULL)"
        )
        return F.max(expr(at_rank)).over(full_window)

    ranked = values.withColumns(
        {
            "value_count": count("*").over(full_window),
            "below": row_number().over(ordered_window) - 1,
            "next_value": lead("value").over(ordered_window),
        }
    )
    return ranked.withColumns(
        {name: quantile_expr(pos) for name, pos in places.items()}
    )


def quantiles_from_buckets(
    values: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute `group_quantiles` of `value` from buckets that split each group into ordered ranges.

    Besides the `bucket_aggregates`, each bucket has its group's `value_count` and the number of
    values `below` it. `values` is scanned only while a target rank falls in a bucket with more
    than one distinct value.
    """
    positions = {name: _QuantilePosition(p) for name, p in probabilities.items()}

    def has_rank(rank: str) -> str:
        return f"(below <= {rank} AND {rank} < below + size)"

    def quantile_expr(pos: _QuantilePosition) -> Column:
        ranks = (pos.lower_rank, pos.upper_rank)
        return expr(
            pos.between(*(f"max(IF({has_rank(rank)}, low, NULL))" for rank in ranks))
        )

    is_target = " OR ".join(
        f"{has_rank(pos.lower_rank)} OR {has_rank(pos.upper_rank)}"
        for pos in positions.values()
    )
    buckets = scratch_table(buckets.filter(is_target), "quantile-cells")
    while not (to_split := buckets.filter("low < high")).isEmpty():
        sub_buckets = _split_buckets(values, to_split, keys).filter(is_target)
        buckets = scratch_table(
            buckets.filter("low = high").unionByName(sub_buckets), "quantile-cells"
        )
    return buckets.groupBy(*keys, "value_count").agg(
        *(quantile_expr(pos).alias(name) for name, pos in positions.items())
    )


def _split_buckets(
    values: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Each group has at most one bucket to split per target rank.
    buckets_by_group = buckets.groupBy(*keys, "value_count").agg(
        expr("collect_list(struct(low, high, size, below)) AS cells")
    )
    running_size = F.sum("size").over(Window.partitionBy(*keys, "below").orderBy("low"))
    return (
        attach(values, buckets_by_group, keys, "inner")
        .selectExpr(*keys, "value_count", "value", "inline(cells)")
        .filter("value BETWEEN low AND high")
        .groupBy(
            *keys,
            "value_count",
            "below",
            *map(expr, _sub_bucket_keys(SORTABLE_GROUP_ROWS)),
        )
        .agg(*bucket_aggregates())
        .withColumn("below", col("below") + running_size - col("size"))
        .select(*buckets.columns)
    )
