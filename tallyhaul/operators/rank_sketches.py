"""Exact quantiles of a growing table in a single pass, using stored KLL sketches.

Sketches are mergeable, so each group's sketch can be updated incrementally without rereading older
rows. The sketch gives a lower and upper bound (a bracket) for the value at each target rank. One
pass then counts each distinct value inside the brackets and groups the rest into a few buckets,
which is enough to compute the exact quantile.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)

SKETCH_SIZE = 4096

# Fraction of the values a bracket covers on each side: four times the sketch's rank error.
MARGIN = 0.003

# Number of equal-width bands per bracket, so that no single task has to sort a whole bracket.
BANDS = 1024
_BANDS_WITH_GAP = BANDS + 2


def build_sketches(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one KLL `sketch` of the `value` column per group."""
    sketch = kll_sketch_agg_double(col("value").cast("double"), SKETCH_SIZE)
    return values.groupBy(*keys).agg(sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `sketches` into one `sketch` per group."""
    merged = kll_merge_agg_double("sketch", SKETCH_SIZE)
    return sketches.groupBy(*keys).agg(merged.alias("sketch"))


def brackets(probabilities: Iterable[Fraction], margin: float = MARGIN) -> Column:
    """Estimate `low` and `high` bounds from `sketch` for each of the ascending `probabilities`.

    The bounds are infinite if the group is too small for the margin to span a few ranks.
    """
    is_large = kll_sketch_get_n_double("sketch") * margin >= 4

    def bound(p: float, fallback: str) -> Column:
        estimate = kll_sketch_get_quantile_double("sketch", lit(min(max(p, 0.0), 1.0)))
        return when(is_large & (0 < p < 1), estimate).otherwise(float(fallback))

    bounds = (
        (bound(p - margin, "-inf"), bound(p + margin, "inf"))
        for p in map(float, probabilities)
    )
    return array(
        *(struct(low.alias("low"), high.alias("high")) for low, high in bounds)
    )


def bucket_keys(count: int) -> list[Column]:
    """Return grouping keys that bucket each `value` by its position among `count` `brackets`.

    Inside a bracket, each distinct value gets its own bucket. The first key, `band`, increases
    with the value.
    """
    cases = []
    for index in range(count):
        low, high = (f"brackets[{index}].{bound}" for bound in ("low", "high"))
        fraction = (
            f"coalesce(nanvl(try_divide(DOUBLE(value) - {low}, {high} - {low}), 0), 0)"
        )
        offset = index * _BANDS_WITH_GAP
        cases += [f"WHEN DOUBLE(value) < {low} THEN {offset}"]
        cases += [
            f"WHEN DOUBLE(value) <= {high} THEN {offset + 1} + floor({fraction} * {BANDS})"
        ]
    band = f"CASE {' '.join(cases)} ELSE {count * _BANDS_WITH_GAP} END"
    value_in_bracket = f"IF({band} % {_BANDS_WITH_GAP} > 0, value, NULL)"
    return [expr(band).alias("band"), expr(value_in_bracket).alias("own_value")]


def rank_buckets(partial_aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the buckets for `quantiles_from_buckets`.

    The input holds `bucket_aggregates` grouped by `bucket_keys` or at a finer grain.
    """
    buckets = partial_aggregates.groupBy(*keys, "band", "own_value").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("size").alias("size"),
    )

    def count_preceding(*partition: str, order: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*partition).orderBy(order)) - col(
            "size"
        )

    bands = buckets.groupBy(*keys, "band").agg(F.sum("size").alias("size"))
    bands = bands.select(
        *keys,
        "band",
        F.sum("size").over(Window.partitionBy(*keys)).alias("value_count"),
        count_preceding(*keys, order="band").alias("below"),
    )
    count_below = col("below") + count_preceding(*keys, "band", order="low")
    ranked = buckets.join(bands, [*keys, "band"]).withColumn("below", count_below)
    return ranked.drop("band", "own_value")
