"""Alternative hypothesis tests for the volume checks, and a multiple-testing correction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit, when

from tallyhaul.functions.dates import ship_date
from tallyhaul.functions.labels import SIGNIFICANCE_LEVEL
from tallyhaul.functions.significance import (
    normal_p_value,
    student_p_value,
    t_statistic,
)
from tallyhaul.operators.joins import attach
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.operators.periods import Alert, filter_period
from tallyhaul.workspace import checkpoint

# Number of consecutive p-values per window partition in the FDR correction.
P_VALUES_PER_BLOCK = 65_536


def build_sparse_pairs(shipments: DataFrame, alert: Alert, run_date: date) -> DataFrame:
    """Return previous and recent counts and charges for each company and `day_index` with data."""
    previous = alert.previous(run_date)
    recent = alert.recent(run_date)
    day_index = when(col("is_recent"), recent.day_index(ship_date())).otherwise(
        previous.day_index(ship_date())
    )
    measures = (
        "count(bill_of_lading) FILTER (WHERE NOT is_recent) AS previous_count",
        "count(bill_of_lading) FILTER (WHERE is_recent) AS recent_count",
        "coalesce(sum(charge) FILTER (WHERE NOT is_recent), 0) AS previous_charge",
        "coalesce(sum(charge) FILTER (WHERE is_recent), 0) AS recent_charge",
    )
    return (
        filter_period(shipments, previous, recent)
        .filter("company IS NOT NULL")
        .withColumn("is_recent", recent.holds())
        .groupBy("company", day_index.alias("day_index"))
        .agg(*map(expr, measures))
    )


def paired_t_test(
    pairs: DataFrame, keys: Sequence[str], previous: str, recent: str, size: int
) -> DataFrame:
    """Return both totals per group, with the `t_stat` and `p_value` of previous minus recent.

    Each group has `size` pairs; those missing from `pairs` are treated as (0, 0).
    """
    difference = f"({previous} - {recent})"
    group_stats = pairs.groupBy(*keys).agg(
        F.sum(previous).alias(previous),
        F.sum(recent).alias(recent),
        expr(
            f"{_squared_deviations(difference, size)} * {size} / {size - 1} AS variance"
        ),
    )
    return _with_t_test(group_stats, f"DOUBLE{difference}", size - 1)


def unpaired_t_test(
    pairs: DataFrame, keys: Sequence[str], previous: str, recent: str, size: int
) -> DataFrame:
    """Return both means and a pooled two-sample t-test per group, with `size` days per sample."""
    deviations = (
        f"{_squared_deviations(previous, size)} + {_squared_deviations(recent, size)}"
    )
    group_stats = pairs.groupBy(*keys).agg(
        expr(f"sum({previous}) / {size} AS previous_mean"),
        expr(f"sum({recent}) / {size} AS recent_mean"),
        expr(f"DOUBLE(sum({previous} - {recent})) AS difference"),
        expr(f"({deviations}) * {size} / {size - 1} AS variance"),
    )
    return _with_t_test(group_stats, "difference", 2 * size - 2).drop("difference")


def _squared_deviations(value: str, size: int) -> str:
    """Return SQL that sums squared deviations from the mean of `size` values, missing ones as 0.

    The expression adds two non-negative terms, so nearly constant values lose no precision, and
    constant values give exactly zero.
    """
    present_term = f"IF(min({value}) = max({value}), 0, var_pop({value}) * count(*))"
    missing_term = f"pow(sum({value}), 2) * ({size} - count(*)) / ({size} * count(*))"
    return f"({present_term} + {missing_term})"


def _with_t_test(
    group_stats: DataFrame, difference: str, degrees_of_freedom: int
) -> DataFrame:
    return (
        group_stats.withColumn("t_stat", t_statistic(expr(difference), col("variance")))
        .withColumn("p_value", student_p_value(col("t_stat"), lit(degrees_of_freedom)))
        .drop("variance")
    )


def signed_rank_test(
    pairs: DataFrame, keys: Sequence[str], previous: str, recent: str
) -> DataFrame:
    """Run a Wilcoxon signed-rank test per group, using the tie-corrected normal approximation.

    Zero differences are dropped, and there is no continuity correction.
    """
    tie_groups = pairs.groupBy(*keys, expr(f"abs({previous} - {recent}) AS gap")).agg(
        expr(f"count_if({previous} <> {recent}) AS tied"),
        expr(f"count_if({previous} > {recent}) AS positive"),
    )
    last_rank = F.sum("tied").over(Window.partitionBy(*keys).orderBy("gap"))
    z_stat_sql = """try_divide(
        w_plus - pairs * (pairs + 1) / 4,
        sqrt(pairs * (pairs + 1) * (2 * pairs + 1) / 24 - tie_term / 48))"""
    return (
        tie_groups.withColumn("last_rank", last_rank)
        .groupBy(*keys)
        .agg(
            expr("sum(tied) AS pairs"),
            expr("sum(positive * (last_rank - (tied - 1) / 2)) AS w_plus"),
            expr("sum(tied * tied * tied - tied) AS tie_term"),
        )
        .selectExpr(*keys, "pairs", "w_plus", f"{z_stat_sql} AS z_stat")
        .withColumn("p_value", normal_p_value(col("z_stat")))
    )


def apply_fdr_correction(
    results: DataFrame, family: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` within each `family`, and `confirmed` (q < `alpha`).

    Rows with a null `p_value` are dropped. A q-value is a running minimum over a whole family
    ordered by p-value. It is computed within blocks of consecutive p-values and then across one
    summary row per block, so no family is shuffled to a single task.
    """
    tested = checkpoint(results.filter("p_value IS NOT NULL"))
    ordered = with_row_number(tested, [family, "p_value"], "position")
    family_stats = ordered.groupBy(family).agg(
        F.min("position").alias("first_position"), count("*").alias("tests")
    )
    scaled = attach(ordered, family_stats, [family]).selectExpr(
        "*",
        "p_value * (tests / (position - first_position + 1)) AS scaled",
        f"position DIV {P_VALUES_PER_BLOCK} AS block",
    )
    later_blocks_window = Window.partitionBy(family).orderBy(desc("block"))
    later_blocks_window = later_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
    block_summaries = (
        scaled.groupBy(family, "block")
        .agg(F.min("scaled").alias("scaled"))
        .select(
            family, "block", F.min("scaled").over(later_blocks_window).alias("beyond")
        )
    )
    block_window = Window.partitionBy(family, "block").orderBy(desc("position"))
    q_value = least(F.min("scaled").over(block_window), "beyond")
    return (
        scaled.join(block_summaries, [family, "block"])
        .select(*results.columns, q_value.alias("q_value"))
        .withColumn("confirmed", col("q_value") < alpha)
    )
