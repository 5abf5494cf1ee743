"""Exact top-k matching for any cost function, using branch and bound to avoid a cross join.

Candidates are sorted by similarity and packed into an R-tree, where each node holds the bounding
box of a contiguous range (Kamel and Faloutsos, 1993). All queries traverse the tree together, with
one join per level. Each node also stores its first candidate, so visited nodes give an upper bound
on the k-th best cost, and nodes whose lower bound exceeds it are pruned. The bound tightens with
depth, so a query keeps roughly the same number of nodes per level regardless of candidate count.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    min_by,
    nth_value,
    row_number,
    sequence,
    struct,
    when,
)

from tallyhaul.operators.joins import match_rows
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.workspace import IterationTables, scratch_table

# Number of children per tree node. Does not affect results.
FANOUT = 8

Z_ORDER_BITS = 60


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    cost_fn: Callable[[str], Column],
    ideal: Column,
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Join `queries` to their `k` lowest-cost candidates, adding `match`, `cost` and `rank`.

    Ties are broken by name in ascending order. Queries with no candidates are dropped.

    Args:
        queries: One row per query ID (`seeker`) and `block` to search.
        candidates: Rows with a `block` and a `name` that is unique across any one query's blocks.
        cost_fn: Takes the name of a candidate struct column and returns its cost for the query
            in the same row. A null cost excludes the candidate.
        ideal: A candidate struct whose cost is a lower bound for the bounding box from `low` to
            `high`, and null only if all its candidates are excluded. See `clamp_to_bounding_box`.
        order_by: Sort keys that cluster similar candidates. Affects performance only.
    """
    materialize = partial(scratch_table, label="candidates")
    # Precompute the sort key so that it is not re-evaluated for every comparison.
    keyed = candidates.withColumn("_key", struct("block", *order_by, "name"))
    indexed = with_row_number(keyed, ["_key"], "_place", materialize).drop("_key")
    node_sizes, candidate_count = [1], indexed.count()
    while node_sizes[-1] * FANOUT < candidate_count:
        node_sizes.append(node_sizes[-1] * FANOUT)

    nodes = scratch_table(_build_bounding_boxes(indexed, node_sizes), "runs")

    def expand_frontier(frontier: DataFrame, node_size: int) -> DataFrame:
        return match_rows(
            frontier, nodes.filter(col("length") == node_size), ["block", "parent"]
        )

    def with_score(
        df: DataFrame, score_col: str, candidate_col: str, name_col: str
    ) -> DataFrame:
        score = struct(
            cost_fn(candidate_col).alias("cost"), col(name_col).alias("name")
        )
        return df.withColumn(score_col, _evaluate_once(score))

    cost_window = Window.partitionBy("seeker").orderBy(
        asc_nulls_last("sure.cost"), "sure.name"
    )
    unbounded_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    iteration_tables = IterationTables("open-runs")
    row_count = count("*")
    roots = queries.selectExpr(
        "*", "0L AS parent", "struct(DOUBLE(NULL) AS cost, '' AS name) bar"
    )
    frontier, _ = iteration_tables.store(roots, size=row_count)
    for node_size in node_sizes[:0:-1]:
        children = expand_frontier(frontier, node_size).withColumn(
            "ideal", _evaluate_once(ideal)
        )
        viable_nodes = with_score(children, "hope", "ideal", "low.name").filter(
            _is_within_top_k_bound("hope")
        )
        next_frontier = (
            with_score(viable_nodes, "sure", "match", "match.name")
            .withColumn("bar", nth_value("sure", k).over(unbounded_window))
            .filter(_is_within_top_k_bound("hope"))
            .select(*queries.columns, col("run").alias("parent"), "bar")
        )
        frontier, _ = iteration_tables.store(next_frontier, size=row_count)
    matches = with_score(
        expand_frontier(frontier, 1), "sure", "match", "match.name"
    ).filter(_is_within_top_k_bound("sure"))
    ranked = matches.withColumn("rank", row_number().over(cost_window))
    return ranked.filter(col("rank") <= k).select(
        *queries.columns, "match", "sure.cost", "rank"
    )


def clamp_to_bounding_box(column: str, target_sql: str) -> Column:
    """Clamp the expression `target_sql` to the bounding box's range for `column`.

    Like the bounds themselves, the result is null if any candidate in the box has a null `column`.
    """
    clamped = f"greatest(low.{column}, least(high.{column}, {target_sql}))"
    return F.expr(f"IF(low.{column} IS NULL, NULL, {clamped})").alias(column)


def z_order(*coordinates: Column) -> Column:
    """Build a Z-order sort key by casting `coordinates` to integers and interleaving their bits."""
    int_coords = array(
        *(coalesce(value.try_cast("long"), lit(0)) for value in coordinates)
    )
    bit_positions = sequence(lit(Z_ORDER_BITS // len(coordinates) - 1), lit(0))

    def interleave_bits(key: Column, position: Column) -> Column:
        return aggregate(
            int_coords, key, lambda acc, coord: acc * 2 + getbit(coord, position)
        )

    return aggregate(bit_positions, lit(0).cast("long"), interleave_bits)


def _build_bounding_boxes(candidates: DataFrame, node_sizes: list[int]) -> DataFrame:
    """Build tree nodes per block and size, each with a `parent`, first `match` and bounding box."""
    columns = candidates.drop("_place", "block").columns

    def build_bound(agg_fn: Callable[[str], Column]) -> Column:
        fields = (
            when(count(name) == count("*"), agg_fn(name)).alias(name)
            for name in columns
        )
        return struct(*fields)

    members = candidates.withColumn("length", explode(lit(node_sizes)))
    nodes = members.groupBy(
        "length", "block", F.expr("(_place - 1) DIV length AS run")
    ).agg(
        min_by(struct(*columns), "_place").alias("match"),
        build_bound(F.min).alias("low"),
        build_bound(F.max).alias("high"),
    )
    return nodes.withColumn("parent", F.expr(f"run DIV {FANOUT}"))


def _is_within_top_k_bound(score_col: str) -> Column:
    return F.expr(
        f"{score_col}.cost IS NOT NULL AND (bar.cost IS NULL OR {score_col} <= bar)"
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark does not inline it into every filter using it."""
    return explode(array(expr))
