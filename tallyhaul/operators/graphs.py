"""Chain resolution and connected components in roughly O(log(path length)) iterations.

High-degree nodes do not cause skew: every iteration counts the edges per node and uses a
broadcast join for the few hot nodes, so their edges are never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, count_if, greatest, least

from tallyhaul.operators.joins import (
    attach_counted,
    get_broadcast_threshold,
    text_size_bytes,
)
from tallyhaul.workspace import IterationTables

# Pointer jumps per materialized iteration when the links are small enough to broadcast.
BROADCAST_JUMPS = 3


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow `links` (unique `node`, `target`, `label`) until a target is null or not a known node.

    Returns each `node` with the `label` of the last link on its path, the number of links
    followed (`hops`), and a `circular` flag. If the path reaches a cycle, the flag is true and
    `label` and `hops` are null.
    """
    paths = links.selectExpr("node", "target", "label", "1L AS hops")
    tables = IterationTables("chains")
    unfinished = None
    while True:
        paths, metrics = tables.store(
            paths, unfinished=count("target"), size=text_size_bytes()
        )
        # Every suffix of a finite path is also a path, so if an iteration resolves no new paths,
        # only cyclic ones remain.
        if metrics["unfinished"] in (0, unfinished):
            break
        unfinished = metrics["unfinished"]
        can_broadcast = metrics["size"] <= get_broadcast_threshold(links.sparkSession)
        paths = (
            _pointer_jump_by_broadcast(paths)
            if can_broadcast
            else _pointer_jump_by_shuffle(paths, unfinished)
        )
    return paths.selectExpr(
        "node",
        "IF(target IS NULL, label, NULL) AS label",
        "IF(target IS NULL, hops, NULL) AS hops",
        "target IS NOT NULL AS circular",
    )


def _as_next_hop(paths: DataFrame) -> DataFrame:
    return paths.toDF("target", "next_target", "next_label", "next_hops")


def _advance_pointers(paths_with_next_hop: DataFrame) -> DataFrame:
    return paths_with_next_hop.selectExpr(
        "node",
        "next_target AS target",
        "IF(next_hops IS NULL, label, next_label) AS label",
        "hops + coalesce(next_hops, 0) AS hops",
    )


def _pointer_jump_by_broadcast(paths: DataFrame) -> DataFrame:
    next_hop = broadcast(_as_next_hop(paths))
    for _ in range(BROADCAST_JUMPS):
        paths = _advance_pointers(paths.join(next_hop, "target", "left"))
    return paths


def _pointer_jump_by_shuffle(paths: DataFrame, unfinished: int) -> DataFrame:
    unresolved = paths.filter("target IS NOT NULL")
    target_counts = unresolved.groupBy("target").agg(count("*").alias("uses"))
    next_hop = target_counts.join(_as_next_hop(paths), "target", "left")
    advanced = _advance_pointers(
        attach_counted(unresolved, next_hop, "target", unfinished, spread_by=["node"])
    )
    return paths.filter("target IS NULL").unionByName(advanced)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges` (`a`, `b`) to `root`, its component's minimum."""
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    nodes_with_root = nodes.join(find_non_root_nodes(edges), "node", "left")
    return nodes_with_root.withColumn("root", coalesce("root", "node"))


def find_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Return the same mapping as `find_connected_components`, excluding the root nodes.

    In every iteration, each node takes its smallest neighbour as its parent. Its edge to that
    parent is redirected to the grandparent, and its other edges to the parents of both endpoints,
    until every component is a star (Liu and Tarjan, 2019). The edge count never grows.
    """
    tables = IterationTables("links")
    links = edges.selectExpr("a", "b", "true AS moved")
    while True:
        canonical_links = (
            links.filter("a <> b")
            .groupBy(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
            .agg(F.max("moved").alias("moved"))
        )
        links, metrics = tables.store(
            canonical_links, all=count("*"), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return links.selectExpr("a AS node", "b AS root")
        links = _relink_to_ancestors(links.drop("moved"), metrics["all"])


def _relink_to_ancestors(links: DataFrame, total: int) -> DataFrame:
    endpoints = links.selectExpr("explode(array(a, b)) AS node", "b")
    parents = endpoints.groupBy("node").agg(F.min("b"), count("*"))
    for join_key, salt_col in ("ab", "ba"):
        lookup = parents.toDF(join_key, f"above_{join_key}", "uses")
        links = attach_counted(links, lookup, join_key, 2 * total, spread_by=[salt_col])
    return links.selectExpr(
        "IF(b = above_a, a, above_a) AS a",
        "above_b AS b",
        "b <> above_a OR b <> above_b AS moved",
    )
