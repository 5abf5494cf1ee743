"""Resolve alias rules (`rule_order`, `alias`, `canonical`) in order, transitively or as groups.

The rule set grows with the customer base, so all three use distributed graph algorithms.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhaul.operators.graphs import find_connected_components, follow_chains
from tallyhaul.operators.joins import attach, with_next_marked_position
from tallyhaul.operators.ordering import first_per_key
from tallyhaul.workspace import checkpoint


def compose_rules(aliases: DataFrame) -> DataFrame:
    """Map each affected `company` to its name after a single ordered pass through the rules.

    Each rule links to the first later rule whose alias matches its canonical name. Following
    these edges from a name's first rule gives its `canonical_company` and `changes`.
    """
    rules = aliases.filter("alias <> canonical")
    rule_names = rules.selectExpr(
        "rule_order", "stack(2, alias, true, canonical, false) AS (name, is_alias)"
    )
    edges = (
        with_next_marked_position(rule_names, ["name"], "rule_order", "is_alias")
        .filter("NOT is_alias")
        .selectExpr("rule_order AS node", "next_mark AS target", "name AS label")
    )
    first_rules = rules.groupBy("alias").agg(F.min("rule_order").alias("node"))
    return first_rules.join(follow_chains(edges), "node").selectExpr(
        "alias AS company", "label AS canonical_company", "hops AS changes"
    )


def canonicalize_companies(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `canonical_company` and `changes`, the number of rules applied to the name."""
    return attach(df, compose_rules(aliases), ["company"]).selectExpr(
        *df.columns,
        "coalesce(canonical_company, company) AS canonical_company",
        "coalesce(changes, 0) AS changes",
    )


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Follow each alias's first rule transitively, in any order, to a final name; flag cycles."""
    first_rules = first_per_key(
        aliases.filter("alias <> canonical"), ["alias"], ["rule_order"]
    )
    edges = first_rules.selectExpr(
        "alias AS node", "canonical AS target", "canonical AS label"
    )
    return follow_chains(edges).toDF("alias", "final_name", "hops", "circular")


def name_groups(aliases: DataFrame) -> DataFrame:
    """Map each `company` in the rules to `group_name`, its connected component's minimum name."""
    edges = aliases.selectExpr("alias AS a", "canonical AS b")
    return find_connected_components(edges).toDF("company", "group_name")


def with_group_size(groups: DataFrame) -> DataFrame:
    """Add `group_size`, the number of names in each group, to the output of `name_groups`."""
    groups = checkpoint(groups)
    sizes = groups.groupBy("group_name").agg(count("*").alias("group_size"))
    return attach(groups, sizes, ["group_name"]).select(*groups.columns, "group_size")
