"""A company name lookup table that is updated incrementally as alias rules are added."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tallyhaul.errors import InputError
from tallyhaul.operators.aliases import compose_rules, resolve_chains
from tallyhaul.operators.graphs import find_non_root_nodes
from tallyhaul.operators.joins import attach, semi_join
from tallyhaul.session import run_concurrently
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.stored import UpsertTable, partition_by_hash
from tallyhaul.sources.tables import SCHEMAS, conform_to_schema, write_table
from tallyhaul.workspace import scratch_scope, scratch_table

RULES = SCHEMAS["company_aliases"]
VALUES = ("canonical_company", "final_name", "group_name")
ENTRIES = ", ".join(f"{name} STRING" for name in ("company", *VALUES))
CHANGES = ", ".join(f"{name} STRING" for name in ("company", "change_kind", *VALUES))


class AliasDirectory:
    """Alias rules, one entry per name and a change log, stored in `<output_dir>/alias_directory`.

    Each entry resolves a name in three ways: `canonical_company` is the result of applying the
    rules once in order, `final_name` is the end of its alias chain (null for a cycle), and
    `group_name` is the minimum name in its connected component. None of these depends on a rule
    outside that group, so a batch recomputes only the affected groups, regardless of rule order.

    `buckets` is the number of hash partitions for the entries and is fixed once the table exists.
    """

    def __init__(self, output_dir: str, buckets: int = 16):
        self._path = f"{output_dir}/alias_directory"
        partition = partition_by_hash(["company"], buckets)
        self._entries = UpsertTable(f"{self._path}/entries", ("company",), partition)

    def add(self, rules: DataFrame, batch: int) -> None:
        """Apply a numbered batch of rules, skipping it if it was already committed.

        Rules containing nulls are dropped, and duplicate rules have no effect. An interrupted
        batch leaves the committed state unchanged.

        Raises:
            InputError: If two different rules would have the same `rule_order`.
        """
        spark = rules.sparkSession
        commit = self._commit(spark)
        if commit.has(batch):
            return
        valid_rules = conform_to_schema(rules, RULES).dropna().distinct()
        new_rules = write_table(valid_rules, f"{self._path}/rules/batch_no={batch}")
        existing_rules = self.rules(spark).drop("batch_no")
        entries = self.read(spark)
        with scratch_scope(spark):
            before, _ = run_concurrently(
                spark,
                lambda: _get_affected_entries(entries, new_rules),
                lambda: _validate_unique_rule_order(existing_rules, new_rules),
            )
            # A rule's alias and canonical name share a group, so joining on the alias is enough.
            affected_rules = semi_join(
                existing_rules, before.selectExpr("company AS alias")
            )
            changes = _compute_changed_entries(
                before, new_rules, affected_rules.unionByName(new_rules).distinct()
            )
            change_log = write_table(changes, f"{self._path}/changes/batch_no={batch}")
            updates = change_log.drop("change_kind").withColumn(
                "version", lit(commit.number)
            )
            self._entries.upsert(updates, batch, newest_by=["version"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current entry for every name that appears on either side of a rule."""
        return self._entries.read(spark, ENTRIES)

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return the rules from all committed batches, with their `batch_no`."""
        return self._commit(spark).read_by_load(
            f"{self._path}/rules", RULES, "batch_no"
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return the entries `added` or `changed` by each `batch_no`, with their new values."""
        return self._commit(spark).read_by_load(
            f"{self._path}/changes", CHANGES, "batch_no"
        )

    def canonicalize(self, rows: DataFrame) -> DataFrame:
        """Add `canonical_company` by looking up each row's `company`, without reapplying rules."""
        lookup = self.read(rows.sparkSession).select("company", "canonical_company")
        canonical_name = coalesce("canonical_company", "company").alias(
            "canonical_company"
        )
        return attach(rows, lookup, ["company"]).select(*rows.columns, canonical_name)

    def _commit(self, spark: SparkSession) -> Commit:
        return Commit.latest(spark, self._entries.path)


def _validate_unique_rule_order(
    existing_rules: DataFrame, new_rules: DataFrame
) -> None:
    candidates = (
        semi_join(existing_rules, new_rules.select("rule_order"))
        .unionByName(new_rules)
        .distinct()
    )
    if conflict := candidates.groupBy("rule_order").count().filter("count > 1").first():
        raise InputError(
            f"Two different alias rules have the rule_order {conflict.rule_order}."
        )


def _get_affected_entries(entries: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Return all entries in groups affected by `new_rules`, plus empty entries for new names."""
    names = new_rules.selectExpr(
        "explode(array(alias, canonical)) AS company"
    ).distinct()
    members = semi_join(entries, semi_join(entries, names).select("group_name"))
    return scratch_table(members.join(names, "company", "full"), "touched-names")


def _compute_changed_entries(
    before: DataFrame, new_rules: DataFrame, rules: DataFrame
) -> DataFrame:
    """Recompute `before` and return the changed entries. `rules` must fully cover its groups."""
    rules = scratch_table(rules, "touched-rules")
    composed, chains, groups = run_concurrently(
        rules.sparkSession,
        lambda: compose_rules(rules).selectExpr(
            "company", "canonical_company AS composed"
        ),
        lambda: resolve_chains(rules).selectExpr(
            "alias AS company", "struct(final_name) AS chain"
        ),
        lambda: _merge_alias_groups(before, new_rules),
    )
    after = """struct(coalesce(composed, company) AS canonical_company,
                      IF(chain IS NULL, company, chain.final_name) AS final_name,
                      coalesce(root, node) AS group_name)"""
    return (
        groups.join(composed, "company", "left")
        .join(chains, "company", "left")
        .withColumn("after", expr(after))
        .filter(~col("after").eqNullSafe(struct(*VALUES)))
        .withColumn("change_kind", expr("IF(group_name IS NULL, 'added', 'changed')"))
        .select("company", "change_kind", "after.*")
    )


def _merge_alias_groups(before: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Add each entry's previous group as `node` and, if it merged into another, its new `root`.

    Groups never split, so each is contracted to one node and only the new rules are used as edges.
    """
    entries = before.withColumn("node", coalesce("group_name", "company"))
    for endpoint, join_key in (("a", "alias"), ("b", "canonical")):
        new_rules = attach(
            new_rules,
            entries.selectExpr(f"company AS {join_key}", f"node AS {endpoint}"),
            [join_key],
        )
    return attach(entries, find_non_root_nodes(new_rules), ["node"])
