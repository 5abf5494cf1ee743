"""Assign sales reps to companies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, replace

from tallyhaul.functions.labels import UNASSIGNED
from tallyhaul.operators.aliases import canonicalize_companies
from tallyhaul.operators.ordering import first_per_key

# "file" sorts before "manual", which makes manual assignments fallbacks rather than overrides.
PRECEDENCE_COLUMNS = ("origin", "origin_order")


def build_roster_entries(
    rosters: DataFrame,
    manual: DataFrame | None = None,
    aliases: DataFrame | None = None,
    rep_name_fixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all rep-to-company assignments, with corrected names and the `PRECEDENCE_COLUMNS`.

    `rep_name_fixes` replace substrings of rep names and apply only to `rosters`.
    `aliases` replace whole company names and also apply to the manual assignments.
    """
    rep = col("sales_rep")
    for search, replacement in (rep_name_fixes or {}).items():
        rep = replace(rep, lit(search), lit(replacement))
    entries = rosters.withColumns({"sales_rep": rep, "origin": lit("file")})
    entries = entries.withColumnRenamed("source_order", "origin_order")
    if manual is not None:
        fallbacks = manual.selectExpr(
            "'manual' AS origin", "entry_order AS origin_order", "sales_rep", "company"
        )
        entries = entries.unionByName(fallbacks, allowMissingColumns=True)
    if aliases is not None:
        canonicalized = canonicalize_companies(entries, aliases).drop(
            "company", "changes"
        )
        entries = canonicalized.withColumnRenamed("canonical_company", "company")
    return entries


def deduplicate_roster(entries: DataFrame) -> DataFrame:
    """Deduplicate on all non-precedence columns, including extra ones, keeping the first entry."""
    dedup_keys = [
        column for column in entries.columns if column not in PRECEDENCE_COLUMNS
    ]
    return first_per_key(entries, dedup_keys, PRECEDENCE_COLUMNS).select(
        *PRECEDENCE_COLUMNS, "sales_rep", "company"
    )


def resolve_sales_reps(entries: DataFrame) -> DataFrame:
    """Return each company's highest-precedence `sales_rep`, even if null, and its `origin`."""
    assignments = entries.filter("company IS NOT NULL").select(
        "company", "sales_rep", *PRECEDENCE_COLUMNS
    )
    return first_per_key(assignments, ["company"], PRECEDENCE_COLUMNS).drop(
        "origin_order"
    )


def assign_sales_rep(companies: DataFrame, reps: DataFrame) -> DataFrame:
    """Join the output of `resolve_sales_reps` onto rows already aggregated by company."""
    return companies.join(reps, "company", "left").fillna({"sales_rep": UNASSIGNED})


def reconcile_roster(shipments: DataFrame, roster: DataFrame) -> DataFrame:
    """Flag companies from either input that have no shipments, no rep or multiple reps."""
    shipment_counts = shipments.groupBy("company").agg(
        count("*").alias("shipment_rows")
    )
    roster_counts = roster.groupBy("company").agg(
        count("*").alias("roster_rows"), count_distinct("sales_rep").alias("rep_count")
    )
    finding = """
        CASE WHEN shipment_rows = 0 THEN 'not_shipping'
             WHEN rep_count = 0 THEN 'no_rep'
             WHEN rep_count > 1 THEN 'several_reps'
             ELSE 'ok' END
    """
    joined = (
        shipment_counts.join(roster_counts, "company", "full")
        .filter("company IS NOT NULL")
        .fillna(0)
    )
    return joined.withColumn("finding", expr(finding))
