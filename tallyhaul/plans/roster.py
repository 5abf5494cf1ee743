"""Queries that build the sales roster and assign a sales rep to each company."""

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators import aliases, roster
from tallyhaul.operators.companies import distinct_companies
from tallyhaul.plans.common import read_reps, read_roster_entries, read_shipments
from tallyhaul.sources.tables import read_table


def canonicalize_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's company before and after applying the alias rules once, in order."""
    names = read_table(spark, data_dir, "rosters").select("source_order", "company")
    return aliases.canonicalize_companies(
        names, read_table(spark, data_dir, "company_aliases")
    )


def sales_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine roster files and manual entries, normalize rep and company names, and deduplicate."""
    return roster.deduplicate_roster(read_roster_entries(spark, data_dir))


def assign_sales_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly one rep to each company with shipments, using its earliest roster entry."""
    companies = distinct_companies(read_shipments(spark, data_dir))
    return roster.assign_sales_rep(companies, read_reps(spark, data_dir))


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies with no rep or multiple reps, and roster entries with no shipments."""
    return roster.reconcile_roster(
        read_shipments(spark, data_dir), sales_roster(spark, data_dir)
    )
