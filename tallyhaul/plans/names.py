"""Queries that validate company alias rules, merge aliased companies and suggest new rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators import aliases, revisions, spelling
from tallyhaul.operators.companies import distinct_companies
from tallyhaul.plans.common import RUN_DATE, read_shipments
from tallyhaul.sources.tables import read_table


def _read_alias_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_aliases")


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final name regardless of rule order, and flag cycles."""
    return aliases.resolve_chains(_read_alias_rules(spark, data_dir))


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company name variants into connected components of the alias graph."""
    return aliases.with_group_size(
        aliases.name_groups(_read_alias_rules(spark, data_dir))
    )


def merged_company_alert_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """The volume checks with linked spellings merged, so a new name is no lost business."""
    shipments = read_shipments(spark, data_dir)
    return revisions.check_volumes_by_alias_group(
        shipments, _read_alias_rules(spark, data_dir), run_date
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for unmatched roster names within edit distance 2 of a shipping company."""
    return spelling.suggest_aliases(
        read_table(spark, data_dir, "rosters"),
        distinct_companies(read_shipments(spark, data_dir)),
        _read_alias_rules(spark, data_dir),
    )
