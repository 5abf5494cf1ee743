"""Tenure tiers, margin outliers and profit."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.functions.literals import literal_table
from tallyhaul.jobs.tier_changes import run_tier_job
from tallyhaul.jobs.tier_history import backfill_tier_history
from tallyhaul.operators import outliers, profit, tiers
from tallyhaul.operators.outliers import Fences
from tallyhaul.operators.quantiles import QUARTILES, TERTILES, Distribution
from tallyhaul.plans.common import resolve_output_dir, format_result, read_shipments
from tallyhaul.sources.tables import read_table, get_table_path


def tier_change_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the tier job and return accounts entering tier 2 or 3, with any outlier margins."""
    return run_tier_job(
        spark,
        get_table_path(data_dir, "accounts"),
        resolve_output_dir(spark, output_dir),
    )


def tier_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill tier changes and margin outliers using the reports available as of each month."""
    accounts_path = get_table_path(data_dir, "accounts")
    return backfill_tier_history(
        spark, accounts_path, resolve_output_dir(spark, output_dir)
    )


def company_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by yearly gross profit and compute the cumulative profit share."""
    accounts = read_table(spark, data_dir, "accounts")
    profits = profit.yearly_profit(read_shipments(spark, data_dir), accounts)
    return format_result(profit.rank_by_profit(profits))


def account_tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account row with its tier, tier change flag and outlier margin, if any."""
    accounts = read_table(spark, data_dir, "accounts")
    account_metrics = accounts.select(
        "company", "report_month", "active_months", "margin"
    )
    return tiers.label_accounts(account_metrics, Fences.of(accounts, "margin"))


def tier_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tier upgrades between consecutive reports and mark those the monthly flag missed."""
    return tiers.tier_crossings(read_table(spark, data_dir, "accounts"))


def charge_by_tenure_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly shipments and charges by each company's tier as of the ship date."""
    accounts = read_table(spark, data_dir, "accounts")
    return format_result(
        tiers.volume_by_tenure_tier(read_shipments(spark, data_dir), accounts)
    )


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, maximum, quartiles and tertiles of all margins."""
    margins = Distribution(read_table(spark, data_dir, "accounts"), "margin")
    probabilities = sorted([Fraction(0), *QUARTILES, *TERTILES, Fraction(1)])
    rows = [
        (str(p), value, margins.count)
        for p, value in zip(probabilities, margins.quantiles(probabilities))
    ]
    return literal_table(
        spark, rows, "probability STRING, margin DOUBLE, value_count LONG"
    )


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows whose margin is outside the table-wide IQR fences."""
    margins = read_table(spark, data_dir, "accounts").select(
        "company", "report_month", "margin"
    )
    return outliers.iqr_outliers(margins, "margin", Fences.of(margins, "margin"))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin IQR fences and the count, maximum and minimum of the outliers."""
    accounts = read_table(spark, data_dir, "accounts")
    return outliers.outlier_summary(accounts, "margin", Fences.of(accounts, "margin"))


def margin_outliers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find margin outliers within each tenure tier and report month."""
    return tiers.margin_outliers_by_tier(read_table(spark, data_dir, "accounts"))


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim margin outliers until none remain, to find a stable inlier range."""
    return outliers.trim_repeatedly(read_table(spark, data_dir, "accounts"), "margin")
