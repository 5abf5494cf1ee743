"""Gross profit per company and year, with profit ranks and cumulative shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    trunc,
    try_divide,
    year,
)

from tallyhaul.functions.dates import ship_date
from tallyhaul.operators.joins import attach
from tallyhaul.workspace import checkpoint

# Rank profits within log-scale buckets about 1% wide, then across one summary row per bucket.
_PROFIT_BUCKET_SQL = (
    "signum(gross_profit) * coalesce(floor(log2(abs(gross_profit)) * 64) + 70000, 0)"
)


def yearly_profit(shipments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `total_charge`, `gross_profit` and `uncovered_charge` per `ship_year` and company.

    Each month's charges are multiplied by the mean of the company's distinct finite margins for
    that month. Charges in months without a margin count as uncovered.
    """
    charges = (
        shipments.dropna(subset=["company", "date_generated"])
        .groupBy("company", trunc(ship_date(), "month").alias("month"))
        .agg(expr("coalesce(sum(charge), 0) AS charge"))
    )
    margins = (
        accounts.filter("abs(margin) < DOUBLE('Infinity')")
        .groupBy("company", trunc("report_month", "month").alias("month"))
        .agg(expr("avg(DISTINCT margin) AS margin"))
    )
    # Sum monthly profits in sorted order so floating-point rounding cannot break ties in rank.
    profit_sql = "aggregate(sort_array(collect_list(charge * margin)), 0D, (sum, part) -> sum + part)"
    return (
        charges.join(margins, ["company", "month"], "left")
        .groupBy(year("month").alias("ship_year"), "company")
        .agg(
            expr("sum(charge) AS total_charge"),
            expr("sum(IF(margin IS NULL, charge, 0)) AS uncovered_charge"),
            expr(f"{profit_sql} AS gross_profit"),
        )
    )


def rank_by_profit(profits: DataFrame) -> DataFrame:
    """Add `profit_rank` within each year and the `cumulative_share` up to that rank.

    Ties get the same rank. The share is relative to the year's total positive profit, and is null
    if there is none. Ranking by bucket avoids sorting a whole year in a single task.
    """
    profits = checkpoint(profits)
    profit_counts = profits.groupBy("ship_year", "gross_profit").agg(
        count("*").alias("companies")
    )
    profit_counts = profit_counts.selectExpr(
        "*",
        f"{_PROFIT_BUCKET_SQL} AS band",
        "companies * greatest(gross_profit, 0) AS gain",
    )

    year_window = Window.partitionBy("ship_year")
    ordered_year_window = year_window.orderBy(desc("band"))
    higher_buckets_window = ordered_year_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_summaries = (
        profit_counts.groupBy("ship_year", "band")
        .agg(F.sum("companies").alias("companies"), F.sum("gain").alias("gain"))
        .select(
            "ship_year",
            "band",
            coalesce(F.sum("companies").over(higher_buckets_window), lit(0)).alias(
                "companies_above"
            ),
            coalesce(F.sum("gain").over(higher_buckets_window), lit(0)).alias(
                "gain_above"
            ),
            F.sum("gain").over(year_window).alias("all_gain"),
        )
    )
    bucket_window = Window.partitionBy("ship_year", "band").orderBy(
        desc("gross_profit")
    )
    higher_ranked_count = (
        col("companies_above")
        + F.sum("companies").over(bucket_window)
        - col("companies")
    )
    share = try_divide(
        col("gain_above") + F.sum("gain").over(bucket_window), "all_gain"
    )
    ranks = profit_counts.join(bucket_summaries, ["ship_year", "band"]).select(
        "ship_year",
        "gross_profit",
        (higher_ranked_count + 1).alias("profit_rank"),
        share.alias("cumulative_share"),
    )
    ranked = attach(profits, ranks, ["ship_year", "gross_profit"])
    return ranked.select(*profits.columns, "profit_rank", "cumulative_share")
