"""Per-company trend analysis: linear trends, change points and price-volume-mix decomposition."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhaul.functions.dates import Period, dated_before
from tallyhaul.functions.literals import literal_rows
from tallyhaul.operators.activity import daily_activity
from tallyhaul.operators.periods import Alert, filter_period


def fit_trend_lines(shipments: DataFrame, run_date: date) -> DataFrame:
    """Fit least-squares lines to the daily counts before `run_date`, treating missing days as 0.

    Scope "overall" starts on a company's first shipping day. A second, year-to-date scope is named
    after the last day's year and limited to that year. Each scope requires at least two days.
    """
    last_day = run_date - timedelta(1)
    scopes = literal_rows(
        [
            {"scope": "overall", "earliest": None},
            {"scope": str(last_day.year), "earliest": Period.year(last_day.year).start},
        ],
        "scope STRING, earliest DATE",
    )
    # Index days backward from the last day so the sums don't depend on the company's first day.
    regression_sums = (
        daily_activity(shipments.filter(dated_before(run_date)))
        .select("*", scopes)
        .selectExpr(
            "company",
            "scope",
            f"datediff(DATE '{last_day}', greatest(ship_date, earliest)) AS age",
            "IF(ship_date < earliest, 0, DOUBLE(shipment_count)) AS bills",
        )
        .groupBy("company", "scope")
        .agg(
            expr("max(age) + 1L AS day_count"),
            expr("sum(bills) AS total"),
            expr("sum(bills * age) AS aged_total"),
            expr("sum(bills * bills) AS squares"),
        )
    )
    return (
        regression_sums.filter("day_count >= 2")
        .selectExpr(
            "*",
            "total * (day_count - 1) / 2 - aged_total AS covariation",
            "day_count * (pow(day_count, 2) - 1) / 12 AS day_variation",
            "(day_count * squares - total * total) / day_count AS count_variation",
        )
        .selectExpr(
            "company",
            "scope",
            "day_count",
            "covariation / day_variation AS slope",
            "total / day_count - slope * (day_count - 1) / 2 AS intercept",
            "IF(count_variation > 0, slope * covariation / count_variation, NULL) AS r_squared",
        )
    )


def detect_change_points(
    shipments: DataFrame, period: Period, min_days: int = 14
) -> DataFrame:
    """Find the best-fitting single change point in each company's mean daily count over `period`.

    Both segments have at least `min_days` days, and ties go to the earliest split. Companies with
    constant counts are omitted. Within a gap in shipments the best split is at an endpoint, so
    only splits adjacent to a shipping day and the two boundary splits need to be scored.
    """
    num_days = period.days
    last_split = period.days - min_days
    running_window = Window.partitionBy("company").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_bills_before(day: int) -> Column:
        return F.sum(expr(f"IF(day < {day}, bills, 0)")).over(full_window)

    candidate_splits = (
        daily_activity(
            filter_period(shipments, period).filter("bill_of_lading IS NOT NULL")
        )
        .select(
            "company",
            period.day_index(col("ship_date")).alias("day"),
            col("shipment_count").alias("bills"),
        )
        .withColumns(
            {
                "so_far": F.sum("bills").over(running_window),
                "opening": sum_bills_before(min_days),
                "closing": sum_bills_before(last_split),
                "total": sum_bills_before(num_days),
                "busiest": F.max("bills").over(full_window),
            }
        )
        .filter(f"busiest * {num_days} > total")
        .selectExpr(
            "company",
            "total",
            f"""stack(4, day, so_far - bills, day + 1, so_far,
                      {min_days}, opening, {last_split}, closing) AS (split, before)""",
        )
        .filter(col("split").between(min_days, last_split))
    )
    score_expr = (
        f"pow(before * {num_days} - total * split, 2) / (split * ({num_days} - split))"
    )
    return (
        candidate_splits.groupBy("company")
        .agg(expr(f"min(struct(-{score_expr}, split, before, total)) AS best"))
        .selectExpr(
            "company",
            f"DATE '{period.start}' + best.split AS change_date",
            "best.before / best.split AS mean_before",
            f"(best.total - best.before) / ({num_days} - best.split) AS mean_after",
        )
    )


def charge_bridge(shipments: DataFrame, alert: Alert, run_date: date) -> DataFrame:
    """Decompose each company's change in charges between the alert's periods into three effects.

    `volume_effect` is the change in priced row count at the previous average charge, `mix_effect`
    the shift between modes with different prices, and `price_effect` the change in average charge
    within modes. The effects sum to recent minus previous charges. A new company's charges are
    attributed entirely to volume, and a new mode counts as mix.
    """
    previous = alert.previous(run_date)
    recent = alert.recent(run_date)
    mode_agg_exprs = (
        "count_if(NOT is_recent) AS rows_before",
        "count_if(is_recent) AS rows_now",
        "sum(IF(is_recent, 0, charge)) AS charge_before",
        "sum(IF(is_recent, charge, 0)) AS charge_now",
    )
    company_agg_exprs = (
        "sum(charge_before) AS previous_charge",
        "sum(charge_now) AS recent_charge",
        """coalesce(round(try_divide(sum(charge_before) * sum(rows_now), sum(rows_before)), 2),
                    sum(charge_now)) AS at_former_average""",
        """sum(coalesce(round(try_divide(charge_before * rows_now, rows_before), 2), charge_now))
           AS at_former_prices""",
    )
    return (
        filter_period(shipments, previous, recent)
        .dropna(subset=["company", "charge"])
        .withColumn("is_recent", recent.holds())
        .groupBy("company", "mode")
        .agg(*map(expr, mode_agg_exprs))
        .groupBy("company")
        .agg(*map(expr, company_agg_exprs))
        .selectExpr(
            "company",
            "previous_charge",
            "recent_charge",
            "at_former_average - previous_charge AS volume_effect",
            "at_former_prices - at_former_average AS mix_effect",
            "recent_charge - at_former_prices AS price_effect",
        )
    )
