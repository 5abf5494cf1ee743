"""A volume alert that allows for each company's own calendar.

A company's expected volume on a day is a level, times a weight for the kind of day (a weekday or a
holiday), times a factor for the month. Weights and factors are learned from all whole months before
the compared periods, and the test asks whether the level differs between those periods.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
    weekday,
    when,
)

from tallyhaul.functions.dates import dated_before, ship_date
from tallyhaul.functions.labels import NOT_ENOUGH_DATA, SIGNIFICANCE_LEVEL, alert_status
from tallyhaul.functions.significance import student_p_value, t_statistic
from tallyhaul.operators.activity import fill_calendar_gaps
from tallyhaul.operators.periods import MONTHLY_ALERT, Alert
from tallyhaul.workspace import checkpoint

# Kinds of day: Monday to Sunday are 0 to 6.
HOLIDAY_DAY_TYPE = 7

# A date is a holiday if all companies together ship less than this share of their usual volume.
HOLIDAY_VOLUME_THRESHOLD = 0.5

# A company's weekdays and holidays are blended with this many bills' worth of the market's.
PRIOR_BILLS = 50

# A month counts as a season only as far as it deviates by more than this many standard errors.
SEASON_STANDARD_ERRORS = 2


class MarketCalendar(NamedTuple):
    """The calendar of all companies together.

    Attributes:
        day_kind: SQL for the kind of day that `ship_date` is.
        weights: For each kind, its volume relative to an average day.
        shares: For each kind, its share of all days.
    """

    day_kind: str
    weights: list[float]
    shares: list[float]


def seasonally_adjusted_alert(
    shipments: DataFrame,
    run_date: date,
    alert: Alert = MONTHLY_ALERT,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Flag the volume changes that a company's weekdays, holidays and seasons do not explain.

    Per company: both counts, the `expected_ratio` of recent to previous volume under its pattern,
    `t_stat` (negative for growth), `p_value` and `status`. The usual autumn peak raises no alert,
    whereas a peak that fails to come does.
    """
    bills = (
        shipments.filter(dated_before(alert.previous(run_date).start.replace(day=1)))
        .filter("company IS NOT NULL AND bill_of_lading IS NOT NULL")
        .select("company", ship_date().alias("ship_date"))
    )
    market = fit_market_calendar(bills)
    day_weight = (
        f"coalesce(day_weights, {_to_sql_array(market.weights)})[{market.day_kind}]"
    )
    calendar = (
        fill_calendar_gaps(shipments, alert, run_date)
        .join(fit_seasonal_patterns(bills, market), "company", "left")
        .selectExpr(
            "company",
            "period",
            "shipment_count AS bills",
            f"{day_weight} * coalesce(seasons[month(ship_date) - 1].factor, 1) AS weight",
            f"coalesce(seasons[month(ship_date) - 1].bills, 0) + {PRIOR_BILLS} AS evidence",
        )
    )
    return _quasi_poisson_test(calendar, alert.days, alpha)


def fit_market_calendar(bills: DataFrame) -> MarketCalendar:
    """Find the holidays and the weight of each kind of day, from one row per bill."""
    totals = checkpoint(bills.groupBy("ship_date").agg(count("*").alias("bills")))
    days = (
        totals.selectExpr(
            "explode(sequence(min(ship_date), max(ship_date))) AS ship_date"
        )
        .join(totals, "ship_date", "left")
        .fillna(0)
    )
    month_day = "month(ship_date) * 100 + day(ship_date)"
    # The shortfall must also be far beyond chance, so a quiet day of a small market is no holiday.
    nearby = (
        Window.partitionBy(weekday("ship_date")).orderBy("ship_date").rowsBetween(-3, 3)
    )
    holidays = (
        days.withColumn("usual", percentile_approx("bills", 0.5).over(nearby))
        .groupBy(expr(month_day))
        .agg(F.sum("bills").alias("bills"), F.sum("usual").alias("usual"))
        .filter(
            f"bills < {HOLIDAY_VOLUME_THRESHOLD} * usual AND usual - bills > 4 * sqrt(usual)"
        )
    )
    listed = ", ".join(["0", *(str(row[0]) for row in holidays.collect())])
    day_kind = f"IF({month_day} IN ({listed}), {HOLIDAY_DAY_TYPE}, weekday(ship_date))"

    kinds = days.groupBy(expr(day_kind)).agg(F.sum("bills") + 1, count("*")).collect()
    all_bills = sum(row[1] for row in kinds)
    all_days = sum(row[2] for row in kinds)
    weights = [1.0] * (HOLIDAY_DAY_TYPE + 1)
    shares = [0.0] * (HOLIDAY_DAY_TYPE + 1)
    for kind, kind_bills, kind_days in kinds:
        shares[kind] = kind_days / all_days
        weights[kind] = kind_bills / all_bills / shares[kind]
    return MarketCalendar(day_kind, weights, shares)


def fit_seasonal_patterns(bills: DataFrame, market: MarketCalendar) -> DataFrame:
    """Per company: `day_weights` by kind of day, and `seasons` by month of the year.

    A month's usual volume is a twelfth of the year around it, so steady growth is not taken for a
    season. A month counts only if the company was a customer for all of that year.
    """
    kinds = range(HOLIDAY_DAY_TYPE + 1)
    months = bills.groupBy(
        "company", expr("year(ship_date) * 12 + month(ship_date) - 1").alias("month")
    ).agg(
        count("*").alias("bills"),
        *(
            count_if(expr(market.day_kind) == kind).alias(f"kind_{kind}")
            for kind in kinds
        ),
    )

    # Each month passes its bills to the twelve months in whose year it lies, empty ones included.
    company = Window.partitionBy("company")
    centre = col("centre")
    shares = (
        months.withColumns(
            {
                "first": F.min("month").over(company),
                "last": F.max("month").over(company),
            }
        )
        .withColumn("centre", explode(sequence(col("month") - 5, col("month") + 6)))
        .withColumn(
            "season",
            when(centre.between(col("first") + 6, col("last") - 5), centre % 12),
        )
    )

    def day_weight(kind: int) -> str:
        prior = PRIOR_BILLS / 7
        return f"""(sum(kind_{kind}) / 12 + {prior * market.weights[kind]}D)
                   / (sum(bills) / 12 * {market.shares[kind]}D + {prior}D)"""

    def season(month: int) -> str:
        return f"""struct(sum(IF(season = {month} AND centre = month, bills, 0)) AS bills,
                          sum(IF(season = {month}, bills, 0)) / 12 AS usual)"""

    # Moves from 1 towards the observed ratio as the deviation grows beyond the noise of counts.
    factor = f"""
        IF(pow(s.bills - s.usual, 2) > {SEASON_STANDARD_ERRORS**2} * s.usual,
           s.bills / s.usual - {SEASON_STANDARD_ERRORS**2} / (s.bills - s.usual), 1)"""
    return (
        shares.groupBy("company")
        .agg(
            expr(_to_sql_array(map(day_weight, kinds))).alias("day_weights"),
            expr(_to_sql_array(map(season, range(12)))).alias("seasons"),
        )
        .withColumn(
            "seasons", expr(f"transform(seasons, s -> (s.bills, {factor} AS factor))")
        )
    )


def _quasi_poisson_test(calendar: DataFrame, days: int, alpha: float) -> DataFrame:
    """A quasi-Poisson test of bills per unit of expected `weight`, previous minus recent.

    The variance is that of counts, widened by the company's own scatter around its pattern and by
    the doubt about its month factors.
    """
    freedom = 2 * days - 2
    per_period = (
        "sum(bills) AS period_bills",
        "sum(weight) AS exposure",
        "sum(bills) / sum(weight) AS level",
        "try_divide(sum(pow(bills, 2) / weight) * sum(weight), sum(bills)) - sum(bills) AS misfit",
        f"sum(weight / evidence) / sum(weight) * {min(1, 30 / days)}D AS doubt",
    )

    def of(period: str, value: str) -> str:
        return f"max({value}) FILTER (WHERE period = '{period}')"

    pooled = "sum(period_bills) / sum(exposure)"
    scatter = f"greatest(1, sum(misfit) / {freedom})"
    per_company = (
        f"{of('previous', 'period_bills')} AS previous_count",
        f"{of('recent', 'period_bills')} AS recent_count",
        f"{of('recent', 'exposure')} / {of('previous', 'exposure')} AS expected_ratio",
        f"{of('previous', 'level')} - {of('recent', 'level')} AS difference",
        f"{scatter} * ({pooled} * sum(1 / exposure) + pow({pooled}, 2) * sum(doubt)) AS variance",
    )
    status = alert_status(col("t_stat"), col("p_value"), lit(NOT_ENOUGH_DATA), alpha)
    return (
        calendar.groupBy("company", "period")
        .agg(*map(expr, per_period))
        .groupBy("company")
        .agg(*map(expr, per_company))
        .withColumn("t_stat", t_statistic(col("difference"), col("variance")))
        .withColumn("p_value", student_p_value(col("t_stat"), lit(freedom)))
        .withColumn("status", status)
        .drop("difference", "variance")
    )


def _to_sql_array(items: Iterable[float | str]) -> str:
    return f"array({', '.join(item if isinstance(item, str) else f'{item}D' for item in items)})"
