"""Per-company shipment volume forecasting and churn prediction.

Both models are trained on historical snapshots. A snapshot holds a company's features as of an
earlier date, with labels from the days that followed. Rows dated on or after the cutoff are read
only to report the actual outcome alongside the prediction.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, isnull, lit

from tallyhaul.functions.dates import Period, dated_before
from tallyhaul.models.fitting import fit_least_squares, fit_probability
from tallyhaul.operators.activity import daily_activity
from tallyhaul.operators.companies import company_volume
from tallyhaul.operators.periods import filter_period
from tallyhaul.workspace import checkpoint

# Lookback windows span whole weeks to avoid day-of-week bias.
LOOKBACK_DAYS = (7, 28, 91, 364)
RATE_COLUMNS = tuple(f"rate_{days}" for days in LOOKBACK_DAYS)

# Minimum exposure, so that a new company's first shipment does not inflate its daily rates.
MIN_EXPOSURE_DAYS = 14


def forecast_volume(shipments: DataFrame, cutoff: date, horizon: int = 30) -> DataFrame:
    """Forecast each known company's bill count for the `horizon` days starting at `cutoff`.

    The forecast is a weighted least squares fit on the company's recent daily rates. The output
    also includes `actual_count` and `baseline_count`, the prior year's count prorated to `horizon`.
    """
    snapshots = _build_snapshots(shipments, cutoff, horizon)
    # Count variance grows with the mean. Without weights, large shippers would dominate the fit.
    weight = 1 / (1 + horizon * greatest(*RATE_COLUMNS))
    naive_forecast = horizon * col("rate_28")
    forecast = fit_least_squares(
        snapshots.filter("lag > 0"), RATE_COLUMNS, "next_bills", weight, naive_forecast
    )
    return _with_outcome(
        snapshots.filter("lag = 0"), shipments, cutoff, horizon
    ).select(
        "company",
        expr("coalesce(shipment_count, 0) AS actual_count"),
        expr(f"year_bills * {horizon} / 365 AS baseline_count"),
        greatest(forecast, lit(0.0)).alias("forecast_count"),
    )


def predict_churn_risk(
    shipments: DataFrame, cutoff: date, horizon: int = 90
) -> DataFrame:
    """Predict the churn `risk` of each company active in the `horizon` days before `cutoff`.

    The strongest predictor is the number of shipments expected at the company's usual rate during
    its current inactivity. `churned` is the actual outcome: no rows in the next `horizon` days.
    """
    features = {
        "silence": "log1p(idle_days)",
        "missed_loads": "log1p(idle_days * rate_364)",
        "month_volume": "log1p(28 * rate_28)",
        "quarter_volume": "log1p(91 * rate_91)",
        "year_volume": "log1p(364 * rate_364)",
        "tenure": "log1p(known_days)",
    }
    active_snapshots = (
        _build_snapshots(shipments, cutoff, horizon)
        .filter(col("idle_days") <= horizon)
        .withColumns({name: expr(formula) for name, formula in features.items()})
    )
    risk = fit_probability(
        active_snapshots.filter("lag > 0"), list(features), expr("next_days = 0")
    )
    return _with_outcome(
        active_snapshots.filter("lag = 0"), shipments, cutoff, horizon
    ).select("company", isnull("shipment_count").alias("churned"), risk.alias("risk"))


def _build_snapshots(shipments: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build company snapshots as of `lag` days before the cutoff, for each multiple of `horizon`.

    A day contributes only to the current snapshot and those whose lookback or label window covers
    it. This skips historical snapshots after over a year of inactivity, which would be all zeros.
    """

    def trailing_count_sql(days: int) -> str:
        return f"sum(IF(age > 0 AND age <= {days}, shipment_count, 0))"

    exposure = f"greatest(max(first_age - lag), {MIN_EXPOSURE_DAYS})"
    agg_exprs = (
        "max(first_age - lag) AS known_days",
        "min(age) FILTER (WHERE age > 0) AS idle_days",
        *(
            f"{trailing_count_sql(n)} / least({n}, {exposure}) AS rate_{n}"
            for n in LOOKBACK_DAYS
        ),
        f"{trailing_count_sql(365)} AS year_bills",
        "sum(IF(age <= 0, shipment_count, 0)) AS next_bills",
        "count_if(age <= 0) AS next_days",
    )
    min_lag = f"greatest(ceil((days_ago - 365) / {horizon}), 1) * {horizon}"
    lags = (
        f"array_append(sequence({min_lag}, days_ago + {horizon - 1}, {horizon}L), 0L)"
    )
    return checkpoint(
        daily_activity(shipments.filter(dated_before(cutoff)))
        .withColumn("days_ago", datediff(lit(cutoff), "ship_date").cast("long"))
        .withColumn("first_age", F.max("days_ago").over(Window.partitionBy("company")))
        .selectExpr("*", f"explode({lags}) AS lag")
        .selectExpr("*", "days_ago - lag AS age")
        .groupBy("company", "lag")
        .agg(*map(expr, agg_exprs))
        .filter("known_days > 0")
    )


def _with_outcome(
    companies: DataFrame, shipments: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Add the forecast period's actual `shipment_count`, null if the company has no rows in it."""
    forecast_period = Period(cutoff, cutoff + timedelta(horizon - 1))
    return companies.join(
        company_volume(filter_period(shipments, forecast_period)), "company", "left"
    )
