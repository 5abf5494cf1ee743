"""Predict expected shipment charges for auditing recent bills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhaul.functions.dates import dated_before, dated_from
from tallyhaul.functions.numbers import is_valid_weight
from tallyhaul.operators.joins import attach

# Ordered from mode tariffs to customer discounts. Each level fits the residuals of earlier ones.
GROUPING_LEVELS = (("mode_key",), ("mode_key", "carrier_key"), ("company",))

# Shrink each group's adjustment towards zero, as if it had this many extra zero-residual rows.
PRIOR_ROWS = 5

LEAST_CHARGE, GREATEST_CHARGE = 0.01, 1e16

_ADJUSTED_FIT_SQL = "fitted + coalesce(level + slope * (log_weight - center), 0)"


def predict_charges(details: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows before `cutoff` and return those on or after it with `expected_charge`.

    Only rows with a positive charge and a valid weight are used. Log charge is modelled as linear
    in log weight. After a global fit, each of the `GROUPING_LEVELS` fits a per-group regression to
    the residuals. This takes one aggregation per level for any number of groups, and unseen groups
    get no adjustment.
    """
    rows = details.filter(is_valid_weight() & (col("charge") > 0)).selectExpr(
        "*",
        "coalesce(lower(trim(mode)), '') AS mode_key",
        "coalesce(lower(trim(cleaned_carrier)), '') AS carrier_key",
        "ln(total_weight) AS log_weight",
        "0D AS fitted",
    )

    def adjust_fit(df: DataFrame) -> DataFrame:
        return df.withColumn("fitted", expr(_ADJUSTED_FIT_SQL)).drop(
            "center", "level", "slope"
        )

    global_fit = (
        _fit_residual_regressions(
            rows.filter(dated_before(cutoff)), keys=(), prior_rows=0
        )
        .first()
        .asDict()
    )
    rows = adjust_fit(
        rows.withColumns({name: lit(value) for name, value in global_fit.items()})
    )
    for keys in GROUPING_LEVELS:
        rows = adjust_fit(
            attach(
                rows,
                _fit_residual_regressions(rows.filter(dated_before(cutoff)), keys),
                keys,
            )
        )

    prediction_sql = (
        f"round(least(greatest(exp(fitted), {LEAST_CHARGE}D), {GREATEST_CHARGE}D), 2)"
    )
    audit_rows = rows.filter(dated_from(cutoff))
    return audit_rows.selectExpr(
        *details.columns, f"{prediction_sql} AS expected_charge"
    )


def _fit_residual_regressions(
    training: DataFrame, keys: Sequence[str], prior_rows: int = PRIOR_ROWS
) -> DataFrame:
    """Regress residuals on log weight per group. `level` is the intercept at the mean, `center`."""
    residual = "ln(charge) - fitted"
    aggregations = (
        "avg(log_weight) AS center",
        f"sum({residual}) / (count(*) + {prior_rows}) AS level",
        f"""regr_sxy({residual}, log_weight)
            / (regr_sxx({residual}, log_weight) + {PRIOR_ROWS}) AS slope""",
    )
    return training.groupBy(*keys).agg(*map(expr, aggregations))
