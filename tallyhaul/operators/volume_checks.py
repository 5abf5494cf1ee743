"""Volume checks: paired t-tests of daily shipment counts between two periods.

The plan uses one scan and two shuffles regardless of the number of comparisons and run dates. The
first shuffle aggregates by company and day, which also mitigates skew from the largest customer.
The second partitions by company to pair and sum the daily totals. Days without shipments contribute
nothing to those sums, so no dense calendar is built.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
)

from tallyhaul.functions.dates import Period, dated_before, ship_date
from tallyhaul.functions.labels import (
    NO_P_VALUE,
    NOT_ENOUGH_DATA,
    SIGNIFICANCE_LEVEL,
    alert_status,
)
from tallyhaul.functions.literals import literal_rows
from tallyhaul.functions.numbers import volume_measures
from tallyhaul.functions.significance import paired_t_from_sums, student_p_value
from tallyhaul.operators.companies import (
    LIFESPAN_MERGE_EXPRS,
    PARTIAL_MERGE_EXPRS,
    SUMMARY_EXPRS,
    company_lifespan,
    lifespan_aggregates,
    summary_parts,
)
from tallyhaul.operators.periods import (
    COMPARISONS,
    REPORT_ORDER,
    Alert,
    Run,
    all_periods,
    in_any_period,
)

TOTALS = ("previous_count", "recent_count", "previous_charge", "recent_charge")
VERDICT = ("t_stat", "p_value", "status")

# Per-alert aggregate templates. "squares" sums the squared differences between recent counts and
# their lagged counts, plus the squared counts of previous days whose paired day has no shipments.
_SUMS = {
    "previous_count": "sum(IF({previous}, shipment_count, 0))",
    "recent_count": "sum(IF({recent}, shipment_count, 0))",
    "previous_charge": "coalesce(sum(total_charge) FILTER (WHERE {previous}), 0)",
    "recent_charge": "coalesce(sum(total_charge) FILTER (WHERE {recent}), 0)",
    "squares": """
        sum(IF({recent}, ({partner} - bills) * ({partner} - bills), 0))
        + (sum(IF({previous}, bills * bills, 0)) - sum(IF({recent}, {partner} * {partner}, 0)))
    """,
}


def check_volumes(
    shipments: DataFrame,
    as_of: date,
    comparisons: Sequence[Alert] = COMPARISONS,
    keys: Sequence[str] = ("company",),
    alpha: float = SIGNIFICANCE_LEVEL,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Test each company, or each group of non-null `keys`, for a change in volume.

    Returns the keys, `alert`, `first_date`, `last_date`, and the `TOTALS` and `VERDICT` columns.
    Differences are previous minus recent, so growth has a negative t. Pass a `datetime` as `as_of`
    to keep the time of day in the period bounds. Rows outside all periods may be omitted from
    `shipments` if `outside` provides their keys, `first_date` and `last_date`.
    """
    run = Run.at(as_of)
    daily_totals = _build_paired_daily_totals(
        shipments, keys, all_periods(run.day, comparisons), comparisons, outside
    )
    with_run_date = daily_totals.withColumn("run_date", lit(run.day))
    return _run_alert_tests(with_run_date, keys, comparisons, run, alpha).drop(
        "run_date"
    )


def alert_history(
    shipments: DataFrame,
    run_dates: Sequence[date],
    comparisons: Sequence[Alert] = COMPARISONS,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return `check_volumes` results for each `run_date`, using only shipments before that date."""
    run_dates = sorted(set(run_dates))
    # Only days before all periods can be collapsed into one row, since every run includes them.
    earliest_start = min(alert.previous(run_dates[0]).start for alert in comparisons)
    prior_shipments = shipments.filter(dated_before(run_dates[-1]))
    daily_totals = _build_paired_daily_totals(
        prior_shipments,
        ["company"],
        [Period(earliest_start, run_dates[-1])],
        comparisons,
    )
    daily_totals_by_run = (
        daily_totals.withColumn("first_day", to_date("first_date"))
        .withColumn("run_date", explode(lit(run_dates)))
        .filter("first_day < run_date")
    )
    return _run_alert_tests(
        daily_totals_by_run, ["company"], comparisons, Run(run_dates[-1]), alpha
    )


def company_statuses(
    shipments: DataFrame, as_of: date, comparisons: Sequence[Alert] = REPORT_ORDER
) -> DataFrame:
    """Return one row per company with its first and last date and one status column per alert."""
    results = check_volumes(shipments, as_of, comparisons)
    return results.groupBy("company", "first_date", "last_date").agg(
        *_pivot_statuses(comparisons)
    )


def summary_with_statuses(
    shipments: DataFrame,
    as_of: date,
    comparisons: Sequence[Alert] = REPORT_ORDER,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Compute `company_summary` and `company_statuses` together in one scan and two shuffles.

    `outside` holds partial aggregates (`summary_parts`) of additional rows, none of which may be
    dated within a comparison period.
    """
    run = Run.at(as_of)
    split_rows = _split_amounts_and_attributes(
        shipments, all_periods(run.day, comparisons)
    )
    partial_aggs = summary_parts(split_rows, col("day_number"))
    if outside is not None:
        partial_aggs = partial_aggs.unionByName(outside, allowMissingColumns=True)
    # Each compared day has a single partial aggregate with no mode. Those with a null day are never
    # paired, so they don't need merging until the company-level aggregation.
    earliest = when(isnull("day_number"), col("earliest"))
    daily_totals = partial_aggs.withColumn("earliest", earliest).repartition("company")
    paired_totals = _with_lagged_counts(
        daily_totals, ["company"], comparisons
    ).withColumn("run_date", lit(run.day))
    results = _run_alert_tests(
        paired_totals,
        ["company"],
        comparisons,
        run,
        SIGNIFICANCE_LEVEL,
        PARTIAL_MERGE_EXPRS,
    )
    summaries = results.groupBy("company", *map(F.expr, SUMMARY_EXPRS))
    return summaries.agg(*_pivot_statuses(comparisons))


def _split_amounts_and_attributes(
    shipments: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Split each row into an amount row (bill, charge) and an attribute row (mode, time, week).

    Only amounts need daily granularity, so attribute rows have a null `day_number`. Amounts are
    then shuffled as one narrow row per company and day instead of a full summary per mode and day.
    """
    is_amount = col("is_amount")
    amount_columns = ("day_number", "bill_of_lading", "charge")
    attribute_columns = ("mode", "date_generated", "week_num")
    return (
        shipments.withColumn("day_number", _comparison_day_number(periods))
        .withColumn("is_amount", explode(lit([True, False])))
        .select(
            "company",
            *(when(is_amount, col(name)).alias(name) for name in amount_columns),
            *(when(~is_amount, col(name)).alias(name) for name in attribute_columns),
        )
    )


def _pivot_statuses(comparisons: Sequence[Alert]) -> list[Column]:
    return [
        F.max(when(col("alert") == alert.label, col("status"))).alias(alert.column)
        for alert in comparisons
    ]


def history_eligibility(
    shipments: DataFrame, as_of: date, comparisons: Sequence[Alert] = COMPARISONS
) -> DataFrame:
    """Return each company's first and last shipping day and its eligibility per gated alert."""
    run = Run.at(as_of)
    gated_alerts = [alert for alert in comparisons if alert.gated]
    return (
        company_lifespan(shipments)
        .select("*", lit(run.day).alias("run_date"), _explode_alerts(gated_alerts))
        .selectExpr(
            "company",
            "alert",
            "DATE(first_date) AS first_date",
            "DATE(last_date) AS last_date",
            f"{_has_history(run)} AS eligible",
        )
    )


def _build_paired_daily_totals(
    shipments: DataFrame,
    keys: Sequence[str],
    periods: Sequence[Period],
    comparisons: Sequence[Alert],
    outside: DataFrame | None = None,
) -> DataFrame:
    daily_totals = (
        shipments.dropna(subset=list(keys))
        .groupBy(*keys, _comparison_day_number(periods))
        .agg(*volume_measures(), *lifespan_aggregates())
    )
    if outside is not None:
        lifespans = outside.groupBy(*keys).agg(*map(F.expr, LIFESPAN_MERGE_EXPRS))
        daily_totals = daily_totals.unionByName(lifespans, allowMissingColumns=True)
    return _with_lagged_counts(daily_totals, keys, comparisons)


def _comparison_day_number(periods: Sequence[Period]) -> Column:
    """Return `day_number`, or null for days outside `periods`, which only affect the lifespan."""
    return when(in_any_period(periods), unix_date(ship_date())).alias("day_number")


def _with_lagged_counts(
    days: DataFrame, keys: Sequence[str], comparisons: Sequence[Alert]
) -> DataFrame:
    """Add a lagged shipment count to the daily totals for each distinct lag in `comparisons`."""
    days = days.withColumn("bills", col("shipment_count").cast("double"))
    day_window = Window.partitionBy(*keys).orderBy("day_number")
    lagged_counts = {
        f"partner_{lag}": coalesce(
            F.sum("bills").over(day_window.rangeBetween(-lag, -lag)), lit(0.0)
        )
        for lag in sorted({alert.lag for alert in comparisons})
    }
    return days.withColumns(lagged_counts)


def _run_alert_tests(
    days: DataFrame,
    keys: Sequence[str],
    comparisons: Sequence[Alert],
    run: Run,
    alpha: float,
    extra_agg_exprs: Sequence[str] = LIFESPAN_MERGE_EXPRS,
) -> DataFrame:
    """Aggregate daily totals by key and run date, and return one t-test result row per alert.

    The results of `extra_agg_exprs`, which must include the lifespan, repeat on every row of a key.
    """
    base_columns = [
        "run_date",
        *keys,
        "alert",
        *(expr.split(" AS ")[-1] for expr in extra_agg_exprs),
    ]
    alert_sums = (
        days.selectExpr("*", "unix_date(run_date) - day_number AS age")
        .groupBy(*keys, "run_date")
        .agg(
            *map(F.expr, extra_agg_exprs),
            *(_sum_per_alert(name, comparisons, run) for name in _SUMS),
        )
        .select("*", _explode_alerts(comparisons))
        .selectExpr(
            *base_columns,
            *(f"{name}[place] AS {name}" for name in _SUMS),
            "days",
            "gated",
            f"NOT gated OR {_has_history(run)} AS eligible",
        )
    )
    t_stat = paired_t_from_sums(
        col("days"), F.expr("previous_count - recent_count"), col("squares")
    )
    untested_status = when(F.expr("gated AND eligible"), NO_P_VALUE).otherwise(
        NOT_ENOUGH_DATA
    )
    status = alert_status(col("t_stat"), col("p_value"), untested_status, alpha)
    return (
        alert_sums.withColumn("t_stat", when(col("eligible"), t_stat))
        .withColumn("p_value", student_p_value(col("t_stat"), F.expr("days - 1")))
        .select(*base_columns, *TOTALS, "t_stat", "p_value", status.alias("status"))
    )


def _sum_per_alert(name: str, comparisons: Sequence[Alert], run: Run) -> Column:
    """Build `_SUMS[name]` as an array with one element per alert, which Spark prunes if unused."""

    def build_sum_expr(alert: Alert) -> str:
        num_days = alert.days - run.missed_days
        return _SUMS[name].format(
            recent=f"age > 0 AND age <= {num_days}",
            previous=f"age > {alert.lag} AND age <= {alert.lag + num_days}",
            partner=f"partner_{alert.lag}",
        )

    return F.expr(f"array({', '.join(map(build_sum_expr, comparisons))}) AS {name}")


def _explode_alerts(comparisons: Sequence[Alert]) -> Column:
    return literal_rows(
        {
            "place": index,
            "alert": a.label,
            "days": a.days,
            "lag": a.lag,
            "gated": a.gated,
        }
        for index, a in enumerate(comparisons)
    )


def _has_history(run: Run) -> str:
    return f"""coalesce(
        datediff(run_date, DATE(first_date)) >= days + lag
        AND datediff(run_date, DATE(last_date)) <= {run.max_idle_days},
        false)"""
