"""Track how alert results change across runs, with late-arriving data and with merged aliases."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhaul.functions.dates import Period, dated_before
from tallyhaul.functions.labels import SIGNIFICANTLY_LESS, SIGNIFICANTLY_MORE
from tallyhaul.operators.activity import daily_activity
from tallyhaul.operators.aliases import name_groups
from tallyhaul.operators.companies import distinct_companies
from tallyhaul.operators.joins import attach
from tallyhaul.operators.periods import COMPARISONS, filter_period
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.workspace import checkpoint

OUTCOME_COLUMNS = ("previous_count", "recent_count", "status")


def compute_status_intervals(history: DataFrame) -> DataFrame:
    """Collapse consecutive runs with the same alert status into validity intervals (SCD Type 2)."""
    run_window = Window.partitionBy("company", "alert").orderBy("run_date")
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = history.withColumns(
        {
            "previous_status": lag("status").over(run_window),
            "runs_before": row_number().over(run_window) - 1,
            "all_runs": count("*").over(full_window),
        }
    ).filter("previous_status IS DISTINCT FROM status")
    runs_before_next = coalesce(lead("runs_before").over(run_window), "all_runs")
    return interval_starts.select(
        "company",
        "alert",
        col("run_date").alias("valid_from"),
        lead("run_date").over(run_window).alias("valid_to"),
        "status",
        "previous_status",
        (runs_before_next - col("runs_before")).alias("runs"),
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions from `status` to `next_status` between consecutive runs, per alert.

    The `share` of volume drops that clear by the next run indicates how urgent an alert is.
    """
    run_window = Window.partitionBy("company", "alert").orderBy("run_date")
    status_total = F.sum("transitions").over(Window.partitionBy("alert", "status"))
    return (
        history.withColumn("next_status", lead("status").over(run_window))
        .filter("next_status IS NOT NULL")
        .groupBy("alert", "status", "next_status")
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / status_total)
    )


def backtest(
    shipments: DataFrame, history: DataFrame, run_dates: Sequence[date], days: int
) -> DataFrame:
    """Evaluate each alert and status against the daily volume in the `days` starting at each run.

    Counts the `history` rows whose volume after the run was higher or lower than in their previous
    period, or was zero. `confirmed_share` is the fraction of significant cases that moved in the
    flagged direction.
    """
    evaluation_period = Period(min(run_dates), max(run_dates) + timedelta(days - 1))
    outcomes = (
        daily_activity(filter_period(shipments, evaluation_period))
        .withColumn("run_date", explode(lit(list(run_dates))))
        .filter(datediff("ship_date", "run_date").between(0, days - 1))
        .groupBy("company", "run_date")
        .agg(F.sum("shipment_count").alias("next_count"))
    )
    days_by_alert = create_map(
        *(lit(item) for a in COMPARISONS for item in (a.label, a.days))
    )
    change = (
        col("next_count") * days_by_alert[col("alert")] - col("previous_count") * days
    )
    confirmed = when(col("status") == SIGNIFICANTLY_MORE, col("higher_after"))
    confirmed = confirmed.when(col("status") == SIGNIFICANTLY_LESS, col("lower_after"))
    return (
        history.join(outcomes, ["company", "run_date"], "left")
        .fillna({"next_count": 0})
        .groupBy("alert", "status")
        .agg(
            count("*").alias("cases"),
            count_distinct("company").alias("companies"),
            count_if(change > 0).alias("higher_after"),
            count_if(change < 0).alias("lower_after"),
            count_if(col("next_count") == 0).alias("stopped_after"),
        )
        .withColumn("confirmed_share", confirmed / col("cases"))
    )


def late_row_restatement(shipments: DataFrame, run_date: date) -> DataFrame:
    """Return the results that differ between the rows loaded before `run_date` and all rows."""

    def compute_outcomes(rows: DataFrame, name: str) -> DataFrame:
        results = check_volumes(rows, run_date)
        return results.select("company", "alert", struct(*OUTCOME_COLUMNS).alias(name))

    original = compute_outcomes(
        shipments.filter(dated_before(run_date, "loaded_at")), "was"
    )
    return (
        compute_outcomes(shipments, "now")
        .join(original, ["company", "alert"], "left")
        .filter("was IS DISTINCT FROM now")
        .selectExpr(
            "company",
            "alert",
            *(f"was.{name} AS then_{name}" for name in OUTCOME_COLUMNS),
            *(f"now.{name} AS now_{name}" for name in OUTCOME_COLUMNS),
            "was.status IS DISTINCT FROM now.status AS status_changed",
        )
    )


def check_volumes_by_alias_group(
    shipments: DataFrame, aliases: DataFrame, as_of: date
) -> DataFrame:
    """Run the volume checks, treating all names linked by aliases as one company."""
    groups = checkpoint(name_groups(aliases))
    group_name_fallback = {"group_name": coalesce("group_name", "company")}
    with_company = shipments.filter("company IS NOT NULL")
    grouped = attach(with_company, groups, ["company"]).withColumns(group_name_fallback)
    name_counts = (
        distinct_companies(shipments)
        .join(groups, "company", "left")
        .withColumns(group_name_fallback)
        .groupBy("group_name")
        .agg(count("*").alias("spellings"))
    )
    results = check_volumes(grouped, as_of, keys=["group_name"]).join(
        name_counts, "group_name"
    )
    return results.select("group_name", "alert", "spellings", *OUTCOME_COLUMNS)
