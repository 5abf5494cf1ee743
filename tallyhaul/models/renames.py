"""Detect companies that appear to have churned but continue under an unrelated name.

A renamed account keeps its tenure, so its reports imply the same opening month as those of the old
name. The opening month is therefore the blocking key; if either name has no reports, the pair is
compared on shipments alone. Pairs are ranked by the time gap between the two names and by their
similarity in branch, margin, mode, charges and shipping rate. String similarity is not used.

There is no cutoff on the gap or distance. The top-k search is exact: it prunes only groups of
candidates that cannot contain a top-k match.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, log, struct

from tallyhaul.functions.dates import ship_date
from tallyhaul.operators.best_matches import (
    find_top_k_matches,
    clamp_to_bounding_box,
    z_order,
)
from tallyhaul.operators.periods import Run
from tallyhaul.workspace import materialize_with_metrics

MAX_CANDIDATES = 3

# Sentinel blocking keys that replace the opening month when the new or old name has no reports.
_NEW_UNREPORTED = -(2**31)
_OLD_UNREPORTED = -(2**31) + 1

# Each term is a difference between the two profiles, scaled by the typical variation within one
# company. The charge, mode and shipping rate terms are down-weighted for small samples.
_DATE_GAP_SQL = "abs({new}.begins - old.handover) / 2"
_SAMPLING_ERROR_SQL = "sqrt(1 / old.shipments + 1 / {new}.shipments)"
_DISTANCE_TERMS = (
    "3 * INT(old.branch <> {new}.branch)",
    "3 * INT(old.opened + {new}.opened IS NULL)",
    # A name whose first report is overdue is more likely a misspelling than a real account.
    "6 * INT({new}.overdue)",
    "2 * ln(1 + abs(old.margin - {new}.margin) / 0.02)",
    "INT(old.mode <> {new}.mode) / (0.3 + {reliability})",
    "abs(old.log_charge - {new}.log_charge) / (0.2 + 1.5 * {reliability})",
    "abs(ln(old.pace / {new}.pace)) / (0.7 + {reliability})",
    "ln(1 + datediff({new}.first_day, old.last_day) * least(old.pace, {new}.pace_of_pause))",
)

# Used to sort similar profiles together. Scaled so that one unit costs about the same on each axis.
_Z_ORDER_COORDINATES = (
    "unix_date(first_day) * 3",
    "margin * 4000",
    "log_charge * 50",
    "ln(pace) * 50",
)


def detect_company_renames(
    shipments: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return the top candidates for each dormant `old_name` among names that started after it.

    The output includes `new_name`, `old_last_date`, `new_first_date`, `score` (higher is more
    likely) and `candidate_rank`. Ties are broken by name in ascending order.
    """
    month_sql = "coalesce({0}_report, year({0}_day) * 12 + month({0}_day))".format
    profiles, metrics = materialize_with_metrics(
        _build_shipping_profiles(shipments)
        .join(_build_account_profiles(accounts), "company", "left")
        .selectExpr(
            "*",
            f"{month_sql('first')} AS begins",
            f"{month_sql('last')} + 1 AS handover",
        ),
        "profiles",
        latest_report=coalesce(F.max("last_report"), lit(0)),
    )
    active_from = as_of - timedelta(Run.at(as_of).max_idle_days)
    dormant = profiles.filter(col("last_day") < active_from).selectExpr(
        f"explode(array({_NEW_UNREPORTED}, coalesce(opened, {_OLD_UNREPORTED}))) AS block",
        "company AS seeker",
        "struct(* EXCEPT (company)) AS old",
    )
    candidates = _find_successor_candidates(profiles, metrics["latest_report"])
    sort_keys = ["overdue", "branch", "mode", z_order(*map(expr, _Z_ORDER_COORDINATES))]
    return find_top_k_matches(
        dormant,
        candidates,
        _profile_distance,
        _best_case_profile(),
        sort_keys,
        MAX_CANDIDATES,
    ).selectExpr(
        "seeker AS old_name",
        "match.name AS new_name",
        "old.last_day AS old_last_date",
        "match.first_day AS new_first_date",
        "-cost AS score",
        "rank AS candidate_rank",
    )


def _find_successor_candidates(profiles: DataFrame, latest_report: int) -> DataFrame:
    """Return the names that could continue an older account, one row per name and `block`."""
    blocking_keys = f"IF(opened IS NULL, array({_NEW_UNREPORTED}), array(opened, {_OLD_UNREPORTED}))"
    eligible = profiles.filter("opened IS NULL OR first_report - opened > 1")
    return eligible.selectExpr("*", f"explode({blocking_keys}) AS block").selectExpr(
        "block",
        "company AS name",
        *("begins", "first_day", "opened", "shipments", "mode", "log_charge", "pace"),
        "pace AS pace_of_pause",
        f"opened IS NULL AND begins <= {latest_report} AS overdue",
        # An old name without reports has no branch or margin to compare against.
        *(
            f"IF(block = opened, {name}, NULL) AS {name}"
            for name in ("branch", "margin")
        ),
    )


def _profile_distance(new: str) -> Column:
    """Return the distance between profiles `old` and `new`, null unless `new` starts after `old`."""
    terms = " + ".join(f"least(coalesce({term}, 0), 20)" for term in _DISTANCE_TERMS)
    distance = f"{_DATE_GAP_SQL} + {terms}".format(
        new=new, reliability=_SAMPLING_ERROR_SQL.format(new=new)
    )
    return expr(f"IF({new}.first_day > old.last_day, round({distance}, 6), NULL)")


def _best_case_profile() -> Column:
    """Build a profile that gives a lower bound on each distance term within a bounding box."""
    feature_columns = ("branch", "margin", "mode", "log_charge", "pace")
    return struct(
        clamp_to_bounding_box("begins", "old.handover"),
        clamp_to_bounding_box("first_day", "old.last_day + 1"),
        *(clamp_to_bounding_box(name, f"old.{name}") for name in feature_columns),
        *(
            f"low.{name}"
            for name in ("opened", "overdue", "shipments", "pace_of_pause")
        ),
    )


def with_confirmation(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add a `confirmed` flag that is true if an alias rule maps the old name to the new one."""
    rules = aliases.selectExpr(
        "alias AS old_name", "canonical AS new_name", "true AS confirmed"
    )
    joined = candidates.join(rules.distinct(), ["old_name", "new_name"], "left")
    return joined.fillna({"confirmed": False})


def _build_shipping_profiles(shipments: DataFrame) -> DataFrame:
    per_mode = (
        shipments.dropna(subset=["company", "date_generated"])
        .groupBy("company", "mode")
        .agg(
            count("*").alias("shipments"),
            F.min(ship_date()).alias("first_day"),
            F.max(ship_date()).alias("last_day"),
            avg(log("charge")).alias("log_charge"),
        )
    )
    agg_exprs = (
        "sum(shipments) AS shipments",
        "min(first_day) AS first_day",
        "max(last_day) AS last_day",
        "max(struct(shipments, mode, log_charge)) AS usual",
    )
    return (
        per_mode.groupBy("company")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (usual)",
            "usual.mode",
            "usual.log_charge",
            "shipments / (datediff(last_day, first_day) + 30) AS pace",
        )
    )


def _build_account_profiles(accounts: DataFrame) -> DataFrame:
    """Profile each company by its most frequently implied opening month. Months are integers."""
    reports = accounts.filter("abs(active_months) < 1e6").dropna(
        subset=["company", "report_month"]
    )
    per_opening_month = (
        reports.selectExpr(
            "*", "year(report_month) * 12 + month(report_month) AS month"
        )
        .groupBy(
            "company", expr("month - INT(active_months)").alias("opened"), "branch"
        )
        .agg(
            count("*").alias("reports"),
            F.min("month").alias("first_report"),
            F.max("month").alias("last_report"),
            expr(
                "percentile_approx(margin, 0.5) FILTER (WHERE abs(margin) <= 1) AS margin"
            ),
        )
    )
    most_frequent = F.max(struct("reports", "opened", "branch", "margin"))
    return per_opening_month.groupBy("company").agg(
        F.min("first_report").alias("first_report"),
        F.max("last_report").alias("last_report"),
        *(most_frequent[name].alias(name) for name in ("opened", "branch", "margin")),
    )
