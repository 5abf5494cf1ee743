"""Tests that the models beat their baselines on held-out data, without data leakage."""

import random
from datetime import date, timedelta
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyhaul.functions.dates import dated_before
from tallyhaul.functions.labels import (
    SIGNIFICANTLY_LESS,
    SIGNIFICANTLY_MORE,
    NOT_ENOUGH_DATA,
    NO_SIGNIFICANT_DIFFERENCE,
)
from tallyhaul.models import renames
from tallyhaul.models.arrivals import nowcast
from tallyhaul.models.charges import predict_charges
from tallyhaul.models.modes import predict_modes
from tallyhaul.models.name_matching import match_names
from tallyhaul.models.outlook import predict_churn_risk, forecast_volume
from tallyhaul.models.seasonality import seasonally_adjusted_alert
from tallyhaul.models.segments import segment_companies
from tallyhaul.operators import best_matches
from tallyhaul.operators.aliases import name_groups
from tallyhaul.operators.periods import MONTHLY_ALERT
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.plans import predictions
from tallyhaul.plans.volume_sql import ALERT_MONTHLY
from tallyhaul.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    collect_by_key,
    run_sql,
    make_series_df,
    make_shipment,
    collect_tuples,
)

JULY = date(2023, 7, 1)
SEPTEMBER = date(2023, 9, 1)
OCTOBER = date(2023, 10, 1)


@pytest.fixture(scope="module")
def shipments(spark, sample_dir):
    return read_table(spark, sample_dir, "shipments")


@pytest.fixture(scope="module")
def details(spark, sample_dir):
    return read_table(spark, sample_dir, "shipment_details")


def table(df):
    return df.toArrow().to_pandas()


def test_forecast_beats_trailing_year_average(shipments):
    result = table(forecast_volume(shipments, SEPTEMBER)).set_index("company")
    errors = (
        result[["forecast_count", "baseline_count"]]
        .sub(result.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= 0.9 * errors.baseline_count
    assert result.forecast_count.between(0, 1e9).all()

    no_holdout_df = forecast_volume(shipments.where(dated_before(SEPTEMBER)), SEPTEMBER)
    assert (
        dict(collect_tuples(no_holdout_df, "company", "forecast_count"))
        == result.forecast_count.to_dict()
    )


def test_churn_risk_ranks_churned_above_retained_companies(shipments):
    cutoff = date(2023, 7, 3)
    result = table(predict_churn_risk(shipments, cutoff)).set_index("company")
    risk_diffs = np.subtract.outer(
        result.risk[result.churned].values, result.risk[~result.churned].values
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.7
    assert result.risk.between(0, 1).all()

    no_holdout_df = predict_churn_risk(shipments.where(dated_before(cutoff)), cutoff)
    assert (
        dict(collect_tuples(no_holdout_df, "company", "risk")) == result.risk.to_dict()
    )


def test_predicted_charges_beat_per_mode_mean(details):
    result = table(predict_charges(details, JULY)).fillna({"mode": ""})
    train = table(details.where(dated_before(JULY) & expr("charge > 0"))).fillna(
        {"mode": ""}
    )
    log_train = np.log(train.charge.astype(float))
    log_actual = np.log(result.charge.astype(float))
    baseline = (
        result["mode"]
        .map(log_train.groupby(train["mode"]).mean())
        .fillna(log_train.mean())
    )
    error = (np.log(result.expected_charge) - log_actual).abs().mean()
    assert error <= 0.7 * (baseline - log_actual).abs().mean()

    masked_df = details.withColumn(
        "charge", when(dated_before(JULY), col("charge")).otherwise(1)
    )
    masked_result = table(predict_charges(masked_df.where(details.charge > 0), JULY))
    assert sorted(masked_result.expected_charge) == pytest.approx(
        sorted(result.expected_charge)
    )


def test_predicted_modes_beat_majority_class_baseline(details):
    result = table(predict_modes(details, JULY))
    labeled = result.dropna(subset="mode")
    majority_mode = labeled["mode"].value_counts().idxmax()
    assert (labeled.predicted_mode != labeled["mode"]).sum() <= (
        labeled["mode"] != majority_mode
    ).sum() / 2
    assert result.predicted_mode.notna().all()

    masked_df = details.withColumn("mode", when(dated_before(JULY), col("mode")))
    assert sorted(table(predict_modes(masked_df, JULY)).predicted_mode) == sorted(
        result.predicted_mode
    )


DETAIL_COLUMNS = """
    bill_of_lading, company, mode, cleaned_carrier, charge::DOUBLE AS charge,
    CASE WHEN NOT isnan(total_weight) THEN total_weight END AS total_weight, date_generated
"""

# Per query: a predicate every prediction must satisfy, and SQL for the deterministic columns.
DETERMINISTIC_CHECKS = {
    predictions.volume_forecast: (
        "forecast_count BETWEEN 0 AND 1e6",
        """SELECT company,
                  count(bill_of_lading) FILTER (age BETWEEN -29 AND 0) AS actual_count,
                  count(bill_of_lading) FILTER (age BETWEEN 1 AND 365) * 30 / 365 AS baseline_count
           FROM (SELECT *, DATE '2023-09-01' - date_generated::DATE AS age FROM shipments)
           WHERE company IS NOT NULL GROUP BY company HAVING max(age) > 0""",
    ),
    predictions.churn_risk: (
        "risk BETWEEN 0 AND 1",
        """SELECT company, NOT bool_or(age BETWEEN -89 AND 0) AS churned
           FROM (SELECT *, DATE '2023-07-03' - date_generated::DATE AS age FROM shipments)
           WHERE company IS NOT NULL GROUP BY company HAVING bool_or(age BETWEEN 1 AND 90)""",
    ),
    predictions.expected_charge_model: (
        "expected_charge BETWEEN 0.01 AND 1e16",
        f"""SELECT {DETAIL_COLUMNS} FROM shipment_details d
            WHERE date_generated >= '2023-07-01' AND d.charge > 0
              AND d.total_weight > 0 AND isfinite(d.total_weight)""",
    ),
    predictions.fill_missing_modes: (
        "predicted_mode IN ('LTL', 'ltl', 'Air')",
        f"""SELECT {DETAIL_COLUMNS} FROM shipment_details
            WHERE mode IS NULL OR date_generated IS NULL OR date_generated >= '2023-07-01'""",
    ),
    predictions.company_segments: (
        "segment BETWEEN 0 AND 5 AND distance BETWEEN 0 AND sqrt(2)",
        """SELECT company, count(*) AS shipment_count FROM shipments
           WHERE company IS NOT NULL AND bill_of_lading IS NOT NULL
             AND date_generated::DATE BETWEEN '2022-10-01' AND '2023-09-30' GROUP BY company""",
    ),
    predictions.seasonally_adjusted_alert: (
        "expected_ratio BETWEEN 0.01 AND 100 AND coalesce(p_value, 0) BETWEEN 0 AND 1",
        f"SELECT company, previous_count, recent_count FROM ({ALERT_MONTHLY})",
    ),
}


@pytest.mark.parametrize("query", DETERMINISTIC_CHECKS)
def test_edge_case_rows_get_valid_predictions(spark, awkward_dir, query):
    predicate, sql = DETERMINISTIC_CHECKS[query]
    expected = run_sql(sql, awkward_dir)
    assert_same_rows(
        query(spark, awkward_dir).where(predicate).select(expected.column_names),
        expected,
    )


def test_predicts_for_unseen_and_null_features(spark):
    rows = [
        ("1", "Acme", "Air", "Fast", 50, 10.0, "2023-01-01"),
        ("2", None, None, None, 1, 1e300, "2023-08-01"),
        ("3", "New", "Barge", "New", 1, 1e-300, "2023-08-01"),
    ]
    details = frame(spark, "shipment_details", rows)
    assert list(table(predict_charges(details, JULY)).expected_charge) == pytest.approx(
        [50, 50]
    )
    assert list(table(predict_modes(details, JULY)).predicted_mode) == ["Air", "Air"]


def test_segments_are_compact_and_report_distance_to_centroid(shipments, sample_dir):
    result = (
        table(segment_companies(shipments, OCTOBER)).set_index("company").sort_index()
    )
    counts = run_sql(
        """SELECT company, month(date_generated) AS month, count(*) AS n FROM shipments
           WHERE company IS NOT NULL AND bill_of_lading IS NOT NULL
             AND date_generated::DATE BETWEEN '2022-10-01' AND '2023-09-30' GROUP BY ALL""",
        sample_dir,
    ).to_pandas()
    counts = counts.pivot(index="company", columns="month", values="n").fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assigned_dist = np.linalg.norm(
        profiles - profiles.groupby(result.segment).transform("mean"), axis=1
    )
    centroids = profiles.groupby(result.segment).mean().values
    nearest_dist = np.linalg.norm(profiles.values[:, None] - centroids, axis=2).min(
        axis=1
    )

    assert list(result.distance) == pytest.approx(assigned_dist, abs=1e-9)
    assert set(result.segment) <= set(range(6))
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.9
    assert (assigned_dist**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_adjusted_alert_ignores_seasonality_and_flags_missed_peak(spark):
    days = [date(2020, 10, 1) + timedelta(offset) for offset in range(1095)]
    daily_rates = {
        "flat": lambda day: 8,
        "autumn peak": lambda day: 16 if day.month == 9 else 6,
        "missed peak": lambda day: 16 if day.month == 9 and day.year < 2023 else 6,
        "closed in August": lambda day: 0 if day.month == 8 else 6,
        "lost business": lambda day: 2 if day >= SEPTEMBER else 8,
        "new business": lambda day: 8 if day >= SEPTEMBER else 0,
        "long gone": lambda day: 3 if day.year < 2022 else 0,
    }
    is_workday = np.array(
        [day.weekday() < 5 and (day.month, day.day) != (9, 14) for day in days]
    )
    poisson = np.random.default_rng(4).poisson
    series = {
        name: poisson(is_workday * list(map(rate, days)))
        for name, rate in daily_rates.items()
    }
    shipments = make_series_df(spark, str(days[0]), series)

    adjusted = collect_by_key(seasonally_adjusted_alert(shipments, OCTOBER))
    unadjusted = collect_by_key(check_volumes(shipments, OCTOBER, [MONTHLY_ALERT]))
    assert {
        name: (unadjusted[name].status, adjusted[name].status) for name in daily_rates
    } == {
        "flat": (NO_SIGNIFICANT_DIFFERENCE, NO_SIGNIFICANT_DIFFERENCE),
        "autumn peak": (SIGNIFICANTLY_MORE, NO_SIGNIFICANT_DIFFERENCE),
        "missed peak": (NO_SIGNIFICANT_DIFFERENCE, SIGNIFICANTLY_LESS),
        "closed in August": (SIGNIFICANTLY_MORE, NO_SIGNIFICANT_DIFFERENCE),
        "lost business": (SIGNIFICANTLY_LESS, SIGNIFICANTLY_LESS),
        "new business": (SIGNIFICANTLY_MORE, SIGNIFICANTLY_MORE),
        "long gone": (NOT_ENOUGH_DATA, NOT_ENOUGH_DATA),
    }
    workday_ratio = is_workday[-30:].sum() / is_workday[-60:-30].sum()
    assert adjusted["new business"].expected_ratio == pytest.approx(
        workday_ratio, abs=0.01
    )


def test_name_matching_generalizes_from_other_companies_alias_rules(spark):
    rng = random.Random(9)
    stems = [
        "".join(rng.sample("abcdefghijklmnoprstuvw", 9)).title() for _ in range(40)
    ]
    frequent_names, variants = [], {}
    for stem in stems:
        canonical = f"{stem} Tools"
        frequent_names += [
            canonical,
            f"{stem[:4]}xy{stem[6:]} Tools",
            f"{canonical}:East Depot",
        ]
        spellings = [
            canonical.upper(),
            f"{canonical} Group",
            f"{stem[:3]}{stem[4:]} Tools",
        ]
        variants |= dict.fromkeys(
            [*spellings, f"{stem[1]}{stem[0]}{stem[2:]} Tools"], canonical
        )
    train_rules = [*list(variants.items())[:60], ("Former Name", frequent_names[0])]

    matches = match_names(
        frame(spark, "company STRING", zip(frequent_names * 25 + [None])),
        frame(
            spark,
            "company STRING",
            zip([*variants, "Former Name", "Stranger", "...", None]),
        ),
        frame(
            spark,
            "company_aliases",
            [(order, *rule) for order, rule in enumerate(train_rules)],
        ),
    )
    assert dict(collect_tuples(matches, "name", "matched_name")) == variants | dict(
        train_rules
    )
    assert collect_tuples(matches.groupBy("evidence").count()) == [
        ("rule", 61),
        ("spelling", 50),
        ("wording", 50),
    ]
    probabilities = table(matches.where("evidence <> 'rule'")).probability
    assert probabilities.between(0.5, 1, inclusive="neither").all()


@pytest.mark.parametrize("common_trade", ["Manufacturing", None])
def test_abbreviated_and_reordered_names_match_on_rare_token(spark, common_trade):
    rng, frequent_names, variants = random.Random(11), [], {}
    stems = [
        "".join(rng.sample("abcdefghijklmnoprstuvw", 9)).title() for _ in range(40)
    ]
    for stem in stems:
        trade = (
            common_trade or "".join(rng.sample("abcdefghijklmnoprstuvw", 13)).title()
        )
        frequent_names += [f"{stem} {trade}", f"{stem} Orchards"]
        variants |= dict.fromkeys(
            [f"{stem} {trade[::4]}", f"{trade}, {stem}"], f"{stem} {trade}"
        )
    train_rules = [
        (order, *rule) for order, rule in enumerate(list(variants.items())[:40])
    ]
    matches = match_names(
        frame(spark, "company STRING", zip(frequent_names * 25)),
        frame(spark, "company STRING", zip([*variants, f"{stems[-1]} Airlines"])),
        frame(spark, "company_aliases", train_rules),
    )
    assert dict(collect_tuples(matches, "name", "matched_name")) == variants


def test_short_names_and_frequent_variants_are_scored(spark):
    shipments = frame(
        spark,
        "company STRING",
        zip(["Ion", "Harbor Tools"] * 900 + ["Harbor Tols"] * 50),
    )
    other_names = frame(spark, "company STRING", [("Ino",)])
    rules = frame(spark, "company_aliases", [])
    scored = match_names(shipments, other_names, rules, min_probability=0)
    assert collect_tuples(scored, "name", "matched_name") == [
        ("Harbor Tols", "Harbor Tools"),
        ("Ino", "Ion"),
    ]


def test_name_matches_agree_with_held_out_rules(spark, data_root):
    shipments, rules = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("shipments", "company_aliases")
    )
    is_held_out = expr("pmod(hash(alias), 5) = 0")
    held_out = rules.where(is_held_out).selectExpr("alias AS company", "canonical")
    matches = match_names(
        shipments, held_out.select("company"), rules.where(~is_held_out)
    )
    predicted = dict(
        collect_tuples(matches.where("evidence <> 'rule'"), "name", "matched_name")
    )
    groups = dict(collect_tuples(name_groups(rules)))
    shipper_names = {
        name for (name,) in collect_tuples(shipments.select("company").distinct())
    }

    assert (
        matches.where("evidence <> 'rule'").select("probability").distinct().count() > 5
    )

    # Evaluate only aliases similar to their canonical name; others can't be inferred from the text.
    variants = {
        alias
        for alias, canonical in held_out.collect()
        if canonical in shipper_names - {alias}
        and SequenceMatcher(None, alias.lower(), canonical.lower()).ratio() > 0.7
    }
    is_correct = [
        groups.get(predicted[name]) == groups[name]
        for name in variants & predicted.keys()
    ]
    assert (
        len(variants) > 20
        and sum(is_correct) >= 0.9 * len(variants)
        and np.mean(is_correct) >= 0.9
    )


def test_forecast_trains_on_multi_year_history(shipments):
    augmented_df = shipments.union(shipments.where(dated_before(date(2021, 3, 1))))
    before, after = (
        collect_tuples(forecast_volume(df, SEPTEMBER), "company", "forecast_count")
        for df in (shipments, augmented_df)
    )
    assert dict(before).keys() == dict(after).keys() and before != after


def test_seasonality_is_estimated_from_full_history(spark):
    days = [date(2016, 1, 1) + timedelta(offset) for offset in range(2830)]
    historical_peaks = [5 if day.month == 9 and day.year < 2020 else 1 for day in days]
    shipments = make_series_df(
        spark, str(days[0]), {"peaked": historical_peaks, "flat": [1] * len(days)}
    )
    result = collect_by_key(seasonally_adjusted_alert(shipments, OCTOBER))
    assert result["peaked"].expected_ratio > 2
    assert result["flat"].expected_ratio == pytest.approx(1, abs=0.01)


def test_nowcast_beats_known_counts_without_leaking_later_loads(spark, data_root):
    shipments = read_table(spark, str(data_root / "sf0.1"), "shipments")
    result = table(nowcast(shipments, JULY)).set_index("ship_date")
    errors = (
        result[["estimated_count", "known_count"]]
        .sub(result.final_count, axis=0)
        .abs()
        .sum()
    )
    assert len(result) == 30 and (result.estimated_count >= result.known_count).all()
    assert errors.estimated_count <= 0.3 * errors.known_count

    no_holdout_df = nowcast(shipments.where(dated_before(JULY, "loaded_at")), JULY)
    assert (
        dict(collect_tuples(no_holdout_df, "ship_date", "estimated_count"))
        == result.estimated_count.to_dict()
    )


def test_nowcast_is_exact_for_constant_delay_distribution(spark):
    days = [JULY - timedelta(age) for age in range(1, 11)]
    rows = [
        make_shipment(None, day, loaded_at=day + timedelta(delay))
        for day in days
        for delay in (-1, 0, 1, 3)
    ]
    result = collect_tuples(nowcast(frame(spark, "shipments", rows), JULY, days=4))
    assert [row[1:] for row in result] == [
        (known, pytest.approx(4), 4) for known in (4, 3, 3, 2)
    ]


def test_detects_most_known_renames_without_alias_rules(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    detectable_renames = run_sql(
        """WITH days AS (SELECT company, min(date_generated)::DATE AS first_day,
                                max(date_generated)::DATE AS last_day FROM shipments GROUP BY ALL)
           SELECT DISTINCT alias FROM company_aliases, days old, days new
           WHERE old.company = alias AND new.company = canonical
             AND old.last_day < least(new.first_day, DATE '2023-08-31')""",
        data_dir,
    )
    result = table(predictions.renamed_company_detection(spark, data_dir))
    assert result.confirmed.sum() >= 0.85 * detectable_renames.num_rows > 14
    assert (result.new_first_date > result.old_last_date).all() and np.isfinite(
        result.score
    ).all()
    ordered = result.sort_values(["score", "new_name"], ascending=[False, True])
    assert (ordered.groupby("old_name").cumcount() + 1 == ordered.candidate_rank).all()


def test_detects_synthetic_renames_across_inactivity_gaps(
    spark, data_root, monkeypatch
):
    def inject_renames(table_name: str, time_col: str):
        """Read a table and rename 10% of companies after an inactivity gap of up to five months."""
        gap_start = "add_months(DATE '2021-09-01', pmod(hash(company, 1), 16))"
        gap_end = f"add_months({gap_start}, pmod(hash(company, 2), 6))"
        is_renamed = f"pmod(hash(company), 10) = 0 AND {time_col} >= {gap_start}"
        df = read_table(spark, str(data_root / "sf0.1"), table_name)
        df = df.where(f"({is_renamed} AND {time_col} < {gap_end}) IS NOT TRUE")
        return df.withColumn(
            "company", expr(f"IF({is_renamed}, '=' || company, company)")
        )

    shipments = inject_renames("shipments", "date_generated")
    accounts = inject_renames("accounts", "report_month")
    dated_df = shipments.dropna(subset=["company", "date_generated"])
    names = {name for (name,) in dated_df.select("company").distinct().collect()}
    expected_pairs = {(name, f"={name}") for name in names if f"={name}" in names}
    result = collect_tuples(
        renames.detect_company_renames(shipments, accounts, OCTOBER)
    )
    assert (
        len(expected_pairs & {row[:2] for row in result})
        >= 0.9 * len(expected_pairs)
        > 100
    )

    monkeypatch.setattr(best_matches, "FANOUT", 10**9)
    assert (
        collect_tuples(renames.detect_company_renames(shipments, accounts, OCTOBER))
        == result
    )
