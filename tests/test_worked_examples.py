"""Query tests on small synthetic boundary cases with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from tallyhaul.functions.labels import (
    SIGNIFICANTLY_LESS,
    SIGNIFICANTLY_MORE,
    NO_P_VALUE,
    NO_TIER,
    NOT_ENOUGH_DATA,
    UNASSIGNED,
    NO_SIGNIFICANT_DIFFERENCE,
)
from tallyhaul.operators import reports, revisions
from tallyhaul.operators.periods import STATUS_COLUMNS
from tallyhaul.plans.catalog import get_all_queries
from tests.support import (
    make_daily_shipments,
    frame,
    make_shipment,
    collect_tuples,
    write_data_folder,
)

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))
MONTHLY_ALERT_FILTER = "alert = 'Monthly Alert'"


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a catalog query on the given tables, leaving all others empty."""
    return lambda name, **tables: get_all_queries()[name](
        spark, write_data_folder(tmp_path, tables)
    )


def make_landing_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path.rpartition("/")[2], 3 * line_number, path.rpartition("/")[0], text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, start=2)
    ]


def test_rolling_volume_window_bounds_are_inclusive(query):
    days = [
        "2022-03-01",
        "2022-03-02",
        "2022-03-31",
        "2022-04-01",
        "2023-01-30",
        "2023-01-31",
    ]
    days += ["2023-03-01", "2023-03-01", "2023-03-02 23:59"]
    rows = [make_shipment("A", day) for day in days] + [
        make_shipment("A", "2023-03-31", None),
        make_shipment("A", None),
    ]
    actual = collect_tuples(
        query("rolling_volume", shipments=[*rows, make_shipment(None, "2023-03-31")])
    )
    assert len(actual) == 9
    assert (actual[0], actual[-1]) == (
        ("A", date(2022, 3, 1), 1, 0, 0),
        ("A", date(2023, 3, 31), 1, 3, 2),
    )


def test_returning_company_counts_in_original_cohort(query):
    rows = [
        make_shipment("A", "2022-12-31 23:59", None),
        make_shipment("B", "2022-12-01"),
        make_shipment("C", JAN),
    ]
    rows += [
        make_shipment("A", FEB),
        make_shipment("A", FEB),
        make_shipment(None, FEB),
        make_shipment("D", None),
    ]
    assert collect_tuples(query("cohort_retention", shipments=rows)) == [
        (date(2022, 12, 1), 0, 2, 2, 1.0),
        (date(2022, 12, 1), 2, 2, 1, 0.5),
        (JAN, 0, 1, 1, 1.0),
    ]


def test_bill_reconciliation_reports_first_discrepancy_per_bill(query):
    def make_bills(*rows):
        return [
            make_shipment(company, JAN, bill, charge=charge)
            for company, bill, charge in rows
        ]

    common_rows = [("A", "same", 5), ("A", None, 1)]
    shipments = make_bills(
        *common_rows,
        ("A", "s", 1),
        *[("A", "rows", 2)] * 2,
        ("A", "cent", 1),
        ("A", "0", None),
    )
    details = make_bills(
        *common_rows,
        ("A", "d", None),
        ("A", "rows", 3),
        ("A", "cent", 1.01),
        ("A", "0", 0),
    )
    shipments += make_bills(("uncovered", "s", 1))
    assert collect_tuples(
        query("bill_reconciliation", shipments=shipments, shipment_details=details)
    ) == [
        ("A", "cent", 1, 1, 1, 1.01, "charge_differs"),
        ("A", "d", 0, 1, 0, 0, "only_in_details"),
        ("A", "rows", 2, 1, 4, 3, "row_count_differs"),
        ("A", "s", 1, 0, 1, 0, "only_in_shipments"),
    ]


def test_price_per_pound_uses_only_rows_with_charge_and_weight(query):
    details = [
        ("1", "A", "Air", "Fast", 30, 10.0),
        (None, "A", "Air", "Fast", None, 5.0),
        ("3", "A", "Air", None, 7, math.nan),
        ("4", "A", None, None, 1, 0.0),
    ]
    assert collect_tuples(query("carrier_mode_rollup", shipment_details=details)) == [
        ("all", None, None, 3, 38, 15, 3),
        ("carrier", None, None, 1, 1, 0, None),
        ("carrier", "Air", None, 1, 7, 0, None),
        ("carrier", "Air", "Fast", 1, 30, 15, 3),
        ("mode", None, None, 1, 1, 0, None),
        ("mode", "Air", None, 2, 37, 15, 3),
    ]


def test_quality_profile(query):
    rows = [
        *[make_shipment(None, None, None, loaded_at="2023-01-31 23:00")] * 3,
        # 2023-01-01 is in ISO week 52. A load delay of seven days is on time; eight days is late.
        make_shipment(
            "", JAN, week_num=52, loaded_at="2023-01-08 23:00", mode="Air", charge=0
        ),
        make_shipment("A", "2023-01-01 23:00", week_num=1, loaded_at="2023-01-09"),
        make_shipment(
            "A",
            "2023-01-01 23:00",
            week_num=1,
            loaded_at="2023-01-09",
            remarks="differs",
        ),
    ]
    assert collect_tuples(query("shipment_quality_profile", shipments=rows)) == [
        (JAN, 6, 3, 3, 5, 5, 3, 3, 2, 2, 2)
    ]


def test_signed_rank_averages_ties_and_drops_zero_differences(query):
    # The differences are 1, -1, 3 and 0, so the ranks are 1.5, 1.5 and 3.
    rows = make_daily_shipments("A", "2023-04-04", [1, 0, 3, 2]) + make_daily_shipments(
        "A", "2023-07-03", [0, 1, 0, 2]
    )
    rows += [
        make_shipment("no bill", "2023-09-30", None),
        make_shipment("too early", "2023-04-03"),
    ]
    z = (4.5 - 3) / math.sqrt(3.5 - 6 / 48)
    assert collect_tuples(query("signed_rank_volume_test", shipments=rows)) == [
        ("A", 3, 4.5, pytest.approx(z), round(math.erfc(z / math.sqrt(2)), 6)),
        ("no bill", 0, 0, None, None),
    ]


def test_unpaired_test_with_and_without_variance(query):
    rows = make_daily_shipments(
        "constant", "2023-04-04", [1] * 180
    ) + make_daily_shipments("step", "2023-07-03", [1] * 90)
    # Nine bills on one day give a daily mean of 0.1 and variance of 0.9, so the standard error is 0.1.
    rows += make_daily_shipments("once", "2023-07-02", [9])
    assert collect_tuples(query("unpaired_volume_test", shipments=rows)) == [
        ("constant", 1, 1, None, None),
        ("once", 0.1, 0, pytest.approx(1), pytest.approx(0.31867, abs=1e-5)),
        ("step", 0, 1, -math.inf, 0),
    ]


def test_tier_crossings(query):
    tenure_records = [
        ("A", 12.5, JAN),
        ("A", math.nan, FEB),
        ("A", 13, MAR),
        ("A", 26, MAR),
        ("A", 27, APR),
    ]
    tenure_records += [("B", 13, JAN), ("B", 14, FEB), (None, 1, JAN), (None, 30, FEB)]
    accounts = [
        (company, active_months, None, month)
        for company, active_months, month in tenure_records
    ]
    assert collect_tuples(query("tier_crossings", accounts=accounts)) == [
        ("A", MAR, 13, JAN, 12.5, 26, False),
        ("A", MAR, 25, JAN, 12.5, 26, True),
    ]


def test_tenure_is_joined_as_of_shipment_date(query):
    tenure_records = [(12, FEB), (13, FEB), (13, FEB), (math.nan, MAR), (24.5, APR)]
    accounts = [
        (company, active_months, None, month)
        for active_months, month in tenure_records
        for company in ("A", None)
    ]
    rows = [
        make_shipment("A", day, charge=2)
        for day in ("2023-01-31 23:59", FEB, MAR, APR, None)
    ]
    actual = query(
        "charge_by_tenure_tier",
        shipments=[*rows, make_shipment(None, FEB)],
        accounts=accounts,
    )
    assert collect_tuples(actual) == [
        (JAN, NO_TIER, 1, 1, 2),
        (FEB, NO_TIER, 0, 1, 0),
        (FEB, "Tier 2", 1, 1, 2),
        (MAR, "Tier 2", 1, 1, 2),
        (APR, NO_TIER, 1, 1, 2),
    ]


def test_row_loaded_exactly_at_run_cutoff_is_late(query):
    on_time_rows = make_daily_shipments(
        "A", "2023-09-01", [1] * 6, loaded_at="2023-09-30 23:59:59"
    )
    late_rows = [
        make_shipment(company, "2023-09-07", loaded_at="2023-10-01")
        for company in ("A", "new")
    ]
    actual = query(
        "late_row_restatement",
        shipments=[*on_time_rows, *late_rows, make_shipment("calm", JAN)],
    )
    assert collect_tuples(actual.filter(MONTHLY_ALERT_FILTER).drop("alert")) == [
        ("A", 0, 6, NO_SIGNIFICANT_DIFFERENCE, 0, 7, SIGNIFICANTLY_MORE, True),
        ("new", None, None, None, 0, 1, NO_SIGNIFICANT_DIFFERENCE, True),
    ]
    assert (
        collect_tuples(
            actual.filter(f"NOT {MONTHLY_ALERT_FILTER}"), "company", "status_changed"
        )
        == [("A", False)] * 4 + [("new", True)] * 4
    )


def test_status_intervals_and_transitions(spark):
    runs = [
        ("A", JAN, SIGNIFICANTLY_MORE),
        ("A", FEB, SIGNIFICANTLY_MORE),
        ("A", MAR, SIGNIFICANTLY_LESS),
        ("A", APR, SIGNIFICANTLY_MORE),
        ("B", APR, SIGNIFICANTLY_MORE),
    ]
    history = frame(
        spark,
        "company STRING, run_date DATE, status STRING, alert STRING",
        [(*run, "x") for run in runs],
    )
    assert collect_tuples(
        revisions.compute_status_intervals(history).drop("alert")
    ) == [
        ("A", JAN, MAR, SIGNIFICANTLY_MORE, None, 2),
        ("A", MAR, APR, SIGNIFICANTLY_LESS, SIGNIFICANTLY_MORE, 1),
        ("A", APR, None, SIGNIFICANTLY_MORE, SIGNIFICANTLY_LESS, 1),
        ("B", APR, None, SIGNIFICANTLY_MORE, None, 1),
    ]
    assert collect_tuples(
        revisions.count_status_transitions(history).drop("alert")
    ) == [
        (SIGNIFICANTLY_LESS, SIGNIFICANTLY_MORE, 1, 1.0),
        (SIGNIFICANTLY_MORE, SIGNIFICANTLY_LESS, 1, 0.5),
        (SIGNIFICANTLY_MORE, SIGNIFICANTLY_MORE, 1, 0.5),
    ]


def test_backtest_compares_daily_rates_over_exactly_ninety_days(spark):
    days_by_company = {
        "up": [JAN] * 3 + ["2023-03-31 23:59"],
        "level": [JAN] * 3,
        "gone": ["2022-12-31", APR],
    }
    shipments = frame(
        spark,
        "shipments",
        [
            make_shipment(name, day)
            for name in days_by_company
            for day in days_by_company[name]
        ],
    )
    schema = "company STRING, run_date DATE, alert STRING, previous_count LONG, status STRING"
    alert_rows = [
        (name, JAN, "Monthly Alert", 1, SIGNIFICANTLY_MORE) for name in days_by_company
    ] + [("up", JAN, "YOY Alert", 17, NO_SIGNIFICANT_DIFFERENCE)]
    assert collect_tuples(
        revisions.backtest(shipments, frame(spark, schema, alert_rows), [JAN], 90)
    ) == [
        ("Monthly Alert", SIGNIFICANTLY_MORE, 3, 3, 1, 1, 1, 1 / 3),
        ("YOY Alert", NO_SIGNIFICANT_DIFFERENCE, 1, 1, 0, 1, 0, None),
    ]


def test_company_rename_does_not_trigger_volume_alert(query):
    rows = make_daily_shipments("Old", "2023-08-02", [1] * 30) + make_daily_shipments(
        "New", "2023-09-01", [1] * 30
    )
    aliases = [(1, "Old", "Between"), (2, "New", "Between"), (3, "Idle", "Unused")]
    actual = query(
        "merged_company_alert_results",
        shipments=[*rows, make_shipment("Z", None)],
        company_aliases=aliases,
    )
    assert collect_tuples(actual.filter(MONTHLY_ALERT_FILTER).drop("alert")) == [
        ("Between", 2, 30, 30, NOT_ENOUGH_DATA),
        ("Z", 1, 0, 0, NOT_ENOUGH_DATA),
    ]


def test_lost_charge_includes_only_declining_companies_and_may_be_negative(spark):
    results = [
        ("A", SIGNIFICANTLY_LESS, 5, 8),
        ("B", SIGNIFICANTLY_MORE, 9, 1),
        ("C", NO_P_VALUE, 2, 2),
        ("D", NOT_ENOUGH_DATA, 0, 4),
    ]
    schema = "alert STRING, company STRING, status STRING, previous_charge LONG, recent_charge LONG"
    results = frame(
        spark,
        schema,
        [("x", *row) for row in [*results, ("E", NO_SIGNIFICANT_DIFFERENCE, 7, 1)]],
    )
    reps = frame(
        spark,
        "company STRING, sales_rep STRING",
        [*zip("ABC", ["Rep"] * 3), ("D", None)],
    )
    assert collect_tuples(reports.build_rep_scorecard(results, reps).drop("alert")) == [
        ("Rep", 3, 1, 1, 1, 11, -3),
        (UNASSIGNED, 2, 0, 0, 1, 5, 0),
    ]


def test_call_list_breaks_ties_by_code_point_and_keeps_top_ten(spark):
    schema = "sales_rep STRING, shipment_count LONG, company STRING, volume_rank INT"
    schema += ", total_charge LONG" + "".join(
        f", {column} STRING" for column in STATUS_COLUMNS
    )
    companies = [
        *((name, 1, 5, 1) for name in "abcdefghiZ"),
        ("top", 1, 6, 2),
        ("small", 2, 9, 5),
        ("calm", 1, 9, 0),
    ]
    rows = [
        (
            "Rep",
            1,
            *row,
            *[SIGNIFICANTLY_MORE] * (5 - falling_count),
            *[SIGNIFICANTLY_LESS] * falling_count,
        )
        for *row, falling_count in companies
    ]
    actual = collect_tuples(
        reports.build_call_list(frame(spark, schema, rows)),
        "call_order",
        "company",
        "falling_alert_count",
    )
    assert actual == [
        (1, "top", 2),
        *((order, name, 1) for order, name in enumerate("Zabcdefgh", start=2)),
    ]


def test_company_is_dormant_after_31_inactive_days(query):
    days = ["2022-08-30 23:59", "2022-08-31", "2022-08-31"]
    rows = [
        *(make_shipment("A", day, charge=1) for day in days),
        make_shipment("A", "2023-08-30 23:59", None, charge=5),
    ]
    rows += [
        make_shipment("active", "2023-08-31", None),
        make_shipment("undated", None),
        make_shipment(None, JAN),
    ]
    assert collect_tuples(query("dormant_companies", shipments=rows)) == [
        ("A", date(2023, 8, 30), 32, 2, 7, UNASSIGNED)
    ]


def test_tier_review_keeps_duplicates_and_leaves_prospects_unassigned(query):
    accounts = [("A", 13, 0.1, JAN)] * 2 + [
        ("A", 14, 0.1, FEB),
        ("prospect", 25, 9.0, JAN),
        (None, 25, 0.1, None),
    ]
    rosters = [(1, "Rep", "A"), (2, "Rep", "prospect")]
    assert collect_tuples(
        query(
            "tier_review_list",
            accounts=accounts,
            rosters=rosters,
            shipments=[make_shipment("A", JAN)],
        )
    ) == [
        (None, None, "New Tier 3 Status", None, None, None, UNASSIGNED),
        *[("A", JAN, "New Tier 2 Status", None, 1, NOT_ENOUGH_DATA, "Rep")] * 2,
        ("prospect", JAN, "New Tier 3 Status", 9.0, None, None, UNASSIGNED),
    ]


def test_roster_reconciliation(query):
    entries = [
        ("R", "ok"),
        ("R", "ok"),
        ("R", "ok", "East"),
        ("R", "rival"),
        ("r", "rival"),
        (None, "blank"),
        ("R", "old"),
    ]
    actual = query(
        "roster_reconciliation",
        rosters=[(order, *entry) for order, entry in enumerate(entries)],
        company_aliases=[(1, "old", "new")],
        shipments=[
            make_shipment(name, None, None)
            for name in ("ok", "ok", "rival", "blank", "old", None)
        ],
    )
    assert collect_tuples(actual) == [
        ("blank", 1, 1, 0, "no_rep"),
        ("new", 0, 1, 1, "not_shipping"),
        ("ok", 2, 2, 1, "ok"),
        ("old", 1, 0, 0, "no_rep"),
        ("rival", 1, 2, 2, "several_reps"),
    ]


def test_header_audit(query):
    files = {
        "x/a.csv": ['A,"B",,A', "1", "", "1"],
        "x/b.csv": ["B"],
        "x/blank.csv": ["", "A"],
        "x/broken.csv": ['"A', "1", "2"],
        "x/c.txt": ["C", "1"],
        "x/old/a.csv": ["A", "1"],
    }
    assert collect_tuples(
        query("export_header_audit", export_lines=make_landing_rows(files))
    ) == [
        ("x", "A", 1, 3, 2, 3),
        ("x", "B", 2, 2, 2, 3),
        ("x/old", "A", 1, 0, 1, 0),
    ]


def test_control_totals_treat_unparseable_amounts_as_zero(query):
    lines = [
        "Week Num,Charge",
        "x,1.5",
        "x,1.5",
        ',"-0.25"',
        "",
        "1, 2",
        "1,2.345",
        "1,NA",
        "1,2,3",
    ]
    files = {
        "shipments/a.csv": lines,
        "shipments/b.csv": ["Charge"],
        "shipments/c.csv": ["charge", "1"],
    }
    actual = query(
        "export_control_totals",
        export_lines=make_landing_rows(files | {"details/a.csv": lines}),
    )
    assert collect_tuples(actual) == [
        ("a.csv", 7, 4, 2.75),
        ("b.csv", 0, 0, 0),
        ("c.csv", 1, 1, 0),
    ]


def test_date_coverage(query):
    dates = [
        "1/1/2023",
        "2023-01-01 23:59:59",
        "2023-03-01",
        "2023-02-29",
        "2023-02-29",
        "2023-1-5",
        "NA",
    ]
    files = {
        "shipments/a.csv": ["Date Generated", *dates],
        "shipments/b.csv": ["Date Generated", "NULL"],
    }
    assert collect_tuples(
        query("export_date_coverage", export_lines=make_landing_rows(files))
    ) == [("a.csv", JAN, MAR, 2, 3)]


def test_inferred_types(query):
    lines = [
        "int,wide,time,mixed,spaced,",
        "-007,1,1/2/2023,1,1,",
        f'NA,{"9" * 19},2023-01-02,1/2/2023," 2",""',
        "x",
    ]
    actual = query(
        "infer_export_types",
        export_lines=make_landing_rows({"x/a.csv": lines, "x/b.csv": ["", "1"]}),
    )
    assert collect_tuples(actual.drop("folder", "file_name")) == [
        (1, "int", 1, 1, 0, 0, 0, "bigint"),
        (2, "wide", 0, 1, 1, 0, 0, "double"),
        (3, "time", 0, 0, 0, 2, 0, "timestamp"),
        (4, "mixed", 0, 1, 0, 1, 0, "string"),
        (5, "spaced", 0, 1, 0, 0, 1, "string"),
        (6, "", 2, 0, 0, 0, 0, "empty"),
    ]


def test_charge_bridge(query):
    previous_rows = [
        make_shipment("A", "2023-07-02 23:59", mode=mode, charge=charge)
        for mode, charge in [("Air", 30), (None, 10), (None, None)]
    ]
    recent_rows = [
        make_shipment(company, "2023-07-03", mode="Air", charge=33)
        for company in "AAAN"
    ]
    # A's three recent rows cost 60 at the previous average, 90 at the previous Air price, and 99 as charged.
    assert collect_tuples(
        query("charge_bridge", shipments=previous_rows + recent_rows)
    ) == [
        ("A", 40, 99, 20, 30, 9),
        ("N", 0, 33, 33, 0, 0),
    ]


def test_period_calendar_lists_every_day(query):
    days = [
        "2023-08-01 23:59",
        "2023-08-02",
        "2023-09-30 23:59",
        "2023-09-30",
        "2023-10-01",
    ]
    actual = query(
        "period_calendar", shipments=[make_shipment(None, day, None) for day in days]
    )
    assert actual.count() == 2 * (30 + 30 + 90 + 182 + 365)
    assert collect_tuples(
        actual.filter(f"{MONTHLY_ALERT_FILTER} AND shipment_rows > 0").drop("alert")
    ) == [
        ("previous", 0, date(2023, 8, 2), 1),
        ("recent", 29, date(2023, 9, 30), 2),
    ]


@pytest.mark.parametrize("name", ["shipments_with_lifespan", "attach_alert_status"])
def test_company_lifespan_is_joined_to_every_shipment(query, name):
    rows = [
        make_shipment("A", "2023-01-01 08:00", None),
        make_shipment("A", "2024-01-01"),
        make_shipment("A", None),
    ]
    actual = query(
        name, shipments=[*rows, make_shipment("a", None), make_shipment(None, JAN)]
    )
    assert collect_tuples(actual, "company", "first_date", "last_date") == [
        (None, None, None),
        *[("A", datetime(2023, 1, 1, 8), datetime(2024, 1, 1))] * 3,
        ("a", None, None),
    ]


def test_company_statuses_are_joined_to_every_shipment(query):
    rows = [
        *make_daily_shipments("A", "2023-09-01", [1] * 7),
        make_shipment("A", None),
        make_shipment(None, JAN),
    ]
    actual = collect_tuples(
        query("attach_alert_status", shipments=rows), "company", *STATUS_COLUMNS
    )
    assert actual == [
        (None,) * 6,
        *[("A", SIGNIFICANTLY_MORE, *[NOT_ENOUGH_DATA] * 4)] * 8,
    ]


def test_drilldown_matches_exact_name_and_includes_full_boundary_days(spark, tmp_path):
    days_by_bill = {
        "early": "2022-12-31 23:59",
        "first": JAN,
        "last": "2023-03-31 23:59",
        "late": APR,
        "undated": None,
    }
    rows = [
        make_shipment(name, day, bill)
        for name in ("A", "A", "a", "A ")
        for bill, day in days_by_bill.items()
    ]
    data_dir = write_data_folder(tmp_path, {"shipments": rows})
    actual = get_all_queries()["company_drilldown"](
        spark, data_dir, company="A", run_date=APR
    )
    assert (
        collect_tuples(actual, "company", "bill_of_lading")
        == [("A", "first")] * 2 + [("A", "last")] * 2
    )


def test_distinct_companies_preserves_case_whitespace_and_empty_strings(query):
    rows = [make_shipment(name, None, None) for name in ("A", "A", "a", "A ", "", None)]
    assert collect_tuples(query("distinct_companies", shipments=rows)) == [
        ("",),
        ("A",),
        ("A ",),
        ("a",),
    ]


def test_tied_profits_have_same_rank_and_cumulative_share(query):
    margins = {
        "A": [0.25, 0.25, 0.75, math.inf],
        "B": [0.25],
        "C": [0.25],
        "D": [math.nan],
        "E": [-1.0],
    }
    accounts = [
        (name, None, margin, JAN) for name in margins for margin in margins[name]
    ]
    rows = [make_shipment(name, "2023-01-31", charge=100) for name in margins]
    rows += [make_shipment("A", FEB, charge=7), make_shipment("A", "2022-12-31")]
    assert collect_tuples(
        query("company_profit_ranking", shipments=rows, accounts=accounts)
    ) == [
        (2022, "A", 0, 0, 0, 1, None),
        (2023, "A", 107, 7, 50, 1, 0.5),
        (2023, "B", 100, 0, 25, 2, 1),
        (2023, "C", 100, 0, 25, 2, 1),
        (2023, "D", 100, 100, 0, 4, 1),
        (2023, "E", 100, 0, -100, 5, 1),
    ]


def test_tier_backfill_uses_only_reports_as_of_each_run_month(query):
    january = [("A", 1, margin, JAN) for margin in (1.0, 2.0, 3.0, 8.0)] + [
        ("undated", 13, 4.0, None)
    ]
    february = [("B", 1, margin, FEB) for margin in (8.0, 8.0, 8.0, 15.5)] + [
        ("B", 25, math.nan, FEB)
    ]
    actual = query("tier_history_backfill", accounts=january + february)
    assert collect_tuples(
        actual,
        "run_month",
        "company",
        "active_months",
        "margin_outliers",
        "lower_fence",
        "upper_fence",
    ) == [
        (JAN, "A", 1, 8, -1, 7),
        (JAN, "undated", 13, None, -1, 7),
        (FEB, "B", 25, None, -4.5, 15.5),
        (FEB, "undated", 13, None, -4.5, 15.5),
    ]
