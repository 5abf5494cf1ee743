"""Tests for company summaries, volume ranks, weekly counts and trends."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhaul.functions.dates import Period
from tallyhaul.operators.activity import daily_activity, latest_weeks, weekly_counts
from tallyhaul.operators.companies import company_summary, with_volume_rank
from tallyhaul.operators.trends import detect_change_points, fit_trend_lines
from tests.support import (
    make_daily_shipments,
    frame,
    collect_by_key,
    make_series_df,
    make_shipment,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("counts", "ranks"),
    [
        ([1, 2, 3, 4, 5, 6], [3, 3, 2, 2, 1, 1]),
        ([1, 2, 3, 4], [3, 2, 1, 1]),
        ([1, 1, 1, 1, 9], [1, 1, 1, 1, 1]),
        ([0], [1]),
    ],
)
def test_volume_rank(spark, counts, ranks):
    ranked_df = with_volume_rank(frame(spark, "shipment_count LONG", zip(counts)))
    assert collect_tuples(ranked_df, "shipment_count", "volume_rank") == list(
        zip(counts, ranks)
    )


def test_summary_ignores_nulls_and_breaks_ties(spark):
    rows = [
        make_shipment("skips", "2023-01-01", mode=None, week_num=1),
        make_shipment("skips", "2023-01-02", mode="Rail", week_num=-2),
        make_shipment("skips", "2023-01-03", bill=None, mode="Air"),
        make_shipment("ties", "2023-01-01", mode="Rail", week_num=52, charge="0.10"),
        make_shipment("ties", "2023-01-01", mode="Air", week_num=0, charge="0.20"),
        make_shipment("undated", "1950-01-01", mode="Rail", week_num=9),
        make_shipment("undated", None, mode="Air", week_num=2),
        make_shipment("blank", None, bill=None),
        make_shipment(None, "2023-01-01"),
    ]
    summary_df = company_summary(frame(spark, "shipments", rows)).drop("first_date")
    assert collect_tuples(summary_df) == [
        ("blank", 0, 0, None, None, None),
        ("skips", 2, 0, datetime(2023, 1, 3), "Rail", -2),
        ("ties", 2, Decimal("0.3"), datetime(2023, 1, 1), "Air", 52),
        ("undated", 2, 0, datetime(1950, 1, 1), "Rail", 2),
    ]


def test_null_bills_are_excluded_from_daily_but_not_weekly_counts(spark):
    rows = [
        make_shipment("A", "2023-05-01", bill, week_num=18)
        for bill in ("B1", "B1", None)
    ]
    shipments_df = frame(spark, "shipments", rows)
    assert daily_activity(shipments_df).first().shipment_count == 2
    assert weekly_counts(shipments_df, 2023).first().shipment_count == 3


def test_latest_weeks_ranks_by_reported_week_number(spark):
    weeks = {"2022-12-31": 53, "2023-01-01": 52, "2023-03-08": 10, "2023-10-02": 40}
    shipments_df = frame(
        spark,
        "shipments",
        [make_shipment("A", d, week_num=w) for d, w in weeks.items()],
    )
    assert collect_tuples(
        latest_weeks(shipments_df, 2023), "week_rank", "week_num"
    ) == [(1, 52), (2, 40)]


def test_trend_lines(spark):
    rows = (
        make_daily_shipments("rising", "2023-09-26", [1, 3, 5, 7, 9, 50])
        + make_daily_shipments("flat", "2023-09-28", [2, 2, 2])
        + make_daily_shipments("one day", "2023-09-30", [4])
    )
    trends_df = fit_trend_lines(frame(spark, "shipments", rows), date(2023, 10, 1))
    assert collect_tuples(trends_df.filter("scope = 'overall'").drop("scope")) == [
        ("flat", 3, 0, 2, None),
        ("rising", 5, 2, 1, 1),
    ]


def test_change_points(spark):
    series = {
        "step": [1] * 25 + [4] * 15,
        "symmetric": [0] * 15 + [1] * 10 + [0] * 15,
        "early": [9] + [0] * 39,
        "constant": [2] * 40,
    }
    period = Period(date(2023, 1, 1), date(2023, 2, 9))
    change_points = collect_by_key(
        detect_change_points(make_series_df(spark, "2023-01-01", series), period)
    )
    assert {name: tuple(row)[1:] for name, row in change_points.items()} == {
        "step": (date(2023, 1, 26), 1, 4),
        "symmetric": (date(2023, 1, 16), 0, 0.4),
        "early": (date(2023, 1, 15), 9 / 14, 0),
    }
