"""Tests that the summary and statuses are computed in one pass with a single daily aggregation."""

import re
from datetime import date

import pytest

from tallyhaul.operators.companies import company_summary, summary_parts
from tallyhaul.operators.periods import STATUS_COLUMNS
from tallyhaul.operators.volume_checks import company_statuses, summary_with_statuses
from tests.support import (
    assert_same_rows,
    make_daily_shipments,
    frame,
    get_physical_plan,
    make_shipment,
)

RUN_DATE = date(2023, 10, 1)

IN_PERIOD_ROWS = [
    *make_daily_shipments(
        "A", "2023-08-02", [1, 2] * 15 + [4, 6] * 15, mode="LTL", charge=2.5
    ),
    *make_daily_shipments("A", "2023-08-20", [2, 0, 1] * 10, mode="Air", week_num=35),
    *make_daily_shipments("A", "2023-09-01", [2] * 5, bill=None),
    *make_daily_shipments("", "2023-09-10", [2, 2]),
    *make_daily_shipments(None, "2023-09-10", [3], mode="Air"),
]
OUT_OF_PERIOD_ROWS = [
    make_shipment("A", "2020-01-01", mode="Rail", charge=7, week_num=1),
    make_shipment("A", "2023-10-05", week_num=40),
    *[make_shipment("Undated", None, mode="Air", week_num=3)] * 2,
    make_shipment("Blank", None, None),
]


def test_daily_aggregation_runs_only_once(spark):
    plan = get_physical_plan(
        summary_with_statuses(frame(spark, "shipments", IN_PERIOD_ROWS), RUN_DATE)
    )
    daily_aggregates = re.findall(r"(\w+Aggregate)\nInput.*\nKeys.*day_number", plan)
    assert daily_aggregates == ["HashAggregate"] * 2


@pytest.mark.parametrize("folded", [False, True])
def test_matches_separate_passes_with_duplicates_and_nulls(spark, folded):
    all_shipments = frame(spark, "shipments", IN_PERIOD_ROWS + OUT_OF_PERIOD_ROWS)
    input_shipments = (
        frame(spark, "shipments", IN_PERIOD_ROWS) if folded else all_shipments
    )
    out_of_period_aggregates = (
        summary_parts(frame(spark, "shipments", OUT_OF_PERIOD_ROWS)) if folded else None
    )
    statuses = company_statuses(all_shipments, RUN_DATE).select(
        "company", *STATUS_COLUMNS
    )
    assert_same_rows(
        summary_with_statuses(
            input_shipments, RUN_DATE, outside=out_of_period_aggregates
        ),
        company_summary(all_shipments).join(statuses, "company"),
    )
