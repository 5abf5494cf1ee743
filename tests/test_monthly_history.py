"""Tests that monthly history queries match a full scan while reading only the required months."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhaul.functions.dates import Period, month_starts
from tallyhaul.functions.labels import NO_P_VALUE, NOT_ENOUGH_DATA
from tallyhaul.jobs.monthly_history import MonthlyHistory
from tallyhaul.operators.companies import company_summary
from tallyhaul.operators.periods import (
    MONTHLY_ALERT,
    MONTHLY_YOY_ALERT,
    THREE_MONTHLY_ALERT,
    filter_period,
)
from tallyhaul.operators.reports import build_company_overview
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    collect_scan_metrics,
    make_shipment,
    stopped_before_commit,
    collect_tuples,
)
from tests.test_jobs import run

RUN_DATE = date(2023, 10, 1)


def count_scanned_month_files(df: DataFrame) -> int:
    """Count the shipment files a query scans, excluding the single summary file."""
    return collect_scan_metrics(df)["numFiles"] - 1


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory) -> tuple[MonthlyHistory, DataFrame]:
    """Return a history and its edge-case shipments, ingested in loads with overlapping dates."""
    shipments = read_table(spark, awkward_dir, "shipments")
    history = MonthlyHistory(str(tmp_path_factory.mktemp("history")))
    for load_id in range(3):
        history.add(
            shipments.filter(f"pmod(hash(company, date_generated), 3) = {load_id}"),
            load_id,
        )
    return history, shipments


def test_queries_scan_only_months_that_need_row_level_data(spark, tmp_path):
    days = [
        start.replace(day=day)
        for start in month_starts(RUN_DATE, 48)
        for day in (2, 28)
    ]
    rows = [
        *(make_shipment("A", day) for day in days),
        make_shipment("Gone", days[0]),
        make_shipment("?", None),
    ]
    history = MonthlyHistory(str(tmp_path))
    history.add(frame(spark, "shipments", rows), 1)
    assert collect_scan_metrics(history.read(spark))["numFiles"] == 49

    for alert, num_months in [
        (MONTHLY_ALERT, 2),
        (MONTHLY_YOY_ALERT, 2),
        (THREE_MONTHLY_ALERT, 6),
    ]:
        results = history.check(spark, RUN_DATE, [alert])
        assert count_scanned_month_files(results) == num_months
        assert collect_tuples(results, "company") == [("?",), ("A",), ("Gone",)]
    for period, num_months, num_shipments in [
        (Period.year(2022), 0, 24),
        (THREE_MONTHLY_ALERT.recent(RUN_DATE), 1, 5),
        (Period(date(2020, 12, 3), date(2023, 1, 27)), 2, 50),
    ]:
        summary = history.summary(spark, period)
        assert (
            count_scanned_month_files(summary),
            collect_tuples(summary, "shipment_count"),
        ) == (num_months, [(num_shipments,)])


@pytest.mark.parametrize("as_of", [RUN_DATE, datetime(2023, 3, 15, 9, 30)])
def test_volume_checks_and_overview_match_full_scan(spark, awkward, as_of):
    history, shipments = awkward
    alerts = [MONTHLY_ALERT, THREE_MONTHLY_ALERT]
    assert_same_rows(
        history.check(spark, as_of, alerts), check_volumes(shipments, as_of, alerts)
    )
    assert_same_rows(
        history.standing(spark, as_of), build_company_overview(shipments, as_of)
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("2023-01-01", "2023-12-31"),
        ("2022-12-31", "2023-09-01"),
        ("2023-09-02", "2023-09-29"),
        ("1899-12-01", "2023-08-30"),
        ("2023-09-30", "2023-08-01"),
    ],
)
def test_period_lookup_and_summary_match_full_scan(spark, awkward, first, last):
    (history, shipments), period = awkward, Period(
        *map(date.fromisoformat, (first, last))
    )
    period_df = filter_period(shipments, period)
    assert_same_rows(history.look_up(spark, period), period_df)
    assert_same_rows(history.summary(spark, period), company_summary(period_df))


def test_late_row_in_pruned_month_is_counted_after_commit(spark, tmp_path):
    history = MonthlyHistory(str(tmp_path))

    def get_statuses() -> list[tuple]:
        return collect_tuples(
            history.check(spark, RUN_DATE, [MONTHLY_YOY_ALERT]), "status"
        )

    assert get_statuses() == []
    history.add(
        frame(
            spark, "shipments", [make_shipment("A", f"{y}-09-09") for y in (2022, 2023)]
        ),
        1,
    )
    late_df = frame(spark, "shipments", [make_shipment("A", "2019-05-05")])
    with stopped_before_commit():
        history.add(late_df, 2)
    assert get_statuses() == [(NOT_ENOUGH_DATA,)] and history.read(spark).count() == 2

    for load_id in (2, 3, 2, 4):
        history.add(late_df, load_id)
    year_summary = history.summary(spark, Period.year(2019))
    assert get_statuses() == [(NO_P_VALUE,)] and collect_tuples(
        year_summary, "shipment_count"
    ) == [(3,)]
    assert collect_scan_metrics(year_summary) == {"numFiles": 1, "numOutputRows": 3}


def test_year_to_date_period_handles_leap_day():
    assert Period.year_until(2023, date(2024, 2, 29)).end == date(2023, 2, 28)
    assert list(Period.year_until(2023, date(2024, 2, 29)).whole_months) == [
        202301,
        202302,
    ]
    assert list(Period.year_until(2024, date(2025, 2, 28)).whole_months) == [202401]


def test_history_cli_commands(spark, tmp_path):
    rows = [
        make_shipment("A", "2022-09-09"),
        make_shipment("A", "2023-09-09"),
        make_shipment("B", "2022-01-01"),
    ]
    frame(spark, "shipments", rows).write.parquet(f"{tmp_path}/load.parquet")
    assert (
        run("history", tmp_path / "load.parquet", "--load", 1, "--output", tmp_path)
        == 0
    )
    for options, name, column, expected in [
        (("--year", 2023), "summary", "shipment_count", {"A": 1}),
        (("--run-date", RUN_DATE), "standing", "shipment_count", {"A": 2, "B": 1}),
        (
            ("--run-date", RUN_DATE, "--alert", "yoy"),
            "checks",
            "recent_count",
            {"A": 1, "B": 0},
        ),
    ]:
        assert run("from-history", tmp_path, *options, "--output", tmp_path) == 0
        output_rows = pq.read_table(tmp_path / "results" / name).to_pylist()
        assert {row["company"]: row[column] for row in output_rows} == expected
    assert run("from-history", tmp_path, "--year", 2023, "--alert", "monthly") == 1
