"""Tests that period extracts include every row and use storage efficiently at any scale."""

import csv
import gzip
from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhaul.jobs import volume_report
from tallyhaul.operators.periods import COMPARISONS, MONTHLY_ALERT
from tallyhaul.operators.volume_checks import company_statuses
from tallyhaul.plans import volume
from tallyhaul.plans.common import read_shipments
from tallyhaul.sources.tables import get_table_path
from tests.support import (
    assert_same_rows,
    make_daily_shipments,
    frame,
    read_report,
    make_series_df,
    make_shipment,
    stages_run,
    collect_tuples,
    write_data_folder,
)

RUN_DATE = date(2023, 10, 1)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module")
def three_years(spark, tmp_path_factory) -> str:
    """Write one shipment per day for 1,095 days; the comparison periods cover the last 730."""
    rows = make_daily_shipments("A", "2020-10-01", [1] * 1095)
    return write_data_folder(
        tmp_path_factory.mktemp("three_years"), {"shipments": rows}
    )


def write_extracts(spark, output_dir, comparisons=COMPARISONS):
    shipments_df = make_series_df(
        spark, "2023-09-01", {' Acme, "A"\\\r\n': [3] * 30, None: [1] * 30}
    )
    statuses_df = company_statuses(shipments_df, RUN_DATE)
    return volume_report.write_period_extracts(
        shipments_df, statuses_df, str(output_dir), RUN_DATE, comparisons
    )


def test_large_extracts_are_compressed_and_overwrite_uncompressed_files(
    spark, tmp_path
):
    uncompressed = write_extracts(spark, tmp_path).toArrow()
    uncompressed_bytes = sum(
        part_file.stat().st_size for part_file in tmp_path.rglob("*.csv")
    )
    session = spark.newSession()
    session.conf.set("spark.tallyhaul.maxPlainExtractRows", "119")
    assert_same_rows(write_extracts(session, tmp_path), uncompressed)

    part_files = list(tmp_path.rglob("*.csv.gz"))
    row_count = 0
    assert len({part_file.parent for part_file in part_files}) == 10 and not list(
        tmp_path.rglob("*.csv")
    )
    assert (
        sum(part_file.stat().st_size for part_file in part_files)
        < uncompressed_bytes / 3
    )
    for part_file in part_files:
        with gzip.open(part_file, "rt", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header[:2] == ["Company", "Bill of Lading"]
        row_count += len(rows)
    assert row_count == uncompressed.num_rows == 5 * 120


@pytest.mark.parametrize("company", ["A", None])
@pytest.mark.parametrize(("plain_rows", "suffix"), [(2, ".gz"), (3, ".csv")])
def test_duplicate_and_null_company_rows_count_towards_compression_threshold(
    spark, tmp_path, company, plain_rows, suffix
):
    days = ("2022-01-01", "2022-01-01", "2021-09-30", "2023-10-01", None)
    rows = [
        make_shipment(None, "2021-10-01", None),
        *(make_shipment(company, day) for day in days),
    ]
    data_dir = write_data_folder(tmp_path, {"shipments": rows})
    session = spark.newSession()
    session.conf.set(volume_report.PLAIN_ROWS_SETTING, str(plain_rows))
    extracts_df = volume.export_period_extracts(
        session, data_dir, output_dir=str(tmp_path)
    )
    assert extracts_df.count() == 3
    assert {
        part_file.suffix for part_file in tmp_path.glob("period_extracts/*/*/part-*")
    } == {suffix}


def test_extracts_skip_partition_sort_and_leave_no_scratch_files(
    with_own_scratch, tmp_path, monkeypatch
):
    original_write = volume_report.write_csv_report
    sorted_rows = []

    def write_spy(df, *args, **kwargs):
        if kwargs.get("split_by"):
            sorted_rows.extend(df.collect())
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(volume_report, "write_csv_report", write_spy)
    assert write_extracts(with_own_scratch, tmp_path).count() == 5 * 120
    assert not sorted_rows and not list(tmp_path.glob("scratch/**/*.parquet"))


def test_rerun_with_different_alerts_removes_stale_extracts(spark, tmp_path):
    write_extracts(spark, tmp_path, [MONTHLY_ALERT])
    label = "30/30: 100%41 [été]?"
    extracts_df = write_extracts(spark, tmp_path, [replace(MONTHLY_ALERT, label=label)])
    assert collect_tuples(extracts_df.groupBy("alert", "period").count()) == [
        (label, "recent", 120)
    ]
    assert len(list(tmp_path.glob("period_extracts/alert=*/period=*"))) == 2


def test_extracts_are_written_in_single_pass_without_sorting(
    spark, three_years, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_CONF, "0")
    shipments_df = read_shipments(session, three_years)
    with stages_run(session) as stages:
        volume.export_period_extracts(session, three_years, output_dir=str(tmp_path))
    assert sorted(filter(None, (stage.inputRecords() for stage in stages))) == [
        1,
        1095,
        1095,
    ]

    # Empty statuses eliminate the join, so any execution memory usage would indicate a sort.
    empty_statuses_df = company_statuses(shipments_df, RUN_DATE).limit(0)
    with stages_run(session) as stages:
        volume_report.write_period_extracts(
            shipments_df, empty_statuses_df, str(tmp_path), RUN_DATE
        )
    assert stages[-1].outputRecords() == 2 * sum(alert.days for alert in COMPARISONS)
    assert (
        stages[-1].peakExecutionMemory() == 0
        and session.conf.get(MAX_WRITERS_CONF) == "0"
    )


@pytest.mark.parametrize("as_of", [RUN_DATE, datetime(2023, 10, 1, 9, 30)])
def test_extracts_keep_duplicates_and_null_companies_but_drop_null_dates(
    as_if_large, tmp_path, as_of
):
    duplicate_row = make_shipment("A", "2023-09-30 23:59")
    null_company_row = make_shipment(None, "2023-09-01", None)
    shipments_df = frame(
        as_if_large,
        "shipments",
        [duplicate_row, duplicate_row, null_company_row, make_shipment("A", None)],
    )
    statuses_df = company_statuses(shipments_df, as_of)
    extracts_df = volume_report.write_period_extracts(
        shipments_df, statuses_df, str(tmp_path), as_of, [MONTHLY_ALERT]
    )

    last_date = datetime(2023, 9, 30, 23, 59)
    first_day_rows = [("recent", None, None, None)] if as_of == RUN_DATE else []
    assert collect_tuples(
        extracts_df, "period", "company", "bill_of_lading", "last_date"
    ) == [
        *first_day_rows,
        *[("recent", "A", "B", last_date)] * 2,
    ]
    alert_dir = tmp_path / "period_extracts/alert=Monthly Alert"
    header, _ = read_report(alert_dir / "period=recent")
    assert read_report(alert_dir / "period=previous") == (header, [])


def test_alert_job_computes_intervals_without_extra_scan(spark, three_years, tmp_path):
    with stages_run(spark) as stages:
        volume.company_alert_report(spark, three_years, output_dir=str(tmp_path))
    input_counts = [stage.inputRecords() for stage in stages]
    assert sorted(row_count for row_count in input_counts if row_count >= 730) == [
        1095,
        1095,
    ]


@pytest.mark.parametrize(
    "as_of", [RUN_DATE, datetime(2023, 10, 1, 9, 30), date(2000, 1, 1)]
)
def test_alert_job_interval_counts_match_direct_scan(as_if_large, tmp_path, as_of):
    days = (
        "2021-09-30",
        "2021-10-01",
        "2023-09-01",
        "2023-09-30 23:59",
        "2023-10-01",
        None,
    )
    rows = [
        make_shipment(company, day, None)
        for day in days
        for company in ("A", "A", None)
    ]
    data_dir = write_data_folder(tmp_path, {"shipments": rows})
    shipments_path = get_table_path(data_dir, "shipments")
    volume_report.run_alert_job(
        as_if_large, shipments_path, None, f"{tmp_path}/job", as_of
    )
    volume.date_intervals_report(as_if_large, data_dir, as_of, f"{tmp_path}/scan")
    job_report, scan_report = (
        read_report(tmp_path / subdir / "date_intervals") for subdir in ("job", "scan")
    )
    assert job_report == scan_report and len(scan_report[1]) == 5


@pytest.mark.parametrize("repeats", [0, 2])
def test_alert_job_reports_interval_counts_with_no_companies(spark, tmp_path, repeats):
    data_dir = write_data_folder(
        tmp_path, {"shipments": [make_shipment(None, "2023-09-30")] * repeats}
    )
    shipments_path = get_table_path(data_dir, "shipments")
    assert volume_report.run_alert_job(
        spark, shipments_path, None, str(tmp_path), RUN_DATE
    ).isEmpty()
    _, intervals = read_report(tmp_path / "date_intervals")
    assert [row[-2:] for row in intervals] == [[str(repeats), "0"]] * 5


def test_alert_job_writes_no_intermediate_copy_when_statuses_cannot_be_broadcast(
    as_if_large, tmp_path
):
    hot_key_rows = [make_shipment("Hot", "2022-01-01")] * 1200
    other_rows = [
        make_shipment(None, "2022-01-01"),
        make_shipment("A", "2022-01-02", None),
        make_shipment("A", None),
    ]
    shipments_path = get_table_path(
        write_data_folder(tmp_path, {"shipments": hot_key_rows + other_rows}),
        "shipments",
    )
    with stages_run(as_if_large) as stages:
        volume_report.run_alert_job(
            as_if_large, shipments_path, None, str(tmp_path), RUN_DATE
        )
    assert [
        stage.outputRecords() for stage in stages if stage.outputRecords() > 1000
    ] == [1202]

    _, extract_rows = read_report(
        tmp_path / "period_extracts/alert=YOY Alert/period=previous"
    )
    assert sorted(row[0] for row in extract_rows) == ["", "A", *["Hot"] * 1200]
    _, intervals = read_report(tmp_path / "date_intervals")
    assert ["YOY Alert", "0", "1202"] in [row[-3:] for row in intervals]
