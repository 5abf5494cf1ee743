"""Tests for month partition pruning in period queries on loaded tables and the rolling store."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhaul.errors import InputError
from tallyhaul.functions.dates import Period, month_starts
from tallyhaul.jobs.loading import run_load_job
from tallyhaul.jobs.rolling_store import RollingStore
from tallyhaul.operators.activity import weekly_counts
from tallyhaul.operators.periods import (
    MONTHLY_YOY_ALERT,
    THREE_MONTHLY_ALERT,
    filter_period,
    explode_by_period,
)
from tallyhaul.operators.reports import build_company_overview
from tallyhaul.plans.catalog import get_all_queries
from tallyhaul.sources import exports
from tallyhaul.sources.layouts import SHIPMENTS
from tallyhaul.sources.tables import read_table, get_table_path
from tests.awkward import HEADERS
from tests.support import (
    assert_same_rows,
    frame,
    collect_scan_metrics,
    make_shipment,
    stopped_before_commit,
    collect_tuples,
    write_files,
)
from tests.test_jobs import run

RUN_DATE = date(2023, 10, 1)
LAST_90_DAYS = THREE_MONTHLY_ALERT.recent(RUN_DATE)

# The 2nd and 28th of each month for 36 months.
DAYS = [
    start.replace(day=day) for start in month_starts(RUN_DATE, 36) for day in (2, 28)
]


def test_loaded_table_is_written_once_and_pruned_by_month(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(exports, "scratch_table")
    lines = [
        HEADERS["shipments"],
        *(f"A,1,,,{day},1" for day in DAYS),
        "A,undated,,,,",
        "A,short",
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(lines)})
    assert (
        run_load_job(spark, input_dir, str(tmp_path), SHIPMENTS).quarantine.count() == 1
    )

    for path in ("tables/shipments", "tables/shipments/outcome=accepted"):
        df, _ = exports.read_input(
            spark, f"{tmp_path}/{path}", SHIPMENTS, str(tmp_path)
        )
        assert collect_scan_metrics(df) == {"numFiles": 37, "numOutputRows": 73}
    assert collect_tuples(df.filter("date_generated IS NULL"), "bill_of_lading") == [
        ("undated",)
    ]
    recent_df = filter_period(df, LAST_90_DAYS)
    assert (
        collect_scan_metrics(recent_df) == {"numFiles": 3, "numOutputRows": 6}
        and recent_df.count() == 5
    )
    assert collect_scan_metrics(weekly_counts(df, 2022))["numFiles"] == 12
    assert (
        collect_scan_metrics(explode_by_period(df, RUN_DATE, [MONTHLY_YOY_ALERT]))[
            "numFiles"
        ]
        == 2
    )


@pytest.fixture(scope="module")
def monthly_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("monthly")
    assert (
        run("by-month", get_table_path(sample_dir, "shipments"), "--output", output_dir)
        == 0
    )
    return str(output_dir)


def test_partitioned_copy_preserves_rows_and_refuses_overwrite(
    spark, sample_dir, monthly_dir
):
    assert (
        run(
            "by-month", get_table_path(sample_dir, "shipments"), "--output", monthly_dir
        )
        == 1
    )
    source_df, monthly_df = (
        read_table(spark, path, "shipments") for path in (sample_dir, monthly_dir)
    )
    assert_same_rows(monthly_df.drop("ship_month"), source_df)
    assert (
        monthly_df.filter("ship_month = 0").count()
        == source_df.filter("date_generated IS NULL").count()
    )


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [
        ("company_drilldown", 202307, 202309),
        ("charge_bridge", 202304, 202309),
        ("latest_weeks", 202301, 202312),
    ],
)
def test_queries_prune_months_of_partitioned_copy(
    spark, sample_dir, monthly_dir, name, first, last
):
    query = get_all_queries()[name]
    monthly_df = read_table(spark, monthly_dir, "shipments")
    expected_scan = collect_scan_metrics(
        monthly_df.filter(monthly_df.ship_month.between(first, last)).select("mode")
    )
    assert (
        collect_scan_metrics(query(spark, monthly_dir))["numFiles"]
        == expected_scan["numFiles"]
    )
    assert expected_scan["numFiles"] < len(monthly_df.inputFiles()) / 3
    assert_same_rows(query(spark, monthly_dir), query(spark, sample_dir))


def test_store_lookup_scans_only_months_in_period(spark, tmp_path, caplog):
    store = RollingStore(str(tmp_path))
    assert store.look_up(spark, 2023).collect() == []
    timestamps = [
        *DAYS,
        None,
        "2021-09-30 23:59:59.999999",
        "2021-10-01",
        "2023-09-30 23:59",
    ]
    store.add(
        frame(spark, "shipments", [make_shipment("A", ts) for ts in timestamps]),
        1,
        RUN_DATE,
    )
    assert collect_tuples(store.row_counts(spark, LAST_90_DAYS)) == [("A", 23, 53, 6)]
    assert len(store.read(spark).inputFiles()) == 26

    for period, num_files, num_rows in [
        (LAST_90_DAYS, 3, 6),
        (2022, 12, 24),
        (2021, 3, 7),
        (2019, 0, 0),
    ]:
        result = store.look_up(spark, period)
        assert (collect_scan_metrics(result)["numFiles"], result.count()) == (
            num_files,
            num_rows,
        )
    assert "rows before 2021-10-01 have expired" in caplog.text


def test_expiry_preserves_reports_and_modifies_only_oldest_months(
    spark, awkward_dir, tmp_path
):
    shipments = read_table(spark, awkward_dir, "shipments")
    store = RollingStore(str(tmp_path))
    first_load, second_load = (
        shipments.filter(f"loaded_at {op} '2023-03-01'") for op in ("<", ">=")
    )
    store.add(first_load, 1, date(2023, 3, 15))
    store.add(second_load, 2, date(2023, 8, 20))
    retained_files = set(
        store.look_up(spark, Period(date(2021, 11, 1), RUN_DATE)).inputFiles()
    )
    committed_counts = collect_tuples(store.row_counts(spark, LAST_90_DAYS))

    run_date = date(2023, 10, 5)
    with stopped_before_commit():
        store.add(first_load, 3, run_date)
    assert collect_tuples(store.row_counts(spark, LAST_90_DAYS)) == committed_counts
    store.add(shipments.limit(0), 3, run_date)
    store.add(second_load, 2, run_date)

    assert retained_files < set(store.read(spark).inputFiles())
    unexpired_df = shipments.filter(
        "date_generated >= '2021-10-05' OR date_generated IS NULL"
    )
    assert_same_rows(store.read(spark), unexpired_df)
    assert_same_rows(
        store.standing(spark, run_date), build_company_overview(shipments, run_date)
    )
    expired_summary = store.summaries(spark).filter("company = 'Ancient'")
    assert collect_tuples(expired_summary) == [
        ("Ancient", 1, 1, 0, *[datetime(1899, 12, 31)] * 2)
    ]
    with pytest.raises(InputError, match="before 2021-10-05"):
        store.standing(spark, RUN_DATE)


def test_compacts_small_segments_without_rewriting_other_months(spark, tmp_path):
    store, file_sets = RollingStore(str(tmp_path)), []
    for load_id, days in enumerate(
        [["2023-08-01", "2023-09-01"], *[["2023-09-02"]] * 3]
    ):
        store.add(
            frame(spark, "shipments", [make_shipment("A", day) for day in days]),
            load_id,
            RUN_DATE,
        )
        file_sets.append(set(store.read(spark).inputFiles()))
    assert (
        list(map(len, file_sets)) == [2, 3, 4, 2]
        and len(file_sets[0] & file_sets[-1]) == 1
    )
    assert store.look_up(spark, LAST_90_DAYS).count() == 5


def test_new_months_reuse_expired_segment_directories(spark, tmp_path):
    for year in (2020, 2023, 2026, 2029):
        lines = [
            HEADERS["shipments"],
            *(f"A,1,LTL,2,{year}-0{month}-01,1" for month in (1, 2)),
        ]
        input_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(lines)})
        options = ("--load", year, "--run-date", f"{year}-03-01", "--output", tmp_path)
        assert run("store", input_dir, *options) == 0
    assert len(list(tmp_path.glob("rolling_store/data/segment=*"))) == 4

    assert run("from-store", tmp_path, "--year", 2029, "--output", tmp_path) == 0
    assert pq.read_table(tmp_path / "results/rows").num_rows == 2
    assert (
        run("from-store", tmp_path, "--run-date", "2029-03-01", "--output", tmp_path)
        == 0
    )
    (row,) = pq.read_table(tmp_path / "results/standing").to_pylist()
    assert (row["shipment_count"], row["first_date"]) == (8, datetime(2020, 1, 1))
