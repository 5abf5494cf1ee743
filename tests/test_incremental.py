"""Tests that stored tables and streams give the same result for any batching, order or retry."""

import os
import time
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhaul import filesystem
from tallyhaul.functions.labels import SIGNIFICANTLY_MORE, NO_SIGNIFICANT_DIFFERENCE
from tallyhaul.jobs.incremental import CurrentBills, DailyTotals
from tallyhaul.plans.catalog import get_all_queries
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.stored import UpsertTable, partition_by_hash
from tallyhaul.streaming import ingest, monitors, runner, totals
from tallyhaul.streaming.replay import replay_loads
from tallyhaul.streaming.runner import STATE_SETTINGS, StreamJob, read_table_stream
from tests.awkward import HEADERS
from tests.support import (
    assert_same_rows,
    frame,
    make_store_spy,
    run_sql,
    collect_scan_metrics,
    make_shipment,
    collect_tuples,
    write_files,
)
from tests.test_queries_against_sql import get_reference_sql


@pytest.fixture
def shipments(spark):
    return lambda *rows: frame(spark, "shipments", rows)


@pytest.fixture
def feed(spark, shipments, tmp_path):
    """Return a helper that restarts a shipment stream job on new rows and collects its result."""
    load_ids = count()

    def run_stream(make_job, *rows):
        input_dir = str(tmp_path / "inbox")
        job = make_job(
            read_table_stream(spark, input_dir, "shipments"), output_dir=str(tmp_path)
        )
        return collect_tuples(
            replay_loads(
                job, {input_dir: [shipments(*rows)]}, name=f"feed{next(load_ids)}"
            )
        )

    return run_stream


def test_late_row_rewrites_only_its_month_partition(spark, shipments, tmp_path):
    table = DailyTotals(str(tmp_path))
    table.merge(
        shipments(
            *(make_shipment("A", f"2023-0{m}-0{d}") for m, d in ["11", "21", "22"])
        ),
        1,
    )
    january_files = set(tmp_path.glob("daily_activity/data/part=202301/*/*"))
    table.merge(shipments(make_shipment("A", "2023-02-01 10:00", charge=5)), 2)
    assert january_files and january_files == set(
        tmp_path.glob("daily_activity/data/part=202301/*/*")
    )
    assert collect_tuples(table.read(spark)) == [
        ("A", date(2023, 1, 1), 1, 0, 1),
        ("A", date(2023, 2, 1), 2, 5, 2),
        ("A", date(2023, 2, 2), 1, 0, 1),
    ]


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_loads_are_idempotent_and_order_independent(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    schema = "key STRING, total LONG"
    table = UpsertTable(
        str(tmp_path / "table"), ("key",), partition_by_hash(["key"], 2)
    )
    loads = {1: [("a", 1), ("b", 1)], 2: [("a", 10)], 3: []}
    for load_id in (2, 1, 3, 2):
        table.add(frame(spark, schema, loads[load_id]), load_id)
    assert collect_tuples(table.read(spark, schema)) == [("a", 11), ("b", 1)]


def test_load_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    schema = "key STRING, total LONG"
    table = UpsertTable(str(tmp_path / "table"), ("key",), partition_by_hash(["key"]))
    for load_id in (1, 2, 3):
        load_df = frame(spark, schema, [("a", 1)])
        rows_before = collect_tuples(table.read(spark, schema))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(filesystem, "write_text", Mock(side_effect=OSError))
            table.add(load_df, load_id)
        assert collect_tuples(table.read(spark, schema)) == rows_before
        table.add(load_df, load_id)
        assert collect_tuples(table.read(spark, schema)) == [("a", load_id)]


def test_upsert_does_not_overwrite_bill_with_older_version(spark, shipments, tmp_path):
    bills = CurrentBills(str(tmp_path))
    bills.upsert(shipments(make_shipment("A", None, "1", loaded_at="2023-02-01")), 2)
    older_rows = [
        make_shipment(company, "2023-01-01", "1", charge=9)
        for company in ("A", "B", None)
    ]
    bills.upsert(shipments(*older_rows), 1)
    assert collect_tuples(bills.read(spark), "company", "charge") == [
        ("A", None),
        ("B", 9),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "unidentified_bills"))
    assert collect_tuples(quarantined_df, "company", "load") == [(None, 1)]


def with_injected_failure(make_job):
    """Wrap a job factory so that the job raises an error after writing each batch."""

    def make_failing_job(stream_df, output_dir):
        job = make_job(stream_df, output_dir=output_dir)

        def store_and_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise OSError("stopped on purpose")

        return replace(job, store=store_and_fail)

    return make_failing_job


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (monitors.shipping_spells, ("A", date(2023, 1, 1), date(2023, 1, 1), 2)),
        (ingest.distinct_shipments, ("A", "B", None, None, datetime(2023, 1, 1), None)),
    ],
)
def test_state_is_correct_after_batch_retry(feed, make_job, expected):
    with pytest.raises(StreamingQueryException):
        feed(with_injected_failure(make_job), make_shipment("A", "2023-01-01"))
    assert feed(make_job, make_shipment("A", "2023-01-01")) == [expected]


def test_batch_failing_after_write_is_not_double_counted(spark, feed):
    reps_df = frame(spark, "company STRING, sales_rep STRING", [("A", "Rep 1")])
    make_job = partial(totals.rep_weekly_volume, reps=reps_df)
    with pytest.raises(StreamingQueryException):
        feed(
            with_injected_failure(make_job), make_shipment("A", "2023-10-01", charge=2)
        )
    assert feed(
        make_job,
        make_shipment("A", "2023-09-25", charge=3),
        make_shipment(None, "2023-10-02"),
    ) == [
        ("Rep 1", date(2023, 9, 25), 2, 5),
        ("Unassigned", date(2023, 10, 2), 1, 0),
    ]


def test_late_rows_are_quarantined_and_future_rows_do_not_close_windows(
    spark, feed, tmp_path
):
    feed(totals.daily_totals, make_shipment("A", "2024-01-01", loaded_at="2023-01-02"))
    result = feed(
        totals.daily_totals,
        make_shipment("A", "2023-01-01", "on time", loaded_at="2023-01-08 23:00"),
        make_shipment("A", "2023-01-01 23:00", "late", loaded_at="2023-01-09"),
    )
    assert result == [("A", date(2023, 1, 1), 1, 0), ("A", date(2024, 1, 1), 1, 0)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "late_rows")), "bill_of_lading"
    ) == [("late",)]


def test_late_row_updates_monthly_alert(feed):
    make_job = partial(monitors.monthly_alert, run_date=date(2023, 10, 1))
    (before,) = feed(
        make_job, *(make_shipment("A", f"2023-09-0{day}") for day in range(2, 8))
    )
    (after,) = feed(make_job, make_shipment("A", "2023-09-01"))
    assert (before[-1], after[-1]) == (NO_SIGNIFICANT_DIFFERENCE, SIGNIFICANTLY_MORE)


def test_late_row_merges_two_session_windows(feed):
    separate_windows = feed(
        monitors.shipping_spells,
        make_shipment("A", "2023-01-01"),
        make_shipment("A", "2023-03-02"),
    )
    merged_windows = feed(
        monitors.shipping_spells, make_shipment("A", "2023-01-31 23:00")
    )
    assert len(separate_windows) == 2
    assert merged_windows == [("A", date(2023, 1, 1), date(2023, 3, 2), 3)]


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, feed, tmp_path
):
    feed(monitors.shipping_spells, make_shipment("A", "2023-01-01"))
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_deduplicates_across_restarts(feed):
    row = make_shipment(None, None, "1", charge=5)
    feed(ingest.distinct_shipments, row, row)
    result = feed(
        ingest.distinct_shipments, {**row, "remarks": "again"}, {**row, "charge": 6}
    )
    assert result == [
        (None, "1", None, 5, None, None),
        (None, "1", None, 6, None, None),
    ]


def test_deduplication_is_stateless_and_scans_only_affected_months(
    feed, tmp_path, monkeypatch
):
    oldest_row = make_shipment("A", "2020-01-15", "first")
    captured_dfs = []
    monkeypatch.setattr(
        ingest, "scratch_table", make_store_spy(ingest.scratch_table, captured_dfs)
    )
    monkeypatch.setattr(runner, "scratch_scope", lambda spark: nullcontext())
    for month in range(1, 7):
        rows = [
            make_shipment("A", f"2023-0{month}-01", str(bill)) for bill in range(50)
        ]
        assert (
            len(feed(ingest.distinct_shipments, oldest_row, *rows, *rows))
            == 1 + 50 * month
        )
    assert not (tmp_path / "checkpoint/state").exists()
    assert (
        len(
            {
                collect_scan_metrics(batch_df)["numOutputRows"]
                for batch_df in captured_dfs[1:]
            }
        )
        == 1
    )


def test_bills_are_matched_regardless_of_arrival_order(spark, tmp_path):
    first = make_shipment("A", "2020-01-01 08:00", "1")
    second = make_shipment("A", "2023-01-01", "2")
    batches_by_table = {
        "shipments": [[first], [second]],
        "shipment_details": [[second], [first, first]],
    }
    streams = [
        read_table_stream(spark, f"{tmp_path}/{table}", table)
        for table in batches_by_table
    ]
    loads = {
        f"{tmp_path}/{table}": [frame(spark, table, rows) for rows in batches]
        for table, batches in batches_by_table.items()
    }
    matches_df = replay_loads(ingest.bill_matching(*streams, str(tmp_path)), loads)
    assert collect_tuples(matches_df, "bill_of_lading") == [("1",), ("1",), ("2",)]


def test_exports_of_any_age_are_ingested_exactly_once_across_restarts(
    with_own_scratch, tmp_path
):
    file_batches = [
        {
            "a.csv": HEADERS["shipments"] + '\n"Acme, Inc.",1,LTL,2.5,,\nshort\n',
            "a.tmp": "x\ny\n",
        },
        {
            "b.csv": "Charge,Week Num,Date Generated,Mode,Bill of Lading,Company\n4,1,,,,A\n"
        },
        dict.fromkeys(
            ["old/c.csv", ".upload.csv"], HEADERS["shipments"] + "\nA,1,LTL,1,,\n"
        ),
        {"_d 100%.csv": HEADERS["shipments"] + "\nA,1,LTL,3,,\nshort"},
        {},
    ]
    for files in file_batches:
        input_dir = write_files(tmp_path / "inbox", files)
        if "b.csv" in files:
            os.utime(f"{input_dir}/b.csv", (10**9, 10**9))
        job = ingest.build_export_ingest_job(with_own_scratch, input_dir, str(tmp_path))
        job.catch_up()
    assert collect_tuples(job.result()) == [
        (".upload.csv", 1, 0, 1),
        ("_d 100%.csv", 1, 1, 3),
        ("a.csv", 1, 1, 2.5),
        ("b.csv", 1, 0, 4),
    ]
    assert (tmp_path / "scratch").exists() and not list(
        tmp_path.glob("scratch/**/*.parquet")
    )


def test_running_stream_detects_hidden_file_without_other_new_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "POLL_SECONDS", 0.1)
    write_files(
        tmp_path, {"inbox/upload.tmp": HEADERS["shipments"] + "\nA,1,LTL,1,,\n"}
    )
    job = ingest.build_export_ingest_job(spark, f"{tmp_path}/inbox", str(tmp_path))
    query = job.start(every="100 milliseconds")
    deadline = time.monotonic() + 120
    (tmp_path / "inbox/upload.tmp").rename(tmp_path / "inbox/_a.csv")
    while (
        not (tmp_path / "checkpoint/commits/0").exists() and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    query.stop()
    assert collect_tuples(job.result()) == [("_a.csv", 1, 0, 1)]


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name.startswith("stream_")]
)
def test_replay_is_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    run_query = partial(
        get_all_queries()[name], spark, awkward_dir, output_dir=str(tmp_path)
    )
    original_publish = filesystem.publish

    def fail_on_second_load(spark, staging_path, path):
        if path.endswith("history-2"):
            raise OSError("stopped on purpose")
        original_publish(spark, staging_path, path)

    failure_patches = [
        (StreamJob, "catch_up", Mock(side_effect=OSError)),
        (filesystem, "publish", fail_on_second_load),
    ]
    for patch_args in failure_patches:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(*patch_args)
            run_query()
    for _ in range(2):
        assert_same_rows(run_query(), run_sql(get_reference_sql(name), awkward_dir))


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_small_upsert_does_not_rewrite_existing_files_until_compaction(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    bills = CurrentBills(str(tmp_path), max_layers=2)

    def upsert(load_id: int, bill_numbers) -> set:
        rows = [
            make_shipment("A", f"2023-01-0{load_id}", str(number), charge=load_id)
            for number in bill_numbers
        ]
        bills.upsert(frame(spark, "shipments", rows), load_id)
        return set(bills.read(spark).inputFiles())

    initial_files = upsert(1, range(500))
    assert initial_files < upsert(2, [1, 2])
    assert initial_files.isdisjoint(compacted_files := upsert(4, [2, 3]))
    assert upsert(2, [9]) == compacted_files < upsert(3, [3, 500])
    assert collect_tuples(bills.read(spark).groupBy("charge").count()) == [
        (1, 497),
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    for load_id in [*range(70), 99]:
        Commit.latest(spark, str(tmp_path)).follow_with({"last": load_id}, load_id)
    monkeypatch.setattr(
        filesystem, "exists", exists_spy := Mock(wraps=filesystem.exists)
    )
    latest = Commit.latest(spark, str(tmp_path))
    assert (latest.number, latest.loads, latest.folders) == (
        71,
        [[0, 69], [99, 99]],
        {"last": 99},
    )
    assert exists_spy.call_count < 16
