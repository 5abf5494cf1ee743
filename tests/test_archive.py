"""Tests for archive lookups and the segment compaction shared with the other stores."""

import math
import random
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhaul.functions.dates import Period
from tallyhaul.functions.labels import SIGNIFICANTLY_MORE
from tallyhaul.jobs.archive import ShipmentArchive
from tallyhaul.operators.ranges import count_in_ranges
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.segments import (
    MERGE_FACTOR,
    plan_segment_replacement,
    select_segments_to_merge,
    get_live_segments,
)
from tests.support import (
    make_daily_shipments,
    frame,
    collect_scan_metrics,
    make_shipment,
    stopped_before_commit,
    collect_tuples,
)
from tests.test_jobs import run


def make_numbered_shipments(
    spark, start: int, end: int, company_expr: str
) -> DataFrame:
    """Build one shipment per `id`, deriving the company from the SQL expression `company_expr`."""
    return spark.range(start, end).selectExpr(
        f"{company_expr} AS company",
        "STRING(id * 7919 % 100003) AS bill_of_lading",
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(INT(id % 360)) AS date_generated",
    )


def test_compaction_preserves_lookup_results(spark, tmp_path):
    archive = ShipmentArchive(str(tmp_path))
    assert archive.look_up(spark, "A").collect() == []
    loads = [
        [
            *make_daily_shipments("A", "2023-09-01", [1] * 7),
            make_shipment("a", "2023-09-02"),
        ],
        [
            make_shipment("A", "2023-09-03 23:59"),
            make_shipment("A", None),
            make_shipment(None, None),
        ],
    ]
    for load_no, rows in enumerate(loads):
        archive.add(frame(spark, "shipments", rows), load_no)
    with stopped_before_commit():
        archive.compact(spark)
    for _ in range(2):
        result_df = archive.look_up(
            spark, "A", Period(date(2023, 9, 2), date(2023, 9, 3))
        )
        assert [
            timestamp.day
            for (timestamp,) in collect_tuples(result_df, "date_generated")
        ] == [2, 3, 3]
        assert archive.look_up(spark, "A").count() == 9
        check_result = archive.check(spark, "A", date(2023, 10, 1))
        statuses, rows = (df.filter("alert = 'Monthly Alert'") for df in check_result)
        assert (
            collect_tuples(statuses, "recent_count", "status")
            == [(8, SIGNIFICANTLY_MORE)]
            and rows.count() == 8
        )
        archive.compact(spark)
    assert len(archive.folders(spark)) == 1


def test_lookup_file_count_does_not_grow_with_archive_size(spark, tmp_path):
    archive = ShipmentArchive(str(tmp_path), rows_per_file=500)
    company_expr = "IF(id % 3 = 0, 'Large', 'Small ' || md5(STRING(id DIV 15)))"
    small_company = make_numbered_shipments(spark, 1, 2, company_expr).first().company
    file_counts = []
    for load_no, id_range in enumerate([(0, 3000), (3000, 30_000)]):
        archive.add(make_numbered_shipments(spark, *id_range, company_expr), load_no)
        file_counts.append(
            collect_scan_metrics(archive.look_up(spark, small_company))["numFiles"]
        )
    archive.compact(spark)
    result_df = archive.look_up(spark, small_company)
    assert len(archive.read(spark).inputFiles()) >= 60
    assert [*file_counts, collect_scan_metrics(result_df)["numFiles"]] == [
        1,
        2,
        1,
    ] and result_df.count() == 10

    week_df = archive.look_up(
        spark, "Large", Period(date(2023, 6, 1), date(2023, 6, 7))
    )
    assert collect_scan_metrics(week_df)["numFiles"] <= 2 and week_df.count() == 166
    assert collect_scan_metrics(archive.look_up(spark, "Large"))["numFiles"] >= 20


def test_bulk_lookup_scans_same_files_as_individual_lookups(spark, tmp_path):
    archive = ShipmentArchive(str(tmp_path), rows_per_file=200)
    names = ["Small 7", "Small 7", "Small 70", "Small 555", "Unknown", None]
    companies_df = frame(
        spark, "company STRING, file STRING", [(name, "extra") for name in names]
    )
    assert archive.look_up_all(companies_df).collect() == []
    company_expr = (
        "IF(id % 3 = 0, 'Large', IF(id % 50 = 1, NULL, 'Small ' || id % 700))"
    )
    for load_no, id_range in enumerate([(0, 1000), (1000, 9000)]):
        archive.add(make_numbered_shipments(spark, *id_range, company_expr), load_no)

    result_df = archive.look_up_all(companies_df)
    archive_df = archive.read(spark)
    expected_files = {
        file
        for name in names[:-1]
        for file in archive.look_up(spark, name).inputFiles()
    }
    assert (
        collect_scan_metrics(result_df)["numFiles"]
        == len(expected_files)
        < len(archive_df.inputFiles()) / 8
    )
    assert collect_tuples(result_df) == collect_tuples(
        archive_df.filter(archive_df.company.isin(names[:-1]))
    )
    assert (
        collect_scan_metrics(archive.look_up_all(companies_df.limit(0)))["numFiles"]
        == 0
    )

    (tmp_path / "list.csv").write_text("Note,Company\nx,Large\ny,Small 7\n")
    command = ("look-up-all", tmp_path, tmp_path / "list.csv", "--output", tmp_path)
    assert run(*command, "--period", "2023-01-07", "2023-01-08") == 0
    assert pq.read_table(tmp_path / "results/rows").num_rows == 26
    assert run(*command, "--run-date", "2023-10-01") == 0
    assert pq.read_table(tmp_path / "results/statuses").num_rows == 10


def test_overlapping_range_counts_match_brute_force(as_if_large):
    rng = random.Random(2)
    keys = [None, "", "a", "a ", "ab", "B", "b", "é", "🙂", "￮", "z"]
    ranges = [(range_id, *rng.choices(keys, k=2)) for range_id in range(300)]
    values = [*rng.choices(keys[::2], k=200), *["ab"] * 100]
    counts_df = count_in_ranges(
        frame(as_if_large, "number INT, low STRING, high STRING", ranges),
        ["number"],
        "low",
        "high",
        frame(as_if_large, "name STRING", [(value,) for value in values]),
    )
    assert collect_tuples(counts_df) == [
        (
            range_id,
            sum(
                None not in (low, value, high) and low <= value <= high
                for value in values
            ),
        )
        for range_id, low, high in ranges
    ]


def test_bloom_filters_skip_row_groups_without_matching_company_or_bill(
    spark, tmp_path
):
    archive = ShipmentArchive(str(tmp_path), rows_per_file=2000)
    archive.add(make_numbered_shipments(spark, 0, 20_000, "md5(STRING(id))"), 1)
    assert collect_scan_metrics(archive.look_up(spark, "8 is no name")) == {
        "numFiles": 1,
        "numOutputRows": 0,
    }
    assert (
        collect_scan_metrics(archive.find_bill(spark, "55433"))["numOutputRows"] <= 4000
    )
    assert run("find-bill", tmp_path, "55433", "--output", tmp_path) == 0
    assert (
        pq.read_table(tmp_path / "results/rows")["date_generated"][0].as_py().day == 8
    )


def test_merges_small_segments_without_rewriting_large_segment(spark, tmp_path):
    archive = ShipmentArchive(str(tmp_path))
    archive.add(make_numbered_shipments(spark, 0, 1000, "'A'"), 0)
    large_segment_files = set(archive.read(spark).inputFiles())
    for load_no in (1, 2, 3, 4, 2):
        archive.add(make_numbered_shipments(spark, 0, 5, "'B'"), load_no)
    assert len(archive.folders(spark)) == 2 and large_segment_files < set(
        archive.read(spark).inputFiles()
    )
    assert archive.look_up(spark, "B").count() == 20


def test_merging_bounds_write_amplification_and_never_overwrites_live_segments():
    rng, commit, rows_written, total_rows = (
        random.Random(1),
        Commit(None, "", 0, [], {}),
        0,
        0,
    )
    for _ in range(5000):
        row_count, live_segments = rng.randrange(1, 2000), get_live_segments(commit)
        merged = select_segments_to_merge(live_segments, row_count)
        (new_segment,), folders = plan_segment_replacement(
            commit, merged, {None: row_count + sum(s.rows for s in merged)}
        )
        assert new_segment.number not in {segment.number for segment in live_segments}
        commit, rows_written, total_rows = (
            Commit(None, "", 0, [], folders),
            rows_written + new_segment.rows,
            total_rows + row_count,
        )
    levels = math.log(total_rows, MERGE_FACTOR)
    assert sum(segment.rows for segment in get_live_segments(commit)) == total_rows
    assert rows_written < total_rows * levels
    assert len(folders["live"] + folders["free"]) < MERGE_FACTOR * levels
