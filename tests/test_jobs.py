"""End-to-end job tests, mostly run through the CLI."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhaul.cli import main
from tallyhaul.jobs.alert_history import (
    FINISHED_MARKER,
    backfill_history,
    save_alert_results,
    saved_alert_path,
)
from tallyhaul.jobs.loading import write_sorted_shipments
from tallyhaul.operators.periods import SIX_MONTHLY_ALERT, YOY
from tallyhaul.operators.volume_checks import check_volumes
from tallyhaul.sources.tables import SHIPMENT_COLUMNS, read_table
from tests.awkward import HEADERS
from tests.support import (
    assert_same_rows,
    read_report,
    make_shipment,
    collect_tuples,
    write_data_folder,
    write_files,
)

RUN_DATE = date(2023, 10, 1)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_alert_job_from_csv_files(tmp_path):
    september_lines = [
        f"Acme Ltd,{day},Air,1.10,9/{day}/2023,36" for day in range(1, 8)
    ]
    files = {
        "shipments.csv": "\n".join(
            [HEADERS["shipments"], *september_lines, "Birch,1,,,,", "too,short"]
        ),
        "rosters/a.csv": "Company,Sales Rep\nAcme,Rp 1\n",
        "rosters/b.csv": "Sales Rep,Company\nRep 2,Acme Ltd\n",
        "manual.csv": "Sales Rep,Company\nDesk,Birch\n",
        "aliases.csv": "Alias,Canonical\nAcme,Acme Ltd\n",
        "out/notes.txt": "mine",
        "out/company_report/earlier.csv": "Stale\n",
        "out/period_extracts/alert=YOY Alert/period=previous/earlier.csv": "Stale\n",
    }
    write_files(tmp_path, files)
    output_dir = tmp_path / "out"
    exit_code = run(
        *(
            "volume",
            tmp_path / "shipments.csv",
            tmp_path / "rosters",
            "--output",
            output_dir,
        ),
        *("--as-of", RUN_DATE, "--fix-rep", "Rp", "Rep"),
        *("--manual", tmp_path / "manual.csv", "--aliases", tmp_path / "aliases.csv"),
    )
    assert exit_code == 0

    header, rows = read_report(output_dir / "company_report")
    assert ",".join(header) == (
        "Company,Bill of Lading,Date Generated,First Date,Last Date,Charge,Mode,Week Num,"
        "Monthly Alert,Monthly YOY Alert,Three-Monthly Alert,Six-Monthly Alert,YOY Alert,"
        "Rank,Sales Rep"
    )
    first_date = "2023-09-01 00:00:00"
    last_date = "2023-09-07 00:00:00"
    not_enough_data = ["Not Enough Data"]
    assert rows == [
        [
            "Acme Ltd",
            "7",
            last_date,
            first_date,
            last_date,
            "7.70",
            "Air",
            "36",
            "Significantly More",
        ]
        + not_enough_data * 4
        + ["1", "Rep 1"],
        ["Birch", "1", "", "", "", "0.00", "", ""]
        + not_enough_data * 5
        + ["3", "Desk"],
    ]

    header, rows = read_report(output_dir / "date_intervals")
    assert header[:2] == ["Recent Start Date", "Recent End Date"] and len(rows) == 5
    assert (
        "2023-09-01,2023-09-30,2023-08-02,2023-08-31,Monthly Alert,7,0".split(",")
        in rows
    )

    extract_dirs = output_dir.glob("period_extracts/alert=*/period=*")
    row_counts = sorted((path.name, len(read_report(path)[1])) for path in extract_dirs)
    assert row_counts == [("period=previous", 0)] * 5 + [("period=recent", 7)] * 5
    assert pq.read_table(output_dir / "quarantine/shipments")[
        "line_text"
    ].to_pylist() == ["too,short"]
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_tier_job_passes_extra_columns_through(tmp_path, caplog):
    files = {
        "in/a.csv": "Company,Active Months,Margin\n"
        + "".join(f"Old,3,{n}\n" for n in range(1, 7)),
        "in/b.csv": (
            "Margin,Cost Center,Active Months,Company\n-100,K1,13,Low\n7,,25,Fair\n100,,26,High"
        ),
    }
    write_files(tmp_path, files)
    for _ in range(2):
        assert run("tiers", tmp_path / "in", "--output", tmp_path) == 0

    header, rows = read_report(tmp_path / "tier_changes")
    assert ",".join(header) == (
        "Company,Active Months,Margin,Branch,Cost Center,Tier_status,Flagged_Tiers,Margin Outliers"
    )
    assert rows == [
        ["Fair", "25.0", "7.0", "", "", "Tier 3", "New Tier 3 Status", ""],
        ["Low", "13.0", "-100.0", "", "K1", "Tier 2", "New Tier 2 Status", "-100.0"],
    ]
    _, outliers = read_report(tmp_path / "margin_outliers")
    assert [(row[0], row[2], row[-1]) for row in outliers] == [
        ("High", "100.0", "high"),
        ("Low", "-100.0", "low"),
    ]
    _, summary = read_report(tmp_path / "outlier_summary")
    assert summary == [["-4.0", "12.0", "2", "100.0", "-100.0"]]
    assert "'outlier_count': 2" in caplog.text


def test_volume_job_with_explicit_date_format(tmp_path):
    write_files(
        tmp_path,
        {"in/a.csv": HEADERS["shipments"] + "\nA,1,,,9/1/2023 14:30,\nA,2,,,9/1/2023,"},
    )
    options = ("--date-format", "M/d/yyyy H:mm", "--report-only", "--output", tmp_path)
    assert run("volume", tmp_path / "in", *options) == 0
    _, (row,) = read_report(tmp_path / "company_report")
    assert (*row[:3], row[-1]) == ("A", "1", "2023-09-01 14:30:00", "Unassigned")
    assert pq.read_table(tmp_path / "quarantine/shipments")["reason"].to_pylist() == [
        "bad_date"
    ]
    assert pq.read_table(tmp_path / "date_formats/shipments").to_pylist() == [
        {"file_name": "a.csv", "date_format": "M/d/yyyy H:mm", "dates_read": 1}
    ]


def test_company_drilldown_and_lookup_default_to_today(tmp_path, capsys):
    rows = [
        make_shipment(company, date.today() - timedelta(days_ago), str(days_ago))
        for company in "AB"
        for days_ago in (5, 200)
    ]
    data_dir = write_data_folder(tmp_path, {"shipments": rows})
    output_args = ("--output", tmp_path)
    assert (
        run("query", "company_drilldown", data_dir, "--company", "B", *output_args) == 0
    )
    (row,) = pq.read_table(tmp_path / "results/company_drilldown").to_pylist()
    assert (row["company"], row["bill_of_lading"]) == ("B", "5")
    assert run("query", "company_summary", data_dir, "--company", "B") == 1
    assert "takes no --company" in capsys.readouterr().err

    assert (
        run(
            "archive",
            tmp_path / "shipments.parquet",
            "--load",
            1,
            "--compact",
            *output_args,
        )
        == 0
    )
    assert run("look-up", tmp_path, "B", *output_args) == 0
    assert sorted(
        pq.read_table(tmp_path / "results/statuses")["recent_count"].to_pylist()
    ) == [1, 1, 1, 1, 2]


def test_tier_history_rerun_overwrites_only_requested_month(tmp_path):
    def backfill(first_row: str, *options) -> None:
        rows = [first_row, *(f"B,3,{n},2023-0{1 + n % 2}-01" for n in range(8))]
        write_files(
            tmp_path,
            {"in/a.csv": "\n".join([HEADERS["accounts"] + ",Report Month", *rows])},
        )
        assert run("tier-history", tmp_path / "in", "--output", tmp_path, *options) == 0

    def read_history(table_name: str, column: str) -> list[tuple]:
        table = pq.read_table(tmp_path / "tier_history" / table_name)
        return sorted((row["run_month"], row[column]) for row in table.to_pylist())

    backfill("A,13,99,2023-01-01")
    assert read_history("outliers", "margin") == [
        ("2023-01-01", 99),
        ("2023-02-01", 99),
    ]
    backfill("A,12,1,2023-01-01", "--month", "2023-02-01")
    assert (
        read_history("tier_entries", "margin")
        == read_history("outliers", "margin")
        == [("2023-01-01", 99)]
    )
    assert read_history("summary", "outlier_count") == [
        ("2023-01-01", 1),
        ("2023-02-01", 0),
    ]


def test_record_job(tmp_path):
    write_files(
        tmp_path, {"details.csv": HEADERS["details"] + "\n007,Acme,LTL,Fast,1.5,20\n"}
    )
    assert run("records", tmp_path / "details.csv", "--output", tmp_path) == 0
    (record,) = pq.read_table(tmp_path / "tables/details").to_pylist()
    assert (record["bol"], record["charge"], record["total_weight"]) == (
        "007",
        Decimal("1.5"),
        20,
    )


def test_missing_column_fails_job_before_writing_reports(tmp_path, awkward_dir, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "Company,Sales Rep,Mode,Margin\nA,B,C,1\n"}
    )
    output_dir = tmp_path / "out"
    for args, missing_columns in [
        (("tiers", input_dir), "Active Months"),
        (("tiers", f"{awkward_dir}/rosters.parquet"), "active_months, margin"),
        (
            ("volume", input_dir, input_dir),
            "Bill of Lading, Charge, Date Generated, Week Num",
        ),
    ]:
        assert run(*args, "--output", output_dir) == 1
        assert f"lacks required columns: {missing_columns}." in capsys.readouterr().err
    assert not list(output_dir.rglob("*.csv"))


def test_queries_can_be_listed_and_run(tmp_path, awkward_dir, capsys):
    assert run("list") == 0
    assert "company_alert_report" in capsys.readouterr().out
    options = ("--run-date", "2023-02-01", "--output", tmp_path)
    assert run("query", "date_intervals_report", awkward_dir, *options) == 0
    intervals = pq.read_table(tmp_path / "results/date_intervals_report")
    assert set(intervals["recent_end"].to_pylist()) == {date(2023, 1, 31)}


def test_sorted_export_is_globally_ordered_across_files(
    as_if_large, awkward_dir, tmp_path
):
    shipments_df = read_table(as_if_large, awkward_dir, "shipments")
    write_sorted_shipments(shipments_df.limit(5), str(tmp_path))
    exported_df = write_sorted_shipments(shipments_df, str(tmp_path))
    assert_same_rows(
        exported_df.drop("row_position"), shipments_df.select(*SHIPMENT_COLUMNS)
    )

    files = sorted(list_parquet_files(tmp_path))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    dates = [row["date_generated"] for row in rows]
    assert len(files) > 1
    assert [row["row_position"] for row in rows] == list(range(1, len(rows) + 1))
    assert dates == sorted(filter(None, dates)) + [None] * dates.count(None)


def test_backfill_overwrites_only_requested_date_partitions(
    spark, awkward_dir, tmp_path
):
    shipments_df = read_table(spark, awkward_dir, "shipments")
    july, august = date(2023, 7, 1), date(2023, 8, 1)
    backfill_history(shipments_df, str(tmp_path), [july, august, RUN_DATE])
    july_files = list_parquet_files(tmp_path / f"alert_history/run_date={july}")

    corrected_df = shipments_df.filter("company = 'Gone'")
    history_df = backfill_history(corrected_df, str(tmp_path), [august, RUN_DATE])
    assert july_files and july_files == list_parquet_files(
        tmp_path / f"alert_history/run_date={july}"
    )
    rerun_df = history_df.filter(history_df.run_date > july)
    assert collect_tuples(rerun_df, "run_date", "company") == [(RUN_DATE, "Gone")] * 5


def test_interrupted_run_resumes_and_skips_completed_comparisons(
    spark, awkward_dir, tmp_path
):
    shipments_df = read_table(spark, awkward_dir, "shipments")
    output_dir = str(tmp_path)
    save_alert_results(shipments_df, output_dir, RUN_DATE, [YOY])
    finished_files = list_parquet_files(tmp_path)
    save_alert_results(
        shipments_df.filter("company = 'Gone'"),
        output_dir,
        RUN_DATE,
        [SIX_MONTHLY_ALERT],
    )
    Path(
        saved_alert_path(output_dir, RUN_DATE, SIX_MONTHLY_ALERT), FINISHED_MARKER
    ).unlink()

    saved_df = save_alert_results(shipments_df, output_dir, RUN_DATE)
    assert_same_rows(
        saved_df, check_volumes(shipments_df, RUN_DATE).select(*saved_df.columns)
    )
    all_files = list_parquet_files(tmp_path)
    assert finished_files < all_files
    save_alert_results(shipments_df, output_dir, RUN_DATE)
    assert list_parquet_files(tmp_path) == all_files
