"""Tests for reading and writing CSV files on disk. The malformed lines are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyhaul.errors import InputError
from tallyhaul.functions.csv_text import DateFormat, parse_timestamp
from tallyhaul.operators import joins
from tallyhaul.sources import exports
from tallyhaul.sources import lines as lines_module
from tallyhaul.sources.exports import load_export
from tallyhaul.sources.layouts import ROSTERS, SHIPMENTS, Field, Layout
from tallyhaul.sources.lines import read_lines
from tallyhaul.sources.tables import get_table_path
from tallyhaul.streaming.ingest import build_export_ingest_job
from tests.awkward import FILES, HEADERS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_store_spy,
    collect_tuples,
    write_data_folder,
    write_files,
)


def load(spark, path: str, layout: Layout, **options):
    return load_export(read_lines(spark, path, layout.name), layout, **options)


def test_accepts_valid_lines_and_rejects_invalid_lines_with_first_error(
    spark, tmp_path
):
    lines = [
        "﻿" + HEADERS["shipments"],
        '" A, ""B"" ",007,NA,-1.5,3/4/2023,09',
        "",
        "A,1,LTL,1,2023-01-01",
        "A,1,LTL,x,2023-02-30,x",
        "A,1,LTL,x,,x",
        "A,1,LTL,,,x",
    ]
    files = {"a +%20é.csv": "\r\n".join(lines), "b.csv": "Company\nA\n"}
    result = load(spark, write_files(tmp_path, files), SHIPMENTS)
    assert collect_tuples(result.accepted) == [
        (
            "a +%20é.csv",
            ' A, "B" ',
            "007",
            None,
            Decimal("-1.5"),
            datetime(2023, 3, 4),
            9,
        )
    ]
    assert collect_tuples(result.rejected, "line_no", "reason", "line_text") == [
        (2, "missing_column", "A"),
        (4, "bad_record", lines[3]),
        (5, "bad_date", lines[4]),
        (6, "bad_charge", lines[5]),
        (7, "bad_week", lines[6]),
    ]


def test_csv_files_and_landing_table_produce_same_rows(spark, tmp_path, awkward_dir):
    write_files(
        tmp_path, {"/".join(key): "\n".join(lines) for key, lines in FILES.items()}
    )
    from_table = load(spark, get_table_path(awkward_dir, "export_lines"), SHIPMENTS)
    from_files = load(spark, f"{tmp_path}/shipments", SHIPMENTS)
    assert_same_rows(from_files.accepted, from_table.accepted)
    assert_same_rows(
        from_files.rejected.drop("line_no"), from_table.rejected.drop("line_no")
    )


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    notes = [f'call "{n}", back' if n % 5 == 0 else f"note {n}" for n in range(100)]
    records = ['Rep,Acme,"' + note.replace('"', '""') + '"' for note in notes]
    text = "\n".join(["Sales Rep,Company,Note", *records, "", 'Rep,"stray quote,x'])
    lines = read_lines(session, write_files(tmp_path, {"big.csv": text}), "rosters")
    # Line numbers must stay stable even if the partition boundaries change.
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    result = load_export(lines, ROSTERS)
    assert collect_tuples(result.accepted, "source_order", "note") == list(
        enumerate(notes, start=1)
    )
    assert collect_tuples(result.rejected, "line_no", "reason") == [(103, "bad_record")]


@pytest.mark.parametrize("good", [500, 1200])
def test_unbalanced_quotes_do_not_affect_other_lines(spark, tmp_path, good):
    lines = [HEADERS["shipments"], '"Acme,1,LTL,1,2023-09-01,35']
    lines += ["Birch,2,LTL,10,2023-09-01,35"] * good + [
        'Pipe 12",2,LTL,5,2023-09-02,35'
    ]
    input_dir = write_files(tmp_path / "inbox", {"a.csv": "\n".join(lines)})
    landing_rows = [
        ("a.csv", line_no, "shipments", text)
        for line_no, text in enumerate(lines, start=1)
    ]
    landing_path = get_table_path(
        write_data_folder(tmp_path, {"export_lines": landing_rows}), "export_lines"
    )
    for path in (input_dir, landing_path):
        result = load(spark, path, SHIPMENTS)
        assert result.accepted.count() == good
        assert collect_tuples(result.rejected, "line_no") == [(2,), (good + 3,)]
    ingest_job = build_export_ingest_job(spark, input_dir, str(tmp_path / "out"))
    ingest_job.catch_up()
    assert collect_tuples(ingest_job.result()) == [("a.csv", good, 2, 10 * good)]


def test_reads_hidden_files(spark, tmp_path):
    names = [".b.csv", "_c [1] 100%.csv", "a.csv"]
    path = write_files(tmp_path, dict.fromkeys(names, "Sales Rep,Company\nRep,Acme\n"))
    assert collect_tuples(load(spark, path, ROSTERS).accepted, "file_name") == list(
        zip(names)
    )
    assert load(spark, f"{path}/.b.csv", ROSTERS).accepted.count() == 1


def test_load_avoids_sort_aggregate_and_materializes_lines_once(
    spark, tmp_path, awkward_dir, monkeypatch
):
    captured_dfs = []
    for module in (exports, lines_module, joins):
        for name in {"checkpoint", "scratch_table"} & vars(module).keys():
            monkeypatch.setattr(
                module, name, make_store_spy(getattr(module, name), captured_dfs)
            )
    write_files(tmp_path, {"a.csv": "\n".join(FILES["shipments", "a.csv"])})
    for path in (str(tmp_path), get_table_path(awkward_dir, "export_lines")):
        captured_dfs.clear()
        load(spark, path, SHIPMENTS, check_columns=True)
        assert not any("SortAggregate" in get_physical_plan(df) for df in captured_dfs)
        assert sum(df.count() > len(FILES) for df in captured_dfs) == 1


def test_infers_best_matching_date_format_per_file(spark, tmp_path):
    dates = {
        "day first.csv": [
            "2/1/2023 9:05",
            "13/1/2023 0:00",
            "13/1/2023 0:00",
            "1/13/2023 0:00",
        ],
        "dotted.csv": ["02.01.2023", "2.1.2023", "30.02.2023"],
        "tie.csv": ["2/1/2023 23:59"],
        "undated.csv": ["NA"],
    }
    files = {
        name: "\n".join([HEADERS["shipments"], *(f",,,,{d}," for d in dates[name])])
        for name in dates
    }
    formats = ("M/d/yyyy H:mm", "d/M/yyyy H:mm", "dd.MM.yyyy")
    result = load(
        spark, write_files(tmp_path, files), replace(SHIPMENTS, date_formats=formats)
    )
    assert collect_tuples(result.files, "file_name", "date_format") == list(
        zip(dates, (formats[n] for n in (1, 2, 0, 0)))
    )
    assert collect_tuples(
        result.accepted.groupBy("file_name").agg(F.min("date_generated"))
    ) == list(
        zip(
            dates,
            [
                datetime(2023, 1, 2, 9, 5),
                datetime(2023, 1, 2),
                datetime(2023, 2, 1, 23, 59),
                None,
            ],
        )
    )
    assert collect_tuples(result.rejected, "line_no", "reason") == [
        (n, "bad_date") for n in (3, 4, 5)
    ]
    with pytest.raises(InputError, match="not a date format"):
        DateFormat.of("MMM d, yy")


def test_layout_supports_custom_date_formats_and_null_values(spark, tmp_path):
    dotted_format = DateFormat(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    layout = Layout(
        "days",
        (Field("Day", "day", partial(parse_timestamp, formats=[dotted_format])),),
    )
    layout = replace(layout, null_words=("-",), rejections={"day": "bad_date"})
    result = load(
        spark, write_files(tmp_path, {"a.csv": "Day\n04.03.2023\n-\nNA\n"}), layout
    )
    assert collect_tuples(result.accepted, "day") == [(None,), (datetime(2023, 3, 4),)]
    assert collect_tuples(result.rejected, "line_text") == [("NA",)]


def test_raises_when_input_has_no_csv_files(spark, tmp_path, awkward_dir):
    for path in (
        write_files(tmp_path, {"a.txt": "x"}),
        get_table_path(awkward_dir, "export_lines"),
    ):
        with pytest.raises(InputError, match="no invoices CSV file"):
            read_lines(spark, path, "invoices")
    with pytest.raises(InputError, match="does not exist"):
        read_lines(spark, f"{tmp_path}/absent", "invoices")
