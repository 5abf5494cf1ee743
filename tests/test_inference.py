"""Tests for schema inference across files. The unparseable values are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhaul.errors import InputError
from tallyhaul.jobs.typed_loading import run_schema_inference_job
from tallyhaul.sources.inference import elect_type
from tests.support import collect_tuples, write_files
from tests.test_jobs import run

FILES = {
    "a.csv": "Bill,Charge,Week,Day\n12,3,1,2023-09-01\n007,NA,2,N/A\n",
    "b.csv": "Day,Charge,Bill,Spare\n9/2/2023,1.5,13,NULL\n",
}


@pytest.mark.parametrize(
    ("votes", "share", "expected"),
    [
        ({"bigint": 19, "string": 1}, 0.95, "bigint"),
        ({"bigint": 18, "string": 1}, 0.95, "string"),
        ({"bigint": 999, "double": 1}, 0.95, "double"),
        ({"bigint": 10, "double": 9, "timestamp": 1}, 0.95, "double"),
        ({"timestamp": 57, "double": 3}, 0.95, "timestamp"),
        ({"bigint": 999, "code": 1}, 0.95, "string"),
        ({"bigint": 10**17, "string": 1}, 1, "string"),
        ({}, 1, "string"),
    ],
)
def test_inferred_type_must_meet_match_threshold(votes, share, expected):
    assert elect_type(Counter(votes), share) == expected


def test_type_mismatch_quarantines_value_and_keeps_row(spark, tmp_path):
    lines = ["Weight,Note", *["20,"] * 19, "heavy,kept", "too,many,fields"]
    input_dir = write_files(
        tmp_path / "drop", {"a.csv": "\n".join(lines), "old/b.csv": "Weight\n1.5"}
    )
    root_result, subdir_result = run_schema_inference_job(
        spark, input_dir, str(tmp_path)
    )
    assert (root_result.folder, root_result.columns[1]) == (
        "drop",
        ("Weight", "Weight", "bigint", 20),
    )
    assert (subdir_result.folder, subdir_result.columns) == (
        "drop/old",
        [("Weight", "Weight", "double", 1)],
    )
    assert collect_tuples(root_result.rows.filter("Note = 'kept'")) == [
        ("a.csv", 21, "kept", None)
    ]
    assert collect_tuples(root_result.rejected_values) == [
        ("a.csv", 21, "Weight", "bigint", "heavy")
    ]
    assert collect_tuples(root_result.malformed_lines) == [
        ("a.csv", 22, "bad_record", "too,many,fields")
    ]

    assert run("infer", input_dir, "--share", 1, "--output", tmp_path) == 0
    table = pq.read_table(tmp_path / "typed/folder=drop/table/outcome=accepted")
    assert Counter(table["Weight"].to_pylist()) == {"20": 19, "heavy": 1}
    assert pq.read_table(tmp_path / "typed/folder=drop/rejected_values").num_rows == 0


def test_arbitrary_headers_map_to_unique_column_names(spark, tmp_path):
    files = {
        "a.csv": "a,A,a_2,,reason,x.`y`,a\n1,2,3,4,5,6,7\n",
        "broken/b.csv": '"\n1\n',
    }
    valid_result, malformed_result = run_schema_inference_job(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert valid_result.rows.drop("file_name", "line_no").first().asDict() == {
        "a_3": 1,
        "A": 2,
        "a_2": 3,
        "_2": 4,
        "reason_2": 5,
        "x.`y`": 6,
    }
    assert collect_tuples(valid_result.values(), "bigint_value", "column_name") == list(
        enumerate(["a", "A", "a_2", "", "reason", "x.`y`"], start=1)
    )
    assert (
        malformed_result.values().collect() == []
        and malformed_result.malformed_lines.count() == 1
    )


def test_directory_without_csv_files_raises_input_error(spark, tmp_path):
    for path in (write_files(tmp_path, {"old/a.txt": "x"}), f"{tmp_path}/absent"):
        with pytest.raises(InputError, match="no CSV file"):
            run_schema_inference_job(spark, path, f"{tmp_path}/out")
