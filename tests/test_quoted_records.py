"""Tests that fully quoted CSV lines bypass the regex and follow the same grammar as other lines."""

import re
from itertools import product

from pyspark.sql.functions import col, lit, transform

from tallyhaul.functions import csv_text
from tests.support import frame

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'


def split(spark, lines) -> dict:
    df = frame(spark, "line STRING", [(line,) for line in lines])
    fields = transform(csv_text.split_record(col("line")), csv_text.unquote)
    return dict(df.select("line", fields).collect())


def test_fully_quoted_line_bypasses_regex(spark, monkeypatch):
    monkeypatch.setattr(csv_text, "is_record", lambda line: lit(False))
    line = '"Acme, Inc.","","é貨",",","9/1/2023"'
    assert split(spark, [line]) == {line: ["Acme, Inc.", "", "é貨", ",", "9/1/2023"]}


def test_split_matches_reference_parser_for_all_short_lines(spark):
    def parse_fields(line: str) -> list[str] | None:
        if not re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", line):
            return None
        fields = re.findall(f"({FIELD_PATTERN}),", f"{line},")
        return [
            text[1:-1].replace('""', '"') if text.startswith('"') else text
            for text in fields
        ]

    lines = [
        "".join(chars)
        for length in range(9)
        for chars in product('",é\n', repeat=length)
    ]
    assert split(spark, lines) == {line: parse_fields(line) for line in lines}
