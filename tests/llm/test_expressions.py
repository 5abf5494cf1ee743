"""Test the array and text expressions against plain Python, including run and page boundaries."""

from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from tallyhaul.llm.expressions import (
    PAGE_CHARS,
    RUN_LENGTH,
    prefix_scan,
    prefix_sums,
    substrings,
    sanitize_text,
)
from tests.support import frame


def test_prefix_scans_match_accumulate(spark):
    sizes = (0, 1, RUN_LENGTH, RUN_LENGTH + 1, 3 * RUN_LENGTH - 1)
    df = frame(
        spark, "values ARRAY<INT>", [([n * 37 % 500 for n in range(s)],) for s in sizes]
    )
    running_max = prefix_scan(col("values"), lambda a, b: greatest(a, b))
    for values, totals, maxima in df.select(
        "*", prefix_sums(col("values")), running_max
    ).collect():
        assert totals == list(accumulate(values, initial=0))
        assert maxima == list(accumulate(values, max, initial=0))


def test_substrings_count_code_points(spark):
    text = "a🙂é\n" * PAGE_CHARS
    offsets = (0, 1, PAGE_CHARS - 1, PAGE_CHARS, 2 * PAGE_CHARS + 3, len(text))
    spans = [{"start": start, "end": end} for start in offsets for end in offsets]
    schema = "text STRING, spans ARRAY<STRUCT<start: LONG, end: LONG>>"
    df = frame(spark, schema, [(text, spans), ("", spans[:1])])
    actual = df.select(substrings(col("text"), col("spans"))).collect()
    assert [row[0] for row in actual] == [
        [text[s["start"] : s["end"]] for s in spans],
        [""],
    ]


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    # The second value is deliberately invalid UTF-8.
    df = spark.sql(
        "SELECT STRING(bytes) AS text FROM VALUES (NULL), (X'61FF62') AS given(bytes)"
    )
    assert [row[0] for row in df.select(F.hex(sanitize_text("text"))).collect()] == [
        "",
        "61EFBFBD62",
    ]
