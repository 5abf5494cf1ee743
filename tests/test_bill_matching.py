"""Tests that bill matching shuffles only rows whose join key may have a match."""

from tallyhaul.operators import joins
from tallyhaul.streaming import ingest
from tallyhaul.streaming.replay import replay_loads
from tallyhaul.streaming.runner import read_table_stream
from tests.support import assert_same_rows, frame, make_shipment, collect_tuples


def test_bills_without_details_are_filtered_before_join(
    as_if_large, tmp_path, monkeypatch
):
    original_hot_keys = joins._hot_keys
    join_input_counts = []
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, keys: join_input_counts.append(df.count())
        or original_hot_keys(df, keys),
    )
    rows = [make_shipment("A", "2023-01-01", str(bill)) for bill in range(900)]
    batches_by_table = {
        "shipments": [rows[:300], rows[300:600]],
        "shipment_details": [[rows[0], *rows[599:]], [rows[1], rows[1], rows[300]]],
    }
    streams = [
        read_table_stream(as_if_large, f"{tmp_path}/{table}", table)
        for table in batches_by_table
    ]
    loads = {
        f"{tmp_path}/{table}": [frame(as_if_large, table, batch) for batch in batches]
        for table, batches in batches_by_table.items()
    }
    matches_df = replay_loads(ingest.bill_matching(*streams, str(tmp_path)), loads)
    assert collect_tuples(matches_df, "bill_of_lading") == [
        ("0",),
        ("1",),
        ("1",),
        ("300",),
        ("599",),
    ]
    assert max(join_input_counts) < 10


def test_bloom_filter_join_preserves_duplicates_and_drops_null_keys(as_if_large):
    left_df = as_if_large.range(400).selectExpr(
        "nullif(id DIV 2, 195) AS key", "id AS a"
    )
    right_df = as_if_large.range(570, 3000).selectExpr(
        "id AS b", "nullif(id DIV 3, 195) AS key"
    )
    for sides in [
        (left_df, right_df),
        (right_df, left_df),
        (left_df, right_df.limit(0)),
    ]:
        assert_same_rows(
            joins.join_with_bloom_filter(*sides, ["key"]),
            sides[0].join(sides[1], "key"),
        )
