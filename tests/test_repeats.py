"""Tests that rows with a unique key bypass deduplication."""

from tallyhaul.jobs import incremental
from tallyhaul.operators.ordering import last_per_key
from tallyhaul.operators.repeats import merge_repeats
from tallyhaul.sources.tables import SHIPMENT_COLUMNS
from tallyhaul.streaming import ingest
from tallyhaul.streaming.replay import replay_loads
from tallyhaul.streaming.runner import read_table_stream
from tests.support import assert_same_rows, frame, make_shipment, collect_tuples


def test_stream_compares_only_candidate_duplicates(as_if_large, tmp_path, monkeypatch):
    candidate_counts = []

    def merge_repeats_spy(df, keys, merge, size):
        return merge_repeats(
            df,
            keys,
            lambda candidates: candidate_counts.append(candidates.count())
            or merge(candidates),
            size,
        )

    monkeypatch.setattr(ingest, "merge_repeats", merge_repeats_spy)
    rows = [
        make_shipment("A", f"2023-0{1 + bill_id // 400}-01", str(bill_id))
        for bill_id in range(1000)
    ]
    # These rows differ only in which column is null, so their hashes collide.
    colliding_rows = [make_shipment(None, None, "7"), make_shipment("7", None, None)]
    loads = [
        frame(as_if_large, "shipments", load)
        for load in (
            [*rows[:500], rows[0], colliding_rows[0]],
            [*rows[499:], rows[0], rows[999], *colliding_rows],
        )
    ]
    input_dir = str(tmp_path / "inbox")
    job = ingest.distinct_shipments(
        read_table_stream(as_if_large, input_dir, "shipments"), str(tmp_path)
    )
    expected = loads[0].union(loads[1]).select(*SHIPMENT_COLUMNS).distinct()
    assert_same_rows(replay_loads(job, {input_dir: loads}), expected)
    assert candidate_counts == [2, 9]


def test_ranks_only_bills_with_multiple_versions_or_in_later_loads(
    as_if_large, tmp_path, monkeypatch
):
    ranked_counts = []

    def last_per_key_spy(df, *args):
        ranked_counts.append(df.count())
        return last_per_key(df, *args)

    def make_versions(day: int, bill_ids) -> list[dict]:
        return [
            make_shipment("A", f"2023-01-0{day}", str(bill_id), charge=day)
            for bill_id in bill_ids
        ]

    monkeypatch.setattr(incremental, "last_per_key", last_per_key_spy)
    bills = incremental.CurrentBills(str(tmp_path))
    bills.upsert(
        frame(
            as_if_large,
            "shipments",
            make_versions(2, range(900)) + make_versions(3, [0, 0]),
        ),
        1,
    )
    bills.upsert(
        frame(
            as_if_large, "shipments", make_versions(1, [1, 900]) + make_versions(4, [2])
        ),
        2,
    )
    current_df = bills.read(as_if_large)
    assert collect_tuples(current_df.groupBy("charge").count()) == [
        (1, 1),
        (2, 898),
        (3, 1),
        (4, 1),
    ]
    assert ranked_counts == [3, 0, 5]
