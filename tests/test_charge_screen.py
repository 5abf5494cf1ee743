"""Tests that incremental quartiles and outlier flags match a full recompute in NumPy."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from tallyhaul import workspace
from tallyhaul.jobs.charge_screen import ChargeOutlierDetector
from tallyhaul.operators import rank_sketches
from tests.awkward import HEADERS
from tests.support import (
    frame,
    make_store_spy,
    stopped_before_commit,
    collect_tuples,
    write_files,
)
from tests.test_jobs import run


def make_drifting_loads() -> list[dict[str, np.ndarray]]:
    """Generate three loads of charges in cents, keyed by mode, with distribution drift.

    LTL far exceeds the sketch capacity, Flat is nearly constant, and Air skips the second load.
    """
    rng = np.random.default_rng(5)

    def sample_cents(size: int, loc: float, scale: float) -> np.ndarray:
        return (loc + scale * rng.standard_t(3, size)).astype(np.int64)

    return [
        {
            "LTL": sample_cents(30_001, 5e5, 1e5),
            "Flat": np.full(9000, 990),
            "Air": sample_cents(6, 0, 900),
        },
        {"LTL": sample_cents(9002, 7e5, 1e5), "Flat": np.array([990, 991, -5])},
        {"LTL": sample_cents(20_000, 4e5, 1e4), "Air": sample_cents(5, 4000, 9000)},
    ]


def load_to_df(spark, load: dict[str, np.ndarray]):
    rows = [(mode, Decimal(int(cents)) / 100) for mode in load for cents in load[mode]]
    return frame(
        spark, "mode STRING, charge DECIMAL(18, 2)", [*rows, (None, 1), ("LTL", None)]
    )


def reference_statistics(loads: list[dict]) -> tuple[list[tuple], Counter]:
    stats, history, flags = [], {}, {}
    for load_no, load in enumerate(loads, start=1):
        history |= {
            mode: np.append(history.get(mode, []), cents)
            for mode, cents in load.items()
        }
        for mode, cents in sorted(history.items()):
            q1, q3 = np.quantile(cents, [0.25, 0.75])
            was_outlier = flags.get(mode, np.zeros(0, bool))
            flags[mode] = (cents < q1 - 1.5 * (q3 - q1)) | (
                cents > q3 + 1.5 * (q3 - q1)
            )
            is_outlier, new_row_flags = np.split(flags[mode], [len(was_outlier)])
            counts = map(
                np.count_nonzero,
                (
                    new_row_flags,
                    is_outlier & ~was_outlier,
                    was_outlier & ~is_outlier,
                    flags[mode],
                ),
            )
            quartiles = (Decimal(quartile) / 100 for quartile in (q1, q3))
            stats.append((load_no, mode, len(cents), *quartiles, *counts))
    return stats, Counter(
        (mode, cents) for mode in history for cents in history[mode][flags[mode]]
    )


def collect_screen_results(
    spark, detector: ChargeOutlierDetector
) -> tuple[list[tuple], Counter]:
    outlier_counts = Counter()
    for mode, charge, count in collect_tuples(
        detector.outliers(spark), "mode", "charge", "copies"
    ):
        outlier_counts[mode, int(charge * 100)] += count
    return collect_tuples(detector.figures(spark)), outlier_counts


def test_each_load_is_exact_with_single_history_scan(spark, tmp_path, monkeypatch):
    loads = make_drifting_loads()
    detector = ChargeOutlierDetector(str(tmp_path))
    captured_dfs = []
    monkeypatch.setattr(
        workspace,
        "_write_and_read",
        make_store_spy(workspace._write_and_read, captured_dfs),
    )
    for load_no, expected_scans in [(1, 0), (2, 1), (3, 1), (2, 0)]:
        captured_dfs.clear()
        detector.add(load_to_df(spark, loads[load_no - 1]), load_no)
        assert (
            sum("segment=" in " ".join(df.inputFiles()) for df in captured_dfs)
            == expected_scans
        )
    expected_stats, expected_outliers = reference_statistics(loads)
    assert collect_screen_results(spark, detector) == (
        expected_stats,
        expected_outliers,
    )
    assert any(row[6] and row[7] for row in expected_stats)


def test_results_stay_exact_when_sketch_bounds_miss_quartiles(
    as_if_large, tmp_path, monkeypatch
):
    spark = as_if_large
    original_brackets = rank_sketches.brackets
    monkeypatch.setattr(
        rank_sketches,
        "brackets",
        lambda _, margin: original_brackets([0.1, 0.9], margin),
    )
    loads = make_drifting_loads()[:2]
    detector = ChargeOutlierDetector(str(tmp_path))
    for load_no, load in enumerate(loads, start=1):
        detector.add(load_to_df(spark, load), load_no)
    assert collect_screen_results(spark, detector) == reference_statistics(loads)


def test_charge_at_iqr_fence_is_not_outlier_and_uncommitted_load_is_ignored(
    spark, tmp_path
):
    lines = (
        f"A,{charge},Air,{charge},," for charge in ("-0.21", "0.1", "0.2", "0.3", "0.6")
    )
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "\n".join([HEADERS["shipments"], *lines])}
    )
    assert run("screen", input_dir, "--load", 1, "--output", tmp_path) == 0
    assert pq.read_table(tmp_path / "results/charge_outliers")[1].to_pylist() == [
        "-0.21"
    ]

    detector = ChargeOutlierDetector(str(tmp_path))
    before = collect_screen_results(spark, detector)
    with stopped_before_commit():
        detector.add(load_to_df(spark, {"Air": np.arange(-900, 900)}), 2)
    assert collect_screen_results(spark, detector) == before
