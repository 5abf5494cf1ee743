"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from tallyhaul.plans import estimates
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def assert_rank_within(values, estimate, probability: float, rank_error: float) -> None:
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + rank_error) * len(values)
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values)


def test_margin_fences(spark, data_dir):
    margins = np.ravel(
        query_exact_rows(
            "SELECT margin FROM accounts WHERE NOT isnan(margin)", data_dir
        )
    )
    (row,) = estimates.approx_margin_fences(spark, data_dir).collect()
    assert_rank_within(margins, row.q1, 0.25, 0.001)
    assert_rank_within(margins, row.q3, 0.75, 0.001)
    assert row.value_count == len(margins)
    assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
    assert (
        row.outlier_count
        == ((margins < row.lower_fence) | (margins > row.upper_fence)).sum()
    )


def test_volume_rank(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(
            "SELECT company, count(bill_of_lading) FROM shipments GROUP BY company",
            data_dir,
        )
    )
    del exact_counts[None]
    rows = estimates.approx_volume_rank(spark, data_dir).collect()
    ((lower, upper),) = {(row.lower_cut, row.upper_cut) for row in rows}
    assert_rank_within(list(exact_counts.values()), lower, 1 / 3, 0.001)
    assert_rank_within(list(exact_counts.values()), upper, 2 / 3, 0.001)
    assert {row.company: (row.shipment_count, row.volume_rank) for row in rows} == {
        company: (n, 3 - (n >= lower) - (n >= upper))
        for company, n in exact_counts.items()
    }


def test_charge_quantiles(spark, data_dir):
    groups = query_exact_rows(
        """SELECT mode, date_trunc('month', date_generated)::DATE, list(charge::DOUBLE)
           FROM shipments
           WHERE mode IS NOT NULL AND charge IS NOT NULL AND date_generated IS NOT NULL
           GROUP BY ALL ORDER BY 1, 2""",
        data_dir,
    )
    rows = sorted(estimates.approx_charge_quantiles(spark, data_dir).collect())
    for row, (mode, month, charges) in zip(rows, groups, strict=True):
        assert row[:3] == (mode, month, len(charges))
        for estimate, probability in zip(row[3:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_rank_within(charges, estimate, probability, 0.005)


def test_distinct_activity(spark, data_dir):
    expected_rows = query_exact_rows(
        """SELECT span, count(*), count(DISTINCT company), count(DISTINCT bill_of_lading)
           FROM (SELECT *, strftime(date_generated, '%Y-%m') AS m, unnest([m, m[:4], 'all']) AS span
                 FROM shipments WHERE date_generated IS NOT NULL)
           GROUP BY span ORDER BY span""",
        data_dir,
    )
    rows = sorted(estimates.approx_distinct_activity(spark, data_dir).collect())
    for row, expected in zip(rows, expected_rows, strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


def test_heavy_hitters(spark, data_dir):
    exact_counts = query_exact_rows(
        """SELECT year(date_generated) AS y, company, count(*) AS n,
                  (sum(n) OVER (PARTITION BY y))::BIGINT
           FROM shipments WHERE company IS NOT NULL AND y IS NOT NULL GROUP BY y, company""",
        data_dir,
    )
    heavy_hitters = {
        row[:2]: row for row in estimates.heavy_shippers(spark, data_dir).collect()
    }
    for year, company, row_count, year_total in exact_counts:
        if row := heavy_hitters.get((year, company)):
            assert row.year_rows == year_total and row_count >= 0.004 * year_total
            assert abs(row.estimated_rows - row_count) <= 0.001 * year_total
        else:
            assert row_count < 0.005 * year_total
