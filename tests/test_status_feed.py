"""Tests that the bucketed feed enriches shipments without shuffling them, for any company count."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhaul.jobs.status_feed import StatusFeed
from tallyhaul.operators.companies import with_lifespan
from tallyhaul.operators.reports import attach_alert_status
from tallyhaul.operators.volume_checks import company_statuses
from tests.awkward import HEADERS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_shuffled_columns,
    stopped_before_commit,
    write_files,
)
from tests.test_archive import make_numbered_shipments
from tests.test_jobs import run

RUN_DATE = date(2023, 10, 1)

# Skewed key: one company has a third of the rows, and a sixth have a null company.
COMPANY_NAME_EXPR = (
    "CASE WHEN id % 3 = 0 THEN 'Large' WHEN id % 6 > 1 THEN STRING(id % 500) END"
)


@pytest.fixture(scope="module")
def feed(as_if_large, tmp_path_factory) -> StatusFeed:
    feed_dir = str(tmp_path_factory.mktemp("feed"))
    writer = StatusFeed(feed_dir, rows_per_bucket=1000)
    writer.add(make_numbered_shipments(as_if_large, 0, 12_000, COMPANY_NAME_EXPR), 1)
    with stopped_before_commit():
        writer.add(make_numbered_shipments(as_if_large, 0, 5000, "'Lost'"), 2)
    writer.add(make_numbered_shipments(as_if_large, 0, 300, COMPANY_NAME_EXPR), 2)
    return StatusFeed(feed_dir)


def test_bucketed_join_avoids_shipment_shuffle_sort_and_broadcast(as_if_large, feed):
    shipments = feed.read(as_if_large)
    expected_dfs = [
        with_lifespan(shipments),
        attach_alert_status(shipments, company_statuses(shipments, RUN_DATE)),
    ]
    actual_dfs = [
        feed.with_lifespan(as_if_large),
        feed.with_statuses(as_if_large, RUN_DATE),
    ]
    for actual, expected in zip(actual_dfs, expected_dfs):
        assert "bill_of_lading" in get_shuffled_columns(
            expected
        ) - get_shuffled_columns(actual)
        assert get_physical_plan(actual).count("Bucketed: true") == 2
        assert get_physical_plan(actual).count(") ShuffledHashJoin") == 2
        assert "Broadcast" not in get_physical_plan(actual)
        assert_same_rows(actual, expected)
    assert shipments.count() == 12_300 and not as_if_large.catalog.listTables()


def test_hot_and_null_company_keys_are_spread_across_partitions(as_if_large, feed):
    by_partition = feed.with_lifespan(as_if_large).groupBy(spark_partition_id())
    count_exprs = (
        "count(*)",
        "count_if(company = 'Large')",
        "count_if(company IS NULL)",
    )
    _, row_counts, hot_key_counts, null_counts = zip(
        *by_partition.agg(*map(expr, count_exprs)).collect()
    )
    assert (
        max(row_counts) < 2000
        and max(hot_key_counts) < sum(hot_key_counts) / 4
        and max(null_counts) < sum(null_counts) / 3
    )


def test_bucket_size_is_bounded_with_low_parallelism(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    df = spark.range(3_000_000, numPartitions=4).selectExpr(
        f"{COMPANY_NAME_EXPR} AS company"
    )
    StatusFeed(str(tmp_path)).add(df, 1)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("rows/*.parquet")
    ]
    assert sum(row_counts) == 3_000_000 and max(row_counts) < 1_400_000


def test_feed_command_builds_status_feed_from_csv(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": HEADERS["shipments"] + "\nA,1,,,9/2/2023,"}
    )
    assert (
        run(
            "feed", input_dir, "--load", 1, "--run-date", RUN_DATE, "--output", tmp_path
        )
        == 0
    )
    (row,) = pq.read_table(tmp_path / "results/status_feed").to_pylist()
    assert (row["last_date"].day, row["monthly_alert"]) == (
        2,
        "No Significant Difference",
    )
