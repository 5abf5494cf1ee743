"""Tests for physical plan structure and code paths specific to large or skewed data."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhaul import filesystem
from tallyhaul.operators import graphs, hypothesis_tests, joins, volume_checks
from tallyhaul.operators.bloom import MAX_FILTER_BYTES_KEY, BloomFilter
from tallyhaul.operators.companies import company_summary, summary_parts
from tallyhaul.operators.hypothesis_tests import apply_fdr_correction
from tallyhaul.operators.joins import (
    attach,
    attach_counted,
    join_sparse_lookup,
    match_rows,
)
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.operators.volume_checks import summary_with_statuses
from tallyhaul.plans import accounts, companies, history, sales, volume
from tallyhaul.plans.common import RUN_DATE, read_shipments
from tallyhaul.session import run_concurrently
from tallyhaul.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_scope,
    scratch_table,
    get_shared_folder,
)
from tests.support import (
    frame,
    get_physical_plan,
    make_store_spy,
    make_shipment,
    get_shuffled_columns,
    collect_tuples,
)


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "query", [volume.volume_alert_results, history.alert_status_spells]
)
def test_all_comparisons_use_one_scan_and_two_shuffles(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "Join" not in plan and "remarks" not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (companies.company_drilldown, "EqualTo(company"),
        (companies.company_drilldown, "LessThan(date_generated"),
        (companies.weekly_counts, "GreaterThanOrEqual(date_generated"),
        (accounts.margin_outliers, "LessThan(margin"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    (filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(query(spark, sample_dir))
    )
    assert pushed in filters


def test_company_filter_is_pushed_down_through_volume_alerts(spark, sample_dir):
    plan = get_physical_plan(
        volume.volume_alert_results(spark, sample_dir).filter("company = 'Acme'")
    )
    assert "EqualTo(company,Acme)" in re.search("PushedFilters: .*", plan)[0]


def test_summary_and_statuses_share_one_scan(spark, sample_dir):
    plan = get_physical_plan(
        summary_with_statuses(read_shipments(spark, sample_dir), RUN_DATE)
    )
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 2)


def test_shuffles_one_row_per_day_regardless_of_mode_count(spark, monkeypatch):
    partial_aggregates = []

    def summary_parts_spy(*args):
        partial_aggregates.append(summary_parts(*args))
        return partial_aggregates[-1]

    monkeypatch.setattr(volume_checks, "summary_parts", summary_parts_spy)
    rows = [
        make_shipment("A", f"2023-09-{day} 08:30", mode=mode, charge=day, week_num=day)
        for day in range(10, 30)
        for mode in ("LTL", "Air", None)
    ]
    shipments = frame(
        spark,
        "shipments",
        [*rows, make_shipment("A", None), make_shipment("B", None, None)],
    )
    summary = company_summary(shipments)
    assert collect_tuples(
        summary_with_statuses(shipments, RUN_DATE), *summary.columns
    ) == collect_tuples(summary)
    assert partial_aggregates[0].filter("day_number IS NOT NULL").count() == 20


def test_call_list_applies_window_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        sales.rep_call_list(spark, awkward_dir)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    as_if_large, how
):
    key_expr = (
        "CASE WHEN id % 5 < 2 THEN 0 WHEN id % 5 < 4 THEN NULL ELSE id END AS key"
    )
    facts = as_if_large.range(5000, numPartitions=10).selectExpr(key_expr, "id")
    lookup = as_if_large.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    joined = attach(facts, lookup, ["key"], how)
    assert collect_tuples(joined) == collect_tuples(facts.join(lookup, "key", how))
    for key_filter in ("key = 0", "key IS NULL"):
        assert (
            max(get_partition_sizes(checkpoint(joined).filter(key_filter)), default=0)
            <= 1000
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "STRING(id) AS name", "nullif(id % 3, 0) AS kind", "id"
    )
    keys = df.filter("id < 20000").drop("id")
    bloom_filter = BloomFilter(keys, 20_000)
    candidates = bloom_filter.suspects(df)
    assert (
        candidates.filter("id < 20000").count() == 20_000
        and candidates.count() < 21_800
    )
    assert candidates.count() + bloom_filter.strangers(df).count() == 200_000
    assert not get_shuffled_columns(candidates)

    small_filter_session = spark.newSession()
    small_filter_session.conf.set(MAX_FILTER_BYTES_KEY, "1")
    many_keys = small_filter_session.range(100_000)
    assert BloomFilter(many_keys, 100_000).suspects(many_keys).count() == 100_000


def test_large_sparse_lookup_join_shuffles_only_candidate_rows(
    as_if_large, monkeypatch
):
    stored_tables = []
    monkeypatch.setattr(
        joins, "scratch_table", make_store_spy(scratch_table, stored_tables)
    )
    facts = as_if_large.range(5000).selectExpr("nullif(id, 7) AS key", "id AS payload")
    lookup = as_if_large.range(0, 6000, 100).selectExpr("id AS key", "-id AS value")
    joined = join_sparse_lookup(facts, lookup, ["key"])
    assert collect_tuples(joined) == collect_tuples(facts.join(lookup, "key", "left"))
    assert 50 <= stored_tables[0].count() < 60


def test_scratch_keeps_only_last_iteration_until_scope_exits(
    with_own_scratch, tmp_path
):
    session = with_own_scratch
    scratch_dir = tmp_path / "scratch"
    (scratch_dir / "mine").mkdir(parents=True)
    edges = session.range(40).selectExpr(
        "id AS node", "id + 1 AS target", "id AS label"
    )
    with scratch_scope(session):
        (resolved_chains,) = run_concurrently(
            session, lambda: graphs.follow_chains(edges)
        )
        assert (
            resolved_chains.count() == 40
            and len(list(scratch_dir.glob("chains-*"))) == 1
        )
    filesystem.remove_temporary_folder(session, str(scratch_dir / "mine"))
    assert [path.name for path in scratch_dir.iterdir()] == ["mine"]


def test_high_degree_node_does_not_skew_any_graph_iteration(as_if_large, monkeypatch):
    max_partition_sizes = []

    def attach_counted_spy(*args, **kwargs):
        joined = attach_counted(*args, **kwargs)
        max_partition_sizes.append(max(get_partition_sizes(joined)))
        return joined

    monkeypatch.setattr(graphs, "attach_counted", attach_counted_spy)
    edges = as_if_large.range(1, 8000).selectExpr(
        "id AS a", "IF(id < 4, id - 1, 3) AS b"
    )
    resolved_chains = graphs.follow_chains(
        edges.selectExpr("a AS node", "b AS target", "b AS label")
    )
    assert collect_tuples(resolved_chains.groupBy("label", "hops").count()) == [
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 1),
        (0, 4, 7996),
    ]
    assert collect_tuples(
        graphs.find_connected_components(edges).groupBy("root").count()
    ) == [(0, 8000)]
    assert len(max_partition_sizes) > 4 and max(max_partition_sizes) < 2400


def test_join_key_skewed_on_both_sides_is_split_across_partitions(as_if_large):
    left, right = (
        as_if_large.range(size, numPartitions=6).selectExpr(
            "greatest(id, 2500) AS key", id_expr
        )
        for size, id_expr in [(2600, "id AS a"), (2700, "id AS b")]
    )
    matches = match_rows(left, right, ["key"])
    checksum_exprs = ("count(*)", "sum(hash(key, a, b))")
    expected = left.join(right, "key").selectExpr(*checksum_exprs).first()
    assert matches.selectExpr(*checksum_exprs).first() == expected
    sizes = get_partition_sizes(matches)
    assert len(sizes) > 2 and max(sizes) < sum(sizes) * 0.6


def test_row_numbers_are_contiguous_and_skewed_value_spans_partitions(as_if_large):
    df = as_if_large.range(4000, numPartitions=16).selectExpr(
        "IF(id % 4 > 0, 7, id) AS value"
    )
    numbered = with_row_number(df, ["value"], "position")
    row_numbers, values = zip(*numbered.collect())
    assert row_numbers == tuple(range(1, 4001))
    assert list(values) == [value for (value,) in collect_tuples(df)]
    assert max(get_partition_sizes(numbered)) < 1500


def test_q_values_are_correct_across_block_boundaries(as_if_large, monkeypatch):
    monkeypatch.setattr(hypothesis_tests, "P_VALUES_PER_BLOCK", 7)
    rng = random.Random(2)
    p_value_rows = sorted(
        (rng.choice("ab"), round(rng.random() ** 3, 2)) for _ in range(200)
    )

    def compute_q_value(family, p):
        p_values = [x for name, x in p_value_rows if name == family]
        return min(
            len(p_values) * x / sum(y <= x for y in p_values)
            for x in p_values
            if x >= p
        )

    df = frame(
        as_if_large, "family STRING, p_value DOUBLE", [*p_value_rows, ("a", None)]
    )
    actual = collect_tuples(apply_fdr_correction(df, "family"))
    assert [row[2] for row in actual] == pytest.approx(
        [compute_q_value(*row) for row in p_value_rows]
    )


def test_scratch_tables_are_written_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in scratch_table(session.range(3), "x").inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
