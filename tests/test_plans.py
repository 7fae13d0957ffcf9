"""Tests that skew-safe operations match their plain equivalents and produce the expected physical plans."""

import random
import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from placetally.audience.queries import copied_message_bursts
from placetally.dashboards.queries import rollup_published_counts
from placetally.loads.archive import merge_posts
from placetally.loads.queries import count_posts_by_place_window
from placetally.plans.graphs import ancestors, connected_components, page_rank
from placetally.plans.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    join_salted,
    join_sparse,
    apply_bloom_filter,
)
from placetally.plans.lineage import (
    new_shared_path,
    materialize,
    releasing_tables,
    shared_folder,
    materialize_as_parquet,
)
from placetally.plans.ranking import top_per_group, with_row_numbers
from placetally.plans.sequences import (
    join_as_of,
    with_previous,
    with_recent,
    with_running,
)
from placetally.plans.skew import SHARD_ROWS_SETTING, SHARDS, HotKeys
from placetally.sources.day_tables import DayTable
from placetally.sources.folders import Folder
from tests import brute_force
from tests.building import DAY, make_df, make_post, make_posts_df, settings
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has over a third of the rows, and some keys and values are null."""
    rng = random.Random(1)
    keys = [0, 0, 0, 1, 2, 3, None]
    values = [None, *range(9)]
    rows = [
        (rng.choice(keys), position, rng.choice(values))
        for position in rng.sample(range(-500, 500), 300)
    ]
    return make_df(spark, rows, "key INT, position INT, value BIGINT")


@pytest.fixture(params=[1, 60, 1000], ids=["all keys hot", "one key hot", "no key hot"])
def any_shard_size(spark, request):
    spark.conf.set(SHARD_ROWS_SETTING, request.param)
    yield
    spark.conf.unset(SHARD_ROWS_SETTING)


def test_count_query_parses_once_and_shuffles_once_without_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(count_posts_by_place_window(spark, sample_dir))
    assert (
        plan.count("from_json(")
        == plan.count("gettimestamp(")
        == plan.count("hashpartitioning(")
        == 1
    )
    assert "partial_count" in plan and "ReadSchema: struct<record_value:binary>" in plan
    assert "Python" not in plan


def test_reading_results_parses_once_and_pushes_down_key_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(rollup_published_counts(spark, sample_dir))
    assert plan.count("parseJson(") == 1
    assert "PushedFilters: [EqualNullSafe(record_key" in plan


def get_shuffle_columns(plan):
    """Return the input column list, as text, for each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_bursts_query_filters_raw_topic_before_shuffle(
    spark, awkward_dir, without_broadcasts, plan_of
):
    plan = plan_of(copied_message_bursts(spark, awkward_dir))
    before_filter, _, after_filter = plan.partition(") BroadcastHashJoin")
    assert [
        "record_value" in str(get_shuffle_columns(part))
        for part in (before_filter, after_filter)
    ] == [False, True]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row_id
        for row_id, in apply_bloom_filter(
            spark.range(1_000_000), spark.range(0, 10**6, 100), ["id"]
        ).collect()
    }
    assert matched_ids >= set(range(0, 10**6, 100)) and len(matched_ids) < 10_100


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_plain_join_with_null_keys_and_mixed_key_types(
    spark, skewed, without_broadcasts, how
):
    lookup_df = make_df(
        spark,
        [(0, "a"), (2, "b"), (2, "c"), (None, "d"), (2**40, "e")],
        "key BIGINT, name STRING",
    )
    actual_df = join_sparse(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_sparse_join_shuffles_only_rows_passing_bloom_filter(
    spark, without_broadcasts, plan_of
):
    df = spark.range(1_000).withColumn("wide", F.repeat(F.col("id").cast("string"), 50))
    plan = plan_of(join_sparse(df, spark.range(10), ["id"], "anti"))
    before_filter, _, after_filter = plan.partition(") BroadcastHashJoin")
    assert [
        str(get_shuffle_columns(part)).count("wide")
        for part in (before_filter, after_filter)
    ] == [0, 1]


def test_releasing_tables_deletes_only_tables_created_in_its_scope(spark):
    def list_stored_tables():
        return set(Folder(spark, shared_folder(spark)).names("step-*"))

    tables_before = list_stored_tables()
    with releasing_tables():
        outer_df = materialize_as_parquet(spark.range(3))
        with pytest.raises(ZeroDivisionError), releasing_tables():
            doubled_df = materialize(
                materialize_as_parquet(outer_df.select(F.col("id") * 2))
            )
            raise ZeroDivisionError
        assert len(list_stored_tables() - tables_before) == 1 and outer_df.count() == 3
    assert list_stored_tables() == tables_before
    assert collect_sorted_rows(materialize_as_parquet(doubled_df)) == [(0,), (2,), (4,)]


def test_archive_merge_shuffles_message_text_once(
    spark, target, without_broadcasts, plan_of, monkeypatch
):
    posts_df = make_posts_df(spark, [make_post("J", "00:00")] * 9)
    appended_dfs = []
    merge_posts(posts_df, "first", target)
    monkeypatch.setattr(DayTable, "append", lambda table, df: appended_dfs.append(df))
    merge_posts(posts_df, "second", target)
    plan = plan_of(*appended_dfs)
    assert len(get_shuffle_columns(plan)) == 2 and "partial_first(msg" in plan


def test_all_hot_keys_are_sharded_at_high_cardinality(spark):
    df = spark.range(60_000).select((F.col("id") % 20_000).alias("key"))
    assert collect_sorted_rows(
        HotKeys(df, ["key"], rows_per_shard=2).with_shards(df).select(SHARDS).distinct()
    ) == [(2,)]


def test_row_numbers_are_consecutive_and_follow_sort_order_with_ties(skewed):
    with settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_sorted_rows(
            with_row_numbers(skewed, ["key"]).select("row_no", "key")
        )
    assert numbered_rows == [
        (number, *key)
        for number, key in enumerate(collect_sorted_rows(skewed.select("key")))
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, plan_of):
    plan = plan_of(top_per_group(skewed, ["key"], ["position"], 3))
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning(")


def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, without_broadcasts, plan_of
):
    lookup_df = make_df(spark, [(0, "x" * 1000)], "key INT, name STRING")
    for limit, is_salted in ((1000, True), (2000, False)):
        spark.conf.set(BROADCAST_BYTES_SETTING, limit)
        assert (
            "_salt" in plan_of(join_lookup(skewed, lookup_df, ["key"]))
        ) == is_salted


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (1, None), (9, "c"), (None, "d")],
        "key INT, name STRING",
    )
    assert collect_sorted_rows(
        join_salted(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_sliced_scans_match_plain_window_functions(skewed, any_shard_size):
    slice_expr = F.floor(F.col("position") / 25)
    window_spec = Window.partitionBy("key").orderBy("position")
    input_df = skewed.withColumn("ahead", F.col("value"))
    assert collect_sorted_rows(
        with_running(
            input_df,
            ["key"],
            ["position"],
            slice_expr,
            {"value": F.sum},
            {"ahead": F.min},
        )
    ) == collect_sorted_rows(
        skewed.select(
            "key",
            "position",
            F.sum("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
            F.min("value").over(window_spec.rowsBetween(1, Window.unboundedFollowing)),
        )
    )
    assert collect_sorted_rows(
        with_previous(skewed, ["key"], ["position"], slice_expr)
    ) == collect_sorted_rows(
        skewed.select("*", F.lag(F.struct("position")).over(window_spec))
    )
    non_null_df = skewed.dropna(subset="value")
    assert collect_sorted_rows(
        with_recent(non_null_df, ["key"], "position", slice_expr, "value", 4)
    ) == collect_sorted_rows(
        non_null_df.select(
            "*", F.collect_list("value").over(window_spec.rowsBetween(-4, -1))
        )
    )


@pytest.mark.parametrize(
    ("ties_are_earlier", "earlier", "later"), [(True, 7, 8), (False, 1, 14)]
)
def test_as_of_join_assigns_ties_to_configured_side(
    spark, any_shard_size, ties_are_earlier, earlier, later
):
    timestamps = [DAY + timedelta(hours=hour) for hour in (0, 5, 5, 9)]
    facts = [("a", time, 2**n, 2**n) for n, time in enumerate(timestamps)]
    joined_df = join_as_of(
        make_df(
            spark,
            [("a", timestamps[1]), ("a", timestamps[1]), ("b", timestamps[1])],
            "key STRING, time TIMESTAMP",
        ),
        make_df(
            spark, facts, "key STRING, time TIMESTAMP, before BIGINT, after BIGINT"
        ),
        ["key"],
        "time",
        slice_minutes=60,
        ties_are_earlier=ties_are_earlier,
        earlier={"before": F.sum},
        later={"after": F.sum},
    )
    assert collect_sorted_rows(joined_df.drop("time")) == [
        ("a", earlier, later),
        ("a", earlier, later),
        ("b", None, None),
    ]


def test_connected_components_handles_chain_star_duplicate_edges_and_self_loop(
    spark, any_shard_size
):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-1, -2)]
    )
    labels = collect_sorted_rows(
        connected_components(
            make_df(spark, [*edges, (7, 7)], "node BIGINT, neighbour BIGINT")
        )
    )
    assert brute_force.group_nodes_by_label(labels) == brute_force.components(edges)
    assert len(labels) == 401 + 200 + 2


def test_ancestors_handles_deep_chain_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(20)} | {20: 15, 30: 30, 31: 30}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, depth) for depth, ancestor in enumerate(path) if depth
        ]
    assert_same_rows(
        collect_sorted_rows(
            ancestors(make_df(spark, parents.items(), "node BIGINT, parent BIGINT"))
        ),
        expected,
    )


def test_page_rank_handles_sharded_source_node(spark, without_broadcasts):
    edges = {("hub", f"n{n}") for n in range(20)} | {
        ("n1", "hub"),
        ("n2", "n1"),
        ("loner", "n2"),
    }
    scores_df = page_rank(
        make_df(spark, edges, "source STRING, target STRING"),
        iterations=4,
        damping=0.85,
    )
    assert_same_rows(collect_sorted_rows(scores_df), brute_force.page_rank(edges, 4))


def test_shared_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_shared_path(spark, "anything")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)
