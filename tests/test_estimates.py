"""Tests comparing sketches and samples with exact results, including inputs that exceed their capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from placetally.audience import messages, reach
from placetally.audience.queries import (
    approx_frequent_hashtags,
    approx_weekly_audience,
    sample_posts_per_place,
)
from placetally.inputs import read_topic_posts
from placetally.places.overlap import compute_audience_overlaps, find_candidate_pairs
from placetally.places.queries import approx_audience_overlap
from placetally.quality.lateness import compute_delay_quantiles
from placetally.quality.queries import approx_delay_quantiles
from placetally.streaming.queries import approx_users_per_window
from placetally.streaming.windows import counts_with_users
from tests.building import DAY, make_df
from tests.comparing import query_duckdb, collect_sorted_rows


def generate_posts(spark, num_rows, **column_exprs):
    """Generate a DataFrame of decoded posts from SQL expressions over the ``id`` column."""
    defaults = {
        "place": "'J'",
        "user_name": "string(id)",
        "msg": "''",
        "event_time": "timestamp'2024-03-10 00:00:00Z'",
    }
    defaults |= {"record_partition": "0L", "record_offset": "id"}
    return spark.range(num_rows).withColumns(
        {name: F.expr(expr) for name, expr in (defaults | column_exprs).items()}
    )


def assert_close_user_counts(estimated_rows, exact_rows):
    assert (
        [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows] != []
    )
    for (*_, estimate), (*_, exact_count) in zip(estimated_rows, exact_rows):
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=1) and (
            estimate == 0
        ) == (exact_count == 0)


def test_approx_users_per_window_within_tolerance(spark, data_dir):
    reference_sql = """SELECT place, window_start, count(*), count(DISTINCT nullif(user_name, ''))
               FROM counted_posts WHERE window_end <= (FROM final_watermark) GROUP BY ALL"""
    assert_close_user_counts(
        collect_sorted_rows(approx_users_per_window(spark, data_dir)),
        query_duckdb(data_dir, reference_sql),
    )


def test_approx_weekly_audience_within_tolerance(spark, data_dir):
    reference_sql = """SELECT date_trunc('week', event_time)::DATE AS week, place, count(DISTINCT event_time::DATE),
                      count(DISTINCT user_name)
               FROM counted_archive WHERE user_name <> '' GROUP BY week, ROLLUP (place)"""
    assert_close_user_counts(
        collect_sorted_rows(approx_weekly_audience(spark, data_dir)),
        query_duckdb(data_dir, reference_sql),
    )


def test_user_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    posts_df = generate_posts(
        spark, 300_000, user_name="string(id % 100000)", place="string(id DIV 150000)"
    )
    sketches_df = reach.build_daily_user_sketches(posts_df)
    assert sketches_df.agg(F.max(F.octet_length("users"))).first()[0] < 10_000
    weekly_rows = reach.estimate_weekly_reach(sketches_df).collect()
    assert [row.user_estimate for row in weekly_rows] == pytest.approx(
        [100_000] * 3, rel=0.05
    )
    assert [
        row.user_estimate for row in counts_with_users(posts_df).collect()
    ] == pytest.approx([100_000] * 2, rel=0.05)


def assert_close_quantiles(row, sorted_delays):
    *_, count, max_delay, p50, p95, p99 = row
    assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
    for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
        assert value in sorted_delays
        assert bisect_left(sorted_delays, value) / count <= quantile + 0.002
        assert bisect_right(sorted_delays, value) / count >= quantile - 0.002


def test_approx_delay_quantiles_within_tolerance(spark, data_dir):
    reference_sql = """SELECT record_time::DATE, record_partition,
                      list_sort(list((epoch_us(record_time) - epoch_us(event_time)) / 1000000))
               FROM topic_posts WHERE event_time IS NOT NULL GROUP BY 1, 2"""
    estimated_rows = collect_sorted_rows(approx_delay_quantiles(spark, data_dir))
    for row, (*group_key, delays) in zip(
        estimated_rows, query_duckdb(data_dir, reference_sql), strict=True
    ):
        assert list(row[:2]) == group_key
        assert_close_quantiles(row, delays)


def test_delay_quantiles_within_tolerance_for_large_group(spark):
    posts_df = generate_posts(
        spark,
        400_000,
        record_time="timestamp_millis(1710028800000 + id * 7919 % 400000)",
    )
    [row] = collect_sorted_rows(compute_delay_quantiles(posts_df))
    assert_close_quantiles(row, [millis / 1000 for millis in range(400_000)])


def assert_close_hashtags(estimated_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {tag for tag, count in exact_counts.items() if count >= 0.005 * total} <= {
        tag for tag, _, _ in estimated_rows
    }
    for tag, estimate, total_uses in estimated_rows:
        assert (
            total_uses == total
            and exact_counts[tag] >= 0.003 * total
            and abs(estimate - exact_counts[tag]) <= 0.002 * total
        )


def test_approx_frequent_hashtags_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        tag
        for tag, in query_duckdb(data_dir, "SELECT unnest(hashtags) FROM topic_posts")
    )
    assert_close_hashtags(
        collect_sorted_rows(approx_frequent_hashtags(spark, data_dir)), exact_counts
    )


def test_finds_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 400 = 1 THEN 'seldom' ELSE string(id) END"
    exact_counts = Counter(
        "often" if n % 200 == 0 else "seldom" if n % 400 == 1 else str(n)
        for n in range(400_000)
    )
    posts_df = generate_posts(spark, 400_000, msg=f"'#' || {tag_expr}")
    assert_close_hashtags(
        collect_sorted_rows(messages.estimate_frequent_hashtags(posts_df)), exact_counts
    )


def test_overlap_matches_exact_jaccard_for_small_audiences(spark, data_dir):
    reference_sql = """SELECT folded_place, list(DISTINCT user_name) AS users FROM counted_posts
               WHERE user_name <> '' AND folded_place <> '' GROUP BY 1 HAVING len(users) >= 5"""
    audiences = [
        (place, set(users)) for place, users in query_duckdb(data_dir, reference_sql)
    ]
    pairs = [
        (a, b, len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(audiences, 2)
    ]
    assert (
        collect_sorted_rows(approx_audience_overlap(spark, data_dir))
        == [pair for pair in pairs if pair[-1] >= 0.1]
        != []
    )


def test_overlap_matches_exact_jaccard_for_large_audiences(spark):
    user_expr = "string(array(0, 1000, 40000, 81500)[id DIV 50000] + id % 50000)"
    posts_df = generate_posts(
        spark, 200_000, place="string(id DIV 50000)", user_name=user_expr
    )
    estimates = {
        (a, b): estimate
        for a, b, _, _, estimate in collect_sorted_rows(
            compute_audience_overlaps(posts_df)
        )
    }
    assert estimates == pytest.approx(
        {("0", "1"): 49 / 51, ("0", "2"): 10 / 90, ("1", "2"): 11 / 89}
    )


@pytest.mark.parametrize(
    ("bots", "sizes"), [(["bot"], range(6, 21)), (["bot", "other bot"], range(12, 21))]
)
def test_users_shared_by_all_places_do_not_inflate_candidate_pairs(spark, bots, sizes):
    audiences = {
        f"p{place}": [*bots, *(f"u{place}_{n}" for n in range(size - len(bots)))]
        for place, size in enumerate([*sizes] * 20)
    }
    audiences["twin"] = audiences["p0"]
    memberships = [
        (place, user, len(users))
        for place, users in audiences.items()
        for user in users
    ]
    pairs_df = find_candidate_pairs(
        make_df(spark, memberships, "place STRING, user_name STRING, users BIGINT"), 0.1
    )
    assert collect_sorted_rows(pairs_df) == [("p0", "twin")]


def test_candidate_pairs_exclude_large_audiences_with_low_overlap(spark):
    first_user_ids = {"a": 0, "b": 98, "c": 178}
    memberships = [
        (place, f"u{first_id + n}", 100)
        for place, first_id in first_user_ids.items()
        for n in range(100)
    ]
    memberships += [(f"home of u{n}", f"u{n}", 1) for n in range(278)]
    pairs_df = find_candidate_pairs(
        make_df(spark, memberships, "place STRING, user_name STRING, users BIGINT"), 0.1
    )
    assert collect_sorted_rows(pairs_df) == [("b", "c")]


def test_sample_is_subset_of_input_and_independent_of_row_order(spark, data_dir):
    reference_sql = """SELECT record_partition, record_offset, place, user_name, msg, event_time,
                      count(*) OVER (PARTITION BY place) FROM counted_posts"""
    population = query_duckdb(data_dir, reference_sql)
    sample = collect_sorted_rows(sample_posts_per_place(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2] for row in sample) == {
        row[2]: min(row[-1], 20) for row in population
    }
    assert (
        collect_sorted_rows(
            messages.sample_by_place(
                read_topic_posts(spark, data_dir).repartition(5, "msg")
            )
        )
        == sample
    )


def test_sample_by_place_is_uniform(spark):
    posts_df = generate_posts(
        spark,
        40_000,
        place="string(id % 100)",
        event_time="timestamp_seconds(1710028800 + id)",
    )
    quartile_counts = Counter(
        (row[5] - DAY) // timedelta(seconds=10_000)
        for row in collect_sorted_rows(messages.sample_by_place(posts_df))
    )
    assert [quartile_counts[quartile] for quartile in range(4)] == pytest.approx(
        [500] * 4, rel=0.15
    )
