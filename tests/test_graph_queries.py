"""Tests comparing graph and typo-matching queries with brute-force reference implementations."""

import random
import time
from collections import Counter
from itertools import combinations

from placetally.audience.queries import mention_influence
from placetally.operators.typos import match_closest_names
from placetally.places.queries import cluster_misspelled_places
from placetally.places.spellings import find_typo_clusters
from tests import brute_force
from tests.building import make_df, make_post, make_posts_df
from tests.comparing import assert_same_rows, query_duckdb, collect_sorted_rows


def compute_clusters_brute_force(post_counts):
    eligible_names = [name for name in post_counts if len(name) >= 6]
    edges = [
        pair
        for pair in combinations(eligible_names, 2)
        if brute_force.one_edit_apart(*pair)
    ]
    rows = []
    for cluster in brute_force.components(
        edges + [(name, name) for name in post_counts]
    ):
        canonical_name = min(cluster, key=lambda name: (-post_counts[name], name))
        total_posts = sum(post_counts[name] for name in cluster)
        rows += [
            (name, post_counts[name], canonical_name, len(cluster), total_posts)
            for name in cluster
        ]
    return rows


def test_mention_influence_matches_reference_pagerank(spark, data_dir):
    mentions = query_duckdb(
        data_dir,
        "SELECT user_name, unnest(mentions) FROM topic_posts WHERE user_name <> ''",
    )
    edges = {
        (author, mentioned_user)
        for author, mentioned_user in mentions
        if author != mentioned_user
    }
    assert_same_rows(
        collect_sorted_rows(mention_influence(spark, data_dir)),
        brute_force.page_rank(edges, 20),
    )


def test_typo_clusters_match_brute_force(spark, sample_dir):
    reference_sql = "SELECT folded_place, count(*) FROM counted_posts WHERE folded_place <> '' GROUP BY 1"
    expected = compute_clusters_brute_force(
        dict(query_duckdb(sample_dir, reference_sql))
    )
    assert_same_rows(
        collect_sorted_rows(cluster_misspelled_places(spark, sample_dir)), expected
    )


def test_typo_clusters_link_full_names_by_single_code_point_edits(
    spark, without_broadcasts
):
    edit_chain = ["abcdef", "abcdeg", "abcdegh", "xabcdegh", "xabc🌍egh"]
    transposed = ["mnopqr", "mnoqpr"]
    too_short = ["stuvw", "stuvwx", "astuvw", "🌍🌍🌍a", "🌍🌍🌍b"]
    long_names = ["k" * 3000 + suffix for suffix in ("aa", "ab", "cc")]
    names = [*edit_chain, *transposed, *too_short, *long_names, "abcdeg"]
    posts_df = make_posts_df(
        spark, [make_post(place, "00:00") for place in [*names, " ", None]]
    )
    assert_same_rows(
        collect_sorted_rows(find_typo_clusters(posts_df)),
        compute_clusters_brute_force(Counter(names)),
    )


def test_closest_names_match_brute_force(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("ab🌍", k=rng.randrange(7))) for _ in range(400)]
    input_names = names[:350]
    candidates = list(enumerate(names[350:]))
    expected = []
    for name in set(input_names):
        matches = [(0, choice) for choice, candidate in candidates if candidate == name]
        matches += [
            (1, choice)
            for choice, candidate in candidates
            if len(name) >= 3 and brute_force.one_edit_apart(name, candidate)
        ]
        expected += [(name, *min(matches))] if matches else []
    actual_df = match_closest_names(
        make_df(spark, zip(input_names), "name STRING"),
        make_df(spark, candidates, "choice INT, name STRING"),
        3,
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_clusters_very_long_names_within_time_limit(spark):
    long_name = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    names = [long_name, long_name[:60_000] + long_name[60_001:], long_name[::-1]]
    start_time = time.monotonic()
    clusters_df = find_typo_clusters(
        make_posts_df(spark, [make_post(name, "00:00") for name in names])
    )
    assert collect_sorted_rows(clusters_df.select("cluster_size")) == [(1,), (2,), (2,)]
    assert time.monotonic() - start_time < 90
