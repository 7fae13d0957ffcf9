"""Tests for audits and spelling suggestions on small synthetic datasets with hand-computed results."""

import random

import pytest

from placetally.dashboards.lookups import suggest_spellings
from placetally.operators.posts import decode_posts
from placetally.operators.results import get_valid_results
from placetally.places.spellings import find_unlisted_places
from placetally.quality import publishing
from placetally.quality.directory_health import find_directory_faults
from placetally.quality.lateness import open_groups_by_hour
from placetally.quality.topic_health import detect_offset_gaps
from placetally.sources.tables import SCHEMAS
from tests.awkward import DIRECTORY
from tests.building import (
    DAY,
    RESULT_KEY,
    make_timed_records,
    at,
    make_df,
    make_post,
    make_posts_df,
    make_records,
    result,
)
from tests.comparing import collect_sorted_rows


def make_valid_results_df(spark, *arrivals):
    return get_valid_results(make_df(spark, make_timed_records(arrivals, RESULT_KEY)))


@pytest.mark.parametrize("tasks", [1, 5])
def test_offset_gaps_are_independent_of_row_order_and_partitioning(spark, tasks):
    offsets = [
        offset
        for offset in range(65_500, 65_600)
        if offset not in (65_510, 65_535, 65_536, 65_537)
    ]
    rows = [("posts", 0, offset, DAY) for offset in offsets] + [
        ("posts", 1, 65_510, DAY),
        ("results", 0, 65_536, DAY),
    ]
    random.Random(0).shuffle(rows)
    records_df = make_df(
        spark,
        rows,
        "topic_name STRING, record_partition INT, record_offset BIGINT, record_time TIMESTAMP",
    )
    assert collect_sorted_rows(
        detect_offset_gaps(records_df.repartition(tasks, "record_offset"))
    ) == [
        ("posts", 0, 65_510, 65_510, 1, DAY, DAY),
        ("posts", 0, 65_535, 65_537, 3, DAY, DAY),
    ]


def test_detects_outage_only_between_published_windows(spark):
    results_df = make_valid_results_df(
        spark,
        *[("09:00", result("J", start, 1)) for start in ("00:05", "00:15", "01:00")],
    )
    archive_df = make_posts_df(
        spark,
        [
            make_post("P", event_time)
            for event_time in ("00:00", "00:19:59", "00:20", "00:59", "01:00", "05:00")
        ],
    )
    assert collect_sorted_rows(
        publishing.find_outages(results_df, archive_df, min_windows=2)
    ) == [(at("00:20"), at("01:00"), 8, 2)]


def test_hourly_delays_use_first_publication_only(spark):
    arrivals = {
        "00:04": "early",
        "00:30": "early",
        "00:10": "just in time",
        "00:12": "overdue",
    }
    results_df = make_valid_results_df(
        spark,
        *[
            (arrival_time, result(country, "00:00", 1))
            for arrival_time, country in arrivals.items()
        ],
    )
    assert collect_sorted_rows(
        publishing.compute_hourly_delays(results_df, target_seconds=300)
    ) == [(DAY, 3, 1, 1, 220.0, 420.0)]


def test_classifies_republished_results_by_count_history(spark):
    count_histories = {
        "once": [4],
        "resent": [2, 2],
        "raised": [1, 3],
        "lowered": [1, 5, 2],
    }
    arrivals = [
        (f"00:1{minute}", result(country, "00:00", count))
        for country, counts in count_histories.items()
        for minute, count in enumerate(counts)
    ]
    assert collect_sorted_rows(
        publishing.find_republished_results(
            make_valid_results_df(spark, *reversed(arrivals))
        )
    ) == [
        ("lowered", DAY, 3, 1, 2, 120.0, "lowered"),
        ("raised", DAY, 2, 1, 3, 60.0, "raised"),
        ("resent", DAY, 2, 2, 2, 60.0, "resent"),
    ]


def test_longer_watermark_delay_keeps_more_groups_open(spark):
    arrivals = [
        ("00:51", make_post("J", "00:51")),
        ("00:52", make_post("P", "00:52")),
        ("01:01", make_post("J", "01:01")),
        ("01:02", make_post("straggler", "00:53")),
    ]
    posts_df = decode_posts(make_df(spark, make_timed_records(arrivals)))
    assert collect_sorted_rows(open_groups_by_hour(posts_df, 1)) == [
        (DAY, 2, 0, 2),
        (at("01:00"), 1, 2, 2),
    ]
    assert collect_sorted_rows(open_groups_by_hour(posts_df, 10)) == [
        (DAY, 2, 0, 2),
        (at("01:00"), 2, 0, 4),
    ]


def test_detects_all_directory_fault_types(spark):
    directory_df = make_df(spark, DIRECTORY, SCHEMAS["place_directory"])
    posts_df = make_posts_df(
        spark, [make_post(place, "00:00") for place in ("VELMORA", "Velmora", "loop")]
    )
    assert collect_sorted_rows(
        find_directory_faults(posts_df, directory_df).drop("place_name")
    ) == [
        (2, "shadowed", 2),
        (5, "no_country", 0),
        (5, "unknown_parent", 0),
        (6, "in_loop", 0),
        (6, "no_utc_offset", 0),
        (7, "in_loop", 1),
        (8, "in_loop", 0),
        (9, "in_loop", 0),
    ]


def test_unlisted_place_matches_lowest_id_at_edit_distance_one(spark):
    directory_df = make_df(spark, DIRECTORY, SCHEMAS["place_directory"])
    posts_df = make_posts_df(
        spark,
        [
            make_post(place, "00:00")
            for place in ("dock", "Dack", "Velmira", "velmira ", "x" * 50_000)
        ],
    )
    assert collect_sorted_rows(find_unlisted_places(posts_df, directory_df)) == [
        ("dack", 1, None, None, None),
        ("velmira", 2, 1, "Velmora", "Velmora"),
        ("x" * 50_000, 1, None, None, None),
    ]


def test_suggestions_prefer_exact_match_then_most_frequent_name(spark):
    records = make_records(
        [result(country, "00:00", 1) for country in ("Austria", "Austrie", "AUSTRIE")],
        RESULT_KEY,
    )
    request_rows = [
        (request_id, country, DAY, None)
        for request_id, country in enumerate(["austria", "Austria ", "Austri", "Peru"])
    ]
    requests_df = make_df(spark, request_rows * 2, SCHEMAS["lookup_requests"])
    assert collect_sorted_rows(
        suggest_spellings(requests_df, make_df(spark, records))
    ) == [
        ("Austri", 1, "austrie", 1, 2),
        ("Austria ", 1, "austria", 0, 1),
        ("Peru", 1, None, None, None),
    ]
